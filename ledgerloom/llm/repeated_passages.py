"""Exact substring deduplication: remove text that already occurs in an earlier document.

A window is a substring of `length` bytes. The job finds every window that also occurs in a document
with a smaller id:

1. Route. A window's anchor is its minimizer (the substring with the smallest hash), so equal
   windows have equal anchors. Windows whose anchor occurs in only one document are skipped. Every
   other anchor is assigned a bucket (the `home` column), identified by one of the text ranges that
   contain it. Its windows are coalesced into passages and shuffled to that bucket.
2. Merge. A bucket's passages are split into shards, and the shards' Burrows-Wheeler transforms are
   merged. An interval of suffixes with a common prefix of `length` is one repeated window.
3. A skewed bucket, such as that of a line found in a third of all documents, is salted and merged
   in parts. The first occurrences in each part are reprocessed, with whole windows as anchors.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from ledgerloom.llm.blocks import BLOCK_BYTES, map_with_corpus_aggregates
from ledgerloom.llm.bwt import (
    END_SYMBOL,
    Transform,
    merge_shards,
    encode_with_terminators,
)
from ledgerloom.llm.groups import map_group_batches
from ledgerloom.llm.staging import settle, unique_column_name, with_struct_fields
from ledgerloom.llm.texts import Texts, make_list_array, map_texts, make_struct_array
from ledgerloom.operators.keyed import broadcast_if_small, lookup, union_all

MIN_REPEAT_BYTES = 50
PART_BYTES = 1 << 18

_WORD_BYTES = 8
_BUCKET_BYTES = 4096
_MAX_PASSAGE_LENGTH = 1 << 15
_NUM_SHARDS = 4
_MIN_DOCUMENTS_PER_PART = 16
# Sized so that the scan and merge arrays fit in the CPU cache.
_SCAN_WINDOWS = 1 << 15
_MERGE_BYTES = 1 << 17

# A document fragment. `version` is a hash of the full text and distinguishes rows with the same id.
_PIECE_SCHEMA = "doc_id bigint, version bigint, start bigint, text binary"


def _find_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum-hash word in each window of `window_size` words."""
    hashes = (words * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    minima = hashes & np.uint32(0xFFFF0000) | np.arange(len(words), dtype=np.uint32)
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & np.uint32(0xFFFF)


class _Anchors:
    """A block's anchors, each with a `piece` index, a hash `key` and windows [`first`, `end`)."""

    def __init__(self, block: pa.Table, length: int, anchor_length: int):
        # Sort deterministically so that a retried task proposes the same buckets.
        sort_keys = [(name, "ascending") for name in ("doc_id", "version", "start")]
        self.pieces = block.sort_by(sort_keys)
        self.texts = texts = Texts.of(self.pieces["text"])
        padded = texts.data + bytes(length)
        words = np.ndarray(len(padded) - _WORD_BYTES + 1, np.uint64, padded, strides=1)
        window_size = length - anchor_length + 1

        first_chunks, position_chunks = [], []
        for start in range(0, len(texts.data) + 1, _SCAN_WINDOWS):
            end = min(start + _SCAN_WINDOWS, len(texts.data) + 1)
            minimizers = _find_minimizers(
                words[start : end + window_size - 1], window_size
            )
            run_starts = np.flatnonzero(run_start_mask(minimizers))
            first_chunks.append(start + run_starts)
            position_chunks.append(start + minimizers[run_starts].astype(np.int64))
        first = np.concatenate(first_chunks)
        positions = np.concatenate(position_chunks)

        bounds = np.append(
            np.searchsorted(positions, texts.offsets[:-1]), len(positions)
        )
        piece_idx = offsets_to_sequence_ids(bounds)
        end = np.minimum(
            np.append(first[1:], len(padded)), texts.offsets[1:][piece_idx] - length + 1
        )
        first = np.maximum(first, texts.offsets[piece_idx])
        valid_idx = np.flatnonzero(first < end)
        self.piece = piece_idx[valid_idx]
        self.first = first[valid_idx]
        self.end = end[valid_idx]

        positions = positions[valid_idx]
        key = np.zeros(len(valid_idx), np.uint64)
        for shift in (
            *range(0, anchor_length - _WORD_BYTES, _WORD_BYTES),
            anchor_length - _WORD_BYTES,
        ):
            key = mix64(key ^ words[shift:][positions])
        # A hash collision only causes unnecessary merge work, so 48 bits are enough.
        self.key = key & ~np.uint64(0xFFFF)


def _cut(
    pieces: pa.Table, texts: Texts, piece_idx: np.ndarray, spans: np.ndarray
) -> pa.Table:
    """Slice pieces into new pieces. `spans` has a row of starts and a row of ends in `texts`."""
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_idx),
            "version": pieces["version"].take(piece_idx),
            "start": pieces["start"].to_numpy()[piece_idx]
            + spans[0]
            - texts.offsets[piece_idx],
            "text": pa.array(
                [texts.data[start:end] for start, end in spans.T.tolist()], "binary"
            ),
        }
    )


def _route_passages(
    pieces: DataFrame, length: int, anchor_length: int, num_blocks: float
) -> DataFrame:
    """Return the passages whose anchors occur in multiple documents, with their `home` bucket."""

    def propose_buckets(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchors = _Anchors(block, length, anchor_length)
        order = np.argsort(anchors.key)
        run_starts = run_offsets(anchors.key[order])[:-1]
        first = np.minimum.reduceat(order, run_starts)
        last = np.maximum.reduceat(order, run_starts)
        doc_id = anchors.pieces["doc_id"].to_numpy()[anchors.piece]
        # Put the range index in the high bits and the block id below it, so that no block is
        # favoured. A candidate's lowest bit flags an anchor that occurs in multiple documents.
        bucket = (anchors.first[first] // _BUCKET_BYTES + 1) << 39 | block["block"][
            0
        ].as_py()
        return anchors.key[first], np.array(
            [bucket << 1 | (doc_id[first] != doc_id[last])]
        )

    def select_buckets(runs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        minima = np.minimum.reduceat(candidates[0], runs[:-1])
        return np.array([minima | (np.diff(runs) > 1)])

    def get_bucket_if_shared(selected: np.ndarray) -> np.ndarray:
        return (selected >> 1) * (selected & 1)

    def coalesce_windows(block: pa.Table, anchor_buckets: np.ndarray) -> pa.Table:
        anchors = _Anchors(block, length, anchor_length)
        bucket = anchor_buckets[0][np.unique(anchors.key, return_inverse=True)[1]]
        section = (
            anchors.first - anchors.texts.offsets[anchors.piece]
        ) // _MAX_PASSAGE_LENGTH
        runs = run_offsets(anchors.piece, section, bucket)
        is_shared = bucket[runs[:-1]] > 0
        first = runs[:-1][is_shared]
        last = runs[1:][is_shared] - 1
        spans = np.array([anchors.first[first], anchors.end[last] + length - 1])
        passages = _cut(anchors.pieces, anchors.texts, anchors.piece[first], spans)
        return passages.append_column("home", pa.array(bucket[first]))

    schema = f"{_PIECE_SCHEMA}, home bigint"
    return map_with_corpus_aggregates(
        pieces,
        num_blocks,
        propose_buckets,
        select_buckets,
        coalesce_windows,
        schema,
        get_bucket_if_shared,
    )


def _min_doc_id_per_window(
    texts: Texts, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For the window at each byte offset, return the smallest id of a document containing it."""
    symbols, offsets = encode_with_terminators(texts)
    shard_indices = (
        np.arange(shard, len(texts), _NUM_SHARDS)
        for shard in range(min(_NUM_SHARDS, len(texts)))
    )
    shards = [Transform.of(symbols, offsets, indices) for indices in shard_indices]
    suffix_array, lcp = merge_shards(shards, symbols, length)
    intervals = np.append(np.flatnonzero(lcp < length), len(suffix_array))
    interval_minima = np.minimum.reduceat(
        doc_ids[offsets_to_sequence_ids(offsets)][suffix_array], intervals[:-1]
    )
    min_doc_ids = np.empty(len(suffix_array), np.int64)
    min_doc_ids[suffix_array] = np.repeat(interval_minima, np.diff(intervals))
    return min_doc_ids[symbols != END_SYMBOL]


def _merge_passages(passages: pa.Table, length: int) -> pa.Table:
    """Return the batch's runs of `repeated` windows, plus non-repeated runs of salted buckets."""
    texts = Texts.of(passages["text"])
    doc_ids = passages["doc_id"].to_numpy()
    distinct, distinct_idx = texts.numbered()
    text_min_ids = np.full(len(distinct), doc_ids.max())
    np.minimum.at(text_min_ids, distinct_idx, doc_ids)
    window_min_ids = _min_doc_id_per_window(distinct, text_min_ids, length)

    window_offsets = lengths_to_offsets(np.diff(texts.offsets) - length + 1)
    passage_idx = offsets_to_sequence_ids(window_offsets)
    is_repeated = (
        window_min_ids[
            concat_ranges(distinct.offsets[distinct_idx], np.diff(window_offsets))
        ]
        < doc_ids[passage_idx]
    )
    runs = run_offsets(passage_idx, is_repeated)
    passage_idx = passage_idx[runs[:-1]]
    is_repeated = is_repeated[runs[:-1]]
    spans = (
        np.array([runs[:-1], runs[1:] + length - 1])
        + (texts.offsets - window_offsets)[passage_idx]
    )
    output_mask = is_repeated | (passages["parts"].to_numpy()[passage_idx] > 1)
    result = _cut(passages, texts, passage_idx[output_mask], spans[:, output_mask])
    return result.append_column("repeated", pa.array(is_repeated[output_mask]))


def _merge_buckets(
    passages: DataFrame, length: int, part_bytes: int, salt: int
) -> DataFrame:
    # Cap each document's contribution. Otherwise one long document could keep a bucket split, and
    # its passages would never be compared with the others.
    capped_bytes = F.least(
        F.sum(F.length("text")), F.lit(part_bytes / _MIN_DOCUMENTS_PER_PART)
    )
    doc_sizes = passages.groupBy("home", "doc_id").agg(capped_bytes.alias("share"))
    buckets = doc_sizes.groupBy("home").agg(
        F.ceil(F.sum("share") / part_bytes).alias("parts")
    )
    skewed_buckets = broadcast_if_small(settle(buckets.filter("parts > 1")))
    salted = (
        lookup(passages, skewed_buckets, "home")
        .fillna(1, "parts")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(salt)), "parts"))
        .withColumn("weight", F.length("text"))
    )
    runs = map_group_batches(
        salted,
        ["home", "part"],
        lambda batch: _merge_passages(batch, length),
        f"{_PIECE_SCHEMA}, repeated boolean",
        min(_MERGE_BYTES, part_bytes),
    )
    unresolved_text = F.when(~F.col("repeated"), F.col("text"))
    return runs.withColumns(
        {"end": F.col("start") + F.length("text"), "text": unresolved_text}
    )


def _find_repeated_runs(
    pieces: DataFrame, length: int, block_bytes: int, part_bytes: int
) -> DataFrame:
    """Return `start` and `end` of repeated runs per `doc_id` and `version`. Runs may overlap."""
    results = [pieces.withColumn("end", F.col("start")).limit(0)]
    for iteration in count():
        total_bytes = pieces.agg(F.sum(F.length("text"))).first()[0]
        if total_bytes is None:
            return union_all(results).select("doc_id", "version", "start", "end")
        anchor_length = (
            length
            if iteration
            else max(1, 2 * length // 3 // _WORD_BYTES) * _WORD_BYTES
        )
        # With an anchor at every byte, a block has about ten times as many anchors.
        num_blocks = total_bytes / block_bytes * (10 if anchor_length == length else 1)
        passages = settle(_route_passages(pieces, length, anchor_length, num_blocks))
        runs = settle(_merge_buckets(passages, length, part_bytes, iteration))
        results.append(runs.filter("repeated"))
        pieces = runs.filter("NOT repeated").select(*pieces.columns)


def _remove_runs(texts: Texts, runs: pa.ListArray) -> pa.Array:
    text_idx = runs.value_parent_indices().to_numpy()
    start, end = (
        texts.offsets[text_idx] + bound.to_numpy() for bound in runs.flatten().flatten()
    )
    end = np.maximum.accumulate(end)
    group_starts = np.flatnonzero(run_start_mask(text_idx) | (start > np.roll(end, 1)))
    text_idx, start, end = (
        text_idx[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )

    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    gaps = zip([0, *end.tolist()], [*start.tolist(), len(texts.data)])
    kept_bytes = b"".join(texts.data[gap_start:gap_end] for gap_start, gap_end in gaps)
    spans = make_struct_array(
        start=start - texts.offsets[text_idx], end=end - texts.offsets[text_idx]
    )
    return make_struct_array(
        removed_spans=make_list_array(spans, span_offsets),
        kept_bytes=Texts(
            kept_bytes, texts.offsets - lengths_to_offsets(end - start)[span_offsets]
        ).to_arrow(),
    )


def remove_repeated_passages(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    block_bytes: int = BLOCK_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs under a smaller integer `doc_id`.

    Adds `removed_spans`, the maximal removed ranges as `start` and exclusive `end` UTF-8 byte
    offsets into `text`, and `kept_bytes`, the remaining bytes. Removal may split a multi-byte
    character; use `make_valid_utf8` to repair it. Matching runs on the original input, and repeats
    within a single document are not removed.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Other columns are preserved unless replaced,
    and empty input gives empty output. `block_bytes` and `part_bytes` limit memory use and do not
    affect the result.
    """
    if not _WORD_BYTES <= length <= _SCAN_WINDOWS:
        raise ValueError(
            f"the length must be between {_WORD_BYTES} and {_SCAN_WINDOWS}"
        )
    join_key = F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS version)")
    pieces = (
        documents.select(join_key.alias("identity"), "text")
        .selectExpr("identity.*", "0L AS start", "binary(text) AS text")
        .filter(f"doc_id IS NOT NULL AND length(text) >= {length}")
    )
    key_col = unique_column_name(documents, "identity")
    runs_col = unique_column_name(documents, "runs")
    runs_by_key = (
        _find_repeated_runs(pieces, length, block_bytes, part_bytes)
        .groupBy(F.struct("doc_id", "version").alias(key_col))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(runs_col))
    )
    joined = lookup(documents.withColumn(key_col, join_key), runs_by_key, key_col)
    schema = "removed_spans array<struct<start bigint, end bigint>>, kept_bytes binary"
    deduplicated = map_texts(
        _remove_runs, schema, "text", F.coalesce(runs_col, F.array())
    )
    return with_struct_fields(joined, deduplicated).drop(key_col, runs_col)
