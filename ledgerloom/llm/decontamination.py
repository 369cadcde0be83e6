"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then binary-searched in every shard. The corpus is never
shuffled. Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    concat_ranges,
    build_suffix_array,
)
from ledgerloom.llm.staging import settle, unique_column_name, with_struct_fields
from ledgerloom.llm.texts import (
    Texts,
    Words,
    make_list_array,
    map_texts,
    make_struct_array,
    iter_text_batches,
)
from ledgerloom.operators.keyed import first_per_key, union_all

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCHES_TYPE = (
    "array<struct<start bigint, length bigint, item_id string, item_start bigint>>"
)
# The document terminator, and a smaller sentinel for item ends and words missing from a shard.
_DOCUMENT_END, _NO_MATCH = 0, -1


def _tokenize(texts: Texts) -> Words:
    return texts.lower().split(_SEPARATORS)


class _BenchmarkSuffixes:
    """Benchmark suffixes, each with an `item` index, `start` offset and word count (`left`)."""

    def __init__(self, table: pa.Table):
        self.ids = table["item_id"].combine_chunks()
        self.words = _tokenize(Texts.of(table["text"]))
        self.item = offsets_to_sequence_ids(self.words.offsets)
        self.start = np.arange(len(self.item)) - self.words.offsets[self.item]
        self.left = self.words.counts[self.item] - self.start


class _ShardIndex:
    """A suffix array over one shard of documents, queried with the suffixes of `items`."""

    def __init__(self, texts: Texts, items: _BenchmarkSuffixes):
        self.words = words = _tokenize(texts)
        self._starts = words.offsets[:-1] + np.arange(len(texts))
        self._symbols = np.insert(words.ids + 1, words.offsets[1:], _DOCUMENT_END)
        self._suffixes = build_suffix_array(self._symbols)

        shard_word_ids = pc.index_in(
            items.words.vocabulary.to_arrow(), words.vocabulary.to_arrow()
        )
        symbol_map = pc.add(shard_word_ids, 1).fill_null(_NO_MATCH).to_numpy()
        self._sought = np.insert(
            symbol_map[items.words.ids], items.words.offsets[1:], _NO_MATCH
        )
        self._sought_starts = np.arange(len(items.item)) + items.item

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array ranks to document indices and word offsets within those documents."""
        positions = self._suffixes[ranks]
        doc_indices = np.searchsorted(self._starts, positions, "right") - 1
        return doc_indices, positions - self._starts[doc_indices]

    def bisect(
        self, queries: np.ndarray, depth: np.ndarray, upper_bound: bool
    ) -> np.ndarray:
        """Return the insertion point of each query suffix, comparing its first `depth` words."""
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(self._suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            lcp, is_less = self._compare(middle, queries[active], depth[active])
            go_right = np.where(lcp == depth[active], upper_bound, is_less)
            low[active] = np.where(go_right, middle + 1, low[active])
            high[active] = np.where(go_right, high[active], middle)
        return low

    def longest(self, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length, capped at `depth`, and rank of one longest match per item suffix."""
        queries = np.arange(len(depth))
        right = np.minimum(self.bisect(queries, depth, False), len(self._suffixes) - 1)
        left = np.maximum(right - 1, 0)
        right_lcp, left_lcp = (
            self._compare(ranks, queries, depth)[0] for ranks in (right, left)
        )
        return np.maximum(right_lcp, left_lcp), np.where(
            right_lcp >= left_lcp, right, left
        )

    def maximal_matches(
        self, min_length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item suffix, rank and length of each maximal match of at least `min_length`.

        When both a document and an item repeat a phrase, every pair of repeats matches. Occurrences
        are therefore enumerated in batches, keeping only those that start or end a match.
        """
        hits = np.flatnonzero(self.longest(min_length)[0] == min_length)
        low, high = (
            self.bisect(hits, min_length[hits], upper) for upper in (False, True)
        )
        counts = high - low
        match_starts, match_ends = ([np.zeros((3, 0), np.int64)] for _ in range(2))
        for batch in iter_batch_slices(
            lengths_to_offsets(counts), _OCCURRENCE_BATCH_SIZE
        ):
            queries = np.repeat(hits[batch], counts[batch])
            ranks = concat_ranges(low[batch], counts[batch])
            text_pos = self._suffixes[ranks]
            query_pos = self._sought_starts[queries]
            for boundaries, offset in (
                (match_starts, -1),
                (match_ends, min_length[queries]),
            ):
                edge = np.flatnonzero(
                    self._symbols[text_pos + offset] != self._sought[query_pos + offset]
                )
                boundaries.append(
                    np.array(
                        [ranks[edge], queries[edge], text_pos[edge] - query_pos[edge]]
                    )
                )

        # Matches on the same diagonal (text minus query position) end in the order they start.
        (ranks, queries, _), (_, end_queries, _) = (
            edges[:, np.lexsort(edges[1:])]
            for edges in map(np.hstack, (match_starts, match_ends))
        )
        text_order = np.argsort(self._suffixes[ranks])
        return tuple(
            np.array([queries, ranks, end_queries - queries + min_length[queries]])[
                :, text_order
            ]
        )

    def _compare(
        self, ranks: np.ndarray, queries: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's common prefix length and whether the shard's next word sorts first."""
        text_pos = self._suffixes[ranks]
        query_pos = self._sought_starts[queries]
        lcp = np.zeros(len(ranks), np.int64)
        active = np.arange(len(ranks))
        while len(active):
            offset = lcp[active]
            is_match = (
                self._symbols[text_pos[active] + offset]
                == self._sought[query_pos[active] + offset]
            )
            active = active[is_match & (offset < depth[active])]
            lcp[active] += 1
        return lcp, self._symbols[text_pos + lcp] < self._sought[query_pos + lcp]


def _find_shard_matches(
    texts: Texts, items: _BenchmarkSuffixes, window: int
) -> pa.Array:
    shard = _ShardIndex(texts, items)
    min_length = np.minimum(items.words.counts[items.item], window)
    queries, ranks, length = shard.maximal_matches(min_length)
    doc_indices, start = shard.locate(ranks)
    matches = make_struct_array(
        start=start,
        length=length,
        item_id=items.ids.take(items.item[queries]),
        item_start=items.start[queries],
    )
    match_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    return make_struct_array(
        n_words=shard.words.counts, matches=make_list_array(matches, match_offsets)
    )


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the items in blocks of about `block_bytes`. Each block costs one corpus scan."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())


def _search_benchmark_block(
    block: Broadcast, text: str, window: int, shard_bytes: int
) -> Column:
    def search_shard(texts: Texts) -> pa.Array:
        return _find_shard_matches(texts, _BenchmarkSuffixes(block.value), window)

    return map_texts(
        search_shard,
        f"n_words bigint, matches {_MATCHES_TYPE}",
        text,
        batch_bytes=shard_bytes,
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Match documents to `benchmark` (`item_id`, `text`), adding `n_words`, `matches` and `n_hit`.

    A match is a maximal run of words shared by a document and an item that is at least `window`
    words long or covers the whole item. Each has a `start` and `length` in words, the `item_id` as
    a string, and the `item_start`. All occurrences are listed, sorted by start. `n_hit` is the
    number of words covered by at least one match.

    Null text is treated as empty on both sides. Items are deduplicated, duplicate documents are
    kept, and ids may be null. An empty benchmark produces no matches. Existing columns are
    preserved unless one of the three new columns overwrites them. `shard_bytes` and `block_bytes`
    limit memory use and do not affect the result.
    """
    accumulator_col = unique_column_name(documents, "earlier_matches")
    documents = documents.withColumn(accumulator_col, F.array().cast(_MATCHES_TYPE))
    for block_id, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        documents = settle(documents) if block_id else documents
        documents = with_struct_fields(
            documents, _search_benchmark_block(block, text, window, shard_bytes)
        )
        documents = documents.withColumn(
            accumulator_col, F.concat(accumulator_col, "matches")
        )

    covered_words_sql = """aggregate(
        matches,
        struct(0L AS words, 0L AS reach),
        (seen, next) -> struct(
            seen.words + greatest(0, next.start + next.length - greatest(next.start, seen.reach)),
            greatest(seen.reach, next.start + next.length))).words"""
    matched = documents.withColumn("matches", F.sort_array(accumulator_col)).drop(
        accumulator_col
    )
    return matched.withColumn("n_hit", F.expr(covered_words_sql))


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop documents matched by `find_benchmark_matches`, leaving all columns unchanged."""
    packed = documents.select(
        F.col(text).alias("text"), F.struct("*").alias("document")
    )
    return (
        find_benchmark_matches(packed, benchmark, window)
        .filter("n_hit = 0")
        .select("document.*")
    )


def find_longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the longest match for each item suffix whose first word occurs in the corpus.

    Returns `item_id`, `item_start`, `length`, and the `doc_id` and `start` of one occurrence.
    No minimum match length is applied, which makes the result useful for tuning `window`.
    """
    corpus = documents.select(F.col("doc_id").cast("bigint"), "text")

    def find_candidates(block: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            items = _BenchmarkSuffixes(block.value)
            best_length = np.zeros(len(items.item), np.int64)
            for batch in batches:
                for rows, texts in iter_text_batches(batch["text"], shard_bytes):
                    shard = _ShardIndex(texts, items)
                    length, ranks = shard.longest(items.left)
                    improved = np.flatnonzero(length > best_length)
                    best_length[improved] = length[improved]
                    doc_indices, start = shard.locate(ranks[improved])
                    matches = make_struct_array(
                        item_id=items.ids.take(items.item[improved]),
                        item_start=items.start[improved],
                        length=length[improved],
                        doc_id=batch["doc_id"][rows].take(doc_indices),
                        start=start,
                    )
                    yield pa.RecordBatch.from_struct_array(matches)

        schema = "item_id string, item_start bigint, length bigint, doc_id bigint, start bigint"
        return corpus.mapInArrow(search_partition, schema)

    candidates = union_all(
        map(find_candidates, _broadcast_benchmark_blocks(benchmark, block_bytes))
    )
    return first_per_key(
        candidates, ["item_id", "item_start"], [F.desc("length"), "doc_id", "start"]
    )
