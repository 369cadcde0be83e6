"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the target documents and a background model on all documents.
Both use the full corpus vocabulary and the same order and smoothing. Background counts are scaled
to the target's size. Each order is smoothed towards the next lower order:

    P(word | context) = (count(context word) + prior * P(word | shorter context))
                        / (count(context) + prior)

Counts are not pruned, and both models stay distributed. Text is split on ASCII whitespace, with
A to Z lowercased. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import mix64, offsets_to_sequence_ids, sorted_distinct
from ledgerloom.llm.blocks import BLOCK_BYTES, add_up, map_with_corpus_aggregates
from ledgerloom.llm.staging import settle
from ledgerloom.llm.texts import Texts, iter_text_batches

NGRAM_ORDER = 2
# Additive smoothing pseudocount for unigrams, and the prior weight for higher orders.
WORD_PRIOR = 0.1
CONTEXT_PRIOR = 1000.0

_ANY_TOKEN, _DOCUMENT_END = mix64(np.arange(2, dtype=np.uint64))
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


class _TokenizedBlock:
    """A tokenized block. `grams[n]` holds the key index of the n-gram ending at each token."""

    def __init__(self, rows: pa.Table, order: int):
        target_ids = rows["doc_id"].filter(rows["is_mark"]).combine_chunks()
        rows = rows.filter(pc.invert(rows["is_mark"]))
        words = Texts.of(rows["text"]).lower().split()
        self.doc_ids = rows["doc_id"]
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.in_target = pc.is_in(self.doc_ids, target_ids).to_numpy()[
            offsets_to_sequence_ids(self.offsets)
        ]

        hashes = np.concatenate(
            ([_ANY_TOKEN, _DOCUMENT_END], words.vocabulary.hashes())
        )
        tokens = np.insert(words.ids + 2, words.offsets[1:], 1)
        ngrams = [hashes[tokens]]
        for length in range(2, order + 1):
            contexts = np.roll(ngrams[-1], 1)
            contexts[self.offsets[:-1]] = length
            ngrams.append(mix64(contexts) + ngrams[0])
        self.keys, key_ids = np.unique(
            np.concatenate((hashes, *ngrams[1:])), return_inverse=True
        )
        higher_order_ids = key_ids[len(hashes) :].reshape(order - 1, len(tokens))
        self.grams = [
            np.broadcast_to(key_ids[0], tokens.shape),
            key_ids[tokens],
            *higher_order_ids,
        ]

    def counts(self) -> np.ndarray:
        """Count each key's occurrences in the block's target documents and in the whole block."""
        return np.array(
            [
                sum(
                    np.bincount(ids[subset], minlength=len(self.keys))
                    for ids in self.grams
                )
                for subset in (self.in_target, slice(None))
            ]
        )

    def losses(self, counts: np.ndarray, vocabulary_size: int) -> np.ndarray:
        """Compute each document's bits per token under both models from corpus-wide key counts."""
        counts = np.ascontiguousarray(counts.T)
        target_tokens, total_tokens = counts[np.searchsorted(self.keys, _ANY_TOKEN)]
        scale = np.array([[1], [target_tokens / max(total_tokens, 1)]])
        doc_counts = np.zeros(len(self.keys), np.int64)

        def leave_one_out(ids: np.ndarray, in_target: bool) -> np.ndarray:
            np.add.at(doc_counts, ids, 1)
            other_counts = counts.take(ids, axis=0).T - doc_counts[ids] * [
                [in_target],
                [True],
            ]
            doc_counts[ids] = 0
            return other_counts * scale

        losses = np.empty((len(self.doc_ids), 2))
        for loss, (start, end) in zip(losses, pairwise(self.offsets)):
            ngram_counts = [
                leave_one_out(ids[start:end], self.in_target[start])
                for ids in self.grams
            ]
            probs = (ngram_counts[1] + WORD_PRIOR) / (
                ngram_counts[0] + WORD_PRIOR * vocabulary_size
            )
            for lower_order, higher_order in pairwise(ngram_counts[1:]):
                # Documents start and end equally often, so the end token's count serves as the
                # first token's context count.
                context_counts = np.concatenate(
                    (ngram_counts[1][:, -1:], lower_order[:, :-1]), axis=1
                )
                probs = (higher_order + CONTEXT_PRIOR * probs) / (
                    context_counts + CONTEXT_PRIOR
                )
            loss[:] = -np.log2(probs).sum(axis=1) / (end - start)
        return losses


def _compute_corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the distinct word count and the text size in bytes, plus one byte per document."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, num_bytes = [], len(batch)
            for _, texts in iter_text_batches(batch["text"], BLOCK_BYTES):
                hashes.append(texts.lower().split().vocabulary.hashes().view(np.int64))
                num_bytes += len(texts.data)
            words = pa.array(
                [sorted_distinct(np.concatenate(hashes))], pa.list_(pa.int64())
            )
            yield pa.record_batch({"words": words, "size": [num_bytes]})

    summaries = documents.select("text").mapInArrow(
        summarize_batches, "words array<bigint>, size bigint"
    )
    words = summaries.selectExpr("size", "posexplode_outer(words) AS (place, word)")
    totals = words.selectExpr(
        "count(DISTINCT word) AS words",
        "coalesce(sum(if(place > 0, 0, size)), 0) AS size",
    )
    return tuple(settle(totals).first())


def score_cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score `documents` (integer `doc_id`, `text`) against those whose `doc_id` is in `target`.

    Returns one row per input row: `doc_id`, `n_tokens` (words plus an end token), `target_loss` and
    `background_loss` in bits per token, and their difference as `score`. Lower scores are closer
    to the target. Scoring is leave-one-out: a row's own n-grams are excluded from the counts, but
    those of its duplicates are not, so it is best to deduplicate first.

    Null or empty text consists of the end token only. Duplicate rows are each counted and scored.
    `target` may contain duplicate ids, and null ids never match. If the target is empty, both
    models are uniform and all scores are 0. Other columns are ignored, and empty input produces
    empty output.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    documents = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "false AS is_mark"
    )
    target_ids = (
        target.selectExpr("bigint(doc_id) AS doc_id", "true AS is_mark")
        .dropna()
        .distinct()
    )
    num_distinct_words, corpus_bytes = _compute_corpus_size(documents)

    def count_ngrams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        block = _TokenizedBlock(rows, order)
        return block.keys, block.counts()

    def score_block(rows: pa.Table, counts: np.ndarray) -> pa.Table:
        block = _TokenizedBlock(rows, order)
        columns = [block.doc_ids, np.diff(block.offsets)]
        columns += list(block.losses(counts, num_distinct_words + 1).T)
        return pa.table(
            columns, names=["doc_id", "n_tokens", "target_loss", "background_loss"]
        )

    # Target ids hash to the same blocks as their documents, which avoids a join over all texts.
    rows = documents.unionByName(target_ids, allowMissingColumns=True)
    scores = map_with_corpus_aggregates(
        rows,
        corpus_bytes / block_bytes,
        count_ngrams,
        add_up,
        score_block,
        _SCORES_SCHEMA,
    )
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))
