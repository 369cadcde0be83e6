"""Hashed word shingle sets and per-document originality scores."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    sorted_distinct,
    sum_per_sequence,
)
from ledgerloom.llm.blocks import add_up, map_with_corpus_aggregates
from ledgerloom.llm.texts import Texts, iter_text_batches

_BLOCK_SHINGLES = 1 << 19


def build_shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles."""
    words = texts.lower().split()
    hashes = np.append(words.vocabulary.hashes(), np.uint64(0))
    offsets, ids_by_position = words.shingles(shingle_size)
    shingles = np.zeros(offsets[-1], np.uint64)
    for ids in ids_by_position:
        hashes = mix64(hashes)
        shingles += hashes[ids]
    return [
        sorted_distinct(doc_shingles)
        for doc_shingles in np.split(mix64(shingles), offsets[1:-1])
    ]


def measure_originality(
    documents: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return each row's `doc_id` and `originality`, its ratio of unique to shared shingles.

    Shingles unique to one row count toward a pair's union but never its intersection, so the
    Jaccard similarity of two rows is at most 1 / (1 + the sum of their originality scores).
    `total_shingles` is only used to choose the number of blocks.
    """

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        batches = iter_text_batches(block["text"])
        shingle_sets = [
            shingles
            for _, texts in batches
            for shingles in build_shingle_sets(texts, shingle_size)
        ]
        return np.concatenate(shingle_sets), np.array(
            [len(shingles) for shingles in shingle_sets]
        )

    def count_doc_freqs(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, doc_freqs = np.unique(extract_shingles(block)[0], return_counts=True)
        return keys, doc_freqs[None]

    def score_block(block: pa.Table, doc_freqs: np.ndarray) -> pa.Table:
        shingles, set_sizes = extract_shingles(block)
        key_indices = np.unique(shingles, return_inverse=True)[1]
        shared_counts = sum_per_sequence(
            doc_freqs[0, key_indices] > 1, lengths_to_offsets(set_sizes)
        )
        originality = (set_sizes - shared_counts) / np.maximum(shared_counts, 1)
        return pa.table({"doc_id": block["doc_id"], "originality": originality})

    num_blocks = total_shingles / _BLOCK_SHINGLES
    schema = "doc_id bigint, originality double"
    return map_with_corpus_aggregates(
        documents, num_blocks, count_doc_freqs, add_up, score_block, schema
    )
