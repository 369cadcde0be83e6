"""Tests for cross-entropy difference scoring, against pure-Python reference n-gram models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.cross_entropy import (
    CONTEXT_PRIOR,
    WORD_PRIOR,
    score_cross_entropy_difference,
)
from ledgerloom.llm.queries import cross_entropy_scores
from ledgerloom.llm.tables import read_table
from tests.llm.support import make_corpus, random_text, table
from tests.support.results import values


def context_token_pairs(text, order):
    """Return each token's (context, token) pairs, for context lengths 0 to `order - 1`."""
    tokens = ["<start>"] * order + (text or "").replace("K", "k").split() + ["<end>"]
    return [
        [(tuple(tokens[i - size : i]), tokens[i]) for size in range(order)]
        for i in range(order, len(tokens))
    ]


def reference_cross_entropy(text, training_texts, scale, vocabulary_size, order):
    ngram_counts = Counter(
        ngram
        for doc in training_texts
        for pairs in context_token_pairs(doc, order)
        for ngram in pairs
    )
    context_counts = Counter(context for context, _ in ngram_counts.elements())
    token_losses = []
    for pairs in context_token_pairs(text, order):
        probability = 1 / vocabulary_size
        for context, word in pairs:
            prior = CONTEXT_PRIOR if context else WORD_PRIOR * vocabulary_size
            scaled_count = scale * ngram_counts[context, word]
            probability = (scaled_count + prior * probability) / (
                scale * context_counts[context] + prior
            )
        token_losses.append(-math.log2(probability))
    return sum(token_losses) / len(token_losses)


@pytest.mark.parametrize(("order", "receivers"), [(1, 100), (2, 3), (3, 100)])
def test_losses_match_leave_one_out_reference_models(
    spark, monkeypatch, order, receivers
):
    monkeypatch.setattr("ledgerloom.llm.blocks.MOST_RECEIVERS", receivers)
    rows = [(None, "no id"), (0, None), (1, ""), (2, "Kaka kaka"), (2, "Kaka kaka")]
    rows += [(doc_id, random_text(doc_id, 30, ["ka", "lo"])) for doc_id in range(3, 12)]
    rows += [(12, random_text(12, 8000, ["ka", "mi"]))]
    target_ids = [1, 2, 3, 3, 4, 5, 99]
    target = table(spark, "doc_id int", [(doc_id,) for doc_id in [*target_ids, None]])
    documents = make_corpus(spark, rows).withColumns(
        {"block": F.lit(0), "score": F.lit(0)}
    )
    actual = values(
        score_cross_entropy_difference(documents, target, order, block_bytes=5000)
    )

    vocabulary_size = len(
        {word for _, text in rows for ((_, word),) in context_token_pairs(text, 1)}
    )
    token_counts = [len(context_token_pairs(text, 1)) for _, text in rows]
    scale = sum(
        count for count, row in zip(token_counts, rows) if row[0] in target_ids
    ) / sum(token_counts)
    assert len(actual) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        training_rows = rows[:i] + rows[i + 1 :]
        target_loss = reference_cross_entropy(
            text,
            [doc for key, doc in training_rows if key in target_ids],
            1,
            vocabulary_size,
            order,
        )
        corpus_loss = reference_cross_entropy(
            text, [doc for _, doc in training_rows], scale, vocabulary_size, order
        )
        expected = (
            doc_id,
            token_counts[i],
            target_loss,
            corpus_loss,
            target_loss - corpus_loss,
        )
        assert actual[i] == pytest.approx(expected)


def test_empty_target_and_empty_corpus(spark):
    documents = make_corpus(spark, [(1, "a b"), (2, "a c")])
    assert values(
        score_cross_entropy_difference(documents, documents.limit(0)), "score"
    ) == [(0,), (0,)]
    assert (
        score_cross_entropy_difference(make_corpus(spark, []), documents).collect()
        == []
    )


def test_low_quality_documents_score_worse_than_high_quality_documents(
    spark, sample_dir
):
    scores = cross_entropy_scores(spark, sample_dir)
    labelled = scores.join(read_table(spark, sample_dir, "labels"), "doc_id")
    percentiles = F.percentile("score", [0.2, 0.8]).alias("middle")
    low_quality, high_quality = values(labelled.groupBy("quality").agg(percentiles))
    assert high_quality[1][1] < low_quality[1][0]
