"""Test text metrics against a Python reference, and the label model against known rules and labels."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.quality_rules import MEASURES, LabelModel, Rule, measure_texts
from ledgerloom.llm.queries import quality_verdicts
from ledgerloom.llm.tables import read_table
from tests.llm.support import make_corpus, random_text, table
from tests.support.results import values


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_text_metrics_match_reference(spark):
    rng, fragments = Random(5), [
        "a ",
        "a ",
        "A ",
        "é",
        "😀",
        "\n",
        "\n",
        "\r",
        "\xa0",
        "#|",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [None, "", random_text(1, 250_000), texts[0]]
    documents_df = make_corpus(spark, [(None, text) for text in texts])
    metrics_df = measure_texts(
        documents_df.withColumns({"n_words": F.lit("x"), "fields": F.lit(1)})
    )
    assert set(metrics_df.columns) == {"doc_id", "text", "fields", *MEASURES}
    rows = metrics_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.asDict().items() >= reference_metrics(row.text or "").items()


def test_label_model_recovers_accuracies_without_labels_and_beats_unanimous_vote(spark):
    rng = Random(6)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.8, "d": 0.55}
    rows = []
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        ]
        rows.append((true_label, *(vote * (rng.random() < 0.8) for vote in votes)))
    votes_df = table(spark, "truth int, a int, b int, c int, d int", rows)
    model = LabelModel.fit(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    posterior_accuracy, unanimous_accuracy = (
        model.judge(votes_df)
        .selectExpr(
            "avg(int((quality_probability >= 0.5) = (truth > 0)))",
            "avg(int((size(objecting_rules) = 0) = (truth > 0)))",
        )
        .first()
    )
    assert posterior_accuracy > 0.92 > 0.7 > unanimous_accuracy


def test_clean_corpus_scores_high_and_empty_training_set_scores_neutral(spark):
    texts = [random_text(seed, 50 + 20 * seed) + "." for seed in range(40)]
    metrics_df = measure_texts(make_corpus(spark, enumerate(texts)))
    assert min(
        values(LabelModel.fit(metrics_df).judge(metrics_df), "quality_probability")
    ) > (0.9,)
    neutral_df = LabelModel.fit(measure_texts(make_corpus(spark, []))).judge(metrics_df)
    assert set(values(neutral_df, "quality_probability")) == {(0.5,)}


def test_verdicts_match_held_out_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    labelled_df = verdicts_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    keep_rates_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    (_, low_quality_keep_rate), (_, high_quality_keep_rate) = values(keep_rates_df)
    assert low_quality_keep_rate < 0.05 and high_quality_keep_rate > 0.99
