"""Tests for language identification: error-correcting output codes and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.language_id import LanguageIdentifier, build_codewords, decode
from ledgerloom.llm.queries import language_predictions
from ledgerloom.llm.tables import read_table
from tests.llm.support import make_corpus, random_text, table
from tests.support.results import values

# Nine synthetic languages. Each shares a syllable with the next.
SYLLABLES = {
    f"l{i}": [f"{letter}a" for letter in "bcdfghjklmnpqrstvwж"[2 * i : 2 * i + 3]]
    for i in range(9)
}


def make_labelled_corpus(spark, rows):
    return table(spark, "lang string, text string", rows)


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codewords = build_codewords(languages)
    assert (
        min((left != right).mean() for left, right in combinations(codewords, 2)) >= 0.5
    )
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(16)
    margins = 3.0 * codewords * np.where(np.arange(15) < 3, -1, 1)
    assert decode(margins, codewords, np.ones(codewords.shape)).argmax(
        axis=1
    ).tolist() == list(range(16))

    codewords = build_codewords(4)
    ambiguous_margins = 3.0 * codewords[:1]
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    ambiguous_margins[0, flipped_bits] *= -1
    reliability = np.ones(codewords.shape)
    assert decode(ambiguous_margins, codewords, reliability).max() <= 0.5
    reliability[0, flipped_bits] = 0.3
    assert decode(ambiguous_margins, codewords, reliability)[0, 0] > 0.8


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = language_predictions(spark, sample_dir).filter("held_out")
    labelled = predictions.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = labelled.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 100 and accuracy > 0.98


def test_handles_many_languages_and_edge_case_rows(spark):
    training_rows = [
        (lang, random_text(seed, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    model = LanguageIdentifier.fit(
        make_labelled_corpus(spark, [*training_rows, (None, "x"), ("l9", None)]), 15
    )
    assert model.languages == list(SYLLABLES)

    test_rows = [
        (lang, random_text(99, 20, syllables).upper())
        for lang, syllables in SYLLABLES.items()
    ] * 2
    test_rows += [("und", text) for text in (None, "", "12 ?! 😀 …")]
    test_rows += [
        (
            "l5",
            random_text(1, 2000, SYLLABLES["l0"])
            + " "
            + random_text(2, 200_000, SYLLABLES["l5"]),
        )
    ]
    predictions = model.identify(
        make_labelled_corpus(spark, test_rows).withColumn("score", F.lit("x"))
    ).collect()
    assert len(predictions) == len(test_rows)
    for row in predictions:
        assert (row.lang_pred, row.ambiguous) == (row.lang, row.lang == "und")
        assert 0.9 < row.score <= 1 or (row.lang, row.score) == ("und", 0)

    unseen_script = model.identify(make_corpus(spark, [(1, "ωψ")])).first()
    assert (unseen_script.lang_pred in SYLLABLES, unseen_script.ambiguous) == (
        True,
        True,
    )


def test_handles_single_language_and_empty_training_sets(spark):
    documents = make_corpus(spark, [(1, "some text")])
    monolingual_model = LanguageIdentifier.fit(
        make_labelled_corpus(spark, [("en", "text")])
    )
    assert values(monolingual_model.identify(documents), "lang_pred", "score") == [
        ("en", 1)
    ]
    assert monolingual_model.identify(make_corpus(spark, [])).collect() == []
    empty_model = LanguageIdentifier.fit(make_labelled_corpus(spark, []))
    assert values(empty_model.identify(documents), "lang_pred", "score") == [("und", 0)]
