"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.piece_lattice import Vocabulary
from ledgerloom.llm.piece_sampling import (
    decode_pieces,
    default_model_path,
    explode_segmentations,
    sample_segmentations,
)
from tests.llm.support import make_corpus, random_text, table
from tests.support.results import values

SHARPNESS = 0.15


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=default_model_path())


def segmentation_probabilities(model, text):
    """Return the probability of every segmentation. The text must not require byte fallback."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := model.piece_to_id(suffix[:end])) != model.unk_id():
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    scores = Vocabulary(default_model_path(), SHARPNESS).scores
    weights = {
        ids: math.exp(scores[list(ids)].sum())
        for ids in enumerate_segmentations(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_samples(spark, rows, **options):
    return explode_segmentations(
        sample_segmentations(make_corpus(spark, rows), **options)
    )


def test_large_sample_returns_every_segmentation_once(spark, model):
    expected = segmentation_probabilities(model, "the cat")
    samples = draw_samples(
        spark, [(1, "the cat")], samples=500, sharpness=SHARPNESS
    ).collect()
    assert [row.rank for row in samples] == list(range(1, len(expected) + 1))
    probabilities = {tuple(row.ids): math.exp(row.log_probability) for row in samples}
    assert probabilities == pytest.approx(expected)
    assert {row.log_inclusion for row in samples} == {0}


def test_distribution_matches_sampling_without_replacement(spark, model):
    probabilities = segmentation_probabilities(model, "an oat")
    num_keys = 20_000
    rows = [(key, "an oat") for key in range(num_keys)]
    samples = draw_samples(spark, rows, samples=2, sharpness=SHARPNESS).collect()
    frequencies = Counter()
    weighted_frequencies = Counter()
    for row in samples:
        frequencies[row.rank, tuple(row.ids)] += 1 / num_keys
        weighted_frequencies[tuple(row.ids)] += (
            math.exp(row.log_probability - row.log_inclusion) / num_keys
        )
    for ids, p_first in probabilities.items():
        p_second = sum(
            p_other * p_first / (1 - p_other)
            for other_ids, p_other in probabilities.items()
            if other_ids != ids
        )
        assert frequencies[1, ids] == pytest.approx(
            p_first, abs=4 * math.sqrt(p_first / num_keys)
        )
        assert frequencies[2, ids] == pytest.approx(
            p_second, abs=4 * math.sqrt(p_second / num_keys)
        )
        assert weighted_frequencies[ids] == pytest.approx(
            p_first, abs=6 * math.sqrt(p_first / num_keys)
        )


def test_edge_case_texts_round_trip_through_both_decoders(spark, model):
    texts = [
        None,
        "",
        " ",
        "  a  b\n\tc ▁d ",
        "<s>\x00ﬁ😀𐍈梦é\r\n",
        "a" * 5000,
        random_text(1, 50_000),
    ]
    documents_df = make_corpus(spark, enumerate(texts)).withColumn(
        "segmentations", F.lit(0)
    )
    sampled_df = explode_segmentations(sample_segmentations(documents_df))
    samples = sampled_df.withColumn("decoded", decode_pieces("ids")).collect()
    assert Counter(row.doc_id for row in samples) == dict(
        enumerate([1, 1, 2, 3, 2, 3, 3])
    )
    assert len({(row.doc_id, *row.ids) for row in samples}) == len(samples)
    for row in samples:
        assert (
            row.round_trip and row.log_probability <= 0 >= row.log_inclusion > -math.inf
        )
        assert row.decoded == model.decode(row.ids) == (texts[row.doc_id] or "")


def test_decodes_ids_encoded_by_sentencepiece(spark, model):
    rows = [
        (None,),
        ([],),
        (model.encode("Grüße, 世界 😀", add_bos=True, add_eos=True),),
    ]
    decoded_df = table(spark, "ids array<int>", rows).select(
        decode_pieces("ids").alias("text")
    )
    assert values(decoded_df) == [(None,), ("",), ("Grüße, 世界 😀",)]


def test_samples_depend_only_on_text_key_and_seed(spark):
    text = random_text(2, 60)
    rows = [(None, text), (1, text), (2, text)]
    baseline = values(draw_samples(spark, rows))
    assert len({tuple(row[2]) for row in baseline}) == 9
    unrelated_rows = [(9, random_text(seed, 40)) for seed in range(30)]
    resampled_df = draw_samples(spark, unrelated_rows + rows * 2).filter(
        "doc_id IS DISTINCT FROM 9"
    )
    assert values(resampled_df) == [row for row in baseline for _ in range(2)]
    assert values(draw_samples(spark, rows, seed=1)) != baseline
    assert draw_samples(spark, []).collect() == []
