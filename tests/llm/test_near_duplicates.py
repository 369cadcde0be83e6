"""Tests for SetSketch estimates, and for connected components against an all-pairs reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import set_sketch
from ledgerloom.llm.arrays import mix64
from ledgerloom.llm.linkage import link_within_groups
from ledgerloom.llm.near_duplicates import (
    choose_band_width,
    drop_near_duplicates,
    find_near_duplicate_components,
    prune_oversized_buckets,
)
from ledgerloom.llm.shingle_sets import measure_originality
from tests.llm.support import make_corpus, replace_random_words, random_text, words
from tests.support.results import values


def sketch_range(start, end):
    return set_sketch.build_sketch(mix64(np.arange(start, end, dtype=np.uint64)))


def test_merged_sketches_equal_sketch_of_union():
    merged = set_sketch.union(sketch_range(0, 3000), sketch_range(2000, 5000))
    assert np.array_equal(merged, sketch_range(0, 5000))
    assert np.array_equal(set_sketch.union(merged, sketch_range(0, 0)), merged)
    assert set_sketch.estimate_cardinality(merged) == pytest.approx(5000, rel=0.25)


def test_joint_estimate_is_unbiased_with_lower_variance_than_register_matching():
    starts = range(0, 300_000, 1000)
    left = np.array([sketch_range(start, start + 400) for start in starts])
    right = np.array([sketch_range(start + 100, start + 410) for start in starts])
    likelihood = set_sketch.JointLikelihood(
        left, right, np.full(300, 400), np.full(300, 310)
    )
    assert likelihood.estimate().mean() == pytest.approx(300 / 410, abs=0.005)
    assert likelihood.estimate().std() < 0.8 * (left == right).mean(axis=1).std()


def test_lower_threshold_reduces_lsh_band_width():
    assert [choose_band_width(threshold) for threshold in (0.5, 0.8, 0.85)] == [2, 5, 6]
    with pytest.raises(ValueError):
        choose_band_width(0.01)


def make_single_bucket(spark, size):
    columns = ("1L AS group", "id AS node", "1L AS weight", "false AS is_central")
    return spark.range(size).selectExpr(*columns, "100L AS n_shingles")


def brute_force_components(texts, threshold):
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(texts)), map(len, shingles), component_ids))


@pytest.mark.parametrize("tile_documents", [2048, 8])
def test_components_match_brute_force_regardless_of_tile_size(spark, tile_documents):
    template = random_text(1, 150)
    boilerplate = random_text(2, 60)
    chain_words = words(3, 300)
    boundary_words = words(4, 104)
    texts = [replace_random_words(template, seed, 4 - seed % 4) for seed in range(60)]
    texts += [
        f"{boilerplate} {random_text(100 + seed, 1 + seed)}" for seed in range(25)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(200, 0, -7)]
    # Jaccard similarity is exactly 0.85 for 85 of 100 shingles, and just below for 72 of 85.
    texts += [" ".join(boundary_words[:count]) for count in (104, 89, 76)]
    texts += [texts[3]] * 20 + [random_text(200 + seed, 30) for seed in range(20)]
    actual = find_near_duplicate_components(
        make_corpus(spark, enumerate(texts)), 0.85, 5, tile_documents
    )
    assert values(actual) == brute_force_components(texts, Fraction(85, 100))


@pytest.mark.parametrize("strangers", [0, 1])
def test_skewed_group_needs_linear_comparisons_even_if_first_member_is_unmatched(
    spark, strangers
):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_pair_predicate(rows):
        assert len(rows) < 200
        in_cluster = rows["node"].to_numpy() >= strangers

        def both_in_cluster(left, right):
            comparison_count.add(len(left))
            return in_cluster[left] & in_cluster[right]

        return both_in_cluster

    members = make_single_bucket(spark, 3000)
    links = link_within_groups(
        members, members.select("node"), make_pair_predicate, tile_weight=100
    )
    labels, nodes = zip(*values(links))
    assert (len(set(labels)), nodes) == (1, tuple(range(strangers, 3000)))
    assert comparison_count.value < 3000 * (1 + 5 * strangers)


def test_originality_is_ratio_of_unique_to_shared_shingles(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c x y z"),
        (3, "a b a b"),
        (4, "p q r"),
        (5, None),
        (6, "c d"),
    ]
    scores = measure_originality(make_corpus(spark, rows), 2, total_shingles=13)
    assert values(scores) == [
        (1, 0.0),
        (2, 1.5),
        (3, 1.0),
        (4, 2.0),
        (5, 0.0),
        (6, 0.0),
    ]


def test_bucket_pruning_keeps_only_templated_pages_with_a_near_duplicate(spark):
    # The template has 80 shingles and page 7 adds 5, so a page adding 15 matches it at exactly 0.8.
    extra_word_counts = [5 if page == 7 else 11 + page % 30 for page in range(300)]
    pages = [
        (
            page,
            " ".join(
                [random_text(1, 84), *(f"page{page}word{i}" for i in range(count))]
            ),
        )
        for page, count in enumerate(extra_word_counts)
    ]
    texts = make_corpus(spark, pages).withColumnRenamed("doc_id", "node")
    pruned = prune_oversized_buckets(
        make_single_bucket(spark, 300), texts, 0.8, 5, crowd_size=100
    )
    assert values(pruned, "node", "is_central") == [
        (page, page == 7) for page, count in enumerate(extra_word_counts) if count <= 15
    ]


def test_members_linked_only_to_central_node_are_not_compared_across_tiles(spark):
    def make_pair_predicate(rows):
        is_central = rows["node"].to_numpy() == 77
        assert is_central.sum() == len(rows["tile"].unique())
        return lambda left, right: is_central[left] | is_central[right]

    members = make_single_bucket(spark, 500).withColumn(
        "is_central", F.col("node") == 77
    )
    links = link_within_groups(
        members, members.select("node"), make_pair_predicate, tile_weight=20
    )
    assert values(links) == [(77, node) for node in range(500)]


def test_deduplication_handles_edge_case_rows(spark):
    long_text = random_text(5, 100_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "A\tB"),
        (6, "a b c"),
    ]
    rows += [
        (7, "É"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, replace_random_words(long_text, 1, 500)),
    ]
    documents = make_corpus(spark, rows).withColumns(
        {"node": F.lit(0), "component_id": F.lit(0)}
    )
    assert [row[::2] for row in values(find_near_duplicate_components(documents))] == [
        *((None, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6)),
        *((7, 7), (7, 7), (8, 8), (9, 9), (10, 9)),
    ]
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert [doc_id for (doc_id,) in values(deduplicated, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
    ]
