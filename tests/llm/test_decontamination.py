"""Tests for benchmark decontamination, against brute-force matching of all position pairs."""

from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import (
    find_benchmark_matches,
    find_longest_matches,
    remove_contaminated,
)
from ledgerloom.llm.tables import SCHEMAS
from tests.llm.support import collect_by_id, make_corpus, random_text, table
from tests.support.results import physical_plan, values

_RANDOM = Random(3)
DOCUMENTS = [_RANDOM.choices("abc", k=_RANDOM.randrange(40)) for _ in range(60)]
BENCHMARK_ITEMS = [
    _RANDOM.choices("abcd", (5, 5, 5, 1), k=size)
    for size in (0, 1, 3, 4, 9, 14, 20, 20)
]


def make_benchmark(spark, rows):
    return table(spark, SCHEMAS["benchmark"], rows)


def numbered(word_lists):
    return enumerate(map(" ".join, word_lists))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 80}])
def test_finds_all_maximal_matches_regardless_of_shard_and_block_size(spark, sizes):
    documents = make_corpus(spark, numbered(DOCUMENTS))
    items = make_benchmark(spark, numbered(BENCHMARK_ITEMS))
    actual = collect_by_id(find_benchmark_matches(documents, items, window=4, **sizes))
    for doc_id, words in enumerate(DOCUMENTS):
        matches = sorted(
            (start, length, str(item_id), item_start)
            for item_id, item in enumerate(BENCHMARK_ITEMS)
            for start in range(len(words))
            for item_start in range(len(item))
            if not (start and item_start and words[start - 1] == item[item_start - 1])
            and (length := len(commonprefix([words[start:], item[item_start:]])))
            >= len(item[:4])
        )
        matched_positions = {
            start + offset
            for start, length, _, _ in matches
            for offset in range(length)
        }
        assert actual[doc_id][2:] == (len(words), matches, len(matched_positions))


def test_finds_longest_match_for_each_item_suffix_across_shards(spark):
    documents = make_corpus(spark, numbered(DOCUMENTS))
    items = make_benchmark(spark, numbered(BENCHMARK_ITEMS))
    suffixes = [words[start:] for words in DOCUMENTS for start in range(len(words))]
    actual = find_longest_matches(documents, items, shard_bytes=200).collect()
    assert len(actual) == sum(word != "d" for item in BENCHMARK_ITEMS for word in item)
    for item_id, item_start, length, doc_id, start in actual:
        item_suffix = BENCHMARK_ITEMS[int(item_id)][item_start:]
        assert length == max(
            len(commonprefix([item_suffix, suffix])) for suffix in suffixes
        )
        assert DOCUMENTS[doc_id][start : start + length] == item_suffix[:length]


def test_edge_case_rows_are_removed_only_on_full_window_match(spark):
    item_text = random_text(1, 10)
    long_text = random_text(2, 200_000)
    prefix, last_word = item_text.rsplit(" ", 1)
    clean = [
        (None, None),
        (1, ""),
        (2, prefix),
        (2, prefix),
        (3, last_word),
        (4, long_text),
        (5, "É x"),
    ]
    contaminated = [
        (6, f"{long_text} {item_text}"),
        (None, item_text.replace(" ", ",\n")),
        (7, "(é-X)"),
    ]
    items = make_benchmark(
        spark, [(1, item_text), (1, item_text), (2, None), (3, "?"), (None, "é x")]
    )
    conflicting_columns = {
        "matches": F.lit("mine"),
        "n_hit": F.lit(9),
        "document": F.lit(0),
    }
    decontaminated = remove_contaminated(
        make_corpus(spark, clean + contaminated).withColumns(conflicting_columns), items
    )
    assert values(decontaminated) == [(*row, "mine", 9, 0) for row in clean]
    assert "Exchange" not in physical_plan(decontaminated)


def test_word_repeated_in_document_and_item_matches_once_per_alignment(spark):
    documents = make_corpus(spark, [(1, "0 " * 20_000)])
    items = make_benchmark(spark, [(1, "0 " * 200)])
    actual = find_benchmark_matches(documents, items).first()
    item_suffix_matches = [
        (0, 200 - item_start, "1", item_start) for item_start in range(190, 0, -1)
    ]
    item_prefix_matches = [
        (start, min(200, 20_000 - start), "1", 0) for start in range(19_991)
    ]
    assert (actual.n_hit, actual.matches) == (
        20_000,
        item_suffix_matches + item_prefix_matches,
    )


def test_empty_tables(spark):
    documents = make_corpus(spark, [(1, "a b")])
    items = make_benchmark(spark, [(1, "a b")])
    assert values(
        find_benchmark_matches(documents, items.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert find_benchmark_matches(make_corpus(spark, []), items).collect() == []
