"""Test repeated passage removal against a brute-force index of every sliding byte window."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.queries import repeated_passage_removal
from ledgerloom.llm.repeated_passages import remove_repeated_passages
from ledgerloom.llm.tables import read_table
from tests.llm.support import make_corpus, replace_random_words, random_text
from tests.support.results import values


def brute_force_removal(rows, length):
    """Yield each row with its removed spans and remaining bytes."""
    encoded_rows = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, _, data in encoded_rows:
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            window = data[start : start + length]
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    for doc_id, text, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\x01" * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, text, [(run[0], run[-1] + 1) for run in removed_runs], kept_bytes


def assert_same_removal(documents_df, length, **size_options):
    actual_df = remove_repeated_passages(documents_df, length, **size_options)
    expected = brute_force_removal(values(documents_df, "doc_id", "text"), length)
    assert values(actual_df, "doc_id", "text", "removed_spans", "kept_bytes") == list(
        expected
    )


@pytest.mark.parametrize(("length", "receivers"), [(8, 2048), (13, 4)])
def test_removes_dense_random_repeats(spark, monkeypatch, length, receivers):
    monkeypatch.setattr("ledgerloom.llm.blocks.MOST_RECEIVERS", receivers)
    rng = Random(length)
    texts = [
        "".join(rng.choices("aé\0", (4, 2, 1), k=rng.randrange(60))) for _ in range(200)
    ]
    assert_same_removal(
        make_corpus(spark, enumerate(texts, -100)), length, block_bytes=1000
    )


def test_skewed_passages_merged_in_parts_match_reference(spark):
    common_line = random_text(1, 12)
    template = random_text(2, 80)
    texts = [
        f"{random_text(seed, 5)} {common_line} {random_text(-seed, 5)}"
        for seed in range(3, 200)
    ]
    texts += [replace_random_words(template, seed, seed % 3) for seed in range(100)]
    Random(7).shuffle(texts)
    assert_same_removal(make_corpus(spark, enumerate(texts)), 50, part_bytes=8000)


def test_handles_edge_case_rows(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    long_text = random_text(3, 20_000)
    window_text = "".join(map(chr, range(65, 115)))
    rows = [
        (None, text_a),
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (3, text_b + text_b),
        (4, text_b),
    ]
    rows += [(4, "own " * 20), (5, window_text), (6, f"<{window_text}{window_text}>")]
    rows += [(7, window_text[:49]), (8, window_text[49:])]
    rows += [
        (9, long_text),
        (10, replace_random_words(long_text, 1, 40)),
        (12, "a" * 70_000),
        (11, "a" * 50),
    ]
    documents_df = make_corpus(spark, rows).withColumns(
        {"identity": F.lit(0), "runs": F.lit(0)}
    )
    assert_same_removal(documents_df, 50)
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_on_full_corpus(spark, data_root):
    source_dir = str(data_root / "sf0.001")
    rows = values(read_table(spark, source_dir, "documents"), "doc_id", "text")
    assert values(repeated_passage_removal(spark, source_dir)) == [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in brute_force_removal(rows, 50)
    ]
