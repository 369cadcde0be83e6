"""Tests for anchor-based PII detection. All addresses, numbers and credentials are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.personal_data import (
    STRUCTURED_PII_KINDS,
    build_anchor_automaton,
    find_personal_data,
    mask_personal_data,
    find_pii_spans,
)
from tests.llm.support import make_corpus
from tests.support.results import values

AUTOMATON = build_anchor_automaton()


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_card(text):
    digits = extract_digits(text)
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_structured_pii_spans_match_regex_reference():
    rng, seen_kinds = Random(4), set()
    fragments = [
        *"@@..-+ ()aé_٣",
        "1",
        "00",
        "255.",
        "256.",
        "1.2",
        "4111",
        "411111111",
        "x.y",
        "+1",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match.group())
        ]
        assert [
            span for span in find_pii_spans(text, AUTOMATON) if span[0] in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(STRUCTURED_PII_KINDS)


@pytest.mark.parametrize(
    ("before", "kind", "found", "after"),
    [
        ("See ", "url", "https://example.com/users/ada", "."),
        ("(", "url", "ftp://ada:pw@host/file", ")"),
        ("Write to ", "address", "12b Old Mill Road", ", please"),
        ("IBAN: ", "account", "GB82 WEST 1234 5698 7654 32", " it is"),
        ("Account number is ", "account", "12-345-678", "."),
        ('AUTH_TOKEN = "', "secret", "0a1b2c3d4e5f", '"!!'),
        ("Order 12345678 ", "pan", "4111111111111111", "."),
        ("", "tel", "+1 (555) 555-0100", " 123456789"),
    ],
)
def test_detects_pii_from_keywords_url_schemes_and_adjacent_numbers(
    before, kind, found, after
):
    assert find_pii_spans(before + found + after, AUTOMATON) == [
        (kind, len(before), len(before + found))
    ]


def test_text_resembling_pii_produces_no_false_positives():
    text = (
        "https://example.com/docs, Version 2.0.1, 4 Main Streets, "
        "IBAN GB83 WEST 1234 5698 7654 32, "
        "an account of 1999, token: something, 4111 1111 1111 1112, 1.2.3.256, @handle, +1 23"
    )
    assert find_pii_spans(text, AUTOMATON) == []


def test_edge_case_rows_are_fully_scanned_and_masked(spark):
    padding = "9" * 100_000 + " " + "a" * 100_000 + "@" * 100_000 + "😀 "
    rows = [
        (None, None),
        (1, ""),
        *[(2, "to a@1.2.3.4!")] * 2,
        (3, padding + "1.2.3.4"),
    ]
    documents = make_corpus(spark, rows).withColumn("spans", F.lit("mine"))
    overlapping_spans = [("email", 3, 12), ("ip", 5, 12)]
    assert values(find_personal_data(documents), "doc_id", "spans") == [
        *((None, []), (1, []), (2, overlapping_spans), (2, overlapping_spans)),
        (3, [("ip", len(padding), len(padding) + 7)]),
    ]
    masked_texts = [None, "", "to [EMAIL]!", "to [EMAIL]!", padding + "[IP]"]
    expected = [(doc_id, text, "mine") for (doc_id, _), text in zip(rows, masked_texts)]
    assert values(mask_personal_data(documents)) == expected
    assert find_personal_data(make_corpus(spark, [])).collect() == []
