"""Test JSON parsing and value extraction. The malformed JSON is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import (
    DOCUMENT,
    Json,
    is_valid_json,
    may_contain,
    parse_json,
)
from ledgerloom.sources.literals import literal_rows
from tests.support.results import physical_plan

NOT_A_SCALAR = ['""', '"words"', "[1]", '{"a": 1}', "null"]
LONG_NUMBER = "123456789012.123456789012345678901234567890"

CONVERSION_CASES = {
    Json.amount: {
        "1.5": Decimal("1.5"),
        '"1.23456789015"': Decimal("1.2345678902"),
        "-1.23456789015": Decimal("-1.2345678902"),
        LONG_NUMBER: Decimal("123456789012.1234567890"),
        f'"{LONG_NUMBER}"': Decimal("123456789012.1234567890"),
        "-0." + "9" * 1500: Decimal(-1),
        "9" * 28: Decimal("9" * 28),
        "9" * 29: None,
        "true": None,
    }
    | dict.fromkeys(NOT_A_SCALAR),
    Json.integer: {
        '"7"': 7,
        "2.5": 3,
        '"-2.5"': -3,
        '"0.49999999999"': 0,
        str(2**63): None,
    }
    | dict.fromkeys(NOT_A_SCALAR),
    Json.boolean: {"true": True, "false": False, '"yes"': None}
    | dict.fromkeys(NOT_A_SCALAR),
    Json.timestamp: {
        '"2025-10-05T02:15:00.000001Z"': datetime(2025, 10, 5, 2, 15, 0, 1),
        '"2025-13-01T00:00:00Z"': None,
        "1700000000": None,
    }
    | dict.fromkeys(NOT_A_SCALAR),
    Json.text: {
        '" a\\u00e9 "': " aé ",
        "7": "7",
        '{"b": 1, "a": null}': '{"a":null,"b":1}',
    },
    Json.json: {'"null"': '"null"', "null": None, "[ 1 ]": "[1]"},
    Json.texts: {
        '["b", null, 1, "b"]': ["b", None, "1", "b"],
        "[]": [],
        '"a"': None,
        "{}": None,
    },
    Json.length: {'[{}, null, "a", [1]]': 4, "[]": 0, "{}": None, "null": None},
    Json.member_names: {'{"😀": 1, "～": {}, "a": null}': ["a", "～", "😀"]}
    | {"{}": [], "[]": None},
}


def _extract_json_values(spark, json_strings, column):
    df = literal_rows(spark, [{"text": text} for text in json_strings], "text string")
    return dict(parse_json(df, "text").select("text", column).collect())


@pytest.mark.parametrize(
    "read", CONVERSION_CASES, ids=lambda accessor: accessor.__name__
)
def test_values_convert_or_become_null(spark, read):
    assert (
        _extract_json_values(spark, CONVERSION_CASES[read], read(DOCUMENT))
        == CONVERSION_CASES[read]
    )


def test_is_present_distinguishes_json_null_from_missing_field(spark):
    expected = {
        '{"a.b/c": null}': True,
        '{"A.b/c": 1}': False,
        "[]": False,
        "broken": False,
    }
    assert (
        _extract_json_values(spark, expected, DOCUMENT["a.b/c"].is_present())
        == expected
    )


def test_valid_json_requires_single_complete_value_without_duplicate_keys(spark):
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}] x",
        "503 busy",
        '{"a": 1, "a": 2}',
    ]
    malformed += [
        '{},"end of document"',
        f"{{{LONG_NUMBER}: {LONG_NUMBER}}}",
        f"[0{LONG_NUMBER}]",
    ]
    expected = dict.fromkeys(malformed, False) | dict.fromkeys(
        [' {"a": {"a": 1}}\n', "null"], True
    )
    assert _extract_json_values(spark, expected, is_valid_json()) == expected


def test_long_numbers_inside_strings_are_preserved(spark):
    expected = {
        f'["a {LONG_NUMBER}, \\" b", 1.5, {LONG_NUMBER}]': f'a {LONG_NUMBER}, " b'
    }
    assert _extract_json_values(spark, expected, DOCUMENT[0].text()) == expected


def _parse_with_long_string(spark, length, suffix='", "b": 7}'):
    json_col = F.concat(
        F.lit('{"a": "'), F.repeat(F.col("id").cast("string"), length), F.lit(suffix)
    )
    parsed_df = parse_json(spark.range(1).select(json_col.alias("text")), "text")
    return tuple(
        parsed_df.select(
            F.length(DOCUMENT["a"].text()), DOCUMENT["b"].integer()
        ).first()
    )


def test_oversized_valid_json_parses_or_raises_instead_of_returning_null(spark):
    assert _parse_with_long_string(spark, 20_000_001) == (20_000_001, 7)
    assert _parse_with_long_string(spark, 20_000_001, '", "a": 7}') == (None, None)
    assert _parse_with_long_string(spark, 41_000_000, '", "b": ') == (None, None)
    with pytest.raises(SparkRuntimeException, match="too large for a variant"):
        _parse_with_long_string(spark, 2**27)


def test_prefilter_accepts_escaped_characters(spark):
    expected = {'"a/b"': True, '"\\u0061/b"': True, '"a\\/b"': True, '"ab"': False}
    assert _extract_json_values(spark, expected, may_contain("text", "a/b")) == expected


def test_document_is_parsed_once_for_multiple_field_accesses(spark):
    parsed_df = parse_json(
        spark.range(3).select(F.col("id").cast("string").alias("text")), "text"
    )
    result_df = parsed_df.filter(
        DOCUMENT["a"].is_present() & (DOCUMENT["b"].integer() > 0)
    ).select(DOCUMENT["a"].text(), DOCUMENT["c"].amount())
    assert physical_plan(result_df).count("parseJson") == 1
