"""Test that decimal arithmetic matches Python and timestamps ignore the session time zone."""

import hashlib
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import add, array_sum, usd_value
from ledgerloom.functions.keys import NULL_PLACEHOLDER, surrogate_key
from ledgerloom.functions.times import (
    format_cursor_timestamp,
    epoch_seconds,
    truncate_to_hour,
    timestamp_literal,
    format_timestamp,
    whole_seconds_between,
)
from tests.support.results import make_df, values


@pytest.fixture(autouse=True)
def _wide_python_decimals():
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        yield


def _random_decimal(rng: random.Random, max_digits: int, scale: int) -> Decimal:
    limit = 10 ** rng.randint(1, max_digits)
    return Decimal(rng.randrange(1 - limit, limit)).scaleb(-scale)


def test_add_preserves_ten_decimal_places_at_any_magnitude(spark):
    rng = random.Random(1)
    large_amount = Decimal("4" * 28 + ".0000000001")
    operands = [
        tuple(_random_decimal(rng, 37, 10) for _ in range(3)) for _ in range(500)
    ]
    operands.append((large_amount, large_amount, Decimal("1E-10")))
    df = make_df(
        spark, "a decimal(38,10), b decimal(38,10), c decimal(38,10)", operands
    )

    totals_df = df.withColumn("total", add(F.col("a"), F.col("b"), F.col("c")))

    assert values(totals_df) == sorted((*row, sum(row)) for row in operands)


def test_add_returns_null_on_null_input_or_overflow(spark):
    max_amount = Decimal("9" * 28)
    df = make_df(
        spark,
        "a decimal(38,10), b decimal(38,10)",
        [(max_amount, max_amount), (1, None)],
    )
    assert values(df.select(add(F.col("a"), F.col("b")).alias("total"))) == [
        (None,),
        (None,),
    ]


def test_array_sum_skips_nulls_and_returns_null_without_values(spark):
    rows = [(1, ["0.0000000001", None, "2"]), (2, [None]), (3, []), (4, None)]
    df = make_df(spark, "id int, amounts array<decimal(38,10)>", rows)
    totals_df = df.select("id", array_sum(F.col("amounts")).alias("total"))
    assert values(totals_df) == [
        (1, Decimal("2.0000000001")),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_usd_value_avoids_double_rounding(spark):
    rng = random.Random(2)
    cases = [
        (_random_decimal(rng, 38, 10), _random_decimal(rng, 9, 4)) for _ in range(1000)
    ]
    for integer_part in (0, 10**9, 10**20):
        for fraction in ("0.0049999999", "0.005"):
            cases += [
                (sign * (integer_part + Decimal(fraction)), Decimal(1))
                for sign in (1, -1)
            ]
    df = make_df(spark, "amount decimal(38,10), price decimal(18,4)", cases)

    priced_df = df.withColumn("usd", usd_value(F.col("amount"), F.col("price")))

    cent = Decimal("0.01")
    assert values(priced_df) == sorted(
        (amount, price, (amount * price).quantize(cent)) for amount, price in cases
    )


def test_timestamp_in_session_time_zone_dst_gap_is_unchanged(spark):
    dst_gap_time = timestamp_literal(datetime(2025, 10, 5, 2, 15, 0, 120_900))
    midnight = timestamp_literal(datetime(2025, 10, 5))
    result_df = spark.range(1).select(
        truncate_to_hour(dst_gap_time),
        format_timestamp(dst_gap_time, 3),
        format_cursor_timestamp(midnight),
        whole_seconds_between(midnight, dst_gap_time),
        whole_seconds_between(dst_gap_time, midnight),
        epoch_seconds(midnight),
    )
    assert tuple(result_df.first()) == (
        datetime(2025, 10, 5, 2),
        "2025-10-05 02:15:00.120",
        "2025-10-05T00:00:00.000000Z",
        8100,
        -8101,
        1_759_622_400,
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    key = spark.range(1).select(surrogate_key("id", F.lit(None), F.lit(""))).first()[0]
    assert key == hashlib.md5(f"0-{NULL_PLACEHOLDER}-".encode()).hexdigest()
