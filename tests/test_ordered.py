"""Tests comparing skew-resistant operators with plain Python on data split across partitions."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.ordered import exact_median, running_totals, with_previous
from ledgerloom.operators.pairs import aggregate_pairs
from ledgerloom.operators.timeline import as_of_join, fill_calendar
from ledgerloom.quality.checks import sequence_gaps
from tests.support.ledger import ledger_time
from tests.support.results import make_df, values

KEYS = ["hot"] * 6 + ["a", "m", "z", None]


@pytest.fixture(autouse=True)
def _many_slices(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    amounts = [None, Decimal("0.0000000001"), Decimal("-3.5"), Decimal(10**20)]
    rows = [
        (rng.choice(KEYS), position, rng.choice(amounts)) for position in range(600)
    ]
    totals = {"number": F.lit(1), "total": F.col("amount")}
    entries_df = make_df(spark, "key string, place int, amount decimal(38,10)", rows)

    result_df = running_totals(entries_df, ["key"], ["place"], totals)

    counts = Counter()
    scaled_totals = Counter()
    expected = []
    for key, position, amount in rows:
        counts[key] += 1
        scaled_totals[key] += int((amount or Decimal(0)).scaleb(10))
        expected.append((position, counts[key], Decimal(f"{scaled_totals[key]}E-10")))
    assert values(result_df, "place", "number", "total") == expected
    hot_rows_per_task = result_df.filter("key = 'hot' AND number > 0").groupBy(
        F.spark_partition_id()
    )
    assert (
        max(row["count"] for row in hot_rows_per_task.count().collect())
        < counts["hot"] / 2
    )


def test_with_previous_finds_values_across_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice(KEYS), number) for number in range(-200, 400, 2)]
    numbers_df = make_df(spark, "key string, number int", rows)

    result_df = with_previous(numbers_df, ["key"], "number", "before")

    previous_by_key, expected = {}, []
    for key, number in rows:
        expected.append((number, previous_by_key.get(key)))
        previous_by_key[key] = number
    assert values(result_df, "number", "before") == expected


def test_exact_median_of_odd_even_tied_and_single_values(spark):
    rng = random.Random(3)
    groups = defaultdict(
        list, {"one": [4.0], "two": [1.0, 2.0], "tied": [1.0, 1.0, 1.0, 9.0]}
    )
    for _ in range(700):
        groups[rng.choice(KEYS)].append(float(rng.randrange(300)))
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]

    result_df = exact_median(
        make_df(spark, "key string, value double", rows), ["key"], "value"
    )

    actual = {key: (count, median) for key, count, median in values(result_df)}
    assert actual == {
        key: (len(group), statistics.median(group)) for key, group in groups.items()
    }


def test_sequence_gaps_report_every_duplicate_of_skewed_value(spark):
    base_df = make_df(
        spark, "key string, number bigint", [("a", 5), ("a", 9), ("a", None), ("b", 3)]
    )
    duplicates_df = spark.range(25_001).selectExpr("'a' AS key", "6L AS number")

    gaps_df = sequence_gaps(base_df.union(duplicates_df), ["key"], "number")

    assert Counter(values(gaps_df.drop("copy"))) == {
        ("a", 6, 6, -1): 25_000,
        ("a", 6, 9, 2): 1,
    }


@pytest.mark.parametrize("tile_side", [3, 1000])
def test_aggregate_pairs_counts_each_pair_once_across_tiles(spark, tile_side):
    group_members = [
        (range(20), range(5, 16)),
        (range(2), range(30)),
        (range(9), ()),
        ([1], [2]),
    ]
    groups = dict(enumerate(group_members))
    left_rows = [
        (group, member) for group, (members, _) in groups.items() for member in members
    ]
    right_rows = [
        (group, member) for group, (_, members) in groups.items() for member in members
    ]

    result_df = aggregate_pairs(
        make_df(spark, "team int, a int", left_rows),
        make_df(spark, "team int, b int", right_rows),
        group="team",
        pair=("a", "b"),
        keep=F.expr("a <> b"),
        aggregates=[F.count("*").alias("shared")],
        tile_side=tile_side,
    )

    pair_counts = Counter(
        pair for members in group_members for pair in product(*members)
    )
    assert values(result_df) == sorted(
        (a, b, count) for (a, b), count in pair_counts.items() if a != b
    )


@pytest.mark.parametrize("entry_minutes", [[], [0, 60, 75, 80, 600]])
def test_as_of_join_matches_latest_entry_at_or_before_timestamp(spark, entry_minutes):
    row_minutes = [-1, 0, 59, 60, 74, 75, 79, 80, 300, 600, 100_000]
    left_df = make_df(
        spark,
        "time timestamp_ntz",
        [(None,), *((ledger_time(minutes=m),) for m in row_minutes)],
    )
    series_df = make_df(
        spark, "since timestamp_ntz", [(ledger_time(minutes=m),) for m in entry_minutes]
    )

    def get_entry_as_of(minute):
        return max(
            (ledger_time(minutes=entry) for entry in entry_minutes if entry <= minute),
            default=None,
        )

    expected = [
        (None, None),
        *((ledger_time(minutes=m), get_entry_as_of(m)) for m in row_minutes),
    ]
    assert values(as_of_join(left_df, "time", series_df, "since")) == expected


def test_fill_calendar_includes_hour_skipped_by_session_timezone_dst(spark):
    series_df = make_df(
        spark,
        "hour timestamp_ntz, n int",
        [(ledger_time(4), 1), (ledger_time(4, hours=4), 2)],
    )
    filled_rows = values(fill_calendar(series_df, "hour", "1 HOUR"))
    assert filled_rows == [
        (ledger_time(4, hours=hour), {0: 1, 4: 2}.get(hour)) for hour in range(5)
    ]
