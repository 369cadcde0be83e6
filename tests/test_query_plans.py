"""Tests for physical plan properties whose regressions would go unnoticed on small data."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.models.updates import laid_out_events
from ledgerloom.operators.keyed import (
    latest_per_key,
    lookup,
    lookup_many,
    bloom_semi_join,
    split_by_bloom_filter,
    semi_join,
)
from ledgerloom.plans.catalog import MODELS
from ledgerloom.plans.changes import ChangeTracker
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.storage.layout import BY_EFFECTIVE_DATE
from ledgerloom.storage.table import Table
from tests.support.ledger import ledger_time, delivery, event, update
from tests.support.results import physical_plan, values

# Make Spark plan a few megabytes of test data as it would plan terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}
NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    configure(LARGE_DATA_CONF)
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def _max_rows_per_task(df) -> int:
    task_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max("payload")
    )
    return max(row.n for row in task_stats_df.collect())


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, sample_dir, name
):
    plan = physical_plan(Warehouse(spark, sample_dir)[name])
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_fact_model_pushes_down_filter_parses_once_and_shuffles_once(
    spark, sample_dir, configure
):
    configure({"spark.sql.debug.maxToStringFields": "99"})
    plan = physical_plan(Warehouse(spark, sample_dir)["fact_transfer_summary"])

    assert "EqualTo(choice,AmuletRules_Transfer)" in plan
    assert plan.count("parseJson") == 1
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "event_json" not in after_shuffle
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_join_splits_hot_key_when_other_side_is_deduplicated(skewed):
    deduplicated_df = latest_per_key(
        skewed.withColumnRenamed("payload", "name"), ["key"], ["name"]
    )

    assert _max_rows_per_task(lookup(skewed, deduplicated_df, "key")) < NUM_ROWS / 8
    assert (
        _max_rows_per_task(semi_join(skewed, deduplicated_df.select("key").distinct()))
        < NUM_ROWS / 8
    )


def test_left_join_splits_hot_key_on_right_side(spark, skewed):
    joined_df = lookup_many(spark.range(-5, NUM_ROWS).toDF("key"), skewed, "key")

    assert _max_rows_per_task(joined_df) < NUM_ROWS / 8
    assert joined_df.where("key < 0 AND payload IS NULL").count() == 5


@pytest.mark.parametrize(
    ("name", "payload"),
    [("silver_updates", "update_json"), ("fact_events", "event_json")],
)
def test_deduplication_shuffles_payloads_only_for_duplicate_keys(
    spark, sources, configure, name, payload
):
    for update_id in ("u", "u", "v"):
        sources.add("raw_updates", [delivery(update(update_id))])
        sources.add("ledger_events", [event(f"{update_id}:0", {})])
    configure(LARGE_DATA_CONF)
    model_df = Warehouse(spark, sources.dir)[name]
    plan = physical_plan(model_df)

    assert values(model_df, "update_id") == [("u",), ("v",)]
    shuffled_scan_pattern = (
        rf"(?s) Exchange((?:(?! Exchange).)*?)FileScan[^\]]*{payload}"
    )
    shuffle_subplans = re.findall(shuffled_scan_pattern, plan)
    assert shuffle_subplans
    assert all(
        re.search("BroadcastHashJoin .* LeftSemi", subplan)
        for subplan in shuffle_subplans
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table(spark, str(tmp_path), BY_EFFECTIVE_DATE)
    table.append(
        skewed.selectExpr(
            "payload", "date_from_unix_date(int(key % 30)) AS effective_at"
        )
    )
    assert len(table.read(["effective_date=1970-01-01"]).inputFiles()) >= 8


def test_large_change_set_is_not_broadcast_in_merges(spark, sources):
    sources.add(
        "ledger_events", [event(f"{number:036}:0", {}) for number in range(30_000)]
    )
    warehouse = Warehouse(spark, sources.dir)
    changes = ChangeTracker(warehouse).since(MODELS["fact_votes"], {})

    assert "Broadcast" not in physical_plan(
        semi_join(warehouse["ledger_events"], changes.updates)
    )
    assert changes.inputs[0].count() == 30_000


def test_bloom_filter_has_no_false_negatives_and_semi_join_removes_false_positives(
    spark,
):
    df = spark.range(600_000).selectExpr("int(nullif(id, 0)) AS key")
    keys_df = spark.range(300_000).selectExpr("nullif(id, 0) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)

    assert 300_000 < candidates_df.count() == 600_000 - unmatched_df.count() < 303_000
    assert unmatched_df.where("key IS NULL OR key < 300000").isEmpty()
    assert bloom_semi_join(df, keys_df).count() == 300_000


@pytest.mark.parametrize(("dates", "is_shuffled"), [(3, False), (100, True)])
def test_unique_historical_events_are_shuffled_only_when_spanning_many_dates(
    spark, sources, dates, is_shuffled
):
    events = [
        event(f"u{day}:0", {}, effective_at=ledger_time(day)) for day in range(dates)
    ]
    sources.add("ledger_events", events)
    warehouse = Warehouse(spark, sources.dir)
    events_df = laid_out_events(
        BY_EFFECTIVE_DATE, warehouse["raw_updates"], warehouse["ledger_events"]
    )
    above_scan, scan, *_ = physical_plan(events_df).split("FileScan")

    assert "event_json" in scan.splitlines()[0]
    assert above_scan.count(" Exchange") == is_shuffled
    assert events_df.count() == dates


def test_unlocks_filter_tokens_to_unlock_updates_before_shuffle(
    spark, sample_dir, configure
):
    configure(LARGE_DATA_CONF)
    plan = physical_plan(Warehouse(spark, sample_dir)["fact_amulet_unlocks"])

    shuffle_subplans = re.findall(r"(?s) Exchange((?:(?! Exchange).)*?)FileScan", plan)
    (token_subplan,) = [
        subplan for subplan in shuffle_subplans if "created_event" in subplan
    ]
    assert re.search("BroadcastHashJoin .* LeftSemi", token_subplan)
