"""Ledger ingestion throughput and latency metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import truncate_to_hour, whole_seconds_between
from ledgerloom.models.events import filter_create_events
from ledgerloom.models.mining import CLOSING_TEMPLATE, ROUND_NUMBER
from ledgerloom.models.updates import latest_headers_with_counts
from ledgerloom.operators.timeline import fill_calendar
from ledgerloom.sources.status import parse_status_polls
from ledgerloom.storage.scratch import checkpoint

LATE_AFTER_SECONDS = 3600


def compute_hourly_throughput(raw_updates: DataFrame) -> DataFrame:
    """Aggregate updates, events, deliveries and load delays by record hour, filling empty hours."""
    delay_seconds = whole_seconds_between(
        F.col("record_time"), F.col("first_loaded_at")
    )
    hourly_metrics = checkpoint(
        latest_headers_with_counts(raw_updates)
        .groupBy(truncate_to_hour("record_time").alias("record_hour"))
        .agg(
            F.count("*").alias("updates"),
            F.sum("event_count").alias("events"),
            F.sum("deliveries").alias("deliveries"),
            F.count_if(delay_seconds > LATE_AFTER_SECONDS).alias("late_updates"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
    return fill_calendar(hourly_metrics, "record_hour", "1 HOUR").fillna(
        0, ["updates", "events", "deliveries", "late_updates"]
    )


def compute_round_load_lags(status_polls: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the event table's load lag for each mining round the network announced as closed."""
    announced_rounds = (
        parse_status_polls(status_polls.filter("poll_kind = 'chainhead'"))
        .filter("round_number IS NOT NULL")
        .groupBy("round_number")
        .agg(F.count("*").alias("polls"), F.min("polled_at").alias("first_polled_at"))
    )
    loaded_rounds = (
        filter_create_events(events, CLOSING_TEMPLATE)
        .groupBy(ROUND_NUMBER.integer().alias("round_number"))
        .agg(F.min("modified_timestamp").alias("loaded_at"))
    )
    return announced_rounds.join(loaded_rounds, "round_number", "left").withColumn(
        "lag_seconds",
        whole_seconds_between(F.col("first_polled_at"), F.col("loaded_at")),
    )
