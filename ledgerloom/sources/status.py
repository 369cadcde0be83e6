"""Parse responses from the network's status endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import DOCUMENT, parse_json
from ledgerloom.sources.tables import read_source


def parse_status_polls(status_polls: DataFrame) -> DataFrame:
    """Extract the last closed mining round or the current migration ID from each poll."""
    data = DOCUMENT["data"]
    poll_kind = F.col("poll_kind")
    return parse_json(status_polls, "response").select(
        "poll_id",
        "poll_kind",
        "polled_at",
        F.when(poll_kind == "chainhead", data["round"].integer()).alias("round_number"),
        F.when(poll_kind == "info", data["sv"]["migration_id"].integer()).alias(
            "migration_id"
        ),
    )


def feed_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all status polls and flag the latest valid response for each poll kind."""
    polls_df = parse_status_polls(read_source(spark, source_dir, "status_polls"))
    latest_df = (
        polls_df.filter("round_number IS NOT NULL OR migration_id IS NOT NULL")
        .groupBy("poll_kind")
        .agg(F.max(F.struct("polled_at", "poll_id")).alias("latest"))
        .selectExpr("latest.poll_id", "true AS is_current")
    )
    # Only two poll kinds produce values, so at most two rows are broadcast.
    return polls_df.join(F.broadcast(latest_df), "poll_id", "left").fillna(
        {"is_current": False}
    )
