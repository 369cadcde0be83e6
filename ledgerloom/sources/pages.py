"""Parse and validate update feed pages, and audit their pagination cursors."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import DOCUMENT, Json, is_valid_json, parse_json
from ledgerloom.functions.times import format_cursor_timestamp, timestamp_literal
from ledgerloom.functions.verbatim import (
    restore_verbatim_json,
    parse_with_wrapped_numbers,
)
from ledgerloom.operators.keyed import lookup
from ledgerloom.sources.tables import read_source
from ledgerloom.storage.scratch import checkpoint

TRANSACTIONS = DOCUMENT["transactions"]


@dataclass(frozen=True)
class Cursor:
    """A position in the feed, which is ordered by migration and then by record time."""

    migration_id: int
    record_time: datetime

    def precedes_row(self) -> Column:
        """Return a predicate for `(migration_id, record_time)` being strictly after this cursor."""
        migration_id = F.col("migration_id")
        is_later = F.col("record_time") > timestamp_literal(self.record_time)
        return (migration_id > self.migration_id) | (
            (migration_id == self.migration_id) & is_later
        )


def cursor_after(
    updates_df: DataFrame, overlap: timedelta = timedelta(0)
) -> Cursor | None:
    """Return a cursor at the maximum migration ID and the maximum record time minus `overlap`.

    The two maxima are computed independently and may come from different rows.
    """
    migration_id, record_time = updates_df.agg(
        F.max("migration_id"), F.max("record_time")
    ).first()
    return None if record_time is None else Cursor(migration_id, record_time - overlap)


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per update.

    A page without updates yields one row with a null `page_position`. `fault` holds the
    validation error, and is null for a valid update or an empty update list.
    """
    page_error = (
        F.when(F.expr("coalesce(trim(response), '') = ''"), "empty_response")
        .when(~is_valid_json(), "unparsable_response")
        .when(F.isnull(TRANSACTIONS.length()), "no_transactions")
    )
    exploded_df = (
        parse_json(pages_df, "response")
        .withColumn("page_fault", page_error)
        .withColumn(
            "faulty_response", F.when(F.isnotnull("page_fault"), F.col("response"))
        )
        .withColumn(
            "wrapped", parse_with_wrapped_numbers("response")["transactions"].elements()
        )
        .select(
            "*",
            F.posexplode_outer(TRANSACTIONS.elements()).alias(
                "page_position", "update"
            ),
        )
    )
    update = Json("update")
    header = {
        "update_id": update["update_id"].text(),
        "migration_id": update["migration_id"].integer(),
        "record_time": update["record_time"].timestamp(),
    }
    has_update = F.isnotnull("page_position")
    header_errors = [
        F.when(has_update & F.isnull(name), f"unusable_{name}") for name in header
    ]
    update_json = restore_verbatim_json(
        F.to_json("update"), F.to_json(F.get("wrapped", "page_position"))
    )
    return exploded_df.withColumns(header).select(
        "file_name",
        "page_position",
        *header,
        F.coalesce(update_json, "faulty_response").alias("content"),
        "landed_at",
        "invocation_id",
        F.coalesce("page_fault", *header_errors).alias("fault"),
    )


def valid_updates(exploded_df: DataFrame) -> DataFrame:
    """Return the valid updates from `explode_pages` in the raw log schema."""
    return (
        exploded_df.filter("fault IS NULL AND page_position IS NOT NULL")
        .drop("fault")
        .withColumnsRenamed(
            {"content": "update_json", "landed_at": "inserted_timestamp"}
        )
    )


def rejects(exploded_df: DataFrame) -> DataFrame:
    """Return invalid rows from `explode_pages`. Page-level errors have a null `page_position`."""
    return exploded_df.filter("fault IS NOT NULL").select(
        "file_name", "page_position", "fault", "content", "landed_at", "invocation_id"
    )


def with_update_count(pages_df: DataFrame) -> DataFrame:
    """Add `update_count`, which is null for a page without a list of updates."""
    return parse_json(pages_df, "response").select(
        *pages_df.columns, TRANSACTIONS.length().alias("update_count")
    )


def audit_cursors(pages_df: DataFrame) -> DataFrame:
    """Compute each page's next cursor and flag whether its request used the previous page's."""
    migration_ids = TRANSACTIONS.each(lambda update: update["migration_id"].integer())
    record_times = TRANSACTIONS.each(lambda update: update["record_time"].timestamp())
    cursors_df = checkpoint(
        parse_json(pages_df, "response").select(
            "file_name",
            "invocation_id",
            "page_no",
            "after_migration_id",
            "after_record_time",
            TRANSACTIONS.length().alias("update_count"),
            F.array_max(migration_ids).alias("max_migration_id"),
            format_cursor_timestamp(F.array_max(record_times)).alias("max_time_string"),
        )
    )
    expected_requests_df = cursors_df.selectExpr(
        "invocation_id",
        "page_no + 1L AS page_no",
        "max_migration_id AS after_migration_id",
        "max_time_string AS after_record_time",
    ).distinct()
    flagged_df = expected_requests_df.withColumn("expected", F.lit(True))
    return lookup(cursors_df, flagged_df, *expected_requests_df.columns).selectExpr(
        "file_name",
        "invocation_id",
        "page_no",
        "update_count",
        "max_migration_id",
        "max_time_string",
        "if(page_no = 1, NULL, expected IS NOT NULL) AS follows_previous",
    )


def page_cursor_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each fetch run for pagination gaps, which may indicate missing updates."""
    return audit_cursors(read_source(spark, source_dir, "update_pages"))


def page_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the landed pages and updates that ingestion rejects, with the rejection reason."""
    return rejects(explode_pages(read_source(spark, source_dir, "update_pages"))).drop(
        "content"
    )
