"""Ingest updates from landed pages into the raw log.

The raw log is the union of the read-only `raw_updates` input and the warehouse table of the same
name, which these jobs append to. Each append is one commit.

Pages are read from a landing folder or, if none is given, from the `update_pages` archive. Landing
time is not used for filtering: every page is read once, and the cursor selects its new updates.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import may_contain
from ledgerloom.operators.keyed import union_all, anti_join
from ledgerloom.operators.merge import upsert
from ledgerloom.operators.scans import scan_with_pruning
from ledgerloom.plans.catalog import RAW_LOG
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.landing import read_landing, restore_to_scratch_landing
from ledgerloom.sources.pages import (
    Cursor,
    cursor_after,
    explode_pages,
    rejects,
    valid_updates,
)
from ledgerloom.storage.layout import Layout
from ledgerloom.storage.scratch import cached

log = logging.getLogger(__name__)

INITIAL_CURSOR = Cursor(0, datetime(2024, 1, 1))
CURSOR_OVERLAP = timedelta(minutes=1)

READ_PAGES = "read_pages"
QUARANTINE = "quarantined_pages"
QUARANTINE_LAYOUT = Layout(("landed_date",), date_of="landed_at")
_ELEMENT_KEY = ["file_name", "page_position"]


@dataclass(frozen=True)
class IngestResult:
    """The rows a run appended to the raw log, its starting cursor and the next run's cursor."""

    rows: DataFrame
    cursor: Cursor
    next_cursor: Cursor


def resume_cursor(warehouse: Warehouse) -> Cursor:
    """Return the cursor to resume from, one minute before the end of the log to avoid gaps."""
    log_dfs = [warehouse.source(RAW_LOG)]
    table = warehouse.table(RAW_LOG)
    if table.exists:
        latest_partition_by_migration = {
            name.partition("/")[2]: name for name in sorted(table.partitions)
        }
        log_dfs.append(table.read(latest_partition_by_migration.values()))
    return cursor_after(union_all(log_dfs), CURSOR_OVERLAP) or INITIAL_CURSOR


def _read_pages(warehouse: Warehouse, landing_dir: str | None) -> DataFrame:
    return (
        read_landing(warehouse.spark, landing_dir)
        if landing_dir
        else warehouse["update_pages"]
    )


def _unread_pages(warehouse: Warehouse, landing_dir: str | None) -> DataFrame:
    processed_pages = warehouse.table(READ_PAGES)
    if not processed_pages.exists:
        return _read_pages(warehouse, landing_dir)
    if landing_dir:
        return read_landing(
            warehouse.spark, landing_dir, skipping=processed_pages.read()
        )
    return scan_with_pruning(
        warehouse["update_pages"],
        lambda pages_df: anti_join(pages_df, processed_pages.read()),
    )


def ingest(warehouse: Warehouse, landing_dir: str | None = None) -> IngestResult:
    """Append the updates after the resume cursor, and quarantine invalid records.

    An update is appended once for each page that contains it, but never twice for the same page.
    """
    cursor = resume_cursor(warehouse)
    with cached(explode_pages(_unread_pages(warehouse, landing_dir))) as elements_df:
        quarantine(warehouse, elements_df)
        appended_df = append_updates(
            warehouse, valid_updates(elements_df).filter(cursor.precedes_row())
        )
        # Mark pages as processed last, so that they are read again after an interrupted run.
        warehouse.table(READ_PAGES).append(elements_df.select("file_name").distinct())
    return _build_ingest_result(appended_df, cursor, CURSOR_OVERLAP)


def backfill(
    warehouse: Warehouse,
    day: date,
    start_migration: int,
    landing_dir: str | None = None,
) -> IngestResult:
    """Append the updates for `day` that follow the raw log's last update on that day."""
    day_filter = F.to_date("record_time") == day.isoformat()
    day_start = Cursor(start_migration, datetime.combine(day, time.min))
    cursor = cursor_after(warehouse[RAW_LOG].filter(day_filter)) or day_start
    pages_df = _read_pages(warehouse, landing_dir).filter(
        may_contain("response", day.isoformat())
    )
    with cached(
        valid_updates(explode_pages(pages_df)).filter(
            day_filter & cursor.precedes_row()
        )
    ) as pending_df:
        appended_df = append_updates(warehouse, pending_df)
    return _build_ingest_result(appended_df, cursor, timedelta(0))


def quarantine(warehouse: Warehouse, elements_df: DataFrame) -> None:
    """Upsert invalid page elements into the quarantine table, with their rejection reasons."""
    table = warehouse.table(QUARANTINE, QUARANTINE_LAYOUT)
    upsert(table, rejects(elements_df), [*_ELEMENT_KEY, "landed_at"])


def append_updates(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Append the page elements that are not yet in the raw log, and return them as stored."""
    table = warehouse.table(RAW_LOG)
    new_df = updates_df
    if table.exists:
        if not (partitions := table.partitions_of(updates_df)):
            return updates_df.limit(0)
        new_df = anti_join(updates_df, table.read(partitions).select(*_ELEMENT_KEY))
    warehouse.ingested().append(new_df)
    return table.written_after(table.version - 1).select(*updates_df.columns)


def _build_ingest_result(
    appended_df: DataFrame, cursor: Cursor, overlap: timedelta
) -> IngestResult:
    end_cursor = cursor_after(appended_df, overlap) or cursor
    next_cursor = Cursor(
        max(cursor.migration_id, end_cursor.migration_id),
        max(cursor.record_time, end_cursor.record_time),
    )
    log.info(
        "appended the updates after %s; the next run resumes after %s",
        cursor,
        next_cursor,
    )
    return IngestResult(appended_df, cursor, next_cursor)


def bronze_updates_ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Resume the feed from a landing folder, and return the rows appended to the raw log.

    Without `landing_dir`, the archive's unread pages are first restored to a scratch folder.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return ingest(
        warehouse,
        landing_dir or restore_to_scratch_landing(_unread_pages(warehouse, None)),
    ).rows


def bronze_backfill_day(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = date(2025, 11, 5),
    start_migration: int = 3,
) -> DataFrame:
    """Backfill an outage from the page archive, and return the rows appended to the raw log."""
    return backfill(
        Warehouse(spark, source_dir, warehouse_dir), day, start_migration
    ).rows
