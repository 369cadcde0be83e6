"""Replay historical data through the streaming jobs, with a mid-stream restart."""

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.tables import source_path
from ledgerloom.storage.files import Folder
from ledgerloom.streaming.job import BATCH_BYTES, StreamJob
from ledgerloom.streaming.locks import OpenLocks
from ledgerloom.streaming.totals import HourlyVolume, PartyBalances, ValidatorSessions
from ledgerloom.streaming.updates import (
    EventUpsert,
    ExchangeFlows,
    PageIngest,
    WarehouseLoad,
)

# Limit each replay batch to this fraction of the table, which yields at least three batches.
_MAX_BATCH_FRACTION = 0.4
_SINGLE_FILE_SPLITS = 24


def replay(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    job_class: type[StreamJob],
) -> DataFrame:
    """Run a streaming job over its entire source table and return the result.

    The job is stopped after its first batch. A second instance then resumes from persisted state
    alone and processes the remaining input. Later calls with the same warehouse also resume.
    """
    job = job_class(Warehouse(spark, source_dir, warehouse_dir))
    input_dir = _prepare_stream_source(
        job, Folder(spark, source_path(source_dir, job.source))
    )
    batch_bytes = min(BATCH_BYTES, math.ceil(input_dir.size() * _MAX_BATCH_FRACTION))

    # The long trigger interval leaves the query idle after its first batch.
    initial_query = job.start(input_dir.path, batch_bytes, interval="1 day")
    try:
        while initial_query.lastProgress is None:
            initial_query.awaitTermination(0.05)
    finally:
        initial_query.stop()

    resumed_job = job_class(Warehouse(spark, source_dir, job.warehouse.folder))
    resumed_job.start(input_dir.path, batch_bytes).awaitTermination()
    return resumed_job.read()


def _prepare_stream_source(job: StreamJob, source: Folder) -> Folder:
    """Return the directory to stream a source table from.

    A directory is streamed in place. A single file is split into smaller files on first use.
    """
    if source.glob("*"):
        return source
    warehouse = job.warehouse
    staging_dir = Folder(warehouse.spark, f"{warehouse.folder}/{job.own('inbox')}")
    if not staging_dir.has("_SUCCESS"):
        source_df = warehouse.source(job.source)
        rows_per_file = math.ceil(source_df.count() / _SINGLE_FILE_SPLITS)
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir.path
        )
    if not staging_dir.has("_origin"):
        staging_dir.publish_text("_origin", source.fingerprint())
    if staging_dir.read_text("_origin") != source.fingerprint():
        raise ValueError(
            f"{source.path} has been rewritten; only a folder of files can grow"
        )
    return staging_dir


def stream_page_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream updates from landed pages into the raw log, ingesting each page exactly once."""
    return replay(spark, source_dir, warehouse_dir, PageIngest)


def stream_silver_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert events from raw updates, handling late, duplicate and out-of-order data."""
    return replay(spark, source_dir, warehouse_dir, EventUpsert)


def stream_exchange_flows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build priced and labelled exchange flows directly from a stream of raw updates."""
    return replay(spark, source_dir, warehouse_dir, ExchangeFlows)


def stream_hourly_volume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the hourly transfer volume per provider from a stream of events."""
    return replay(spark, source_dir, warehouse_dir, HourlyVolume)


def stream_party_balances(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each party's net balance change without double-counting replayed events."""
    return replay(spark, source_dir, warehouse_dir, PartyBalances)


def stream_validator_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize a stream of liveness reports into uptime periods per validator."""
    return replay(spark, source_dir, warehouse_dir, ValidatorSessions)


def stream_open_locks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track open locks from a stream in which an unlock may arrive before its lock."""
    return replay(spark, source_dir, warehouse_dir, OpenLocks)


def stream_warehouse_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the core tables, update them from a stream of pages, and return their row counts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    WarehouseLoad(warehouse).load_tables()
    return replay(spark, source_dir, warehouse.folder, WarehouseLoad)
