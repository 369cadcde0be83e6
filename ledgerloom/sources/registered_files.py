"""Scan landed files that are registered with the warehouse.

A registration is valid only if the date in its file name matches the file's date partition.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.sources.landing import read_landing, restore_to_scratch_landing
from ledgerloom.sources.pages import with_update_count
from ledgerloom.sources.tables import read_source

_FILE_KEY = ["file_name", "partition_key"]


def _read_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    partition_key = F.regexp_extract(
        "file_name", r"\A[^/]*/([0-9]{8})(?:/|\z)", 1
    ).try_cast("bigint")
    return (
        read_source(spark, source_dir, "file_registrations")
        .withColumn("partition_key", partition_key)
        .withColumnRenamed("registered_at", "loaded_at")
    )


def _read_landed_pages(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None,
    days: list[int] | None = None,
) -> DataFrame:
    if landing_dir is None:
        archive_df = read_source(spark, source_dir, "update_pages")
        filtered_df = (
            archive_df
            if days is None
            else archive_df.filter(F.col("partition_key").isin(days))
        )
        landing_dir = restore_to_scratch_landing(filtered_df)
    return read_landing(spark, landing_dir, days)


def scan_recent_files(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    as_of: datetime = datetime(2025, 11, 22),
    period: timedelta = timedelta(days=3),
) -> DataFrame:
    """Scan files registered since `as_of - period`, returning one row per registration.

    Only the date partitions referenced by those registrations are read. Without `landing_dir`,
    those partitions are first restored from the page archive to a scratch directory.
    """
    recent_df = _read_registrations(spark, source_dir).filter(
        F.col("loaded_at") >= timestamp_literal(as_of - period)
    )
    days = [day for (day,) in recent_df.select("partition_key").distinct().collect()]
    pages_df = _read_landed_pages(spark, source_dir, landing_dir, days)
    return (
        with_update_count(pages_df)
        .join(recent_df, _FILE_KEY)
        .select("registration_id", *_FILE_KEY, "loaded_at", "update_count")
    )


def scan_all_files(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return one row per registered file, with its latest registration time."""
    registrations_df = (
        _read_registrations(spark, source_dir)
        .groupBy(*_FILE_KEY)
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    pages_df = _read_landed_pages(spark, source_dir, landing_dir)
    return (
        with_update_count(pages_df)
        .join(registrations_df, _FILE_KEY)
        .select(*_FILE_KEY, "loaded_at", "update_count")
    )
