"""Table maintenance jobs: batch delete+insert, schema evolution and reclustering.

Each job can be rerun on the same `table_dir`, and uses a scratch directory if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import epoch_seconds, timestamp_literal
from ledgerloom.models.transfers import transfer_summaries
from ledgerloom.operators.keyed import semi_join
from ledgerloom.operators.merge import delete_insert, upsert
from ledgerloom.sources.tables import read_source
from ledgerloom.storage.files import Folder
from ledgerloom.storage.layout import BY_EFFECTIVE_DATE, Layout
from ledgerloom.storage.scratch import checkpoint, scratch_folder
from ledgerloom.storage.table import Table


def _open_table(spark: SparkSession, table_dir: str | None, layout: Layout) -> Table:
    return Table(spark, table_dir or scratch_folder(spark, "table"), layout)


def delete_insert_updates(
    spark: SparkSession,
    source_dir: str,
    table_dir: str | None = None,
    batch_from: datetime = datetime(2025, 11, 10),
) -> DataFrame:
    """Load the raw log up to `batch_from`, then delete+insert later deliveries by `update_id`.

    The table is partitioned into 100,000-second buckets of record time. Buckets older than the
    batch's oldest bucket are not modified, even if they contain an update the batch redelivers.
    """
    bucket = F.round(epoch_seconds(F.col("record_time")), -5)
    updates = read_source(spark, source_dir, "raw_updates").withColumn("bucket", bucket)
    in_batch = F.col("inserted_timestamp") >= timestamp_literal(batch_from)

    table = _open_table(spark, table_dir, Layout(("bucket",)))
    table.overwrite(updates.filter(~in_batch))
    delete_insert(table, updates.filter(in_batch), ["update_id"], bound="bucket")
    return table.read().drop("update_json")


def append_new_columns(
    spark: SparkSession,
    source_dir: str,
    table_dir: str | None = None,
    changed_at: datetime = datetime(2025, 10, 10),
) -> DataFrame:
    """Load a transfer summary table with schema evolution.

    Loads from `changed_at` onward add `round_number` and `tx_kind` and omit `provider`. The new
    columns are added without a backfill, and existing `provider` values are preserved.
    """
    events = read_source(spark, source_dir, "ledger_events")
    after_change = F.col("modified_timestamp") >= timestamp_literal(changed_at)
    old_columns = ["event_id", "effective_at", "sender", "provider", "num_outputs"]
    new_columns = [
        "event_id",
        "effective_at",
        "sender",
        "num_outputs",
        "round_number",
        "tx_kind",
    ]

    table = _open_table(spark, table_dir, BY_EFFECTIVE_DATE)
    table.overwrite(
        transfer_summaries(events.filter(~after_change)).select(*old_columns)
    )
    upsert(
        table,
        transfer_summaries(events.filter(after_change)).select(*new_columns),
        ["event_id"],
    )
    return table.read().drop(*table.layout.derived)


def _differing_partitions(
    left: DataFrame, right: DataFrame, layout: Layout
) -> DataFrame:
    """Return the partitions whose checksums differ. Their count is bounded by the date range."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    signed_hashes = left.withColumn("digest", row_hash).union(
        right.withColumn("digest", -row_hash)
    )
    checksum_diffs = signed_hashes.groupBy(*layout.partition_by).agg(
        F.sum("digest").alias("balance")
    )
    return checkpoint(checksum_diffs.filter("balance <> 0").drop("balance"))


def recluster_events(
    spark: SparkSession, source_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write events as plain Parquet partitioned by date and migration, and return partition stats.

    Reruns append only the missing source rows, producing the same data as a fresh run. Nothing is
    deleted, so `FileExistsError` is raised if the target has rows that are not in the source.
    """
    layout = Layout(
        ("effective_date", "migration_id"), date_of="effective_at", sort_by=("choice",)
    )
    folder = Folder(spark, table_dir or scratch_folder(spark, "events"))
    events = missing_rows = layout.apply(
        read_source(spark, source_dir, "ledger_events")
    )

    def read_target() -> DataFrame:
        return (
            spark.read.schema(events.schema)
            .parquet(folder.path)
            .select(*events.columns)
        )

    if folder.glob("effective_date=*"):
        changed_partitions = F.broadcast(
            _differing_partitions(events, read_target(), layout)
        )
        source_rows = semi_join(events, changed_partitions)
        target_rows = semi_join(read_target(), changed_partitions)
        if not target_rows.exceptAll(source_rows).isEmpty():
            raise FileExistsError(
                f"{folder.path} holds other events; name a new folder"
            )
        missing_rows = source_rows.exceptAll(target_rows)
    layout.write(missing_rows, folder.path)
    return (
        read_target()
        .withColumn("file", F.input_file_name())
        .groupBy(*layout.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.sum(F.octet_length("event_json")).alias("json_bytes"),
            F.min("effective_at").alias("first_effective_at"),
            F.max("effective_at").alias("last_effective_at"),
            F.count_distinct("file").alias("file_count"),
        )
    )
