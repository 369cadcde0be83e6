"""Base classes and helpers for streaming jobs.

Ledger rows can arrive days late and be replayed weeks later. None may be dropped, so the jobs do
not use event-time watermarks. Per-event state is small and is kept in Spark's state store, while
full payloads are written to indexed Parquet logs. Each micro-batch is idempotent and reads only
the affected date partitions or buckets.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.table import Watermarks, Table

BATCH_BYTES = 16 << 30


class StreamJob(ABC):
    """Base class for jobs that update the warehouse table `result` from a file stream."""

    name: ClassVar[str]
    # Name of the source table that the input files belong to.
    source: ClassVar[str]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.result = self.open_result()

    @abstractmethod
    def open_result(self) -> Table:
        """Open the job's result table."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Spark retries an unfinished batch on restart."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to `apply`."""
        return stream_df

    def own(self, name: str) -> str:
        """Qualify a table name with this job's warehouse namespace."""
        return f"streams/{self.name}/{name}"

    def read(self) -> DataFrame:
        """Read the result table as of the last committed batch."""
        return self.result.read().drop(*self.result.layout.derived)

    def start(
        self,
        input_dir: str,
        batch_bytes: int = BATCH_BYTES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume streaming the unprocessed Parquet files in `input_dir`.

        With an `interval` such as `1 minute`, the query triggers immediately and then at that
        interval indefinitely. Otherwise, it processes all available files and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.warehouse.spark.readStream.schema(SCHEMAS[self.source])
        return (
            self.prepare(
                reader.option("maxBytesPerTrigger", batch_bytes).parquet(input_dir)
            )
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .option(
                "checkpointLocation", f"{self.warehouse.folder}/{self.own('progress')}"
            )
            .trigger(**trigger)
            .start()
        )


class EventStreamJob(StreamJob):
    """A streaming job that deduplicates ledger events, keeping the highest migration ID."""

    source = "ledger_events"

    @abstractmethod
    def extract(self, events_df: DataFrame) -> DataFrame:
        """Select `event_id`, `migration_id` and job-specific columns from the relevant events."""

    @abstractmethod
    def revise(
        self, added_df: DataFrame, retracted_df: DataFrame, batch_id: int
    ) -> None:
        """Apply new event versions and retract the versions they supersede."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        extracted_df = self.extract(stream_df)
        content = F.struct(*extracted_df.drop("migration_id").columns).alias("content")
        # `current_timestamp()` is constant within a micro-batch, including across retries.
        versions_df = (
            extracted_df.withColumn("seen_at", F.current_timestamp())
            .groupBy("event_id")
            .agg(
                F.collect_set(F.struct("migration_id", content, "seen_at")).alias(
                    "versions"
                )
            )
        )
        return versions_df.withColumn("batch_time", F.current_timestamp()).selectExpr(
            "array_max(filter(versions, seen -> seen.seen_at <> batch_time)).content AS before",
            "array_max(versions).content AS after",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only after a batch is fully consumed. It also disables adaptive query
        # execution in a stateful stream's session, so merges run in the warehouse's session.
        changes_df = materialize(
            batch_df.filter("before IS DISTINCT FROM after"), self.warehouse.spark
        )
        if not is_batch_committed(self.result, batch_id):
            retracted_df = changes_df.filter("before IS NOT NULL").select("before.*")
            self.revise(changes_df.select("after.*"), retracted_df, batch_id)


def batch_watermark(batch_id: int) -> Watermarks:
    """Return the table watermark that records a batch as committed."""
    return {"batch_id": batch_id}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether a previous attempt already committed the batch to `table`."""
    return table.marks.get("batch_id", -1) >= batch_id
