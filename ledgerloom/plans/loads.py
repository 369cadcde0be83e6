"""Full and incremental loads of a single materialized model.

The initial load and full refreshes build the whole table. Incremental loads recompute and merge
only the rows affected by new input, with the same result. Data and watermarks are committed
atomically, so a load can be interrupted at any point and safely retried.
"""

from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal, utc_now
from ledgerloom.models.labels import get_deleted_addresses
from ledgerloom.operators.keyed import (
    join_on_key,
    bloom_semi_join,
    union_all,
    semi_join,
    anti_join,
)
from ledgerloom.operators.merge import upsert
from ledgerloom.plans.catalog import IncrementalStrategy, Model
from ledgerloom.plans.changes import (
    ChangeTracker,
    loaded_after,
    loaded_since,
    get_time_watermark,
    build_time_watermark,
)
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.storage.scratch import checkpoint
from ledgerloom.storage.table import Watermarks, Table

AUDIT_COLUMNS = ("inserted_timestamp", "modified_timestamp", "modified_date", "run_id")


@dataclass(frozen=True)
class Run:
    """Metadata for one job execution, recorded in the audit columns of the rows it writes."""

    time: datetime = field(default_factory=utc_now)
    full_refresh: bool = False
    id: str = field(default_factory=lambda: uuid4().hex)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the last-modified audit columns to this run's time and ID.

        `modified_date` is stored alongside the timestamp because Parquet scans support data
        skipping on dates, but not on TIMESTAMP_NTZ columns.
        """
        return df.withColumns(
            {
                "modified_timestamp": timestamp_literal(self.time),
                "modified_date": F.to_date(timestamp_literal(self.time)),
                "run_id": F.lit(self.id),
            }
        )

    def first_insert(self) -> dict[str, Column]:
        """Return the audit column that is set only when a row is first inserted."""
        return {"inserted_timestamp": timestamp_literal(self.time)}


class Loader:
    """Loads models into a warehouse for one run. Different models can be loaded concurrently."""

    def __init__(self, warehouse: Warehouse, run: Run):
        self._warehouse = warehouse
        self._run = run
        self._changes = ChangeTracker(warehouse)

    def load(self, model: Model) -> None:
        """Refresh the model's table. An incremental load reads no data if no input has changed."""
        table = self._warehouse.table(model.name)
        rebuild = self._run.full_refresh or not table.exists
        watermarks = self._changes.reach(model, {} if rebuild else table.marks)
        if not rebuild and watermarks.items() <= table.marks.items():
            return
        match model.increment:
            case IncrementalStrategy.LABELS:
                self._load_labels(model, table, watermarks, rebuild)
            case IncrementalStrategy.VERSIONS:
                self._load_versions(model, table, watermarks, rebuild)
            case IncrementalStrategy.UPDATES:
                self._load_by_update(model, table, watermarks, rebuild)

    def _build_whole(self, model: Model) -> DataFrame:
        return model.build(*(self._warehouse[name] for name in model.inputs))

    def _rebuild(self, model: Model, table: Table, watermarks: Watermarks) -> None:
        if pre_partitioned := model.build_laid_out is not None:
            inputs = (self._warehouse[name] for name in model.inputs)
            df = model.build_laid_out(model.layout, *inputs)
        else:
            df = self._build_whole(model)
        df = self._run.stamp(df).withColumns(self._run.first_insert())
        table.overwrite(df, watermarks, pre_partitioned)

    def _merge(
        self,
        model: Model,
        table: Table,
        batch: DataFrame,
        watermarks: Watermarks,
        replace_keys: DataFrame | None = None,
        partitions: set[str] | None = None,
    ) -> None:
        upsert(
            table,
            self._run.stamp(batch),
            model.key,
            prefer=model.prefer,
            replacing=replace_keys,
            near=partitions,
            on_insert=self._run.first_insert(),
            marks=watermarks,
        )

    def _load_by_update(
        self, model: Model, table: Table, watermarks: Watermarks, rebuild: bool
    ) -> None:
        """Replace the rows of each changed update, deleting any that a redelivery retracted."""
        if rebuild:
            self._rebuild(model, table, watermarks)
            return
        changes = self._changes.since(model, table.marks)
        if changes is None:
            table.advance(watermarks)
            return
        batch = model.build(*changes.inputs)
        partitions = table.partitions_under(changes.dates)
        if model.has_contested_keys:
            batch = checkpoint(batch)
            if "event_id" not in model.key:
                batch = self._with_runners_up(
                    model, table.read(partitions), batch, changes.updates
                )
            keys = batch.select(*model.key).hint("shuffle_hash")
            partitions |= table.partitions_of(bloom_semi_join(table.read(), keys))
        self._merge(model, table, batch, watermarks, changes.updates, partitions)

    def _with_runners_up(
        self,
        model: Model,
        existing: DataFrame,
        batch: DataFrame,
        changed_updates: DataFrame,
    ) -> DataFrame:
        """Return the batch with recomputed rows for keys whose stored row was retracted or demoted.

        Several updates can share a key, such as a mining round. If a redelivery retracts or
        demotes the top-ranked row, its replacement may come from any older update. This is rare,
        and the full history is scanned only in that case.
        """
        precedence = F.struct(*model.prefer)
        existing = semi_join(existing, changed_updates).select(
            *model.key, precedence.alias("stored")
        )
        incoming = batch.select(*model.key, precedence.alias("restated"))
        invalidated_keys = (
            join_on_key(existing, incoming, model.key, "left")
            .filter("restated IS NULL OR restated < stored")
            .select(*model.key)
        )
        if invalidated_keys.isEmpty():
            return batch
        replacements = semi_join(self._build_whole(model), invalidated_keys)
        return union_all([anti_join(batch, invalidated_keys), replacements])

    def _load_versions(
        self, model: Model, table: Table, watermarks: Watermarks, rebuild: bool
    ) -> None:
        """Upsert the price or asset versions modified strictly after the watermark."""
        (source,) = model.inputs
        versions = self._warehouse[source]
        watermarks = {
            **watermarks,
            **build_time_watermark(source, versions, "modified_timestamp"),
        }
        if rebuild:
            self._rebuild(model, table, watermarks)
            return
        new_versions = loaded_after(
            versions, "modified_timestamp", get_time_watermark(table.marks, source)
        )
        self._merge(model, table, model.build(new_versions), watermarks)

    def _load_labels(
        self, model: Model, table: Table, watermarks: Watermarks, rebuild: bool
    ) -> None:
        """Upsert changed labels, preserving their source timestamps, and apply all tombstones."""
        (source,) = model.inputs
        labels = self._warehouse[source]
        watermarks = {
            **watermarks,
            **build_time_watermark(source, labels, "modified_timestamp"),
        }
        if rebuild:
            table.overwrite(model.build(labels), watermarks)
            return
        changed_labels = loaded_since(
            labels, "modified_timestamp", get_time_watermark(table.marks, source)
        )
        deleted_addresses = get_deleted_addresses(labels)
        batch = anti_join(model.build(changed_labels), deleted_addresses)
        upsert(
            table,
            batch,
            model.key,
            prefer=model.prefer,
            replacing=deleted_addresses,
            marks=watermarks,
        )
