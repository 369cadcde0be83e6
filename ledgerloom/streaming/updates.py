"""Streaming jobs over landed pages and raw updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import DOCUMENT, parse_json
from ledgerloom.models.labels import exchange_flows
from ledgerloom.models.transfers import (
    TRANSFER_CHOICE,
    priced_transfers,
    transfer_outputs,
)
from ledgerloom.models.updates import effective_times, update_events
from ledgerloom.operators.keyed import (
    latest_per_key,
    materialize_keys,
    split_by_bloom_filter,
    union_all,
    semi_join,
)
from ledgerloom.operators.merge import restate, upsert
from ledgerloom.operators.scans import IndexedLog
from ledgerloom.plans.catalog import CORE_MODELS, MODELS, RAW_LAYOUT, RAW_LOG
from ledgerloom.plans.ingest import append_updates, quarantine
from ledgerloom.plans.loads import AUDIT_COLUMNS, Run
from ledgerloom.plans.runs import ledger_tables, load_all_models, step_name
from ledgerloom.sources.pages import explode_pages, valid_updates
from ledgerloom.storage.layout import BY_EFFECTIVE_DATE
from ledgerloom.storage.scratch import cached
from ledgerloom.storage.table import Table
from ledgerloom.streaming.job import StreamJob, batch_watermark, is_batch_committed


class PageIngest(StreamJob):
    """Appends each page's updates to the raw log exactly once and quarantines invalid records.

    Pages are not filtered by a cursor, so late-arriving pages are always ingested.
    """

    name = "page_ingest"
    source = "update_pages"

    def open_result(self) -> Table:
        return self.warehouse.table(RAW_LOG)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(explode_pages(batch)) as elements:
            quarantine(self.warehouse, elements)
            append_updates(self.warehouse, valid_updates(elements))


class WarehouseLoad(PageIngest):
    """Ingests each micro-batch of pages, then loads the core tables used by scheduled runs."""

    name = "warehouse_load"
    tables = ledger_tables(CORE_MODELS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        self.load_tables()

    def load_tables(self) -> None:
        """Refresh the tables from the raw log, building any that are missing."""
        load_all_models(self.warehouse, Run(), self.tables)

    def read(self) -> DataFrame:
        """Return row count, update count and latest effective time per table and record date."""

        def select_summary_columns(name: str) -> DataFrame:
            return self.warehouse[name].selectExpr(
                f"'{step_name(name)}' AS model",
                "date(record_time) AS record_date",
                "update_id",
                "NULL AS effective_at" if name == RAW_LOG else "effective_at",
            )

        return (
            union_all(map(select_summary_columns, [*self.tables, RAW_LOG]))
            .groupBy("model", "record_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("update_id").alias("update_count"),
                F.max("effective_at").alias("latest_effective_at"),
            )
        )


class DeliveryJob(StreamJob):
    """Base job that logs every delivery so that an update can be restated from its full history."""

    source = "raw_updates"

    def log(
        self, deliveries: DataFrame, batch_id: int, index_keys: Column
    ) -> IndexedLog:
        """Append the batch unless already committed, and return the log indexed by `index_keys`."""
        table = self.warehouse.table(self.own("deliveries"), RAW_LAYOUT)
        delivery_log = IndexedLog(
            table, self.warehouse.bucketed_table(self.own("index"), "key"), index_keys
        )
        if not is_batch_committed(table, batch_id):
            delivery_log.append(deliveries, batch_watermark(batch_id))
        return delivery_log


def _distinct_keys(df: DataFrame, column: str) -> DataFrame:
    return materialize_keys(df.select(column))


class EventUpsert(DeliveryJob):
    """Upserts the events from the latest delivery of each update into `silver_events`.

    A stale delivery overwrites nothing. A superseding one deletes events it no longer contains.
    """

    name = "event_upsert"
    model = MODELS["silver_events"]

    def open_result(self) -> Table:
        return self.warehouse.table(self.model.name)

    def read(self) -> DataFrame:
        return super().read().drop(*AUDIT_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        update_ids = _distinct_keys(batch, "update_id")
        run = Run()
        history, _ = split_by_bloom_filter(
            self.log(batch, batch_id, F.col("update_id")).near(update_ids), update_ids
        )
        upsert(
            self.result,
            run.stamp(update_events(semi_join(history, update_ids))),
            self.model.key,
            replacing=update_ids,
            near=self.result.partitions_of(effective_times(history)),
            on_insert=run.first_insert(),
        )


class ExchangeFlows(DeliveryJob):
    """Maintains the priced transfers that involve an exchange.

    An event is affected if it appears in any delivery of a batch's updates. Affected events are
    restated from all updates that contain them, so the log is also indexed by event ID.
    """

    name = "exchange_flows"

    def open_result(self) -> Table:
        return self.warehouse.table(self.own("result"), BY_EFFECTIVE_DATE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        event_ids = F.coalesce(
            DOCUMENT["events_by_id"].member_names(), F.array()
        ).alias("event_ids")
        deliveries = parse_json(batch, "update_json").select(*batch.columns, event_ids)
        delivery_log = self.log(
            deliveries, batch_id, F.expr("explode(array_append(event_ids, update_id))")
        )

        def find_related_ids(ids: DataFrame, output_column: str) -> DataFrame:
            pairs = delivery_log.near(ids).selectExpr(
                "update_id", "explode(event_ids) AS event_id"
            )
            return _distinct_keys(semi_join(pairs, ids), output_column)

        affected_event_ids = find_related_ids(
            _distinct_keys(batch, "update_id"), "event_id"
        )
        update_ids = find_related_ids(affected_event_ids, "update_id")
        # Bloom filter false positives are harmless: they contain none of the affected events.
        history, _ = split_by_bloom_filter(delivery_log.near(update_ids), update_ids)
        flows = self._flows(semi_join(update_events(history), affected_event_ids))
        date_partitions = self.result.partitions_of(effective_times(history))
        restate(self.result, flows, affected_event_ids, near=date_partitions)

    def _flows(self, events: DataFrame) -> DataFrame:
        transfers = latest_per_key(
            events.filter(F.col("choice") == TRANSFER_CHOICE),
            ["event_id"],
            ["migration_id", "update_id"],
        ).withColumnRenamed("loaded_at", "modified_timestamp")
        priced = priced_transfers(
            transfer_outputs(transfers), self.warehouse["ez_prices_hourly"]
        )
        return exchange_flows(priced, self.warehouse["dim_labels"]).select(
            "event_id",
            "output_index",
            "migration_id",
            "effective_at",
            "sender",
            "receiver",
            "amount",
            "amount_usd",
            "exchange_name",
            "direction",
            "inter_exchange_transfer_receiving_exchange",
        )
