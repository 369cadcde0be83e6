"""Loads whose mark is the target's own latest `modified_timestamp`: the time of its last write.

They look at newly loaded rows only and never delete, which makes them the cheapest way to follow
a feed. Each `load_*` function is one run. The entry points replay a series of runs over history,
giving each run what had been loaded by its time, to show what such a schedule leaves behind.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import EPOCH, truncate_to_hour, timestamp_literal
from ledgerloom.models.events import HEADER_COLUMNS
from ledgerloom.models.prices import hourly_prices
from ledgerloom.models.transfers import priced_transfers, transfer_outputs
from ledgerloom.models.updates import update_events
from ledgerloom.operators.keyed import lookup
from ledgerloom.operators.merge import upsert
from ledgerloom.plans.catalog import MODELS
from ledgerloom.plans.changes import (
    RAW_LOOK_BACK,
    scan_loaded_since,
    compute_watermark,
    loaded_after,
    loaded_since,
)
from ledgerloom.plans.loads import Run
from ledgerloom.sources.tables import read_source
from ledgerloom.storage.scratch import checkpoint, scratch_folder
from ledgerloom.storage.table import Table

_OUTPUT_KEY = ("event_id", "output_index")
_LOAD_TIME_COLUMNS = ("inserted_timestamp", "modified_timestamp")

EVENT_RUNS = (datetime(2025, 11, 5), datetime(2025, 11, 11), datetime(2025, 11, 16))
TRANSFER_RUNS = (
    datetime(2025, 10, 5, 23, 57),
    datetime(2025, 10, 12, 23, 57),
    datetime(2025, 11, 1),
)
PRICE_RUNS = (datetime(2025, 10, 10), datetime(2025, 11, 1), datetime(2025, 11, 22))
REPRICING_RUNS = (
    datetime(2025, 10, 15),
    datetime(2025, 10, 21, 3),
    datetime(2025, 11, 22),
)


def _last_write_time(table: Table) -> datetime | None:
    return (
        compute_watermark(table.read(), "modified_timestamp") if table.exists else None
    )


def _merge(
    table: Table,
    batch: DataFrame,
    run: Run,
    merge_key: Sequence[str],
    prefer: Sequence[str] = (),
) -> None:
    upsert(
        table, run.stamp(batch), merge_key, prefer=prefer, on_insert=run.first_insert()
    )


def load_events(table: Table, raw_updates: DataFrame, run: Run) -> None:
    """Upsert events from deliveries loaded since the last write, with a five-minute lookback."""
    watermark = _last_write_time(table)
    deliveries = scan_loaded_since(
        raw_updates, "inserted_timestamp", watermark, RAW_LOOK_BACK
    )
    merge_key = ("update_id", "migration_id", "event_id", "effective_at")
    _merge(table, update_events(deliveries), run, merge_key)


def load_transfers(table: Table, events: DataFrame, run: Run) -> None:
    """Upsert transfers loaded since the last write, keeping the highest `migration_id` per key."""
    new_events = scan_loaded_since(
        events, "modified_timestamp", _last_write_time(table)
    )
    _merge(
        table, transfer_outputs(new_events), run, _OUTPUT_KEY, prefer=["migration_id"]
    )


def load_prices(table: Table, native_prices: DataFrame, run: Run) -> None:
    """Upsert price versions modified strictly after the last write."""
    versions = loaded_after(
        native_prices, "modified_timestamp", _last_write_time(table) or EPOCH
    )
    _merge(table, hourly_prices(versions), run, ["price_hour"])


def load_priced_transfers(
    table: Table, transfers: DataFrame, native_prices: DataFrame, run: Run
) -> None:
    """Price and upsert transfers loaded since the last write, with a six-hour lookback."""
    look_back = MODELS["ez_token_transfers"].look_back
    recent_transfers = loaded_since(
        transfers, "loaded_at", _last_write_time(table), look_back
    )
    _merge(
        table,
        priced_transfers(recent_transfers, hourly_prices(native_prices)),
        run,
        _OUTPUT_KEY,
    )


def _runs_with_cutoffs(
    run_times: Sequence[datetime],
) -> list[tuple[Run, datetime | None]]:
    """Pair each run with its inclusive load-time cutoff. The last run has no cutoff."""
    return list(zip(map(Run, run_times), [*run_times[:-1], None], strict=True))


def _filter_loaded_until(
    df: DataFrame, column: str, cutoff: datetime | None
) -> DataFrame:
    return (
        df if cutoff is None else df.filter(F.col(column) <= timestamp_literal(cutoff))
    )


def _empty_table(spark: SparkSession, model_name: str) -> Table:
    return Table(spark, scratch_folder(spark, model_name), MODELS[model_name].layout)


def incremental_silver_events(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = EVENT_RUNS
) -> DataFrame:
    """Replay incremental event loads and return each event with its audit timestamps."""
    raw_updates = read_source(spark, source_dir, "raw_updates")
    table = _empty_table(spark, "silver_events")
    for run, cutoff in _runs_with_cutoffs(run_times):
        load_events(
            table, _filter_loaded_until(raw_updates, "inserted_timestamp", cutoff), run
        )
    return table.read().select(
        *HEADER_COLUMNS, "is_root_event", "choice", "loaded_at", *_LOAD_TIME_COLUMNS
    )


def incremental_fact_transfers(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = TRANSFER_RUNS
) -> DataFrame:
    """Replay incremental transfer loads and return each output with its audit timestamps."""
    events = read_source(spark, source_dir, "ledger_events")
    table = _empty_table(spark, "fact_transfers")
    for run, cutoff in _runs_with_cutoffs(run_times):
        load_transfers(
            table, _filter_loaded_until(events, "modified_timestamp", cutoff), run
        )
    return table.read().select(
        *_OUTPUT_KEY,
        "migration_id",
        "record_time",
        "effective_at",
        "sender",
        "receiver",
        "amount",
        "fact_transfer_id",
        *_LOAD_TIME_COLUMNS,
    )


def incremental_prices(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = PRICE_RUNS
) -> DataFrame:
    """Replay incremental price loads. The audit timestamps show which hours were later revised."""
    prices = read_source(spark, source_dir, "native_prices")
    table = _empty_table(spark, "ez_prices_hourly")
    for run, cutoff in _runs_with_cutoffs(run_times):
        load_prices(
            table, _filter_loaded_until(prices, "modified_timestamp", cutoff), run
        )
    return table.read().select(
        "price_hour", "price", "symbol", "is_imputed", *_LOAD_TIME_COLUMNS
    )


def reprice_recent_transfers(
    spark: SparkSession, source_dir: str, run_times: Sequence[datetime] = REPRICING_RUNS
) -> DataFrame:
    """Replay incremental loads of priced transfers and flag rows left with a stale price."""
    transfers = checkpoint(
        transfer_outputs(read_source(spark, source_dir, "ledger_events"))
    )
    prices = read_source(spark, source_dir, "native_prices")
    table = _empty_table(spark, "ez_token_transfers")
    for run, cutoff in _runs_with_cutoffs(run_times):
        known_prices = _filter_loaded_until(prices, "modified_timestamp", cutoff)
        load_priced_transfers(
            table,
            _filter_loaded_until(transfers, "loaded_at", cutoff),
            known_prices,
            run,
        )

    final_prices = hourly_prices(prices).selectExpr(
        "price_hour", "price AS final_price"
    )
    stored_transfers = table.read().withColumn(
        "price_hour", truncate_to_hour("effective_at")
    )
    return (
        lookup(stored_transfers, final_prices, "price_hour")
        .withColumn("is_stale", F.expr("price IS DISTINCT FROM final_price"))
        .select(
            *_OUTPUT_KEY,
            "effective_at",
            "amount",
            "price",
            "amount_usd",
            *_LOAD_TIME_COLUMNS,
            "is_stale",
        )
    )
