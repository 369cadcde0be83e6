"""Test replayed load schedules against an in-memory Python simulation of the same runs."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerloom.plans import timed_loads
from ledgerloom.plans.maintenance import recluster_events
from tests.support.ledger import (
    ledger_time,
    delivery,
    event,
    make_exercised_event,
    make_price,
    make_transfer,
    update,
)
from tests.support.results import DuckDbReference, assert_same_rows, values

OUTPUT_KEY = ("event_id", "output_index")


def _simulate_incremental_loads(
    run_times: Sequence[datetime],
    lookback: timedelta,
    read_batch: Callable[[datetime, datetime], list[dict]],
    key_columns: Sequence[str],
) -> list[dict]:
    rows_by_key = {}
    for run_time in run_times:
        modified_times = [row["modified_timestamp"] for row in rows_by_key.values()]
        start = max(modified_times) - lookback if modified_times else datetime.min
        for row in read_batch(
            start, datetime.max if run_time == run_times[-1] else run_time
        ):
            row_key = tuple(row[column] for column in key_columns)
            existing_row = rows_by_key.get(
                row_key, row | {"inserted_timestamp": run_time}
            )
            if existing_row["migration_id"] <= row["migration_id"]:
                rows_by_key[row_key] = (
                    existing_row | row | {"modified_timestamp": run_time}
                )
    return list(rows_by_key.values())


def _read_rows_from_period(
    source_dir: str, query_name: str, source_table: str, timestamp_column: str
):
    def read_batch(start: datetime, end: datetime) -> list[dict]:
        reference = DuckDbReference(source_dir)
        reference.replace(
            source_table,
            f"FROM {source_table} WHERE {timestamp_column} BETWEEN '{start}' AND '{end}'",
        )
        return reference.rows(query_name)

    return read_batch


def _assert_matches(result_df, expected_rows: list[dict]) -> None:
    assert_same_rows(
        result_df,
        [
            {column: row[column] for column in result_df.columns}
            for row in expected_rows
        ],
    )


def test_incremental_events_match_simulation(spark, rough_dir):
    read_batch = _read_rows_from_period(
        rough_dir, "silver_events", "raw_updates", "inserted_timestamp"
    )
    key_columns = ["update_id", "migration_id", "event_id", "effective_at"]
    expected_rows = _simulate_incremental_loads(
        timed_loads.EVENT_RUNS, timedelta(minutes=5), read_batch, key_columns
    )
    _assert_matches(
        timed_loads.incremental_silver_events(spark, rough_dir), expected_rows
    )


def test_incremental_transfers_match_simulation(spark, rough_dir):
    read_batch = _read_rows_from_period(
        rough_dir, "fact_transfers", "ledger_events", "modified_timestamp"
    )
    expected_rows = _simulate_incremental_loads(
        timed_loads.TRANSFER_RUNS, timedelta(0), read_batch, OUTPUT_KEY
    )
    _assert_matches(
        timed_loads.incremental_fact_transfers(spark, rough_dir), expected_rows
    )


def test_repricing_matches_simulation(spark, rough_dir):
    reference = DuckDbReference(rough_dir)
    load_times = {
        row["event_id"]: row["modified_timestamp"]
        for row in reference.rows("transfer_events")
    }
    final_prices = {
        row["event_id"]: row["price"] for row in reference.rows("ez_token_transfers")
    }
    read_priced_transfers = _read_rows_from_period(
        rough_dir, "ez_token_transfers", "native_prices", "modified_timestamp"
    )

    def read_batch(start: datetime, end: datetime) -> list[dict]:
        point_in_time_rows = read_priced_transfers(datetime.min, end)
        return [
            row
            for row in point_in_time_rows
            if start <= load_times[row["event_id"]] <= end
        ]

    expected_rows = _simulate_incremental_loads(
        timed_loads.REPRICING_RUNS, timedelta(hours=6), read_batch, OUTPUT_KEY
    )
    expected_rows = [
        row | {"is_stale": row["price"] != final_prices[row["event_id"]]}
        for row in expected_rows
    ]
    assert any(row["is_stale"] for row in expected_rows)
    _assert_matches(
        timed_loads.reprice_recent_transfers(spark, rough_dir), expected_rows
    )


def test_run_without_writes_does_not_advance_watermark(spark, sources):
    payload = make_transfer("a", ("b", 1))
    sources.add(
        "ledger_events",
        [
            event("on-mark:0", payload, modified_timestamp=ledger_time(1)),
            event("replayed:0", payload, migration_id=2),
            event("replayed:0", payload, modified_timestamp=ledger_time(1.5)),
        ],
    )
    run_times = [ledger_time(-1), ledger_time(1), ledger_time(2), ledger_time(3)]
    result_df = timed_loads.incremental_fact_transfers(spark, sources.dir, run_times)
    columns = ("event_id", "migration_id", "inserted_timestamp", "modified_timestamp")
    assert values(result_df, *columns) == [
        ("on-mark:0", 1, ledger_time(1), ledger_time(2)),
        ("replayed:0", 2, ledger_time(1), ledger_time(1)),
    ]


def test_redelivery_with_different_effective_time_inserts_new_row(spark, sources):
    original_update = update("u", make_exercised_event("A"))
    undated_update = original_update | {"effective_at": None}
    sources.add(
        "raw_updates",
        [
            delivery(original_update),
            *(delivery(undated_update, ledger_time(d)) for d in (1.5, 2.5)),
        ],
    )

    result_df = timed_loads.incremental_silver_events(
        spark, sources.dir, [ledger_time(1), ledger_time(2), ledger_time(3)]
    )

    columns = ("effective_at", "inserted_timestamp", "modified_timestamp")
    assert values(result_df, *columns) == [
        (None, ledger_time(2), ledger_time(3)),
        (ledger_time(0), ledger_time(1), ledger_time(1)),
    ]


def test_incremental_prices_load_only_rows_strictly_after_watermark(run, sources):
    at_watermark = [make_price(1, ledger_time(hours=1), "1", known_at=ledger_time(1))]
    tied = [
        make_price(3, ledger_time(hours=2), "3"),
        make_price(2, ledger_time(hours=2), "9"),
    ]
    retracted = [
        make_price(5, ledger_time(hours=3), "5"),
        make_price(4, ledger_time(hours=3), None, known_at=ledger_time(1.5)),
    ]
    after_last_run = [make_price(6, ledger_time(hours=4), "6", known_at=ledger_time(9))]
    other_blockchain = [
        make_price(7, ledger_time(hours=5), "7") | {"blockchain": "Quorvane"}
    ]
    sources.add(
        "native_prices",
        at_watermark + tied + retracted + after_last_run + other_blockchain,
    )

    result_df = run(
        timed_loads.incremental_prices,
        run_times=[ledger_time(1), ledger_time(2), ledger_time(3)],
    )

    assert values(
        result_df, "price_hour", "price", "inserted_timestamp", "modified_timestamp"
    ) == [
        (ledger_time(hours=1), Decimal(1), ledger_time(1), ledger_time(1)),
        (ledger_time(hours=2), Decimal(3), ledger_time(1), ledger_time(1)),
        (ledger_time(hours=3), None, ledger_time(1), ledger_time(2)),
        (ledger_time(hours=4), Decimal(6), ledger_time(3), ledger_time(3)),
    ]


def test_reclustering_is_idempotent_and_preserves_all_rows(
    spark, sources, warehouse_dir
):
    duplicate_event = event("u:0", "é")
    other_events = [
        event("u:0", "{}", migration_id=2),
        event("v:0", "", effective_at=ledger_time(hours=5)),
    ]
    sources.add(
        "ledger_events",
        [
            duplicate_event,
            duplicate_event,
            *other_events,
            event("w:0", "{}", effective_at=ledger_time(1)),
        ],
    )

    recluster_events(spark, sources.dir, warehouse_dir)
    summary_df = recluster_events(spark, sources.dir, warehouse_dir)

    assert values(summary_df) == [
        (ledger_time(0).date(), 1, 3, 2, 4, ledger_time(0), ledger_time(hours=5), 1),
        (ledger_time(0).date(), 2, 1, 1, 2, ledger_time(0), ledger_time(0), 1),
        (ledger_time(1).date(), 1, 1, 1, 2, ledger_time(1), ledger_time(1), 1),
    ]
    assert spark.read.parquet(warehouse_dir).count() == 5

    sources.add("ledger_events", [duplicate_event])
    recluster_events(spark, sources.dir, warehouse_dir)
    assert spark.read.parquet(warehouse_dir).count() == 6
