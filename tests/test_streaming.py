"""Test that streaming jobs produce the same result regardless of arrival order or restarts."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.operators.merge import restate
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.streaming.locks import OpenLocks
from ledgerloom.streaming.totals import HourlyVolume, PartyBalances, ValidatorSessions
from ledgerloom.streaming.updates import EventUpsert, ExchangeFlows, PageIngest
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    delivery,
    event,
    make_exercised_event,
    make_label,
    make_page,
    make_price,
    make_transfer,
    update,
)
from tests.support.results import (
    DuckDbReference,
    assert_same_rows,
    physical_plan,
    values,
)
from tests.support.stops import stopping_before_commit, unreadable


def _changes(*party_deltas: tuple) -> dict:
    balance_changes = [
        [party, {"changeToInitialAmountAsOfRoundZero": delta}]
        for party, delta in party_deltas
    ]
    return make_transfer("a", balanceChanges=balance_changes)


def _report_active_event(
    event_id: str, minutes: float, party: str | None = "v", **columns: object
) -> dict:
    payload = make_exercised_event(
        "ValidatorLicense_ReportActive", acting_parties=[party]
    )
    return event(
        event_id, payload, effective_at=ledger_time(minutes=minutes), **columns
    )


def _lock(event_id: str, contract_id: str, **columns: object) -> dict:
    return event(
        event_id, make_created_event("LockedAmulet", {}, contract_id), **columns
    )


def _unlock_event(event_id: str, contract_id: str) -> dict:
    return event(
        event_id, make_exercised_event("LockedAmulet_Unlock", contract_id=contract_id)
    )


_DELIVERIES = (
    [
        delivery(
            update(
                "u",
                make_transfer("cex", ("a", 1), ("b", 2)),
                make_transfer("a", ("cex", 3)),
            )
        ),
        delivery(update("v", make_transfer("cex", ("a", 4)))),
        delivery(update("w", make_transfer("cex", ("a", 5)))),
    ],
    [
        delivery(
            update("u", make_transfer("cex", ("a", 6)), time=ledger_time(3)),
            ledger_time(1),
        ),
        delivery(update("v"), ledger_time(1)),
        delivery(update("w", make_transfer("b", ("a", 7)), migration_id=2)),
    ],
)

# Maps each job to its reference query name and two conflicting or complementary input batches.
CASES = {
    PageIngest: (
        "stream_page_ingest",
        [make_page("a", [update("u"), None, update("u")]), make_page("b", None)],
        [make_page("c", [update("u"), update("v", time=ledger_time(1))])],
    ),
    EventUpsert: ("stream_silver_upsert", *_DELIVERIES),
    ExchangeFlows: ("stream_exchange_flows", *_DELIVERIES),
    HourlyVolume: (
        "stream_hourly_volume",
        [
            event("moved:0", make_transfer("a", ("b", 90), ("b", None))),
            event("copied:0", make_transfer("a", ("b", -1))),
            event(
                "emptied:0", make_transfer("a", ("b", 5)), effective_at=ledger_time(7)
            ),
        ],
        [
            event(
                "moved:0",
                make_transfer("a", ("b", 2)),
                migration_id=2,
                effective_at=ledger_time(3),
            ),
            event("copied:0", make_transfer("a", ("b", -1))),
            event("emptied:0", make_transfer("a"), migration_id=2),
        ],
    ),
    PartyBalances: (
        "stream_party_balances",
        [
            event(
                "u:0",
                _changes(("a", 1), ("gone", 2), ("a", 3), (None, 4)),
                effective_at=ledger_time(-1),
            )
        ],
        [
            event("u:0", _changes(("a", 10), ("b", None)), migration_id=2),
            event("v:0", _changes(("a", "-0.0000000001")), effective_at=ledger_time(2)),
        ],
    ),
    ValidatorSessions: (
        "stream_validator_sessions",
        [
            _report_active_event("a:0", -30),
            _report_active_event("b:0", 30),
            _report_active_event("c:0", 50),
            _report_active_event("d:0", 60.001),
        ],
        [
            _report_active_event("e:0", 0),
            _report_active_event("f:0", 0),
            _report_active_event("c:0", 50, None, migration_id=2),
        ],
    ),
    OpenLocks: (
        "stream_open_locks",
        [_lock("a:0", "released"), _lock("b:0", "open"), _lock("c:0", "replaced")],
        [
            _unlock_event("d:1", "released"),
            _lock("b:0", "open"),
            _lock("c:0", "new", migration_id=2),
        ],
    ),
}


@pytest.mark.parametrize("order", [1, -1], ids=["in_order", "reversed"])
@pytest.mark.parametrize("job_type", CASES, ids=lambda job_type: job_type.name)
def test_result_matches_reference_after_each_batch_despite_crash(
    spark, sources, warehouse_dir, job_type, order
):
    query_name, *batches = CASES[job_type]
    first_batch, second_batch = batches[::order]
    sources.add("address_labels", [make_label("1", "cex")])
    sources.add("native_prices", [make_price(1, ledger_time(0), "2.5")])

    def run_job():
        job = job_type(Warehouse(spark, sources.dir, warehouse_dir))
        job.start(sources.folder(job.source)).awaitTermination()
        return job

    sources.add(job_type.source, first_batch)
    assert_same_rows(run_job().read(), DuckDbReference(sources.dir).rows(query_name))

    sources.add(job_type.source, second_batch)
    sink_table = {PageIngest: "raw_updates", EventUpsert: "silver_events"}.get(
        job_type, "result"
    )
    with stopping_before_commit(sink_table), pytest.raises(StreamingQueryException):
        run_job()
    assert_same_rows(run_job().read(), DuckDbReference(sources.dir).rows(query_name))

    # A crash before Spark records a completed batch in its commit log causes that batch to replay.
    for commit_file in Path(warehouse_dir).glob("streams/*/progress/commits/*1*"):
        commit_file.unlink()
    assert_same_rows(run_job().read(), DuckDbReference(sources.dir).rows(query_name))


def _run_streaming_job(spark, sources, warehouse_dir, job_type, rows):
    sources.add(job_type.source, rows)
    job = job_type(Warehouse(spark, sources.dir, warehouse_dir))
    job.start(sources.folder(job.source)).awaitTermination()
    return job


def test_single_event_rewrites_one_bucket_without_scanning_history(
    spark, sources, warehouse_dir
):
    initial_events = [event(f"u{i}:0", _changes((f"party{i}", 1))) for i in range(200)]
    table_before = _run_streaming_job(
        spark, sources, warehouse_dir, PartyBalances, initial_events
    ).result

    with unreadable(warehouse_dir, "streams/*/parts"):
        late_event = event(
            "late:0", _changes(("party7", 2)), effective_at=ledger_time(-300)
        )
        table_after = _run_streaming_job(
            spark,
            sources,
            warehouse_dir,
            PartyBalances,
            [late_event, initial_events[0]],
        ).result

    assert (
        len(table_after.changed_after(table_before.version))
        == 1
        < len(table_after.partitions)
    )
    changed_twice_df = table_after.read().filter("changes > 1")
    assert values(changed_twice_df, "party", "net_initial_amount") == [("party7", 3)]


def test_redelivery_reads_only_affected_date_partitions(spark, sources, warehouse_dir):
    daily_updates = [
        update(f"u{day}", make_exercised_event("Old"), time=ledger_time(day))
        for day in range(2)
    ]
    for batch in (daily_updates, [update("u2", time=ledger_time(2))]):
        _run_streaming_job(
            spark, sources, warehouse_dir, EventUpsert, map(delivery, batch)
        )

    with unreadable(warehouse_dir, "**/*_date=2025-10-01"):
        redelivery = delivery(
            update("u1", make_exercised_event("New"), time=ledger_time(3)),
            ledger_time(3),
        )
        job = _run_streaming_job(
            spark, sources, warehouse_dir, EventUpsert, [redelivery]
        )

    assert values(job.warehouse["silver_events"], "update_id", "choice") == [
        ("u0", "Old"),
        ("u1", "New"),
    ]


def test_large_batch_event_ids_are_not_broadcast(spark, sources, warehouse_dir):
    # Use an artificially long ID so a few hundred events reach the byte size of a large batch.
    large_update = update(
        "u" * 2000,
        make_transfer("cex", ("a", 1)),
        *[make_exercised_event("Other")] * 600,
    )
    sources.add("address_labels", [make_label("1", "cex")])
    with patch("ledgerloom.streaming.updates.restate", wraps=restate) as restate_spy:
        job = _run_streaming_job(
            spark, sources, warehouse_dir, ExchangeFlows, [delivery(large_update)]
        )

    _, _, event_ids_df = restate_spy.call_args.args
    assert "Broadcast" not in physical_plan(
        job.read().join(event_ids_df, "event_id", "left_semi")
    )
    assert values(job.read(), "receiver", "direction") == [("a", "withdrawal")]
