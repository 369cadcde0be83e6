"""Test jobs that share a warehouse, using a synthetic ledger and hand-written expected results."""

from hashlib import md5

import pytest

from ledgerloom.plans import tables
from ledgerloom.plans.runs import (
    RunFailed,
    run_core_models,
    run_governance_models,
    run_outage_repair,
)
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.streaming.replay import stream_warehouse_load
from tests.support.ledger import (
    ledger_time,
    delivery,
    event,
    make_exercised_event,
    make_page,
    make_transfer,
    update,
)
from tests.support.results import assert_same_rows, values
from tests.support.stops import stopping_before_commit, unreadable

TRANSFER_PAYLOAD = make_transfer("a", ("b", 1))
REPORT_ACTIVE_PAYLOAD = make_exercised_event("ValidatorLicense_ReportActive")


@pytest.mark.parametrize("query", [tables.silver_events, tables.fact_events])
def test_query_function_matches_sql_table_of_same_name(spark, data_root, query):
    source_dir = str(data_root / "sf0.001")
    query_df = query(spark, source_dir)
    sql_df = Warehouse(spark, source_dir).sql(f"SELECT * FROM {query.__name__}")
    assert_same_rows(sql_df.select(*query_df.columns), query_df)


def test_governance_runs_respect_cutoff_after_core_run(spark, sources, warehouse_dir):
    reports = [
        event("u:0", REPORT_ACTIVE_PAYLOAD),
        event("v:0", REPORT_ACTIVE_PAYLOAD, modified_timestamp=ledger_time(12)),
    ]
    sources.add("ledger_events", reports)
    sources.add("raw_updates", [delivery(update("w", REPORT_ACTIVE_PAYLOAD))])
    run_core_models(spark, sources.dir, warehouse_dir, select=["silver_events"])

    counts_df = run_governance_models(
        spark, sources.dir, warehouse_dir, refresh_before=ledger_time(12)
    )

    assert values(counts_df.filter("rows_after_second > 0")) == [
        ("fact_validator_activity", 1, 2)
    ]


def test_outage_repair_recovers_from_crash_and_touches_only_target_date(
    spark, sources, warehouse_dir
):
    existing_updates = [
        update("eve", TRANSFER_PAYLOAD),
        update("dawn", TRANSFER_PAYLOAD, time=ledger_time(1)),
    ]
    sources.add(
        "raw_updates",
        [
            delivery(ledger_update, loaded_at=ledger_time(9))
            for ledger_update in existing_updates
        ],
    )
    missed_updates = [
        update("noon", TRANSFER_PAYLOAD, REPORT_ACTIVE_PAYLOAD, time=ledger_time(1.5))
    ]
    missed_updates += [
        update("dawn", TRANSFER_PAYLOAD, migration_id=2, time=ledger_time(1.6))
    ]
    sources.add(
        "update_pages", [make_page("p", missed_updates, landed_at=ledger_time(2))]
    )
    previous_date = ledger_time(0).date()
    outage_date = ledger_time(1).date()

    def run_repair():
        return run_outage_repair(spark, sources.dir, warehouse_dir, outage_date, 1)

    with stopping_before_commit("fact_votes"), pytest.raises(RunFailed):
        run_repair()
    with unreadable(warehouse_dir, "fact_*/*/effective_date=2025-10-01"):
        counts_df = run_repair()

    assert values(counts_df.filter("model RLIKE 'fact_transfers|activity|events'")) == [
        ("fact_transfers", previous_date, 1, 1),
        ("fact_transfers", outage_date, 1, 2),
        ("fact_validator_activity", outage_date, 0, 1),
        ("silver_events", previous_date, 1, 1),
        ("silver_events", outage_date, 1, 4),
    ]
    transfers_df = Warehouse(spark, sources.dir, warehouse_dir)["fact_transfers"]
    updated_df = transfers_df.filter("inserted_timestamp < modified_timestamp")
    assert values(updated_df, "update_id", "migration_id") == [("dawn", 2)]
    assert run_repair().filter("rows_before <> rows_after").isEmpty()


def test_streaming_loads_late_arriving_pages_into_fact_tables(
    spark, sources, warehouse_dir
):
    sources.add(
        "raw_updates",
        [
            delivery(
                update("taken-back", TRANSFER_PAYLOAD, time=ledger_time(5)),
                ledger_time(5),
            )
        ],
    )
    sources.add(
        "update_pages",
        [
            make_page(
                "late",
                [update("old", TRANSFER_PAYLOAD), update("old", TRANSFER_PAYLOAD)],
            )
        ],
    )
    sources.add(
        "update_pages",
        [
            make_page(
                "new",
                [update("taken-back", time=ledger_time(5))],
                landed_at=ledger_time(6),
            )
        ],
    )

    counts_df = stream_warehouse_load(spark, sources.dir, warehouse_dir)

    assert values(counts_df.filter("model RLIKE 'transfers|updates'")) == [
        ("ez_token_transfers", ledger_time(0).date(), 1, 1, ledger_time(0)),
        ("fact_transfers", ledger_time(0).date(), 1, 1, ledger_time(0)),
        ("raw_updates", ledger_time(0).date(), 2, 1, None),
        ("raw_updates", ledger_time(5).date(), 2, 1, None),
        ("silver_updates", ledger_time(0).date(), 1, 1, ledger_time(0)),
        ("silver_updates", ledger_time(5).date(), 1, 1, ledger_time(5)),
    ]
