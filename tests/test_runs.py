"""Test scheduled runs end to end on the corrupted sample, from ingestion to data quality tests.

A single warehouse is built incrementally: a partial load, a run that fails midway, then a
successful retry. It must match a full refresh of the same input in plain SQL.
"""

from collections import Counter
from collections.abc import Callable
from datetime import datetime
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom import plain_sql
from ledgerloom.plans.catalog import CORE_MODELS, GOVERNANCE_MODELS, MERGED_EVENTS
from ledgerloom.plans.loads import Run
from ledgerloom.plans.runs import (
    RunFailed,
    load_governance,
    run_core_models,
    run_governance_models,
    run_outage_repair,
)
from ledgerloom.plans.tables import HISTORY_END
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality.declared import DECLARED_TESTS, run_declared_tests
from ledgerloom.streaming.replay import stream_warehouse_load
from tests.support.results import DuckDbReference, assert_same_rows, values
from tests.support.sources import SourceTables, read_table_rows
from tests.support.stops import stopping_before_commit

FIRST_BATCH_CUTOFFS = {
    "ledger_events": ("modified_timestamp", datetime(2025, 10, 20)),
    "update_pages": ("landed_at", datetime(2025, 11, 18)),
    "raw_updates": ("inserted_timestamp", datetime.max),
    "address_labels": ("modified_timestamp", datetime(2025, 10, 20)),
    "native_prices": ("modified_timestamp", datetime.max),
    "native_assets": ("modified_timestamp", datetime(2025, 10, 20)),
}

MERGED_EVENTS_SQL = f"""
    SELECT * EXCLUDE (is_new)
    FROM (
        SELECT * RENAME (loaded_at AS modified_timestamp), true AS is_new
        FROM ({plain_sql.statement("silver_events")})
        UNION ALL BY NAME
        SELECT *, false AS is_new FROM ledger_events
    )
    QUALIFY row_number() OVER (
        PARTITION BY event_id, migration_id ORDER BY is_new DESC, update_id DESC
    ) = 1
"""


@pytest.fixture(scope="module")
def built(spark, rough_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("runs")
    sources = SourceTables(base_dir / "sources")
    warehouse_dir = str(base_dir / "warehouse")

    def add_source_batch(is_first_batch: bool) -> None:
        for table, (column, cutoff) in FIRST_BATCH_CUTOFFS.items():
            rows = read_table_rows(rough_dir, table)
            sources.add(
                table, [row for row in rows if (row[column] < cutoff) == is_first_batch]
            )

    def open_warehouse() -> Warehouse:
        return Warehouse(spark, sources.dir, warehouse_dir, as_of=HISTORY_END)

    add_source_batch(is_first_batch=True)
    run_core_models(spark, sources.dir, warehouse_dir, HISTORY_END)
    add_source_batch(is_first_batch=False)
    input_files = sorted(Path(sources.dir).rglob("*"))
    with stopping_before_commit("fact_transfers"), pytest.raises(RunFailed) as exc_info:
        run_core_models(spark, sources.dir, warehouse_dir, HISTORY_END)
    counts_df = run_core_models(spark, sources.dir, warehouse_dir, HISTORY_END)
    load_governance(open_warehouse(), Run(HISTORY_END))

    assert sorted(Path(sources.dir).rglob("*")) == input_files
    return SimpleNamespace(
        source_dir=sources.dir,
        warehouse=open_warehouse(),
        sizes=counts_df,
        crash=exc_info.value,
    )


def _build_full_refresh_reference(
    source_dir: str, ingest_query_name: str
) -> Callable[[str], list[dict]]:
    """Return a lookup of expected rows by model, after appending raw updates and merging events."""
    reference = DuckDbReference(source_dir)
    ingest_sql = plain_sql.statement(ingest_query_name)
    reference.replace(
        "raw_updates", f"FROM raw_updates UNION ALL BY NAME FROM ({ingest_sql})"
    )
    reference.replace("ledger_events", MERGED_EVENTS_SQL)
    table_queries = {
        "raw_updates": "FROM raw_updates",
        MERGED_EVENTS: "SELECT * RENAME (modified_timestamp AS loaded_at) FROM ledger_events",
    }
    return lambda name: (
        reference.query(table_queries[name])
        if name in table_queries
        else reference.rows(name)
    )


@pytest.fixture(scope="module")
def expected(rough_dir):
    return cache(_build_full_refresh_reference(rough_dir, "bronze_updates_ingest"))


@pytest.mark.parametrize(
    "name", [model.name for model in (*CORE_MODELS, *GOVERNANCE_MODELS)]
)
def test_incremental_load_matches_full_refresh(built, expected, name):
    expected_rows = expected(name)
    assert_same_rows(built.warehouse[name].select(*expected_rows[0]), expected_rows)


def test_model_failure_skips_only_downstream_models(built):
    assert list(built.crash.failed) == ["fact_transfers"]
    assert built.crash.skipped == ["ez_token_transfers"]


def test_core_run_reports_all_models_and_does_not_materialize_views(built, expected):
    def get_expected_stats(name: str) -> tuple:
        timestamps = [
            row["effective_at"] for row in expected(name) if row.get("effective_at")
        ]
        return (
            name.replace("merged", "silver"),
            len(expected(name)),
            max(timestamps, default=None),
        )

    assert values(built.sizes) == sorted(
        get_expected_stats(model.name) for model in CORE_MODELS
    )
    assert not list(Path(built.warehouse.folder).glob("ez_*_lifecycle"))
    assert not list(Path(built.warehouse.folder).glob("ez_cex_flows"))


def test_declared_tests_detect_and_store_failing_rows(spark, built, expected):
    results_df = run_declared_tests(spark, built.source_dir, built.warehouse.folder)

    failure_counts = {
        (row.model, row.test_name): row.failures for row in results_df.collect()
    }
    assert len(failure_counts) == sum(map(len, DECLARED_TESTS.values()))
    transfers = expected("fact_transfers")
    checked_counts = dict(values(results_df, "model", "checked_rows"))
    assert checked_counts == {model: len(expected(model)) for model in DECLARED_TESTS}
    null_sender_count = sum(row["sender"] is None for row in transfers)
    assert failure_counts["fact_transfers", "not_null_sender"] == null_sender_count > 0
    assert failure_counts["ez_token_transfers", "accepted_range"] == sum(
        row["amount"] < 0 for row in transfers
    )
    assert failure_counts["fact_transfers", "unique_combination"] == 0
    assert failure_counts["fact_round_opens", "sequential_values"] > 0
    assert values(results_df.select("run_passed").distinct()) == [(False,)]
    stored_failures_df = (
        built.warehouse.table("failures/declared_tests")
        .read()
        .select("model", "test_name")
    )
    assert set(values(stored_failures_df)) == {
        test for test, count in failure_counts.items() if count
    }


def test_select_loads_only_selected_models(spark, sample_dir, warehouse_dir):
    counts_df = run_core_models(spark, sample_dir, warehouse_dir, select=["dim_labels"])

    assert values(counts_df, "model") == [("dim_labels",)]
    assert [table.name for table in Path(warehouse_dir).iterdir()] == ["dim_labels"]
    with pytest.raises(ValueError, match="fact_votes"):
        run_core_models(spark, sample_dir, warehouse_dir, select=["fact_votes"])


def test_governance_runs_match_full_refresh(spark, rough_dir, warehouse_dir):
    counts_df = run_governance_models(spark, rough_dir, warehouse_dir)
    third_run_warehouse = Warehouse(spark, rough_dir, warehouse_dir, as_of=HISTORY_END)
    load_governance(third_run_warehouse, Run())

    partial_reference = DuckDbReference(rough_dir)
    full_reference = DuckDbReference(rough_dir)
    partial_reference.replace(
        "ledger_events", "FROM ledger_events WHERE modified_timestamp < '2025-10-13'"
    )
    names = [model.name for model in GOVERNANCE_MODELS]
    assert values(counts_df) == sorted(
        (n, len(partial_reference.rows(n)), len(full_reference.rows(n))) for n in names
    )
    for name in names:
        expected_rows = full_reference.rows(name)
        assert_same_rows(
            third_run_warehouse[name].select(*expected_rows[0]), expected_rows
        )


@pytest.mark.parametrize(
    ("job", "appended", "time", "count"),
    [
        (run_outage_repair, "bronze_backfill_day", "effective_at", "rows_after"),
        (stream_warehouse_load, "stream_page_ingest", "record_time", "row_count"),
    ],
    ids=["repair", "stream"],
)
def test_backfill_and_streaming_row_counts_match_full_refresh(
    spark, data_root, job, appended, time, count
):
    source_dir = str(data_root / "sf0.001")
    counts_df = job(spark, source_dir)
    get_expected_rows = _build_full_refresh_reference(source_dir, appended)

    actual_counts = {row[:2]: row[count] for row in counts_df.collect() if row[count]}
    assert actual_counts == Counter(
        (model, row[time] and row[time].date())
        for model in {model for model, _ in actual_counts}
        for row in get_expected_rows(model.replace("silver_events", MERGED_EVENTS))
    )
