"""Test ingestion of landed pages into the raw log. The malformed responses are synthetic."""

from datetime import date

import pytest

from ledgerloom.plans.ingest import INITIAL_CURSOR, QUARANTINE, backfill, ingest
from ledgerloom.plans.tables import silver_updates
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.landing import read_landing, write_landing
from ledgerloom.sources.pages import Cursor
from ledgerloom.sources.tables import read_source
from tests.support.ledger import ledger_time, delivery, make_page, update
from tests.support.results import assert_same_rows, values
from tests.support.stops import SimulatedCrash, stopping_before_commit


@pytest.fixture
def open_warehouse(spark, sources, warehouse_dir):
    return lambda: Warehouse(spark, sources.dir, warehouse_dir)


def test_pages_round_trip_through_landing_directory(spark, sources, tmp_path):
    file_names = [
        "updates/20251001/a_01.json",
        "../_up + 100%2F.json.gz",
        ".é😀 [*]:?#",
        "",
    ]
    responses = [[update("u")], None, "", '<html>\n"502"\\']
    pages = [
        make_page(
            file_name,
            response,
            partition_key=20251001 + i % 2,
            landed_at=ledger_time(microseconds=i),
        )
        for i, (file_name, response) in enumerate(
            zip(file_names, responses, strict=True)
        )
    ]
    sources.add("update_pages", pages)
    archive_df = read_source(spark, sources.dir, "update_pages")
    landing_dir = str(tmp_path / "a landing")

    write_landing(archive_df, landing_dir)

    assert_same_rows(read_landing(spark, landing_dir), archive_df)
    assert (
        len(read_landing(spark, landing_dir, days=[20251002, 20251003]).inputFiles())
        == 2
    )
    assert read_landing(spark, landing_dir, days=[]).dtypes == archive_df.dtypes


def test_ingest_resumes_with_one_minute_lookback_and_compares_migration_first(
    sources, open_warehouse
):
    existing_updates = [
        update("old", migration_id=2, time=ledger_time(0)),
        update("last", time=ledger_time(minutes=10)),
    ]
    sources.add("raw_updates", map(delivery, existing_updates))
    fetched_updates = [
        update("at-cursor", migration_id=2, time=ledger_time(minutes=9)),
        update(
            "in-overlap", migration_id=2, time=ledger_time(minutes=9, microseconds=1)
        ),
        update("old-migration", migration_id=1, time=ledger_time(minutes=30)),
        update("new-migration", migration_id=3, time=ledger_time(minutes=-5)),
        update("newest", migration_id=2, time=ledger_time(minutes=20)),
    ]
    sources.add("update_pages", [make_page("p", fetched_updates)])

    result = ingest(open_warehouse())

    assert values(result.rows, "page_position", "update_id") == [
        (1, "in-overlap"),
        (3, "new-migration"),
        (4, "newest"),
    ]
    assert result.cursor == Cursor(2, ledger_time(minutes=9))
    assert result.next_cursor == Cursor(3, ledger_time(minutes=19))
    assert open_warehouse()["raw_updates"].count() == 5


def test_ingest_appends_each_record_exactly_once_after_crash_and_retry(
    sources, open_warehouse
):
    records = [update("u"), None, update("v") | {"record_time": "soon"}]
    pages = [
        make_page("a", records),
        make_page("cut", '{"transactions": [{'),
        make_page("error", "{}"),
    ]
    sources.add("update_pages", [*pages, make_page("null", None), make_page("end", [])])

    with stopping_before_commit("raw_updates"), pytest.raises(SimulatedCrash):
        ingest(open_warehouse())
    assert open_warehouse()["raw_updates"].isEmpty()
    assert ingest(open_warehouse()).cursor == INITIAL_CURSOR
    sources.add("update_pages", [make_page("b", [update("u")])])
    assert values(ingest(open_warehouse()).rows, "file_name") == [("b",)]

    assert values(open_warehouse()["raw_updates"], "file_name") == [("a",), ("b",)]
    quarantine_df = open_warehouse().table(QUARANTINE).read()
    assert values(quarantine_df, "file_name", "page_position", "fault") == [
        ("a", 1, "unusable_update_id"),
        ("a", 2, "unusable_record_time"),
        ("cut", None, "unparsable_response"),
        ("error", None, "no_transactions"),
        ("null", None, "empty_response"),
    ]


@pytest.mark.parametrize("from_folder", [True, False], ids=["landing", "archive"])
def test_page_is_ingested_once_regardless_of_landing_time_and_never_reread(
    spark, sources, open_warehouse, tmp_path, from_folder
):
    landing_dir = tmp_path / "landing"

    def land_and_ingest(*pages: dict) -> list[tuple]:
        archive_path = sources.add("update_pages", pages)
        write_landing(spark.read.parquet(archive_path), str(landing_dir))
        result = ingest(open_warehouse(), str(landing_dir) if from_folder else None)
        for file in landing_dir.glob("*/*.json"):
            file.write_text("would fail the run if it were read")
        return values(result.rows, "update_id")

    future_dated_page = make_page("bad", "<html>", landed_at=ledger_time(30))
    first_page = make_page("first", [update("u")], landed_at=ledger_time(5))
    assert land_and_ingest(first_page, future_dated_page, make_page("end", [])) == [
        ("u",)
    ]
    assert land_and_ingest(
        make_page(
            "days late", [update("v", time=ledger_time(1))], landed_at=ledger_time(1)
        )
    ) == [("v",)]
    assert land_and_ingest() == []


def test_single_day_backfill_is_idempotent_and_propagates_downstream(
    spark, sources, warehouse_dir, open_warehouse
):
    morning_update = update("morning", time=ledger_time(hours=7))
    later_update = update("later", time=ledger_time(9))
    sources.add(
        "raw_updates",
        [delivery(morning_update), delivery(later_update, loaded_at=ledger_time(9))],
    )
    fetched_updates = [
        morning_update,
        update("noon", time=ledger_time(hours=12)),
        update("next-day", time=ledger_time(1)),
    ]
    sources.add(
        "update_pages", [make_page("p", fetched_updates, landed_at=ledger_time(2))]
    )
    silver_updates(spark, sources.dir, warehouse_dir)

    def run_backfill():
        return backfill(open_warehouse(), date(2025, 10, 1), 1).rows

    assert values(run_backfill(), "update_id") == [("noon",)]
    assert run_backfill().isEmpty()
    silver_df = silver_updates(spark, sources.dir, warehouse_dir)
    assert values(silver_df, "update_id") == [("later",), ("morning",), ("noon",)]
