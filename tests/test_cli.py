"""End-to-end CLI tests that follow a typical operator workflow."""

import shlex

import pytest

from ledgerloom import cli
from ledgerloom.plans.warehouse import Warehouse
from tests.support.ledger import ledger_time, to_iso, make_page, make_transfer, update
from tests.support.results import values
from tests.support.stops import stopping_before_commit


@pytest.fixture
def command(spark, sources, warehouse_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    common_args = [
        "--source",
        sources.dir,
        "--warehouse",
        warehouse_dir,
        "--as-of",
        to_iso(ledger_time(hours=6)),
    ]
    return lambda command_line: cli.main([*shlex.split(command_line), *common_args])


def test_load_test_and_query_commands(spark, sources, command, tmp_path):
    load_command = "load core --select raw_updates merged_events fact_transfers"
    sources.add(
        "update_pages", [make_page("a", [update("u", make_transfer("a", ("b", 2)))])]
    )
    assert command("test") == 1, "nothing is stored yet"
    assert command(load_command) == 0
    assert command("test --select fact_transfers") == 0
    assert command("test --select fact_votes") == 1

    null_sender_update = update(
        "v", make_transfer(None, ("b", 3)), time=ledger_time(hours=1)
    )
    sources.add("update_pages", [make_page("b", [null_sender_update])])
    with stopping_before_commit("raw_updates"):
        assert command(load_command) == 1
    assert command(load_command) == 0
    assert command("test --select fact_transfers") == 1

    assert command(f"query daily_transfer_volume --output {tmp_path}/volume") == 0
    assert values(spark.read.parquet(f"{tmp_path}/volume"), "transfers", "amount") == [
        (2, 5)
    ]
    assert (
        command(
            f"sql 'SELECT max(sender) FROM ez_token_transfers' --output {tmp_path}/sql"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/sql").collect() == [("a",)]


def test_backfill_ingest_and_stream_commands(spark, sources, warehouse_dir, command):
    sources.add(
        "update_pages",
        [
            make_page(
                "a",
                [
                    update("u", time=ledger_time(0.5)),
                    update("v", time=ledger_time(1.5)),
                ],
            )
        ],
    )

    def read_update_ids(table_name: str) -> list[tuple]:
        return values(
            Warehouse(spark, sources.dir, warehouse_dir).table(table_name).read(),
            "update_id",
        )

    assert command("backfill --day 2025-10-01 --start-migration 1") == 0
    assert read_update_ids("raw_updates") == [("u",)]
    assert command("ingest") == 0
    assert read_update_ids("raw_updates") == [("u",), ("v",)]
    sources.add("update_pages", [make_page("late", [update("before-cursor")])])
    assert command(f"stream page_ingest --inbox {sources.folder('update_pages')}") == 0
    assert read_update_ids("raw_updates") == [("before-cursor",), ("u",), ("v",)]
