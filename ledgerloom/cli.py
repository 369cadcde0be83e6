"""The command line that a scheduler calls. A failed load or data test exits with status 1."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from ledgerloom.analytics import reports
from ledgerloom.functions.times import utc_now
from ledgerloom.plans import exports, ingest, runs, tables
from ledgerloom.plans.loads import Run
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality import audits, declared
from ledgerloom.session import build_session
from ledgerloom.sources import pages, registered_files, status
from ledgerloom.streaming.locks import OpenLocks
from ledgerloom.streaming.totals import HourlyVolume, PartyBalances, ValidatorSessions
from ledgerloom.streaming.updates import (
    EventUpsert,
    ExchangeFlows,
    PageIngest,
    WarehouseLoad,
)

log = logging.getLogger(__name__)

STREAM_JOBS = {
    job.name: job
    for job in (
        PageIngest,
        WarehouseLoad,
        EventUpsert,
        ExchangeFlows,
        HourlyVolume,
        PartyBalances,
        ValidatorSessions,
        OpenLocks,
    )
}


def discover_entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the modules that need only a session and a source folder."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and required(function) == ["spark", "source_dir"]
    }


QUERIES = discover_entry_points(
    tables, reports, audits, pages, registered_files, status
)


def _ingest(warehouse: Warehouse, options: Namespace) -> bool:
    """Append the updates of newly landed pages to the raw log."""
    ingest.ingest(warehouse, options.landing_dir)
    return True


def _backfill(warehouse: Warehouse, options: Namespace) -> bool:
    """Append the missing updates of one day to the raw log."""
    ingest.backfill(
        warehouse, options.day, options.start_migration, options.landing_dir
    )
    return True


def _repair(warehouse: Warehouse, options: Namespace) -> bool:
    """Backfill one day and carry it through the tables, showing the dates that change."""
    days = runs.repair_outage(
        warehouse, options.day, options.start_migration, options.landing_dir
    )
    _write_or_show(days.filter("rows_before <> rows_after"), options.output)
    return True


def _export(warehouse: Warehouse, options: Namespace) -> bool:
    """Store what the public views have loaded since their marks, and log the next marks."""
    exports.export_views(
        warehouse, {view: _utc_time(time) for view, time in options.mark}
    )
    return True


def _load(warehouse: Warehouse, options: Namespace) -> bool:
    """Bring a group of tables up to date."""
    run = Run(options.as_of, options.full_refresh)
    try:
        if options.group == "core":
            runs.load_core(warehouse, run, options.select, options.landing_dir)
        else:
            runs.load_governance(warehouse, run, options.select)
    except runs.RunFailed as failure:
        log.error("%s", failure)
        return False
    return True


def _test(warehouse: Warehouse, options: Namespace) -> bool:
    """Run the declared data tests on the stored tables."""
    findings = declared.check_warehouse(warehouse, options.scope_hours, options.select)
    for test in (
        findings.results.filter("NOT passed").orderBy("model", "test_name").collect()
    ):
        log.error("%s: %s has %d failures", test.model, test.test_name, test.failures)
    return findings.passed


def _stream(warehouse: Warehouse, options: Namespace) -> bool:
    """Run a streaming job over a folder of arriving files."""
    job = STREAM_JOBS[options.job](warehouse)
    job.start(options.inbox, interval=options.interval).awaitTermination()
    return True


def _query(warehouse: Warehouse, options: Namespace) -> bool:
    """Run one model, report or audit, and write or preview its result."""
    query = QUERIES[options.name]
    accepted = inspect.signature(query).parameters
    arguments = {
        name: value for name, value in vars(options).items() if name in accepted
    }
    _write_or_show(query(warehouse.spark, **arguments), options.output)
    return True


def _sql(warehouse: Warehouse, options: Namespace) -> bool:
    """Run Spark SQL over the models, and write or preview its result."""
    _write_or_show(warehouse.sql(options.statement), options.output)
    return True


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        name: str, action: Callable[[Warehouse, Namespace], bool]
    ) -> ArgumentParser:
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        options.add_argument(
            "--source", dest="source_dir", required=True, help="input tables"
        )
        options.add_argument(
            "--warehouse", dest="warehouse_dir", required=True, help="outputs"
        )
        options.add_argument(
            "--as-of", type=_utc_time, default=utc_now(), help="time of the run"
        )
        options.add_argument(
            "--master", help="for example local[8]; not needed with spark-submit"
        )
        return options

    resume = command("ingest", _ingest)
    backfill = command("backfill", _backfill)
    repair = command("repair", _repair)
    for fills_day in (backfill, repair):
        fills_day.add_argument("--day", type=date.fromisoformat, required=True)
        fills_day.add_argument("--start-migration", type=int, required=True)

    export = command("export", _export)
    export.add_argument(
        "--mark", nargs=2, action="append", default=[], metavar=("VIEW", "TIME")
    )

    load = command("load", _load)
    load.add_argument("group", choices=["core", "governance"])
    load.add_argument("--select", nargs="+", metavar="MODEL")
    load.add_argument("--full-refresh", action="store_true")

    test = command("test", _test)
    test.add_argument(
        "--select", nargs="+", choices=declared.DECLARED_TESTS, metavar="MODEL"
    )
    test.add_argument(
        "--scope-hours", type=int, help="test only the rows written this recently"
    )

    stream = command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--inbox", required=True, help="where the Parquet files arrive")
    stream.add_argument(
        "--interval", help="keep watching, for example every '1 minute'"
    )

    query = command("query", _query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )

    sql = command("sql", _sql)
    sql.add_argument("statement")

    for has_result in (query, sql, repair):
        has_result.add_argument(
            "--output", help="a new folder for the result as Parquet"
        )
    for reads_pages in (resume, backfill, repair, load, query):
        reads_pages.add_argument(
            "--landing", dest="landing_dir", help="read pages from here"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = build_session(options.master)
    warehouse = Warehouse(
        spark, options.source_dir, options.warehouse_dir, as_of=options.as_of
    )
    return 0 if options.action(warehouse, options) else 1
