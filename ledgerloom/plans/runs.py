"""Orchestration of multi-table runs: core loads, governance loads and outage repair."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import utc_now
from ledgerloom.operators.keyed import union_all
from ledgerloom.plans.catalog import (
    CORE_MODELS,
    EVENTS,
    GOVERNANCE_MODELS,
    MERGED_EVENTS,
    MODELS,
    RAW_LOG,
    IncrementalStrategy,
    Model,
    View,
)
from ledgerloom.plans.ingest import backfill, ingest
from ledgerloom.plans.loads import Loader, Run
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.session import ModelPool

log = logging.getLogger(__name__)


class RunFailed(Exception):
    """Raised when some tables fail to load. Completed loads persist, so a rerun can resume."""

    def __init__(self, failed: Mapping[str, BaseException], skipped: Sequence[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def load_core(
    warehouse: Warehouse,
    run: Run,
    select: Collection[str] | None = None,
    landing_dir: str | None = None,
) -> None:
    """Ingest new pages and load the core tables, or run only the steps named in `select`."""
    ingestion_steps = {RAW_LOG: partial(ingest, warehouse, landing_dir)}
    _load_model_group(warehouse, run, CORE_MODELS, select, ingestion_steps)


def load_governance(
    warehouse: Warehouse, run: Run, select: Collection[str] | None = None
) -> None:
    """Load the governance tables, or only those named in `select`."""
    _load_model_group(warehouse, run, GOVERNANCE_MODELS, select, {})


def load_all_models(
    warehouse: Warehouse, run: Run, select: Collection[str] | None = None
) -> None:
    """Load the core and governance tables, or those in `select`, without ingesting new pages."""
    _load_model_group(warehouse, run, (*CORE_MODELS, *GOVERNANCE_MODELS), select, {})


def ledger_tables(*groups: Sequence[Model | View]) -> list[str]:
    """Return the names of the materialized models in `groups` that derive from ledger updates."""
    materialized = (
        model for group in groups for model in group if isinstance(model, Model)
    )
    return [
        model.name
        for model in materialized
        if model.increment is IncrementalStrategy.UPDATES
    ]


def step_name(table_name: str) -> str:
    """Return the name used for a table's load step in run reports."""
    return "silver_events" if table_name == MERGED_EVENTS else table_name


def _load_model_group(
    warehouse: Warehouse,
    run: Run,
    group: Sequence[Model | View],
    select: Collection[str] | None,
    initial_steps: Mapping[str, Callable[[], object]],
) -> None:
    loader = Loader(warehouse, run)
    steps = dict(initial_steps) | {
        model.name: partial(loader.load, model)
        for model in group
        if isinstance(model, Model)
    }
    if select is not None:
        if unknown := set(select) - steps.keys() - {model.name for model in group}:
            raise ValueError(f"not in this group: {', '.join(sorted(unknown))}")
        steps = {name: step for name, step in steps.items() if name in select}
    _run_steps(warehouse.spark, steps)


def _upstream_dependencies(name: str) -> set[str]:
    """Return a model's direct and transitive dependencies."""
    declared_inputs = MODELS[name].inputs if name in MODELS else ()
    direct_deps = {
        MERGED_EVENTS if source == EVENTS else source for source in declared_inputs
    }
    return direct_deps.union(*map(_upstream_dependencies, direct_deps))


def _run_steps(spark: SparkSession, steps: Mapping[str, Callable[[], object]]) -> None:
    """Run steps concurrently, starting each one after its upstream steps have succeeded."""

    def run_step(name: str, upstream_futures: Sequence[Future]) -> bool:
        if not all(
            future.exception() is None and future.result()
            for future in upstream_futures
        ):
            log.warning("skipping %s, because one of its inputs was not loaded", name)
            return False
        steps[name]()
        log.info("loaded %s", name)
        return True

    futures: dict[str, Future] = {}
    with ModelPool(spark) as pool:
        for name in steps:
            upstream_futures = [
                futures[source]
                for source in _upstream_dependencies(name)
                if source in futures
            ]
            futures[name] = pool.submit(run_step, name, upstream_futures)

    failed = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in failed.items():
        log.error("could not load %s", name, exc_info=error)
    if failed:
        skipped = [
            name
            for name in futures
            if name not in failed and not futures[name].result()
        ]
        raise RunFailed(failed, skipped) from next(iter(failed.values()))


def model_sizes(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Return each model's row count and latest `effective_at` (null if it has no such column)."""

    def compute_stats(name: str) -> DataFrame:
        df = warehouse[name]
        effective_at = "effective_at" if "effective_at" in df.columns else "NULL"
        return df.selectExpr(
            f"'{step_name(name)}' AS model",
            "count(*) AS row_count",
            f"max(CAST({effective_at} AS timestamp_ntz)) AS latest_effective_at",
        )

    with ModelPool(warehouse.spark) as pool:
        return union_all(pool.map(compute_stats, names))


def run_core_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime | None = None,
    select: Sequence[str] | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Ingest landed pages into the raw log, then load the event, core, label and price tables.

    Returns the size of each model after the run. A full refresh rebuilds the models but keeps the
    raw log. The run is idempotent: rerunning, even after an interruption, never loses or
    duplicates rows.
    """
    run = Run(run_time or utc_now(), full_refresh)
    warehouse = Warehouse(spark, source_dir, warehouse_dir, as_of=run.time)
    tables_by_step = {step_name(model.name): model.name for model in CORE_MODELS}
    selected = select and [tables_by_step.get(name, name) for name in select]
    load_core(warehouse, run, selected)
    return model_sizes(warehouse, selected or list(tables_by_step.values()))


def run_governance_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    refresh_before: datetime = datetime(2025, 10, 13),
) -> DataFrame:
    """Rebuild governance tables from events loaded before `refresh_before`, then merge the rest.

    Both runs read `ledger_events`, even if the warehouse has a merged events table. Returns each
    model's row count after each run.
    """
    names = [model.name for model in GOVERNANCE_MODELS]

    def load_and_count(run: Run, warehouse: Warehouse, count_column: str) -> DataFrame:
        load_governance(warehouse, run)
        return model_sizes(warehouse, names).select(
            "model", F.col("row_count").alias(count_column)
        )

    cutoff_warehouse = Warehouse(
        spark, source_dir, warehouse_dir, events_before=refresh_before
    )
    initial_counts = load_and_count(
        Run(full_refresh=True), cutoff_warehouse, "rows_after_first"
    )
    full_warehouse = Warehouse(
        spark, source_dir, cutoff_warehouse.folder, merged_events=False
    )
    return initial_counts.join(
        load_and_count(Run(), full_warehouse, "rows_after_second"), "model"
    )


def repair_outage(
    warehouse: Warehouse,
    day: date,
    start_migration: int,
    landing_dir: str | None = None,
) -> DataFrame:
    """Backfill one day and propagate it to every table derived from updates and events.

    Missing or stale tables are loaded first. Returns each table's row count per effective date,
    before and after the repair.
    """
    tables = ledger_tables(CORE_MODELS, GOVERNANCE_MODELS)

    def load_and_read_dates(is_repaired: bool) -> DataFrame:
        load_all_models(warehouse, Run(), tables)
        return union_all(
            warehouse[name].selectExpr(
                f"'{step_name(name)}' AS model",
                "effective_date",
                f"{is_repaired} AS is_repaired",
            )
            for name in tables
        )

    dates_before_repair = load_and_read_dates(False)
    backfill(warehouse, day, start_migration, landing_dir)
    return (
        dates_before_repair.union(load_and_read_dates(True))
        .groupBy("model", "effective_date")
        .agg(
            F.expr("count_if(NOT is_repaired) AS rows_before"),
            F.expr("count_if(is_repaired) AS rows_after"),
        )
    )


def run_outage_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = date(2025, 11, 5),
    start_migration: int = 3,
) -> DataFrame:
    """Repair an outage from the page archive. Repairing the same day again is a no-op."""
    return repair_outage(
        Warehouse(spark, source_dir, warehouse_dir), day, start_migration
    )
