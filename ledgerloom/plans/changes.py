"""Detect the ledger updates that changed since a table's last load, and the dates they affect.

Rows enter the warehouse through three sources ("inlets"): the input tables `raw_updates` and
`ledger_events`, in load time order, and ingestion commits, whose rows may have any load time. A
table's watermarks record each inlet's version, so that unchanged inlets are skipped, and its latest
load time. A downstream table inherits the watermarks of its upstream table, so it never skips rows
that the upstream table has not loaded yet.

The inlets retain every version of an update. Their rows for the changed updates therefore identify
every date partition that can contain those updates in any table, and all others are pruned.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from datetime import datetime, timedelta
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.models.updates import effective_times
from ledgerloom.operators.keyed import bloom_semi_join, materialize_keys, union_all
from ledgerloom.operators.scans import scan_with_pruning, scan_by_keys
from ledgerloom.plans.catalog import MERGED_EVENTS, MODELS, RAW_LOG, Model
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.storage.layout import BY_EFFECTIVE_DATE
from ledgerloom.storage.scratch import checkpoint, materialize
from ledgerloom.storage.table import Watermarks

# Rows of the raw log can become visible this long after their load time.
RAW_LOOK_BACK = timedelta(minutes=5)

_INGESTED = "ingested"
_LOAD_TIME_COLUMNS = {
    RAW_LOG: "inserted_timestamp",
    _INGESTED: "inserted_timestamp",
    "ledger_events": "modified_timestamp",
}
_VERSION_KEY_TEMPLATE = "{}_version"


def compute_watermark(df: DataFrame, time_col: str) -> datetime | None:
    """Return the latest timestamp in `time_col`."""
    return df.agg(F.max(time_col)).first()[0]


def build_time_watermark(name: str, df: DataFrame, time_col: str) -> Watermarks:
    """Build the watermark entry that a table stores for an input. An empty input yields no entry."""
    latest = compute_watermark(df, time_col)
    return {} if latest is None else {name: latest.isoformat()}


def get_time_watermark(watermarks: Watermarks, name: str) -> datetime | None:
    """Return the timestamp recorded by `build_time_watermark`, if any."""
    return datetime.fromisoformat(watermarks[name]) if name in watermarks else None


def loaded_since(
    df: DataFrame,
    time_col: str,
    watermark: datetime | None,
    look_back: timedelta = timedelta(0),
) -> DataFrame:
    """Return rows loaded at or after `watermark - look_back`, or all rows if it is not set."""
    return (
        df
        if watermark is None
        else df.filter(F.col(time_col) >= timestamp_literal(watermark - look_back))
    )


def scan_loaded_since(
    scan_df: DataFrame,
    time_col: str,
    watermark: datetime | None,
    look_back: timedelta = timedelta(0),
) -> DataFrame:
    """Apply `loaded_since` to a file scan without reading payloads from older files."""
    if watermark is None:
        return scan_df
    return scan_with_pruning(
        scan_df, lambda df: loaded_since(df, time_col, watermark, look_back)
    )


def loaded_after(df: DataFrame, time_col: str, watermark: datetime | None) -> DataFrame:
    """Return rows loaded strictly after the watermark, or all rows if it is not set."""
    return (
        df
        if watermark is None
        else df.filter(F.col(time_col) > timestamp_literal(watermark))
    )


@dataclass(frozen=True)
class Batch:
    """The ids of changed `updates`, the date partitions they affect, and a model's inputs.

    The inputs also include previously loaded rows of those updates. An event is therefore processed
    together with its replays and the events it joins to, even if they were loaded weeks apart.
    """

    updates: DataFrame
    dates: set[str]
    inputs: list[DataFrame]


@dataclass(frozen=True)
class _IncrementalRange:
    """The range to read from an inlet: since a load time or, for ingested rows, after a commit."""

    inlet: str
    since: datetime | None = None
    after_version: int = 0


class ChangeTracker:
    """Track watermarks and changed updates for one run. Models at equal watermarks share results."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._results: dict[tuple, Any] = {}
        self._lock = RLock()

    def reach(self, model: Model, watermarks: Watermarks) -> Watermarks:
        """Return the entries to merge into `watermarks` once `model` has caught up with its inputs."""
        new_watermarks = {}
        for name in map(self._warehouse.resolve, model.inputs):
            if name not in MODELS:
                for inlet in self._inlets(name):
                    new_watermarks |= self._marks_of_inlet(inlet, watermarks)
            elif self._warehouse.is_stored(name):
                new_watermarks |= self._warehouse.table(name).marks
                if name == MERGED_EVENTS:
                    new_watermarks[_VERSION_KEY_TEMPLATE.format(name)] = (
                        self._warehouse.table(name).version
                    )
            else:
                new_watermarks |= self.reach(MODELS[name], watermarks)
        return new_watermarks

    def since(self, model: Model, watermarks: Watermarks) -> Batch | None:
        """Return the batch that `model` must reprocess given its watermarks, or None if up to date."""
        sources = self._ledger_sources(model.name)
        inlets = [inlet for source in sources for inlet in self._inlets(source)]
        read_ranges = {self._new_tail(inlet, watermarks) for inlet in inlets} - {None}
        if model.look_back and self._lookups_changed(model, watermarks):
            load_times = {
                inlet: get_time_watermark(watermarks, inlet) for inlet in inlets
            }
            read_ranges |= {
                _IncrementalRange(inlet, time - model.look_back)
                for inlet, time in load_times.items()
                if time
            }
        if not (read_ranges := frozenset(read_ranges)):
            return None

        dates = set().union(
            *(self._once(self._dates, source, read_ranges) for source in sources)
        )
        inputs = [
            self._input(name, read_ranges, frozenset(dates)) for name in model.inputs
        ]
        merged_version_key = _VERSION_KEY_TEMPLATE.format(MERGED_EVENTS)
        if merged_version_key in self.reach(model, watermarks):
            # In the merged events, an update can also overwrite another update's event on any date.
            merged_table = self._warehouse.table(MERGED_EVENTS)
            dates |= merged_table.changed_after(watermarks.get(merged_version_key, 0))
        return Batch(self._once(self._updates, read_ranges), dates, inputs)

    def _once(self, compute: Callable[..., Any], *args: Hashable) -> Any:
        with self._lock:
            if (cache_key := (compute, args)) not in self._results:
                self._results[cache_key] = compute(*args)
            return self._results[cache_key]

    def _ledger_sources(self, name: str) -> set[str]:
        """Return the ledger sources (raw log, `ledger_events`) in a source's or model's lineage."""
        name = self._warehouse.resolve(name)
        if name in MODELS:
            return set().union(*map(self._ledger_sources, MODELS[name].inputs))
        return {name} & _LOAD_TIME_COLUMNS.keys()

    def _inlets(self, source: str) -> list[str]:
        return [source, _INGESTED] if self._warehouse.is_stored(source) else [source]

    def _state(self, inlet: str) -> str | int:
        if inlet == _INGESTED:
            return self._warehouse.table(RAW_LOG).version
        return self._warehouse.source_state(inlet)

    def _new_tail(self, inlet: str, watermarks: Watermarks) -> _IncrementalRange | None:
        last_version = watermarks.get(_VERSION_KEY_TEMPLATE.format(inlet))
        if inlet not in _LOAD_TIME_COLUMNS or last_version == self._state(inlet):
            return None
        if inlet == _INGESTED:
            changed_partitions = self._warehouse.table(RAW_LOG).changed_after(
                last_version or 0
            )
            return (
                _IncrementalRange(inlet, after_version=last_version or 0)
                if changed_partitions
                else None
            )
        watermark = get_time_watermark(watermarks, inlet)
        return _IncrementalRange(
            inlet,
            watermark - RAW_LOOK_BACK if watermark and inlet == RAW_LOG else watermark,
        )

    def _marks_of_inlet(self, inlet: str, watermarks: Watermarks) -> Watermarks:
        new_watermarks = {_VERSION_KEY_TEMPLATE.format(inlet): self._state(inlet)}
        read_range = self._new_tail(inlet, watermarks)
        if latest := read_range and self._once(self._latest_load, read_range):
            new_watermarks[inlet] = max(
                latest, get_time_watermark(watermarks, inlet) or latest
            ).isoformat()
        return new_watermarks

    def _lookups_changed(self, model: Model, watermarks: Watermarks) -> bool:
        changed_watermarks = self.reach(model, watermarks).items() - watermarks.items()
        return any(
            not name.startswith((*_LOAD_TIME_COLUMNS, MERGED_EVENTS))
            for name, _ in changed_watermarks
        )

    def _arrivals(self, read_range: _IncrementalRange) -> DataFrame:
        """Return `update_id` and `loaded_at` for the rows in a range, scanning load times once."""
        if read_range.inlet == _INGESTED:
            df = self._warehouse.table(RAW_LOG).written_after(read_range.after_version)
        else:
            df = self._warehouse.source(read_range.inlet)
        df = df.select(
            "update_id", F.col(_LOAD_TIME_COLUMNS[read_range.inlet]).alias("loaded_at")
        )
        return (
            checkpoint(loaded_since(df, "loaded_at", read_range.since))
            if read_range.since
            else df
        )

    def _latest_load(self, read_range: _IncrementalRange) -> datetime | None:
        return compute_watermark(self._once(self._arrivals, read_range), "loaded_at")

    def _updates(self, read_ranges: frozenset[_IncrementalRange]) -> DataFrame:
        new_rows_df = union_all(
            self._once(self._arrivals, read_range) for read_range in read_ranges
        )
        return materialize_keys(new_rows_df.select("update_id"))

    def _versions(
        self, source: str, read_ranges: frozenset[_IncrementalRange]
    ) -> DataFrame:
        """Return all of a source's rows, old and new, for the changed updates."""
        update_ids_df = self._once(self._updates, read_ranges)
        matched_dfs = [scan_by_keys(self._warehouse.source(source), update_ids_df)]
        if self._warehouse.is_stored(source):
            matched_dfs.append(
                bloom_semi_join(
                    self._warehouse.ingested().near(update_ids_df), update_ids_df
                )
            )
        return materialize(union_all(matched_dfs))

    def _dates(
        self, source: str, read_ranges: frozenset[_IncrementalRange]
    ) -> set[str]:
        versions_df = self._once(self._versions, source, read_ranges)
        return BY_EFFECTIVE_DATE.partitions_of(
            effective_times(versions_df) if source == RAW_LOG else versions_df
        )

    def _stored_rows(
        self,
        name: str,
        read_ranges: frozenset[_IncrementalRange],
        dates: frozenset[str],
    ) -> DataFrame:
        """Return a table's rows for the changed updates. Events are materialized for reuse by models."""
        table = self._warehouse.table(name)
        pruned_df = table.read(table.partitions_under(dates))
        changed_df = bloom_semi_join(pruned_df, self._once(self._updates, read_ranges))
        return materialize(changed_df) if name == MERGED_EVENTS else changed_df

    def _input(
        self,
        name: str,
        read_ranges: frozenset[_IncrementalRange],
        dates: frozenset[str],
    ) -> DataFrame:
        name = self._warehouse.resolve(name)
        if not self._ledger_sources(name):
            return self._warehouse[name]
        if name not in MODELS:
            return self._once(self._versions, name, read_ranges)
        if self._warehouse.is_stored(name):
            return self._once(self._stored_rows, name, read_ranges, dates)
        inputs = (
            self._input(source, read_ranges, dates) for source in MODELS[name].inputs
        )
        return self._warehouse.build(MODELS[name], *inputs)
