"""A single namespace for sources, materialized tables and views."""

import re
from datetime import datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal, utc_now
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.scans import IndexedLog
from ledgerloom.plans.catalog import (
    DISTINCT_EVENTS,
    EARLIER_EVENTS,
    EVENTS,
    MERGED_EVENTS,
    MODELS,
    RAW_LAYOUT,
    RAW_LOG,
    Model,
    View,
)
from ledgerloom.sources.tables import SCHEMAS, read_source, source_path
from ledgerloom.storage.files import Folder
from ledgerloom.storage.layout import Layout
from ledgerloom.storage.scratch import scratch_folder
from ledgerloom.storage.table import Table

_LAYOUTS = {RAW_LOG: RAW_LAYOUT} | {
    name: model.layout for name, model in MODELS.items() if isinstance(model, Model)
}
_PRE_MERGE_FALLBACKS = {EVENTS: "ledger_events", DISTINCT_EVENTS: EARLIER_EVENTS}
_MIN_BUCKETS = 8


class Warehouse:
    """Provides access to a read-only source directory and a directory of output tables.

    `warehouse[name]` returns a source or model. Materialized models are read from their tables
    and the rest are computed from their inputs, so reports work with or without a prior load.
    If `folder` is omitted, tables are written to a scratch directory. Views use `as_of` as the
    current time.

    With `merged_events=False`, facts are built from `ledger_events` even if the merged events
    table exists. Setting `events_before` does the same, and also filters out the events loaded at
    or after that time.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        folder: str | None = None,
        *,
        as_of: datetime | None = None,
        merged_events: bool = True,
        events_before: datetime | None = None,
    ):
        self.spark = spark
        self.as_of = as_of or utc_now()
        self._source_dir = source_dir
        self._folder = folder
        self._merged_events = merged_events and events_before is None
        self._events_before = events_before
        self._states: dict[str, str] = {}
        self._sources: dict[str, DataFrame] = {}
        self._tables: dict[str, Table] = {}
        self._lock = RLock()

    @property
    def folder(self) -> str:
        """The root directory of the warehouse's tables."""
        with self._lock:
            self._folder = self._folder or scratch_folder(self.spark, "warehouse")
            return self._folder

    def __getitem__(self, name: str) -> DataFrame:
        name = self.resolve(name)
        scans = [self.source(name)] if name in SCHEMAS else []
        if self.is_stored(name):
            scans.append(self.table(name).read())
        if scans:
            return union_all(scans)
        return self.build(
            MODELS[name], *(self[source] for source in MODELS[name].inputs)
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement, registering the sources and models it uses as temp views."""
        for name in {*MODELS, *SCHEMAS}.intersection(
            re.findall(r"\w+", statement.lower())
        ):
            self[name].createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def build(self, model: Model | View, *inputs: DataFrame) -> DataFrame:
        """Compute a model from the given inputs."""
        if isinstance(model, View) and model.timed:
            return model.build(*inputs, self.as_of)
        return model.build(*inputs)

    def resolve(self, name: str) -> str:
        """Resolve an input name to the source or model it currently refers to."""
        if name not in _PRE_MERGE_FALLBACKS:
            return name
        use_merged_events = self._merged_events and self.is_stored(MERGED_EVENTS)
        return MERGED_EVENTS if use_merged_events else _PRE_MERGE_FALLBACKS[name]

    def source(self, name: str) -> DataFrame:
        """Read a source table. Files are listed once so that a run sees a consistent snapshot."""
        with self._lock:
            if name not in self._sources:
                # Fingerprint before reading, so a file arriving in between counts as a later change.
                fingerprint = Folder(
                    self.spark, source_path(self._source_dir, name)
                ).fingerprint()
                df = read_source(self.spark, self._source_dir, name)
                if name == "ledger_events" and self._events_before:
                    df = df.filter(
                        F.col("modified_timestamp")
                        < timestamp_literal(self._events_before)
                    )
                    fingerprint += f", before {self._events_before}"
                self._sources[name], self._states[name] = df, fingerprint
            return self._sources[name]

    def source_state(self, name: str) -> str:
        """Return a fingerprint that is stable across runs until the source table changes."""
        self.source(name)
        return self._states[name]

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to the named table, whether or not it exists yet.

        Model tables use the layout defined in the catalog. Their handles are cached so that a run
        sees consistent data and watermarks.
        """
        path = f"{self.folder}/{name}"
        if name not in _LAYOUTS:
            return Table(self.spark, path, layout)
        with self._lock:
            if name not in self._tables:
                self._tables[name] = Table(self.spark, path, _LAYOUTS[name])
            return self._tables[name]

    def bucketed_table(self, name: str, key: str) -> Table:
        """Return a table hash-bucketed by `key`.

        New tables get one bucket per cluster core, with a minimum of `_MIN_BUCKETS`.
        """
        num_buckets = max(self.spark.sparkContext.defaultParallelism, _MIN_BUCKETS)
        return self.table(
            name, Layout(("bucket",), sort_by=(key,), hash_of=key, buckets=num_buckets)
        )

    def ingested(self) -> IndexedLog:
        """Return the part of the raw log ingested into the warehouse, indexed by update ID."""
        index = self.bucketed_table(f"{RAW_LOG}_index", "key")
        return IndexedLog(self.table(RAW_LOG), index, F.col("update_id"))

    def is_stored(self, name: str) -> bool:
        """Return whether a model's table, or the ingested raw log, exists in the warehouse."""
        return self._folder is not None and name in _LAYOUTS and self.table(name).exists

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()
