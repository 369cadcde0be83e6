"""Partitioned Parquet tables with atomic commits.

Spark's partition overwrite replaces directories one at a time, so an interrupted job leaves a mix
of old, new and missing partitions. Here, each load writes plain Parquet to a new directory and
then publishes a small commit file that lists the active directories:

    <table>/write=v2-<id>/effective_date=2025-10-01/part-....parquet
    <table>/_commits/0000000002.json

The commit file also stores the load's watermarks, which keeps progress consistent with the data.
Files are never modified or deleted in place. A table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.storage.files import Folder
from ledgerloom.storage.layout import UNPARTITIONED, Layout

Watermarks = Mapping[str, str | int]

# Once a partition reaches this many writes, its recent writes are compacted into one.
MAX_WRITES_PER_PARTITION = 32


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    layout: Layout = UNPARTITIONED
    fields: list[dict] = field(default_factory=list)
    # Maps each partition to the write directories that contain its active files.
    writes: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str | int] = field(default_factory=dict)

    def folders(self, partitions: Iterable[str] | None = None) -> set[str]:
        """Return the active directories of `partitions` (default: all), relative to the table."""
        names = self.writes if partitions is None else partitions
        return {
            f"{write_dir}/{name}"
            for name in names
            for write_dir in self.writes.get(name, ())
        }


class Table:
    """A table snapshot as of the last commit that this instance read or wrote.

    `layout` applies immediately to a new table, and to an existing table on its next overwrite.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        latest_version = self._latest_version()
        latest_commit = self._commit_at(latest_version)
        self._blank = _Commit(layout=layout or latest_commit.layout)
        self._commit = latest_commit if latest_version else self._blank
        self._all_rows: DataFrame | None = None

    @property
    def layout(self) -> Layout:
        """The partitioning and sort order of the stored data."""
        return self._commit.layout

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commit.version

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return bool(self._commit.fields)

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return [column["name"] for column in self._commit.fields]

    @property
    def marks(self) -> Watermarks:
        """The watermarks that track how far each input has been processed."""
        return self._commit.marks

    @property
    def partitions(self) -> set[str]:
        """The names of the partitions that contain data."""
        return set(self._commit.writes)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of `partitions` (default: all) that is unaffected by later commits."""
        if partitions is not None:
            return self._scan(self._commit.folders(partitions))
        if self._all_rows is None:
            self._all_rows = self._scan(self._commit.folders())
        return self._all_rows

    def written_after(self, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after `version`."""
        return self._scan(self._commit.folders() - self._commit_at(version).folders())

    def changed_after(self, version: int) -> set[str]:
        """Return the partitions that were written or dropped after `version`."""
        previous = self._commit_at(version).writes
        current = self._commit.writes
        return {
            name
            for name in previous.keys() | current.keys()
            if previous.get(name) != current.get(name)
        }

    def partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Collect the distinct partition names for the rows in `dfs`."""
        return self.layout.partitions_of(*dfs)

    def partitions_under(self, top_level_dirs: Collection[str]) -> set[str]:
        """Return the stored partitions whose first path segment is in `top_level_dirs`."""
        return {
            name
            for name in self._commit.writes
            if name.partition("/")[0] in top_level_dirs
        }

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories, for a retention job run between loads."""
        active_dirs = {directory.rstrip("/") for directory in self._commit.folders()}
        active_writes = {directory.split("/")[0] for directory in active_dirs}
        candidates = [
            write_dir
            for write_dir in self._folder.glob("write=*")
            if write_dir not in active_writes
        ]
        for write_dir in active_writes:
            candidates += self._folder.glob(write_dir + self.layout.folder_pattern)
        return sorted(
            f"{self._folder.path}/{directory}"
            for directory in set(candidates) - active_dirs
        )

    def append(self, df: DataFrame, watermarks: Watermarks | None = None) -> None:
        """Append `df` to the table."""
        self.replace_partitions((), df, watermarks)

    def overwrite(
        self,
        df: DataFrame,
        watermarks: Watermarks | None = None,
        skip_rebalance: bool = False,
    ) -> None:
        """Replace the data, schema and watermarks. Set `skip_rebalance` to avoid reshuffling."""
        self._publish(self._write(df, self._blank, skip_rebalance), watermarks)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame,
        watermarks: Watermarks | None = None,
    ) -> None:
        """Drop `partitions` and append `df` in a single commit.

        New columns are added to the table schema and read as null from older files.
        """
        self._fold_appends()
        retained_writes = {
            name: writes
            for name, writes in self._commit.writes.items()
            if name not in partitions
        }
        self._publish(
            self._write(df, replace(self._commit, writes=retained_writes)), watermarks
        )

    def advance(self, watermarks: Watermarks | None) -> None:
        """Commit updated watermarks for an input that produced no rows."""
        if watermarks and not watermarks.items() <= self.marks.items():
            self._publish(self._commit, watermarks)

    def _write(
        self, df: DataFrame, base_commit: _Commit, skip_rebalance: bool = False
    ) -> _Commit:
        df = base_commit.layout.apply(df)
        fields = _merge_schema_fields(base_commit.fields, df.schema)
        write_dir = f"write=v{self.version + 1}-{uuid4().hex[:12]}"
        base_commit.layout.write(df, f"{self._folder.path}/{write_dir}", skip_rebalance)

        writes = dict(base_commit.writes)
        for partition_dir in self._folder.glob(
            write_dir + base_commit.layout.folder_pattern
        ):
            partition = partition_dir.removeprefix(write_dir).lstrip("/")
            writes[partition] = [*writes.get(partition, ()), write_dir]
        return replace(base_commit, fields=fields, writes=writes)

    def _publish(self, commit: _Commit, watermarks: Watermarks | None) -> None:
        commit = replace(
            commit,
            version=self.version + 1,
            marks={**commit.marks, **(watermarks or {})},
        )
        self._folder.publish_text(
            _commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._commit, self._all_rows = commit, None

    def _fold_appends(self) -> None:
        retained_writes = {
            name: _writes_exempt_from_compaction(writes)
            for name, writes in self._commit.writes.items()
        }
        base_commit = replace(self._commit, writes=retained_writes)
        if dirs_to_compact := self._commit.folders() - base_commit.folders():
            self._publish(self._write(self._scan(dirs_to_compact), base_commit), None)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the commit files.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_at(self, version: int) -> _Commit:
        if not version:
            return _Commit()
        metadata = json.loads(self._folder.read_text(_commit_path(version)))
        return _Commit(**metadata | {"layout": Layout(**metadata["layout"])})

    def _scan(self, directories: Collection[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        schema = _schema_from_fields(self._commit.fields)
        if not directories:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [
            f"{self._folder.path}/{directory}" for directory in sorted(directories)
        ]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


def _writes_exempt_from_compaction(writes: list[str]) -> list[str]:
    """Return the writes in a partition that do not need compaction.

    Once the partition reaches the threshold, only the leading writes that each span more commits
    than all later writes combined are exempt. Each row is therefore rewritten only a logarithmic
    number of times.
    """
    if len(writes) < MAX_WRITES_PER_PARTITION:
        return writes
    versions = [
        0,
        *(
            int(write_dir.removeprefix("write=v").partition("-")[0])
            for write_dir in writes
        ),
    ]
    is_exempt = [
        current - previous > versions[-1] - current
        for previous, current in pairwise(versions[:-2])
    ]
    return writes[: [*is_exempt, False].index(False)]


def _commit_path(version: int) -> str:
    return f"_commits/{version:010}.json"


def _schema_from_fields(fields: list[dict]) -> StructType:
    return StructType.fromJson({"fields": fields})


def _merge_schema_fields(fields: list[dict], incoming_schema: StructType) -> list[dict]:
    """Return the stored fields followed by any new ones. Raise `TypeError` on a type change."""
    stored_types = {
        column.name: column.dataType.simpleString()
        for column in _schema_from_fields(fields)
    }
    for column in incoming_schema:
        data_type = column.dataType.simpleString()
        if stored_types.get(column.name, data_type) != data_type:
            raise TypeError(
                f"{column.name} is stored as {stored_types[column.name]}, not {data_type}"
            )
    return fields + [
        column.jsonValue()
        for column in incoming_schema
        if column.name not in stored_types
    ]
