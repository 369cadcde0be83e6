"""File and partition pruning for selective reads from tables with wide payloads."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import bloom_semi_join, union_all, semi_join
from ledgerloom.storage.table import Watermarks, Table

# Numeric id of a row's source file. Spark prunes files using predicates on this expression.
FILE_ID_EXPR = "xxhash64(_metadata.file_path)"
_MAX_FILTER_FILES = 10_000
_INDEXED_VERSION = "indexed_version"


def prune_files(scan_df: DataFrame, file_ids_df: DataFrame) -> DataFrame:
    """Restrict a scan to the given files, unless there are too many to list in a filter."""
    file_ids = file_ids_df.distinct().take(_MAX_FILTER_FILES + 1)
    if len(file_ids) > _MAX_FILTER_FILES:
        return scan_df
    in_list = ", ".join(f"{file_id}L" for (file_id,) in file_ids)
    return scan_df.filter(f"{FILE_ID_EXPR} IN ({in_list})" if file_ids else "false")


def scan_with_pruning(
    scan_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn` to an input table, reading payloads only from files with a match.

    Input tables are unpartitioned, and Parquet statistics cannot skip data for joins or timestamps
    without a time zone. A first pass therefore reads only the columns that `filter_fn` needs.
    """
    matches_df = filter_fn(scan_df.withColumn("_file", F.expr(FILE_ID_EXPR)))
    return filter_fn(prune_files(scan_df, matches_df.select("_file")))


def scan_by_keys(scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of an input table that match a row in `keys_df`."""
    return scan_with_pruning(scan_df, lambda df: bloom_semi_join(df, keys_df))


class IndexedLog:
    """An append-only table with a narrow `index` that maps each key to its partitions.

    `key_expr` yields a row's key, or explodes into several. The index is bucketed by its `key`
    column. It lags one append behind, since readers query and scan the latest append anyway.
    """

    def __init__(self, log: Table, index: Table, key_expr: Column):
        self.log = log
        self._index = index
        self._keys = key_expr

    def append(self, df: DataFrame, watermarks: Watermarks | None = None) -> None:
        """Append rows in one commit."""
        if self.log.exists:
            self._index.append(
                self._unindexed().distinct(), {_INDEXED_VERSION: self.log.version}
            )
        self.log.append(df, watermarks)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows from the partitions that contain any key in the single-column `keys_df`."""
        keys_df = keys_df.toDF("key")
        index_dfs = [self._unindexed()]
        if self._index.exists:
            index_dfs.append(self._index.read(self._index.partitions_of(keys_df)))
        partitions_df = (
            semi_join(union_all(index_dfs), keys_df).select("partition").distinct()
        )
        return self.log.read([name for (name,) in partitions_df.collect()])

    def _unindexed(self) -> DataFrame:
        unindexed_df = self.log.written_after(
            self._index.marks.get(_INDEXED_VERSION, 0)
        )
        partition = self.log.layout.partition_name()
        return unindexed_df.select(
            self._keys.alias("key"), partition.alias("partition")
        )
