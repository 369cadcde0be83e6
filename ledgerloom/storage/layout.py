"""Partitioning, bucketing and sort order for stored tables."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A task writes one file for each table partition it has rows for.
MAX_FILES_PER_TASK = 64
# Payloads and keys are mostly hexadecimal IDs, which Spark's default codec does not compress.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Layout:
    """A table's date or integer partition columns and the sort order within its files.

    The first partition column can be derived, either as the date of the timestamp column `date_of`
    or by hashing the column `hash_of` into the given number of `buckets`.
    """

    partition_by: Sequence[str] = ()
    date_of: str | None = None
    sort_by: Sequence[str] = ()
    hash_of: str | None = None
    buckets: int = 1

    @property
    def derived(self) -> Sequence[str]:
        """The partition columns that are derived from other columns."""
        return self.partition_by[:1] if self.date_of or self.hash_of else ()

    @property
    def folder_pattern(self) -> str:
        """The glob suffix that matches the partition directories under a path."""
        return "/*=*" * len(self.partition_by)

    def follows_from(self, columns: Collection[str]) -> bool:
        """Return whether `columns` fully determine a row's partition."""
        source_columns = {self.date_of, self.hash_of, *self.partition_by} - {
            None,
            *self.derived,
        }
        return source_columns <= set(columns)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column if it is missing."""
        if set(self.derived) <= set(df.columns):
            return df
        if self.date_of:
            return df.withColumn(self.partition_by[0], F.to_date(self.date_of))
        bucket = F.pmod(F.xxhash64(self.hash_of), F.lit(self.buckets))
        return df.withColumn(self.partition_by[0], bucket)

    def partition_name(self) -> Column:
        """The folder that a row belongs in, like `effective_date=2025-10-01/migration_id=3`."""
        path_segments = [
            F.expr(f"concat('{name}=', coalesce(string({name}), '{_NULL_PARTITION}'))")
            for name in self.partition_by
        ]
        return F.concat_ws("/", *path_segments)

    def partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Collect the distinct partition names for the rows in `dfs`.

        The result size is bounded by the number of dates and buckets.
        """
        partition_dfs = [self.apply(df).select(self.partition_name()) for df in dfs]
        return {
            name
            for (name,) in reduce(DataFrame.union, partition_dfs).distinct().collect()
        }

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition gets one file and skewed ones span multiple tasks."""
        return self.apply(df).hint("rebalance", *self.partition_by)

    def is_gathered(self, scan_df: DataFrame) -> bool:
        """Run a job to check that each task spans few enough partitions to skip the shuffle."""
        task_partitions_df = self.apply(scan_df).select(
            F.spark_partition_id().alias("_task"), *self.partition_by
        )
        file_counts_df = task_partitions_df.distinct().groupBy("_task").count()
        return file_counts_df.filter(F.col("count") > MAX_FILES_PER_TASK).isEmpty()

    def write(self, df: DataFrame, path: str, skip_rebalance: bool = False) -> None:
        """Append `df`, including its partition columns, to `path`.

        Partitioned data is shuffled first unless `skip_rebalance` is set.
        """
        if self.partition_by:
            balanced_df = df if skip_rebalance else self.gather(df)
            df = balanced_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.mode("append").partitionBy(*self.partition_by)
        writer.parquet(path, compression=COMPRESSION)


UNPARTITIONED = Layout()
BY_EFFECTIVE_DATE = Layout(("effective_date",), date_of="effective_at")
