"""Generic data quality checks on DataFrames. Each returns failing rows or summary metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.ordered import with_previous

_COPIES_PER_CHUNK = 10_000


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct combination of `columns`, as `n_records`."""
    return df.groupBy(*columns).agg(F.count("*").alias("n_records"))


def find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the combinations of `columns` that occur more than once, with their `n_records`."""
    return value_counts(df, columns).filter("n_records > 1")


def freshness(
    df: DataFrame, column: str, max_age_hours: int, as_of: datetime
) -> DataFrame:
    """Return the latest timestamp in `column` and whether it is at most `max_age_hours` old.

    The result is a single row. Age is measured at `as_of`.
    """
    most_recent = F.max(column)
    is_fresh = most_recent >= timestamp_literal(as_of - timedelta(hours=max_age_hours))
    return df.agg(
        F.lit(max_age_hours).alias("limit_hours"),
        most_recent.alias("most_recent"),
        F.coalesce(is_fresh, F.lit(False)).alias("is_fresh"),
    )


def sequence_gaps(df: DataFrame, key_columns: Sequence[str], column: str) -> DataFrame:
    """Return a row for each sequence number that is not the previous one plus 1, per key.

    `gap` counts the missing numbers. Duplicates after the first occurrence have a gap of -1, and
    are numbered from 1 in `copy`.
    """
    counts = value_counts(df.filter(F.isnotnull(column)), [*key_columns, column])
    lagged = with_previous(counts, key_columns, column, "previous")
    gaps = lagged.filter(f"previous < {column} AND previous + 1 < {column}")
    duplicates = _explode_duplicates(lagged.filter("n_records > 1")).withColumn(
        "previous", F.col(column)
    )
    return union_all([gaps, duplicates]).selectExpr(
        *key_columns,
        "previous",
        column,
        f"try_subtract({column}, previous) - 1 AS gap",
        "copy",
    )


def _explode_duplicates(counts: DataFrame) -> DataFrame:
    """Emit each row `n_records - 1` times, in chunks so that hot keys are spread across tasks."""
    chunks = counts.withColumn(
        "_first", F.expr(f"explode(sequence(1, n_records - 1, {_COPIES_PER_CHUNK}))")
    )
    copy_index_expr = (
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK}, n_records) - 1))"
    )
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy", F.expr(copy_index_expr))
        .drop("_first")
    )


def set_differences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compute the symmetric set difference in one shuffle, using the column names of `actual`."""
    combined = actual.withColumn("_actual", F.lit(True)).union(
        expected.withColumn("_actual", F.lit(False))
    )
    diff_type_expr = (
        "if(_ever_actual, 'in_actual_not_in_expected', 'in_expected_not_in_actual')"
    )
    return (
        combined.groupBy(*actual.columns)
        .agg(
            F.bool_or("_actual").alias("_ever_actual"),
            F.bool_and("_actual").alias("_all_actual"),
        )
        .filter("_ever_actual = _all_actual")
        .selectExpr(f"{diff_type_expr} AS which_diff", *actual.columns)
    )
