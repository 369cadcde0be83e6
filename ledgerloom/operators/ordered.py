"""Skew-resistant ordered calculations for groups too large for one task.

A window function sends all rows for a key to one task. These operators first range-partition the
rows by key and sort order into evenly sized slices, so a hot key spans many slices. The window then
runs per slice, and its result is combined with a one-row aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import AMOUNT_TYPE, add, or_zero
from ledgerloom.operators.keyed import join_on_key
from ledgerloom.storage.scratch import checkpoint

_SLICE = "_slice"


def _assign_slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a slice id. Range boundaries are sampled, so a checkpoint keeps the ids stable."""
    partitioned_df = df.repartitionByRange(*key_cols, *order_cols)
    return checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))


def _with_prior_slice_aggregates(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Add `_before_<column>`: each column aggregated over the key's preceding slices, if any."""
    prior_window = (
        Window.partitionBy(*key_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_exprs = {
        f"_before_{name}": agg_fn(name).over(prior_window) for name in columns
    }
    prior_aggs_df = (
        sliced_df.groupBy(*key_cols, _SLICE)
        .agg(*(agg_fn(name).alias(name) for name in columns))
        .withColumns(prior_exprs)
        .drop(*columns)
        .dropna(how="all", subset=list(prior_exprs))
    )
    # Only a slice's first key can start in an earlier one, so at most one row per slice is broadcast.
    return join_on_key(
        sliced_df, F.broadcast(prior_aggs_df), [*key_cols, _SLICE], "left"
    )


def running_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add an exact cumulative sum for each of `totals`, including the current row.

    Nulls count as zero. `order_cols` must uniquely identify the rows within a key.
    """
    values_df = df.withColumns({name: or_zero(expr) for name, expr in totals.items()})
    with_prior_df = _with_prior_slice_aggregates(
        _assign_slices(values_df, key_cols, order_cols), key_cols, list(totals), F.sum
    )
    running_window = Window.partitionBy(*key_cols, _SLICE).orderBy(*order_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_totals_df = with_prior_df.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )

    def add_prior_total(name: str) -> Column:
        prior_total = or_zero(f"_before_{name}")
        slice_total = F.col(name)
        return (
            add(prior_total, slice_total)
            if dict(values_df.dtypes)[name] == AMOUNT_TYPE
            else prior_total + slice_total
        )

    return slice_totals_df.withColumns(
        {name: add_prior_total(name) for name in totals}
    ).select(*values_df.columns)


def with_previous(
    df: DataFrame, key_cols: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the previous value of `column` in ascending order. Values must be unique within a key."""
    with_prior_df = _with_prior_slice_aggregates(
        _assign_slices(df, key_cols, [column]), key_cols, [column], F.max
    )
    slice_lag = F.lag(column).over(
        Window.partitionBy(*key_cols, _SLICE).orderBy(column)
    )
    return with_prior_df.select(
        *df.columns, F.coalesce(slice_lag, f"_before_{column}").alias(output_col)
    )


def exact_median(df: DataFrame, key_cols: Sequence[str], column: str) -> DataFrame:
    """Return the `median` and `count` of a double column's non-null values for each key.

    Spark's built-in exact median holds all values of a group in the memory of one task.
    """
    value_counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(*key_cols, column)
        .agg(F.count("*").alias("_ties"))
    )
    ranked_df = running_totals(
        value_counts_df, key_cols, [column], {"_last_rank": F.col("_ties")}
    )
    group_sizes_df = ranked_df.groupBy(*key_cols).agg(F.sum("_ties").alias("count"))
    return (
        join_on_key(ranked_df, group_sizes_df, key_cols, "inner")
        .filter("2 * (_last_rank - _ties) <= count AND count <= 2 * _last_rank")
        .groupBy(*key_cols, "count")
        .agg(F.avg(column).alias("median"))
    )
