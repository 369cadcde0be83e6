"""Pairwise aggregation of members that share a group, for results with one row per pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import lookup, union_all
from ledgerloom.storage.scratch import materialize

TILE_SIDE = 1000


def aggregate_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    group: str,
    pair: tuple[str, str],
    keep: Column,
    aggregates: Sequence[Column],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute `aggregates` for each `pair` of left and right members over their shared groups.

    Each side has one row per group and member. Large groups are salted into tiles of about
    `tile_side` members per side, which spreads the join across tasks. Joined rows are partially
    aggregated as they are produced, so they are neither materialized nor shuffled.
    """
    # Usually empty. Materializing tells Spark the size, so the lookup can avoid a shuffle.
    large_groups_df = materialize(
        union_all(
            [
                left_df.selectExpr(group, "1 AS _left"),
                right_df.selectExpr(group, "1 AS _right"),
            ]
        )
        .groupBy(group)
        .agg(
            F.ceil(F.count("_left") / tile_side).alias("_rows"),
            F.ceil(F.count("_right") / tile_side).alias("_columns"),
        )
        .filter("_rows * _columns > 1")
    )

    def assign_tiles(
        members_df: DataFrame, member_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        """Hash each member to a bucket on `salt_axis` and replicate it along `replica_axis`."""
        return (
            lookup(members_df, large_groups_df, group)
            .fillna(1, ["_rows", "_columns"])
            .withColumn(
                salt_axis, F.pmod(F.xxhash64(member_col), F.col(f"{salt_axis}s"))
            )
            .withColumn(
                replica_axis, F.expr(f"explode(sequence(0, {replica_axis}s - 1))")
            )
            .drop("_rows", "_columns")
        )

    return (
        assign_tiles(left_df, pair[0], "_row", "_column")
        .join(
            assign_tiles(right_df, pair[1], "_column", "_row"),
            [group, "_row", "_column"],
        )
        .filter(keep)
        .groupBy(*pair)
        .agg(*aggregates)
    )
