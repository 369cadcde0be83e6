"""Weighted rendezvous hashing: each key is assigned to the shard with the highest score.

A score depends only on the key, the shard ID and the shard's weight. Adding a shard or increasing
its weight therefore only moves records into that shard, and removing a shard only moves the
records it held.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.staging import unique_column_name

Weights = Mapping[int, float]

_SLICES_PER_TASK = 8
_MAX_SLICES = 1 << 20


def equal_weights(num_shards: int) -> Weights:
    """Return equal weights for `num_shards` shards, numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Weights) -> Column:
    """Return the shard ID for a key. Keys are distributed in proportion to shard weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is
    treated as a regular key.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and every weight must be positive"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        key_hash = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12)
        uniform = (key_hash + 0.5) / float(2**52)
        return F.struct((F.log(uniform) / weight).alias("bid"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(map(float, weights.values()))), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Weights, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and `order_by`, giving a deterministic pseudorandom
    order. Rows with the same key, including null, get distinct slots in the same shard. For skewed
    keys, pass `order_by` columns that distinguish their rows. Existing `shard` and `slot` columns
    are overwritten and all others are preserved. Empty input produces empty output.

    To avoid numbering a whole shard in one task, shards are split into slices by the leading bits
    of the hash, and each slice is offset by the cumulative row count of the preceding slices. The
    number of slices does not affect slot assignments.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = max(
        1,
        (
            min(num_partitions * _SLICES_PER_TASK, _MAX_SLICES) // len(weights)
        ).bit_length(),
    )
    sort_cols = [F.col(name) for name in (key, *order_by)]
    row_hash = F.xxhash64(*(column.cast("string") for column in sort_cols))
    shard_col, slice_col, offset_col = (
        unique_column_name(df, name) for name in ("owner", "part", "first_slot")
    )
    sliced = df.withColumns(
        {
            shard_col: shard_for_key(F.col(key), weights),
            slice_col: F.shiftright(row_hash, 64 - slice_bits),
        }
    )

    running_count = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(slice_col)
    )
    slice_counts = sliced.groupBy(shard_col, slice_col).count()
    slice_offsets = slice_counts.select(
        shard_col, slice_col, (running_count - F.col("count")).alias(offset_col)
    )
    row_number = F.row_number().over(
        Window.partitionBy(shard_col, slice_col).orderBy(row_hash, *sort_cols)
    )
    # Safe to broadcast: one row per slice, so at most 2 * `_MAX_SLICES` rows, or two per shard.
    return (
        sliced.join(F.broadcast(slice_offsets), [shard_col, slice_col])
        .withColumns(
            {"shard": F.col(shard_col), "slot": F.col(offset_col) + row_number - 1}
        )
        .drop(shard_col, slice_col, offset_col)
    )


def find_moved_rows(
    df: DataFrame, key: str, old_weights: Weights, new_weights: Weights
) -> DataFrame:
    """Return the rows reassigned by resharding, with their `old_shard` and `new_shard`."""
    shard_cols = {
        "old_shard": shard_for_key(F.col(key), old_weights),
        "new_shard": shard_for_key(F.col(key), new_weights),
    }
    return df.withColumns(shard_cols).filter("old_shard <> new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by shard. File name order follows slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
