"""Skew-tolerant operators for deduplicating, joining and filtering rows by key.

None of the joins forces a broadcast of its input rows. Spark broadcasts a side that it measures to
be small, and otherwise splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
# Approximate number of joins per run that reuse the same keys: a few for each table.
_JOINS_PER_RUN = 32
_BLANK_ROWS = 1024
# A 1 MB Bloom filter has a false positive rate of about 1% with half a million keys.
_BLOOM_FILTER_WORDS = 1 << 17


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_column`.

    Spark applies the limit both before and after the shuffle, so even a hot key shuffles only
    `n` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order_by`."""
    return top_per_key(df, key, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key, compared from left to right."""
    return first_per_key(df, key, [F.desc(column) for column in order_by])


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, in which null keys match each other.

    Spark splits a skewed join only if both sides come directly from a shuffle. A plain join
    reuses the partitioning of a side that was just grouped or deduplicated by the key, which
    leaves a hot key in one task. The null-safe comparison is partitioned differently, so it
    prevents that reuse.
    """
    aliases = {column: f"_right_{column}" for column in key}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def lookup(
    df: DataFrame, lookup_df: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Apply `join_on_key` with standard SQL null semantics: null keys never match."""
    return join_on_key(df, lookup_df.dropna(subset=key), key, how)


def lookup_many(df: DataFrame, lookup_df: DataFrame, *key: str) -> DataFrame:
    """Perform a left `lookup` against a table that may be heavily skewed on the join key.

    Spark splits a skewed right side only for inner joins. Unmatched rows are therefore identified
    first and joined to placeholder rows added to the lookup table. Neither side is broadcast,
    since size on disk is a poor estimate of size in memory on a single machine.
    """
    lookup_df = lookup_df.dropna(subset=key).withColumn("_match", F.struct(*key))
    placeholders = df.sparkSession.range(0, _BLANK_ROWS, numPartitions=1).toDF("_blank")
    placeholder_id = F.pmod(F.xxhash64(*key), F.lit(_BLANK_ROWS))
    left = lookup(df, lookup_df.select(*key, "_match").distinct().hint("merge"), *key)
    left = left.withColumn("_blank", F.when(F.isnull("_match"), placeholder_id))
    right = union_all([lookup_df.drop(*key), placeholders])
    join_key = ["_match", "_blank"]
    return join_on_key(left, right.hint("merge"), join_key, "inner").drop(*join_key)


def is_broadcastable(df: DataFrame, num_joins: int = 1) -> bool:
    """Check whether `df` is small enough to broadcast.

    This scans `df`, so it should be cheap to read. The size is multiplied by `num_joins` because
    Spark collects and retains a separate copy for each join.
    """
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) * num_joins <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough.

    Without the hint, Spark would choose to broadcast only after shuffling the other side.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_keys(df: DataFrame) -> DataFrame:
    """Checkpoint the distinct rows for reuse across joins.

    Hints a broadcast join if all copies fit the size limit, and a shuffle hash join otherwise.
    """
    keys = checkpoint(df.distinct())
    return keys.hint(
        "broadcast" if is_broadcastable(keys, _JOINS_PER_RUN) else "shuffle_hash"
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using null-safe equality."""
    return join_on_key(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in `keys`."""
    return join_on_key(df, keys, keys.columns, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys` and definite non-matches.

    Rows with equal keys go to the same output. Only a Bloom filter of bounded size is broadcast,
    so more keys increase the false positive rate rather than memory use.
    """
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    one = F.lit(1).cast("bigint")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `semi_join` after prefiltering with a Bloom filter.

    Suited to wide or large inputs, since only matches and a few false positives are shuffled.
    """
    candidates, _ = split_by_bloom_filter(df, keys)
    return semi_join(candidates, keys)
