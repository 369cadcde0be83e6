"""Merge a batch into a stored table, rewriting only the affected partitions."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import (
    join_on_key,
    split_by_bloom_filter,
    union_all,
    semi_join,
    anti_join,
)
from ledgerloom.storage.scratch import checkpoint
from ledgerloom.storage.table import Watermarks, Table


def upsert(
    table: Table,
    batch: DataFrame,
    key_cols: Sequence[str],
    *,
    prefer: Sequence[str] = (),
    replacing: DataFrame | None = None,
    near: Collection[str] | None = None,
    on_insert: Mapping[str, Column] | None = None,
    marks: Watermarks | None = None,
) -> None:
    """Idempotently upsert a batch that is unique on `key_cols`.

    A batch row overwrites the existing row with the same key, unless the existing row is greater
    in the `prefer` columns. Columns missing from the batch keep their values, and new columns are
    added to the schema. `on_insert` defines columns that are set only when a key is first inserted.

    `replacing` holds the distinct ids of entities that the batch fully replaces, such as whole
    updates. Existing rows with these ids are overwritten, or deleted if absent from the batch.

    `near` limits the search for existing rows to the given partitions, which must contain every
    row with a matching key or id.

    A partition is rewritten only if it has a key conflict or a replaced row; otherwise it is
    appended to. Rows without a conflict are shuffled only once, for the write.
    """
    on_insert = dict(on_insert or {})
    if not table.partitions:
        table.append(batch.withColumns(on_insert), marks)
        return

    batch = checkpoint(table.layout.apply(batch))
    search_partitions = batch_partitions = table.partitions_of(batch)
    # An updated row may move to another date partition, so look up the existing row by key.
    if replacing is not None or not table.layout.follows_from(key_cols):
        search_partitions = None if near is None else {*near, *batch_partitions}
    affected_keys_df = checkpoint(
        _find_affected_keys(table, search_partitions, batch, key_cols, replacing)
    )
    partitions_df = affected_keys_df.select(F.explode("_partitions")).distinct()
    partitions = {name for (name,) in partitions_df.collect()}
    if (
        not batch_partitions
        and not partitions
        and set(batch.columns) <= set(table.columns)
    ):
        table.advance(marks)
        return

    dfs = [table.read(partitions), batch]
    if partitions:
        (existing_df, unchanged_df), (incoming_df, inserts_df) = (
            split_by_bloom_filter(df, affected_keys_df.select(*key_cols)) for df in dfs
        )
        dfs = [
            unchanged_df,
            inserts_df,
            _resolve_conflicts(existing_df, incoming_df, key_cols, prefer, replacing),
        ]
    merged_df = union_all(dfs)
    defaults = {
        name: F.coalesce(name, value) if name in merged_df.columns else value
        for name, value in on_insert.items()
    }
    table.replace_partitions(partitions, merged_df.withColumns(defaults), marks)


def _flag_replaced_rows(
    existing_df: DataFrame, replacing: DataFrame | None
) -> DataFrame:
    """Add `_withdrawn`, which is true for rows that match `replacing` and null otherwise."""
    if replacing is None:
        return existing_df.withColumn("_withdrawn", F.lit(None).cast("boolean"))
    flagged_df = replacing.withColumn("_withdrawn", F.lit(True))
    return join_on_key(existing_df, flagged_df, replacing.columns, "left")


def _find_affected_keys(
    table: Table,
    search_partitions: Collection[str] | None,
    batch: DataFrame,
    key_cols: Sequence[str],
    replacing: DataFrame | None,
) -> DataFrame:
    """Return the replaced or conflicting keys, each with the `_partitions` that hold its rows."""
    location_cols = [*key_cols, table.layout.partition_name().alias("_partition")]
    existing_df = _flag_replaced_rows(table.read(search_partitions), replacing).select(
        *location_cols, "_withdrawn"
    )
    return (
        union_all(
            [existing_df, batch.select(*location_cols, F.lit(True).alias("_incoming"))]
        )
        .groupBy(*key_cols)
        .agg(
            F.expr(
                "bool_or(_withdrawn) OR (bool_or(_incoming) AND count(*) > 1) AS _is_contested"
            ),
            F.collect_set("_partition").alias("_partitions"),
        )
        .filter("_is_contested")
    )


def _resolve_conflicts(
    existing_df: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    prefer: Sequence[str],
    replacing: DataFrame | None,
) -> DataFrame:
    """Return the preferred row per key. A key has at most two rows here, so there is no skew."""
    preserved_cols = [name for name in existing_df.columns if name not in batch.columns]
    existing_df = _flag_replaced_rows(existing_df, replacing)
    rank_window = Window.partitionBy(*key_cols).orderBy(
        F.asc_nulls_first("_withdrawn"), *map(F.desc, prefer), F.desc("_incoming")
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preserved_exprs = {
        name: F.first(name, ignorenulls=True).over(full_window)
        for name in preserved_cols
    }
    return (
        union_all([existing_df, batch.withColumn("_incoming", F.lit(True))])
        .withColumns({**preserved_exprs, "_rank": F.row_number().over(rank_window)})
        .filter("_rank = 1 AND _withdrawn IS NULL")
        .drop("_rank", "_withdrawn", "_incoming")
    )


def restate(
    table: Table,
    batch: DataFrame,
    keys: DataFrame,
    *,
    within: Column | None = None,
    near: Collection[str] | None = None,
    marks: Watermarks | None = None,
) -> None:
    """Delete the existing rows that match the distinct `keys` and insert the batch, in one commit.

    If `within` is given, only rows that satisfy it are deleted. A predicate on the partition
    columns also enables partition pruning. Partitions outside `near`, and those that cannot
    contain the keys under the table's layout, are skipped as well.
    """
    if not table.partitions:
        table.append(batch, marks)
        return

    def flag_deletable(existing_df: DataFrame) -> DataFrame:
        return existing_df.withColumn(
            "_deletable", F.lit(True) if within is None else within
        )

    if table.layout.follows_from(keys.columns):
        partitions = table.partitions_of(keys)
    else:
        deletable_df = flag_deletable(table.read(near)).filter("_deletable")
        partitions = table.partitions_of(semi_join(deletable_df, keys))
    retained_df = anti_join(
        flag_deletable(table.read(partitions)),
        keys.withColumn("_deletable", F.lit(True)),
    )
    merged_df = union_all([retained_df.drop("_deletable"), table.layout.apply(batch)])
    table.replace_partitions(partitions, merged_df, marks)


def delete_insert(
    table: Table, batch: DataFrame, key_cols: Sequence[str], bound: str
) -> None:
    """Replace existing rows for the batch's keys where `bound` is at least the batch minimum."""
    lower_bound = batch.agg(F.min(bound)).first()[0]
    if lower_bound is not None:
        restate(
            table,
            batch,
            batch.select(*key_cols).distinct(),
            within=F.col(bound) >= lower_bound,
        )
