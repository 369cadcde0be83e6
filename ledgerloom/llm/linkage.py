"""Cluster group members by a pairwise predicate without materializing all pairs.

Each group is partitioned into tiles of bounded weight, and one of its nodes, the pivot, is
replicated to every tile. Within a tile, a pair is compared only if it is not already connected.
Members of the pivot's cluster need no further comparison with each other, so a large group of
similar members takes linear time. The remaining members are then compared against all tiles, so no
link is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import offsets_to_sequence_ids, run_offsets, encode_tuples
from ledgerloom.llm.groups import map_group_batches
from ledgerloom.llm.staging import settle
from ledgerloom.operators.keyed import lookup, union_all

# Returns whether each (left, right) pair of row indices is linked. Equal left indices are contiguous.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MEMBER_COLUMNS = ["group", "node", "weight", "pivot", "tiles"]


def link_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    make_predicate: Callable[[pa.Table], PairPredicate],
    tile_weight: int,
) -> DataFrame:
    """Cluster `members_df` (`group`, `node`, `weight`) and return distinct (`label`, `node`) pairs.

    Two nodes in the same group that satisfy the predicate share a label. Each label is itself a
    node, connected to all of its nodes by a path of matching pairs. `payloads_df` provides the
    columns the predicate needs for each `node`. Members flagged `is_central` are preferred as
    their group's pivot, which affects performance but not connectivity.
    """

    def cluster_tiles(tiled_df: DataFrame) -> DataFrame:
        schema = ", ".join(f"`{name}` bigint" for name in (*_MEMBER_COLUMNS, "label"))
        joined_df = lookup(tiled_df, payloads_df, "node", how="inner")
        linked_df = map_group_batches(
            joined_df,
            ["group", "tile"],
            lambda rows: _label_clusters(rows, make_predicate(rows)),
            schema,
            tile_weight,
        )
        return settle(linked_df.filter("label <> node OR tiles > 1"))

    def link_to_pivots(with_pivots_df: DataFrame) -> DataFrame:
        tiles_expr = "if(node = pivot, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))"
        return cluster_tiles(
            with_pivots_df.selectExpr(
                *_MEMBER_COLUMNS, "node AS label", f"explode({tiles_expr}) AS tile"
            )
        )

    groups_df = members_df.groupBy("group").agg(
        F.expr("coalesce(min(node) FILTER (WHERE is_central), min(node)) AS pivot"),
        F.expr("min(node) < max(node) AS has_pairs"),
        F.ceil(F.sum("weight") / tile_weight).alias("tiles"),
    )
    linked_df = link_to_pivots(
        lookup(members_df, groups_df.filter("has_pairs"), "group", how="inner")
    )
    multi_tile_df = linked_df.filter("tiles > 1")
    if not multi_tile_df.filter("label <> pivot").isEmpty():
        multi_tile_df = link_to_pivots(_reassign_pivots(multi_tile_df)).filter(
            "node <> pivot"
        )
        cross_tile_df = cluster_tiles(_build_tile_pairs(multi_tile_df, tile_weight))
        linked_df = union_all(
            [linked_df.filter("tiles = 1"), multi_tile_df, cross_tile_df]
        )
    assignments_df = linked_df.filter("label <> node").selectExpr(
        "label", "explode(array(label, node)) AS node"
    )
    return assignments_df.distinct()


def _reassign_pivots(multi_tile_df: DataFrame) -> DataFrame:
    """Return the members with a new pivot, taken from the largest cluster in any tile of their group."""
    size_per_tile = F.count("*") / F.expr("if(label = pivot, tiles, 1)")
    clusters_df = multi_tile_df.groupBy("group", "label", "pivot", "tiles").agg(
        size_per_tile.alias("size")
    )
    pivots_df = clusters_df.groupBy("group").agg(
        F.expr("max(struct(size, label)).label AS pivot")
    )
    return lookup(
        multi_tile_df.drop("pivot", "label").distinct(), pivots_df, "group", how="inner"
    )


def _build_tile_pairs(multi_tile_df: DataFrame, tile_weight: int) -> DataFrame:
    """Build tiles that pair each member outside the pivot's cluster with every other group member."""
    unmatched = multi_tile_df.filter("label <> pivot").groupBy("group")
    unmatched = unmatched.agg(F.ceil(F.sum("weight") / tile_weight).alias("apart"))
    chunk_expr = "if(label = pivot, apart + pmod(xxhash64(node), tiles), pmod(xxhash64(node), apart))"
    return (
        lookup(multi_tile_df, unmatched, "group", how="inner")
        .withColumn("own", F.expr(chunk_expr))
        .withColumn(
            "other",
            F.expr("explode(sequence(0, apart + if(own < apart, tiles, 0) - 1))"),
        )
        .filter("own <> other")
        .selectExpr(
            *_MEMBER_COLUMNS,
            "label",
            "greatest(own, other) * apart + least(own, other) AS tile",
        )
    )


def _label_clusters(rows: pa.Table, is_linked: PairPredicate) -> pa.Table:
    """Label each cluster with the pivot if it contains the pivot, otherwise with its minimum label.

    Rows in a tile that share a label start in the same cluster. At step s, row s of each tile is
    compared with the tile's subsequent rows that belong to other clusters.
    """
    tile_offsets = run_offsets(rows["group"].to_numpy(), rows["tile"].to_numpy())
    tile_ids = offsets_to_sequence_ids(tile_offsets)
    tile_sizes = np.diff(tile_offsets)
    labels = rows["label"].to_numpy()
    initial_keys = encode_tuples((tile_ids, np.unique(labels, return_inverse=True)[1]))
    cluster_ids = np.unique(initial_keys, return_inverse=True)[1]

    active = np.arange(len(rows))
    merged_into = np.arange(len(rows))
    for step in range(tile_sizes.max() - 1):
        active = active[tile_sizes[tile_ids[active]] > step + 1]
        left = tile_offsets[tile_ids[active]] + step
        is_candidate = (active > left) & (cluster_ids[active] != cluster_ids[left])
        if is_candidate.any():
            left = left[is_candidate]
            right = active[is_candidate]
            is_match = is_linked(left, right)
            merged_into[cluster_ids[right[is_match]]] = cluster_ids[left[is_match]]
            cluster_ids[active] = merged_into[cluster_ids[active]]

    cluster_labels = np.full(len(rows), labels.max())
    np.minimum.at(cluster_labels, cluster_ids, labels)
    has_pivot_label = labels == rows["pivot"].to_numpy()
    cluster_labels[cluster_ids[has_pivot_label]] = labels[has_pivot_label]
    return rows.select(_MEMBER_COLUMNS).append_column(
        "label", pa.array(cluster_labels[cluster_ids])
    )
