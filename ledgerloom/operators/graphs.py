"""Join-based graph algorithms. Each iteration is saved to shared storage to truncate lineage."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import broadcast_if_small, lookup, union_all
from ledgerloom.storage.scratch import cached, checkpoint, materialize

EDGES_PER_SHARD = 100_000
_EDGES_PER_TASK = 250_000
_PASSES_PER_MATERIALIZATION = 6
_HOPS_PER_PRUNING = 6


class Forest:
    """A forest defined by `links`, which holds one `parent` per `node`.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered, so a chain of a million links takes twenty iterations. If no
    path reaches a root in an iteration, all remaining paths lead into cycles.
    """

    def __init__(self, links: DataFrame):
        paths = checkpoint(
            links.selectExpr(
                "*", "parent AS ancestor", "1L AS steps", "false AS arrived"
            )
        )
        # Entry k pairs each node with the ancestor exactly 2**k steps above it.
        self._jumps: list[DataFrame] = []
        previous_count = None
        unresolved_count = paths.count()
        while unresolved_count not in (0, previous_count):
            self._jumps.append(paths.filter("NOT arrived"))
            save = (
                checkpoint
                if len(self._jumps) % _PASSES_PER_MATERIALIZATION
                else materialize
            )
            paths = save(
                union_all(
                    [paths.filter("arrived"), _jump_pointers(self._jumps[-1], paths)]
                )
            )
            previous_count = unresolved_count
            unresolved_count = paths.filter("NOT arrived").count()
        self._walks = paths

    def roots(self) -> DataFrame:
        """Return each link with its `root` and depth in `steps`, or nulls if it reaches a cycle."""
        return self._walks.selectExpr(
            "node",
            "parent",
            "if(arrived, ancestor, NULL) AS root",
            "if(arrived, steps, NULL) AS steps",
        )

    def descendants(self) -> DataFrame:
        """Count the `descendants` of each non-leaf `node`. The links must be acyclic.

        After iteration k, each count covers the descendants fewer than 2**k steps below the node.
        """
        counts = self._walks.selectExpr("node", "0L AS descendants").limit(0)
        for jump in self._jumps:
            propagated_counts = jump.join(counts, "node", "left").selectExpr(
                "ancestor AS node", "1 + coalesce(descendants, 0) AS descendants"
            )
            grouped = union_all([counts, propagated_counts]).groupBy("node")
            counts = checkpoint(grouped.agg(F.sum("descendants").alias("descendants")))
        return counts


def _jump_pointers(unresolved_paths: DataFrame, paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.selectExpr(
        "node AS ancestor", "struct(ancestor, steps, arrived) AS onward"
    )
    return lookup(unresolved_paths, ancestor_paths, "ancestor").selectExpr(
        "node",
        "parent",
        "coalesce(onward.ancestor, ancestor) AS ancestor",
        "steps + coalesce(onward.steps, 0) AS steps",
        "coalesce(onward.arrived, true) AS arrived",
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node it is connected to.

    Edges (`source`, `target`) are treated as undirected. Each iteration links every node to its
    smallest neighbour, if smaller than itself, and contracts the resulting trees to their roots.
    Every two iterations at least halve the node count, and the edge count shrinks with it.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.filter("source <> target").selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        return materialize(ordered.distinct())

    components = nodes.withColumn("component", F.col("node"))
    edges = canonicalize_edges(edges)
    while not edges.isEmpty():
        links = edges.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = Forest(links).roots()
        components = _replace_with_root(components, "component", roots)
        edges = canonicalize_edges(
            _replace_with_root(
                _replace_with_root(edges, "source", roots), "target", roots
            )
        )
    return components


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.selectExpr(f"node AS {column}", "root"), column)
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank `score` per `node` from distinct edges (`source`, `target`, `weight`).

    A score is the sum of the node's incoming contributions plus a uniform base score. The base is
    chosen so that scores sum to 1, which also redistributes the rank of dangling nodes evenly.
    """
    edges = checkpoint(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = checkpoint(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"),
            F.count("weight").alias("out_edges"),
            F.ceil(F.count("weight") / edges_per_shard).alias("shards"),
        )
    )
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("out_edges")).first()
    if node_count == 0:
        return nodes.selectExpr("node", "0D AS score")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(edge_count / _EDGES_PER_TASK))

    base_score = 1 / node_count
    contributions = nodes.selectExpr("node", "shards", "0D AS received").limit(0)
    with cached(
        _shard_normalized_edges(edges, nodes, num_partitions)
    ) as normalized_edges:
        for _ in range(iterations):
            shard_contributions = contributions.filter("shards > 0").selectExpr(
                "node AS source",
                "received",
                "explode(sequence(0, shards - 1)) AS shard",
            )
            score = F.coalesce("received", F.lit(0.0)) + base_score
            contributions = checkpoint(
                normalized_edges.join(shard_contributions, ["source", "shard"], "left")
                .groupBy("node", "shards")
                .agg((F.sum(score * F.col("share")) * damping).alias("received"))
            )
            base_score = (
                1 - (contributions.agg(F.sum("received")).first()[0] or 0)
            ) / node_count
    return nodes.join(contributions, "node", "left").select(
        "node", (F.coalesce("received", F.lit(0.0)) + base_score).alias("score")
    )


def _shard_normalized_edges(
    edges: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Normalize edge weights per source and partition the edges once for all iterations.

    A high-degree source's edges are salted into shards, and its score is replicated to each shard.
    """
    sources = nodes.selectExpr(
        "node AS source", "out_weight", "shards AS source_shards"
    )
    return (
        edges.join(sources, "source")
        .selectExpr(
            "source",
            "pmod(xxhash64(target), source_shards) AS shard",
            "target AS node",
            "double(weight) / double(out_weight) AS share",
        )
        .join(nodes.select("node", "shards"), "node")
        .repartition(num_partitions, "source", "shard")
        .sortWithinPartitions("source", "shard")
    )


def earliest_arrivals(seed_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the nodes reachable by time-respecting paths that start with one of `seed_edges`.

    Edges have a `source`, a `target` and a time `at`, which must not decrease along a path. Returns
    each reached `node` with the fewest `hops` and the earliest time `at` of any path to it. Each
    iteration extends and writes only the paths that arrive earlier than all shorter ones. Edges
    that can no longer improve their target's arrival time are pruned periodically.
    """
    edges = edges.selectExpr("source", "target AS node", "at")
    seed_paths = seed_edges.selectExpr("target AS node", "1 AS hops", "at")
    reached = frontier = checkpoint(_min_hops_and_arrival(seed_paths))
    for hops in count(2):
        if frontier.isEmpty():
            return _min_hops_and_arrival(reached)
        if hops % _HOPS_PER_PRUNING == 0:
            reached = materialize(_min_hops_and_arrival(reached))
            edges = materialize(_filter_earlier_arrivals(edges, reached))
        sources = broadcast_if_small(
            frontier.selectExpr("node AS source", "at AS ready_at")
        )
        next_edges = lookup(edges, sources, "source", how="inner").filter(
            "at >= ready_at"
        )
        paths = _min_hops_and_arrival(next_edges.withColumn("hops", F.lit(hops)))
        frontier = checkpoint(_filter_earlier_arrivals(paths, reached))
        reached = union_all([reached, frontier])


def _min_hops_and_arrival(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(
        F.min("hops").alias("hops"), F.min("at").alias("at")
    )


def _filter_earlier_arrivals(arrivals: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep arrivals that precede every arrival in `reached` for the same `node`."""
    known = reached.selectExpr("node AS known_node", "at AS known_at")
    return arrivals.join(
        known, F.expr("node <=> known_node AND known_at <= at"), "left_anti"
    )
