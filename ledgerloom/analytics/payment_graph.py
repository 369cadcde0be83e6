"""Payment graph analytics, with parties as nodes and payments as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.labels import with_exchange_labels
from ledgerloom.operators.graphs import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from ledgerloom.operators.keyed import lookup
from ledgerloom.storage.scratch import checkpoint, materialize

PAGERANK_ITERATIONS = 20
DAMPING = 0.85


def find_party_clusters(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the connected components of the payment graph, excluding exchange nodes."""
    edges = checkpoint(
        with_exchange_labels(
            payments.select("sender", "receiver").distinct(), labels
        ).selectExpr(
            "if(sender_is_exchange, NULL, sender) AS source",
            "if(receiver_is_exchange, NULL, receiver) AS target",
        )
    )
    nodes = (
        edges.selectExpr("explode(array(source, target)) AS node").dropna().distinct()
    )
    components = checkpoint(connected_components(nodes, edges.dropna()))
    return lookup(
        components, components.groupBy("component").count(), "component"
    ).selectExpr("node AS party", "component AS cluster_id", "count AS cluster_size")


def compute_pagerank(payments: DataFrame) -> DataFrame:
    """Compute each party's PageRank, with edges weighted by total payment amount."""
    edges = payments.groupBy("sender", "receiver").agg(F.sum("amount"))
    ranks = page_rank(
        edges.toDF("source", "target", "weight"), PAGERANK_ITERATIONS, DAMPING
    )
    return ranks.withColumnRenamed("node", "party")


def compute_exchange_reachability(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Find parties reachable by exchange funds, with minimum hop count and earliest arrival time.

    Payments into exchanges are excluded: a path via an exchange never beats one starting there.
    """
    edges = materialize(
        with_exchange_labels(payments, labels)
        .filter("NOT receiver_is_exchange AND effective_at IS NOT NULL")
        .select("sender", "receiver", "effective_at", "sender_is_exchange")
        .toDF("source", "target", "at", "is_first")
    )
    reachable_nodes = earliest_arrivals(
        edges.filter("is_first"), edges.filter("NOT is_first")
    )
    return reachable_nodes.selectExpr(
        "node AS party", "hops AS min_hops", "at AS earliest_at"
    )
