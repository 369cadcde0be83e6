"""Test graph algorithms against brute-force Python reference implementations."""

import random
from collections import Counter

import pytest

from ledgerloom.analytics.reports import party_flow_rank
from ledgerloom.operators.graphs import (
    Forest,
    connected_components,
    earliest_arrivals,
    page_rank,
)
from tests.support.ledger import event, make_transfer
from tests.support.results import make_df, values


def _get_ancestors(parents: dict[int, int], node: int) -> list[int] | None:
    path = []
    while node in parents:
        node = parents[node]
        if node in path:
            return None
        path.append(node)
    return path


def _reference_page_rank(
    weights: dict[tuple, float], iterations: int, damping: float
) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(scores[node] for node in nodes - out_weights.keys()) / len(
            nodes
        )
        contributions = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def test_roots_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain = {node: node - 1 for node in range(1, 300)}
    cycles = {1000: 1001, 1001: 1002, 1002: 1000, 1003: 1000, 2000: 2001, 2001: 2000}
    parents = chain | cycles

    roots_df = Forest(make_df(spark, "node int, parent int", parents.items())).roots()

    paths = {node: _get_ancestors(parents, node) for node in parents}
    expected = [
        (n, path[-1], len(path)) if path else (n, None, None)
        for n, path in paths.items()
    ]
    assert values(roots_df, "node", "root", "steps") == expected


def test_counts_descendants_in_deep_branching_trees(spark):
    rng = random.Random(1)
    parents = {
        node: rng.randrange(max(0, node - 6), node)
        for node in range(1, 120)
        if node % 50
    }

    descendants_df = Forest(
        make_df(spark, "node int, parent int", parents.items())
    ).descendants()

    assert dict(values(descendants_df)) == Counter(
        a for node in parents for a in _get_ancestors(parents, node)
    )


def test_connected_components_of_shuffled_path_star_and_isolated_nodes(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 130)),
    ]
    edges += [(300, 300), edges[0], edges[0][::-1]]
    expected = dict.fromkeys(path, 0) | dict.fromkeys([*range(100, 130), 199], 100)
    expected |= {300: 300, 400: 400}

    components_df = connected_components(
        make_df(spark, "node int", [(node,) for node in expected]),
        make_df(spark, "source int, target int", edges),
    )

    assert dict(values(components_df, "node", "component")) == expected


def test_page_rank_is_unchanged_by_sharding_skewed_source_node(spark):
    rng = random.Random(3)
    edges = [(0, target) for target in range(1, 40)] + [
        (n, rng.randrange(n)) for n in range(1, 25)
    ]
    weights = {edge: float(rng.randint(1, 9)) for edge in [*edges, (99, 0)]}
    rows = [(*edge, weight) for edge, weight in weights.items()]

    scores_df = page_rank(
        make_df(spark, "source int, target int, weight double", rows),
        4,
        0.85,
        edges_per_shard=5,
    )

    assert dict(values(scores_df)) == pytest.approx(
        _reference_page_rank(weights, 4, 0.85), rel=1e-12
    )


def test_party_flow_rank_counts_only_valid_deduplicated_transfers(spark, sources):
    duplicated_event = event(
        "u1:0",
        make_transfer("a", ("b", 3), ("c", "1"), ("b", 2), ("a", 50), (None, 50)),
    )
    sources.add(
        "ledger_events",
        [
            duplicated_event,
            duplicated_event,
            event("u2:0", make_transfer("b", ("ghost", 9))),
            event("u2:0", make_transfer("b", ("a", 1), ("d", 1)), migration_id=2),
            event("u3:0", make_transfer("c", ("ghost", -4), ("ghost", "n/a"))),
            event("u4:0", make_transfer(None, ("ghost", 4))),
        ],
    )
    weights = {("a", "b"): 5, ("a", "c"): 1, ("b", "a"): 1, ("b", "d"): 1}

    scores = dict(values(party_flow_rank(spark, sources.dir)))

    assert scores == pytest.approx(_reference_page_rank(weights, 20, 0.85), rel=1e-12)


def test_earliest_arrivals_follow_only_time_ordered_paths(spark):
    schema = "source string, target string, at int"
    seed_edges = [("x", "a", 1), ("x", "c", 9)]
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "d", 5), ("c", "e", 9)]
    edges += [("a", "left_too_early", 0), ("d", "a", 6)]

    arrivals_df = earliest_arrivals(
        make_df(spark, schema, seed_edges), make_df(spark, schema, edges)
    )

    assert values(arrivals_df) == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 1, 2),
        ("d", 4, 5),
        ("e", 2, 9),
    ]
