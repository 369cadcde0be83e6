"""Test lineage, event tree and network reports on synthetic events against hand-computed results."""

from ledgerloom.analytics import reports
from tests.support.ledger import (
    ledger_time,
    event,
    make_exercised_event,
    make_label,
    make_transfer,
)
from tests.support.results import values


def _transfer_payload(
    sender: str | None,
    input_token: str | None,
    *output_tokens: str,
    change: str | None = None
) -> dict:
    inputs = [
        {"tag": "InputCoupon", "value": "one"},
        {"tag": "InputAmulet", "value": input_token},
    ]
    result = {
        "createdAmulets": [{"value": token} for token in output_tokens],
        "senderChangeAmulet": change,
    }
    argument = {"transfer": {"sender": sender, "inputs": inputs}}
    return make_exercised_event("AmuletRules_Transfer", argument, result)


def test_lineage_uses_first_token_creator_and_returns_null_origin_for_cycles(run):
    payloads = {
        "a:0": _transfer_payload("ann", None, "one"),
        "b:0": _transfer_payload(None, "unknown", "one"),
        "c:0": _transfer_payload("cy", "one", change="two"),
        "d:0": _transfer_payload("dee", "two"),
        "e:0": _transfer_payload("eve", "own", "own"),
        "x:0": _transfer_payload("xi", "left", "right"),
        "y:0": _transfer_payload("yu", "right", "left"),
    }
    assert values(
        run(reports.amulet_lineage, *map(event, payloads, payloads.values()))
    ) == [
        ("a:0", None, "a:0", "ann", 0),
        ("b:0", None, "b:0", None, 0),
        ("c:0", "a:0", "a:0", "ann", 1),
        ("d:0", "c:0", "a:0", "ann", 2),
        ("e:0", None, "e:0", "eve", 0),
        ("x:0", "y:0", None, None, None),
        ("y:0", "x:0", None, None, None),
    ]


def test_parent_is_nearest_preceding_event_listing_child_in_same_update(run):
    payloads = {
        "a:0": make_exercised_event(
            "Top", child_event_ids=["a:1", "a:2", "a:9", "b:1"]
        ),
        "a:1": make_exercised_event("Middle", child_event_ids=["a:2", "a:2", "a:0"]),
        "a:2": "not JSON",
        "b:1": {},
    }
    assert values(
        run(reports.event_tree_paths, *map(event, payloads, payloads.values()))
    ) == [
        ("a:0", None, "a:0", "Top", 0, 2),
        ("a:1", "a:0", "a:0", "Top", 1, 1),
        ("a:2", "a:1", "a:0", "Top", 2, 0),
        ("b:1", None, "b:1", None, 0, 0),
    ]


def test_party_clusters_ignore_exchanges_and_non_positive_transfers(run, sources):
    sources.add("address_labels", [make_label("1", "exchange")])
    events = [
        event("a:0", make_transfer("b", ("a", 1), ("exchange", 1))),
        event("b:0", make_transfer("Z", ("a", 1), ("d", 0), (None, 1))),
        event("c:0", make_transfer("exchange", ("d", 1))),
        event("d:0", make_transfer("e", ("e", 1), ("a", -1))),
    ]
    expected = [("Z", "Z", 3), ("a", "Z", 3), ("b", "Z", 3), ("d", "d", 1)]
    assert values(run(reports.party_clusters, *events)) == expected


def test_interactions_count_update_once_per_party_pair_at_earliest_timestamp(run):
    events = [
        event("a:0", {"acting_parties": ["x", "x", None]}, effective_at=ledger_time(2)),
        event(
            "a:1",
            {"signatories": ["x", "y"], "observers": ["y"]},
            effective_at=ledger_time(1),
        ),
        event(
            "b:0",
            {"acting_parties": ["x"], "observers": ["y", "z"]},
            effective_at=ledger_time(4),
        ),
        event("b:1", "not JSON", effective_at=ledger_time(3)),
        event("c:0", {"acting_parties": "x", "signatories": ["y"]}),
    ]
    expected = [
        ("x", "y", 2, 1, ledger_time(1), ledger_time(3)),
        ("x", "z", 1, 0, ledger_time(3), ledger_time(3)),
    ]
    assert values(run(reports.party_interactions, *events)) == expected
