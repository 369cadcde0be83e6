"""Tests for model business rules, using small inputs and hand-written expected results."""

import json
from decimal import Decimal

import pytest

from ledgerloom.models.events import public_events
from ledgerloom.models.updates import merged_events
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.pages import explode_pages, valid_updates
from ledgerloom.sources.tables import read_source
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    delivery,
    event,
    make_exercised_event,
    to_iso,
    make_label,
    make_page,
    make_transfer,
    update,
)
from tests.support.results import values

NOW = ledger_time(10)


@pytest.fixture
def model(spark, sources):
    """Return a function that builds the named model from the given events."""

    def build_model(name: str, *events: dict):
        sources.add("ledger_events", events)
        return Warehouse(spark, sources.dir, as_of=NOW)[name]

    return build_model


def test_merged_events_use_only_latest_delivery(sources, model):
    earlier_update = update(
        "u",
        make_exercised_event("Old"),
        make_exercised_event("Old"),
        make_exercised_event("Old"),
    )
    tied_updates = [
        update("u", make_exercised_event(choice), make_exercised_event("Child"))
        for choice in ("B", "A")
    ]
    sources.add(
        "raw_updates",
        [
            delivery(earlier_update),
            *(delivery(payload, ledger_time(1)) for payload in tied_updates),
        ],
    )

    events_df = model(
        "merged_events",
        event("u:1", make_exercised_event("Earlier")),
        event("v:0", make_exercised_event("V")),
    )

    assert values(events_df, "event_id", "event_index", "is_root_event", "choice") == [
        ("u:0", 0, True, "B"),
        ("u:1", 1, False, "Child"),
        ("v:0", 0, True, "V"),
    ]


@pytest.mark.parametrize("number", ["97.0000", "-0." + "123456789" * 6, "9" * 45])
def test_page_parsing_preserves_numeric_precision_and_strings(spark, sources, number):
    argument = {"a": ["NUMBER", 7], "b": 'quoted 1.50, "2.0" \\', "c": "\ufdd0bob"}
    raw_page = make_page("p", [update("u", make_exercised_event("Any", argument))])
    raw_page["response"] = raw_page["response"].replace('"NUMBER"', number)
    sources.add("update_pages", [raw_page])
    pages_df = read_source(spark, sources.dir, "update_pages")

    historical_df = read_source(spark, sources.dir, "ledger_events")
    events_df = public_events(
        merged_events(valid_updates(explode_pages(pages_df)), historical_df)
    )

    compact_json = json.dumps(argument, separators=(",", ":"), ensure_ascii=False)
    assert values(events_df, "choice_argument") == [
        (compact_json.replace('"NUMBER"', number),)
    ]


def test_delivery_ties_are_broken_by_json_text(sources, model):
    tied_updates = [update("u") | {"workflow_id": workflow} for workflow in "bdca"]
    sources.add("raw_updates", map(delivery, tied_updates))
    sources.add(
        "raw_updates", [delivery(update("u") | {"workflow_id": "z"}, ledger_time(-1))]
    )
    assert values(model("silver_updates"), "workflow_id") == [("d",)]


def test_transfer_output_defaults_receiver_to_sender_and_amount_to_zero(model):
    outputs_df = model(
        "fact_transfers", event("u:0", make_transfer("a", (None, "-1.5"), ("b", "n/a")))
    )
    assert values(outputs_df, "output_index", "receiver", "amount") == [
        (0, "a", -1.5),
        (1, "b", 0),
    ]


def test_transfer_summary_ignores_fees_without_matching_output(model):
    summaries_df = model(
        "fact_transfer_summary",
        event(
            "a:0",
            make_transfer(
                "s", ("r", 1), (None, 1), outputFees=["0.00000000005", 2, 400]
            ),
        ),
        event("b:0", make_transfer(None, (None, 1), outputFees=[None])),
        event("c:0", make_transfer("s", outputFees=[5])),
    )
    assert values(
        summaries_df, "update_id", "num_outputs", "total_output_fees", "receivers"
    ) == [
        ("a", 2, Decimal("2.0000000001"), ["r", "s"]),
        ("b", 1, None, []),
        ("c", None, None, None),
    ]


def test_json_null_reward_counts_as_claim(model):
    def make_claim(meta: dict) -> dict:
        return make_exercised_event(
            "AmuletRules_Transfer", result={"meta": {"values": meta}}
        )

    reward_key = "amulet.ledger.example/validator-rewards"
    burned_key = "ledger.example/burned"
    claims_df = model(
        "fact_validator_rewards",
        event("a:0", make_claim({reward_key: "1", burned_key: "0.0000000001"})),
        event("b:0", make_claim({reward_key: None, burned_key: 1})),
        event("c:0", make_claim({burned_key: reward_key})),
    )
    assert values(claims_df, "update_id", "net_reward_amount") == [
        ("a", Decimal("0.9999999999")),
        ("b", None),
    ]


def test_flow_direction_for_named_and_unnamed_exchanges(sources, model):
    exchange_names = {"x1": "X", "x2": "X", "y": "Y", "unnamed": None}
    sources.add(
        "address_labels",
        [
            make_label(key, key, project_name=exchange_names[key])
            for key in exchange_names
        ],
    )
    transfer_from_x = make_transfer(
        "x1", ("x2", 1), ("y", 1), ("unnamed", 1), ("user", 1)
    )

    flows_df = model(
        "ez_cex_flows",
        event("a:0", transfer_from_x),
        event("b:0", make_transfer("user", ("y", 1), ("other", 1))),
    )

    assert values(flows_df, "sender", "receiver", "exchange_name", "direction") == [
        ("user", "y", "Y", "deposit"),
        ("x1", "unnamed", "X", None),
        ("x1", "user", "X", "withdrawal"),
        ("x1", "x2", "X", "internal_transfer"),
        ("x1", "y", "X", "inter_exchange_transfer"),
    ]


def test_lock_status_and_duration_in_calendar_days(model):
    def make_lock(contract_id: str, expires_at: str | None) -> dict:
        payload = make_created_event(
            "TimeLockedAmulet",
            {"lock": {"expiresAt": expires_at}},
            contract_id=contract_id,
        )
        return event(f"{contract_id}:1", payload, effective_at=ledger_time(hours=23))

    lifecycle_df = model(
        "ez_amulet_lock_lifecycle",
        make_lock("expired", to_iso(ledger_time(9))),
        make_lock("expiring-now", to_iso(NOW)),
        make_lock("open-ended", None),
        make_lock("unlocked", to_iso(ledger_time(1))),
        event(
            "u:0",
            make_exercised_event("LockedAmulet_Unlock", contract_id="unlocked"),
            effective_at=ledger_time(1),
        ),
        event(
            "v:1", make_exercised_event("LockedAmulet_Unlock", contract_id="expired")
        ),
    )

    timing_columns = (
        "days_locked_before_unlock",
        "days_locked_current",
        "was_unlocked_after_expiry",
    )
    assert values(lifecycle_df, "lock_event_id", "lock_status", *timing_columns) == [
        ("expired:1", "expired", None, None, True),
        ("expiring-now:1", "locked", None, 10, False),
        ("open-ended:1", "locked", None, None, False),
        ("unlocked:1", "unlocked", 1, None, False),
    ]


def test_votes_include_proposer_and_link_later_ballots_to_proposal(model):
    initial_request = {
        "trackingCid": None,
        "votes": [["A", {"sv": "a", "accept": True}]],
    }
    cast_vote_args = {"requestCid": "v2", "vote": {"sv": "b", "accept": False}}
    ballots_df = model(
        "fact_votes",
        event(
            "u:0",
            make_exercised_event("DsoRules_RequestVote", result={"voteRequest": "v1"}),
        ),
        event("u:1", make_exercised_event("Archive")),
        event("u:2", make_created_event("VoteRequest", initial_request)),
        event(
            "w:0",
            make_exercised_event(
                "DsoRules_CastVote", cast_vote_args, {"voteRequest": "v3"}
            ),
        ),
        event("w:2", make_created_event("VoteRequest", {"trackingCid": "v1"})),
        event("w:10", make_created_event("VoteRequest", {"trackingCid": "other"})),
    )
    assert values(ballots_df, "sv", "accept", "request_cid", "tracking_cid") == [
        ("a", True, "v1", "v1"),
        ("b", False, "v2", "v1"),
    ]


def test_vote_results_preserve_voter_order_and_count_undecided_ballots_only_in_total(
    model,
):
    def make_close_vote(votes: object) -> dict:
        return make_exercised_event(
            "DsoRules_CloseVoteRequest", result={"request": {"votes": votes}}
        )

    yes, no = {"accept": True}, {"accept": False}
    results_df = model(
        "fact_vote_results",
        event(
            "a:0",
            make_close_vote(
                [["Z", yes], ["N", no], ["A", yes], ["U", {}], [None, yes]]
            ),
        ),
        event("b:0", make_close_vote(None)),
    )
    assert values(
        results_df, "update_id", "accepted_svs", "reject_votes", "total_votes_cast"
    ) == [
        ("a", ["Z", "A"], 1, 5),
        ("b", [], 0, None),
    ]


def test_onboarding_matching_only_second_request_is_excluded(model):
    def make_request(party: str | None, rules_cid: str) -> dict:
        return make_exercised_event(
            "DsoRules_StartSvOnboarding",
            {"candidateParty": party},
            contract_id=rules_cid,
        )

    def make_confirmation(party: str, rules_cid: str) -> dict:
        return make_exercised_event(
            "DsoRules_ConfirmSvOnboarding", {"newSvParty": party}, contract_id=rules_cid
        )

    lifecycle_df = model(
        "ez_validator_onboarding_lifecycle",
        event("first:0", make_request("twice", "rules-1")),
        event(
            "second:0", make_request("twice", "rules-2"), effective_at=ledger_time(1)
        ),
        event(
            "late:0", make_confirmation("twice", "rules-2"), effective_at=ledger_time(2)
        ),
        event(
            "unasked:0",
            make_confirmation("invited", "rules-1"),
            effective_at=ledger_time(3),
        ),
        event("anon-1:0", make_request(None, "rules-1")),
        event("anon-2:0", make_request(None, "rules-1"), effective_at=ledger_time(1)),
    )

    status_columns = ("validator_status", "days_active_current", "is_current")
    assert values(
        lifecycle_df, "request_event_id", "onboarding_event_id", *status_columns
    ) == [
        (None, "unasked:0", "active", 7, True),
        ("anon-1:0", None, "request_pending", None, False),
        ("anon-2:0", None, "request_pending", None, True),
        ("first:0", None, "request_pending", None, True),
    ]
