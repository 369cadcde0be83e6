"""Test fact table column extraction and event deduplication using synthetic payloads."""

from decimal import Decimal

import pytest

from ledgerloom.plans import tables
from ledgerloom.quality.audits import payload_field_census
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    delivery,
    event,
    make_exercised_event,
    update,
)
from tests.support.results import values

_PROPOSAL = {
    "action": {
        "tag": "Rules",
        "value": {"dsoAction": {"tag": "Grant", "value": {"to": "x"}}},
    },
    "voteRequestTimeout": {"microseconds": "2.5"},
    "targetEffectiveAt": "soon",
}

CASES = [
    (
        tables.fact_app_reward_coupons,
        make_created_event(
            "AppRewardCoupon",
            {"amount": "-0.00000000005", "featured": "yes", "round": []},
        ),
        {
            "coupon_amount": Decimal("-1e-10"),
            "is_featured_app": None,
            "round_number": None,
        },
    ),
    (
        tables.fact_app_rewards,
        make_exercised_event(
            "AppRewardCoupon_DsoExpire", {}, {"amount": 1.5, "featured": False}
        ),
        {
            "closed_round_cid": None,
            "reward_amount": Decimal("1.5"),
            "is_featured_app": False,
        },
    ),
    (
        tables.fact_validator_offboarding_events,
        make_exercised_event(
            "DsoRules_OffboardSv", {"sv": None}, {"newDsoRules": "rules"}
        ),
        {"offboarded_sv_party": None, "new_dso_rules_contract_id": "rules"},
    ),
    (
        tables.fact_validator_onboarding_events,
        make_exercised_event(
            "DsoRules_OnboardValidator", {"validator": "", "newSvParty": "x"}
        ),
        {"onboarding_type": "validator", "validator_party": "", "sv_party": "x"},
    ),
    (
        tables.fact_validator_onboarding_events,
        make_exercised_event(
            "DsoRules_ConfirmSvOnboarding", {"newSvParty": "x", "newSvName": "X"}
        ),
        {
            "onboarding_type": "super_validator",
            "validator_party": "x",
            "validator_name": "X",
        },
    ),
    (
        tables.fact_validator_onboarding_request_expirations,
        make_exercised_event(
            "DsoRules_ExpireSvOnboardingRequest", {"cid": "request"}, {"b": 1, "a": 2}
        ),
        {
            "onboarding_request_contract_id": "request",
            "exercise_result": '{"a":2,"b":1}',
        },
    ),
    (
        tables.fact_validator_onboarding_request_expirations,
        make_exercised_event(
            "SvOnboardingRequest_Expire", {}, "done", contract_id="own"
        ),
        {"onboarding_request_contract_id": "own", "exercise_result": "done"},
    ),
    (
        tables.fact_validator_onboarding_requests,
        make_exercised_event(
            "DsoRules_StartSvOnboarding",
            {"candidateName": " É "},
            {"onboardingRequest": 7},
        ),
        {
            "candidate_name": " É ",
            "sponsor": None,
            "onboarding_request_contract_id": "7",
        },
    ),
    (
        tables.fact_vote_requests,
        make_exercised_event("DsoRules_RequestVote", _PROPOSAL),
        {
            "dso_action": "Grant",
            "dso_action_value": '{"to":"x"}',
            "amulet_rules_value": None,
            "vote_timeout_microseconds": 3,
            "target_effective_at": None,
        },
    ),
]


@pytest.mark.parametrize(("job", "payload", "expected"), CASES)
def test_fact_extracts_columns_from_highest_migration(run, job, payload, expected):
    replayed_event = event("a:1", payload, migration_id=2)
    result_df = run(
        job,
        replayed_event,
        replayed_event,
        event("a:1", payload, modified_timestamp=ledger_time(1)),
    )
    assert values(result_df, "migration_id", *expected) == [(2, *expected.values())]


def test_round_closes_keep_latest_by_migration_then_time_then_event_id(run):
    round_one, round_two, null_round = (
        make_created_event("SummarizingMiningRound", {"round": {"number": number}})
        for number in (1, 2, None)
    )
    events = [
        event("a:0", round_one, migration_id=2),
        event("b:0", round_one, effective_at=ledger_time(1)),
    ]
    events += [
        event("c:0", round_two, effective_at=ledger_time(1)),
        event("d:0", round_two),
    ]
    events += [event("e:0", null_round), event("f:0", null_round)]
    result_df = run(tables.fact_round_closes, *events)
    assert values(result_df, "round_number", "event_id") == [
        (None, "f:0"),
        (1, "a:0"),
        (2, "c:0"),
    ]


def test_replayed_update_has_one_row_per_migration_with_same_surrogate_key(
    run, sources
):
    deliveries = [
        delivery(update("a", {})),
        delivery(update("a", {}, {}), ledger_time(1)),
    ]
    sources.add("raw_updates", [*deliveries, delivery(update("a", migration_id=2))])
    md5_of_a = "0cc175b9c0f1b6a831c399e269772661"
    rows = values(
        run(tables.fact_updates), "migration_id", "event_count", "fact_update_id"
    )
    assert rows == [(1, 2, md5_of_a), (2, 0, md5_of_a)]


def test_asset_metadata_uses_latest_record_including_nulls(run, sources):
    columns = ("asset_row_id", "blockchain", "symbol", "modified_timestamp")
    rows = [
        (1, "quorvane", "TIED", ledger_time(1)),
        (2, "quorvane", None, ledger_time(1)),
    ]
    rows += [
        (3, "quorvane", "OLD", ledger_time(0)),
        (4, "Quorvane", "OTHER", ledger_time(2)),
    ]
    sources.add(
        "native_assets", (dict(zip(columns, row), asset_id="coin") for row in rows)
    )
    assert values(run(tables.ez_asset_metadata), "asset_id", "symbol") == [
        ("coin", None)
    ]


def test_payload_field_census_distinguishes_null_from_missing_fields(run):
    arguments = [{"m": 0}, {"m": None}, {}, "no object"]
    events = [
        event(
            f"{day}:0",
            make_exercised_event("Do", argument),
            effective_at=ledger_time(day),
        )
        for day, argument in enumerate(arguments)
    ]
    events.append(event("c:0", make_created_event("Thing", {"m": 1})))
    assert values(run(payload_field_census, *events)) == [
        ("Do", "choice_argument", "m", 1, 1, 1, ledger_time(0), ledger_time(1)),
        ("Thing", "create_arguments", "m", 1, 0, 0, ledger_time(0), ledger_time(0)),
    ]
