"""Tests for fee, balance, lock and reward reports, using synthetic events and hand-computed results."""

from decimal import Decimal

from ledgerloom.analytics import reports
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    event,
    make_exercised_event,
    to_iso,
    make_transfer,
)
from tests.support.results import values


def _round_contract_creation(
    entity: str, number: int | None, contract_id: str = "c", **fields: object
) -> dict:
    return make_created_event(
        entity, {"round": {"number": number}} | fields, contract_id
    )


def _coupon_event(
    contract_id: str, number: int | None, amount: object, featured: bool | None
) -> dict:
    fields = {"provider": "app", "amount": amount, "featured": featured}
    return event(
        f"{contract_id}:0",
        _round_contract_creation("AppRewardCoupon", number, contract_id, **fields),
    )


def test_coupon_expires_once_and_has_zero_value_without_rate(run):
    rates = {
        "issuancePerFeaturedAppRewardCoupon": 10,
        "issuancePerUnfeaturedAppRewardCoupon": 0.5,
    }
    expiry_payload = make_exercised_event("AppRewardCoupon_DsoExpire", contract_id="a")
    events = [
        event("open:0", _round_contract_creation("IssuingMiningRound", 1, **rates))
    ]
    events += [
        _coupon_event("a", 1, 2, True),
        _coupon_event("b", 1, 3, True),
        _coupon_event("c", 2, 4, True),
    ]
    events += [_coupon_event("d", 1, 5, False), _coupon_event("e", 1, "many", None)]
    events += [event("x:0", expiry_payload), event("y:0", expiry_payload)]
    assert values(run(reports.app_coupon_outcomes, *events)) == [
        ("app", None, 1, 0, 0, 0, 1, 0, 0),
        ("app", False, 1, 5, 0, 0, 0, 2.5, 0),
        ("app", True, 3, 9, 1, 2, 1, 50, 20),
    ]


def test_round_economics_includes_rounds_from_any_fact_table(run):
    transfer = make_transfer("x", ("y", 1), outputFees=[1], senderChangeFee=2)
    transfer["exercise_result"]["round"] = {"number": 3}
    events = [
        event(
            "o:0",
            _round_contract_creation("IssuingMiningRound", 1),
            effective_at=ledger_time(1),
        )
    ]
    events += [
        event(
            "s:0",
            _round_contract_creation("SummarizingMiningRound", 2, amuletPrice="0.25"),
        )
    ]
    events += [
        _coupon_event("a", 1, 2, True),
        _coupon_event("b", 1, None, True),
        _coupon_event("c", None, 9, True),
    ]
    assert values(run(reports.round_economics, *events, event("t:0", transfer))) == [
        (1, ledger_time(1), None, None, 0, 0, 2, 2, 0, 0),
        (2, None, ledger_time(0), Decimal("0.25"), 0, 0, 0, 0, 0, 0),
        (3, None, None, None, 1, 3, 0, 0, 0, 0),
    ]


def test_daily_fees_are_priced_per_transfer_and_split_at_midnight(run):
    priced_transfer = make_transfer(
        "x", ("y", 1), ("z", 1), outputFees=[1, 2], holdingFees=4, amuletPrice=0.5
    )
    events = [event("a:0", priced_transfer)]
    events += [
        event(
            "b:0",
            make_transfer("x", senderChangeFee=8),
            effective_at=ledger_time(1, microseconds=-1),
        )
    ]
    events += [event("c:0", make_transfer("x"), effective_at=ledger_time(1))]
    assert values(run(reports.provider_daily_fees, *events)) == [
        ("provider", ledger_time(0).date(), 2, 3, 8, 4, 15, 3.5),
        ("provider", ledger_time(1).date(), 1, 0, 0, 0, 0, 0),
    ]


def test_value_audit_rounds_each_amount_and_ignores_fees_without_matching_output(run):
    balanced = make_transfer(
        "x", ("y", 5), inputAmuletAmount=7, outputFees=[1, 9], senderChangeAmount=1
    )
    unbalanced = make_transfer(
        "x", ("y", "1.00000000005"), ("z", "many"), inputAppRewardAmount=1
    )
    events = [event("a:0", balanced), event("b:0", unbalanced)]
    events += [event("c:0", unbalanced), event("c:0", balanced, migration_id=2)]
    assert values(run(reports.transfer_value_audit, *events)) == [
        (
            "b:0",
            ledger_time(0),
            "x",
            1,
            Decimal("1.0000000001"),
            0,
            0,
            Decimal("-1e-10"),
        )
    ]


def test_running_balances_break_timestamp_ties_by_update_then_event_index(run):
    def make_balance_change(amount: object, rate: object) -> dict:
        delta = {
            "changeToInitialAmountAsOfRoundZero": amount,
            "changeToHoldingFeesRate": rate,
        }
        return make_transfer("x", balanceChanges=[["x", delta], [None, delta]])

    events = [
        event("a:10", make_balance_change(None, 1)),
        event("a:2", make_balance_change(-5, 2)),
    ]
    events += [
        event("b:0", make_balance_change(1, None)),
        event("c:0", make_balance_change(2, 4), effective_at=ledger_time(-1)),
    ]
    columns = ("entry_no", "event_id", "running_initial_amount", "running_fee_rate")
    assert values(run(reports.party_running_balances, *events), *columns) == [
        (1, "c:0", 2, 4),
        (2, "a:2", -3, 6),
        (3, "a:10", -3, 7),
        (4, "b:0", -2, 7),
    ]


def test_lock_ends_at_first_unlock_and_counts_once_per_holder(run):
    def make_lock(contract_id: str, holders: list, expires_in_days: float) -> dict:
        terms = {"holders": holders, "expiresAt": to_iso(ledger_time(expires_in_days))}
        arguments = {"amulet": {"amount": {"initialAmount": 2}}, "lock": terms}
        return event(
            f"{contract_id}:0",
            make_created_event("LockedAmulet", arguments, contract_id),
        )

    def make_unlock(contract_id: str, hours: float) -> dict:
        payload = make_exercised_event("LockedAmulet_Unlock", contract_id=contract_id)
        return event(
            f"{contract_id}{hours}:0", payload, effective_at=ledger_time(hours=hours)
        )

    events = [
        make_lock("a", ["x", "x", None], 1),
        make_lock("b", ["x"], 1),
        make_lock("c", ["x", "y"], 1),
    ]
    events += [make_lock("d", ["y"], 99), make_lock("e", [], 1)]
    events += [make_unlock("a", 1.5), make_unlock("a", 50), make_unlock("b", 30)]
    assert values(run(reports.lock_durations_by_holder, *events)) == [
        ("x", 3, 2, 1, 0, 1, 6, 15.75, 15.75),
        ("y", 2, 0, 1, 1, 0, 4, None, None),
    ]


def test_load_lag_rounds_down_and_uses_earliest_load_across_migrations(run, sources):
    responses = [
        ("chainhead", 1),
        ("chainhead", '"1"'),
        ("chainhead", 2),
        ("chainhead", '"soon"'),
    ]
    sources.add(
        "status_polls",
        (
            {
                "poll_id": poll_id,
                "poll_kind": kind,
                "polled_at": ledger_time(poll_id),
                "response": f'{{"data": {{"round": {head_round}}}}}',
            }
            for poll_id, (kind, head_round) in enumerate([*responses, ("info", 3)])
        ),
    )
    closed_round = _round_contract_creation("SummarizingMiningRound", 1)
    events = [event("a:0", closed_round, modified_timestamp=ledger_time(seconds=-0.5))]
    events += [
        event("a:0", closed_round, migration_id=2, modified_timestamp=ledger_time(9))
    ]
    assert values(run(reports.chainhead_load_lag, *events)) == [
        (1, 2, ledger_time(0), ledger_time(seconds=-0.5), -1),
        (2, 1, ledger_time(2), None, None),
    ]
