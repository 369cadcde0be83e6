"""Tests for reports on synthetic events, with hand-computed results for nulls, ties and boundaries."""

from decimal import Decimal

from ledgerloom.analytics import reports
from ledgerloom.plans.tables import closing_ballots
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    delivery,
    event,
    make_exercised_event,
    to_iso,
    make_label,
    make_price,
    make_transfer,
    update,
)
from tests.support.results import values


def _day(days: int):
    return ledger_time(days).date()


def _event_on_day(days: float, event_id: str, payload: dict, **columns: object) -> dict:
    return event(event_id, payload, effective_at=ledger_time(days), **columns)


def _lock(
    contract_id: str, owner: str | None, amount: object, expires_at: str | None
) -> dict:
    amulet = {"owner": owner, "amount": {"initialAmount": amount}}
    return make_created_event(
        "LockedAmulet",
        {"amulet": amulet, "lock": {"expiresAt": expires_at}},
        contract_id,
    )


def _report_active_payload(party: str | None) -> dict:
    return make_exercised_event("ValidatorLicense_ReportActive", acting_parties=[party])


def _close_vote_payload(
    request_cid: str, *ballots: tuple, abstaining: list | None = None
) -> dict:
    votes = [[name, {"sv": name, "accept": accept}] for name, accept in ballots]
    result = {
        "request": {"votes": votes},
        "outcome": {"tag": "Done"},
        "abstainingSvs": abstaining,
    }
    return make_exercised_event(
        "DsoRules_CloseVoteRequest", {"requestCid": request_cid}, result
    )


def test_expired_lock_is_overdue_until_first_unlock(run):
    unlock = make_exercised_event("LockedAmulet_Unlock", contract_id="first")
    events = [
        _event_on_day(0.9, "a:0", _lock("first", "x", 5, to_iso(ledger_time(1.9))))
    ]
    events += [_event_on_day(1, "b:0", _lock("second", "x", 2, None))]
    events += [_event_on_day(1, "c:0", _lock("c", None, None, None))]
    events += [_event_on_day(4, "d:0", unlock), _event_on_day(3, "e:0", unlock)]

    assert values(run(reports.locked_supply_daily, *events)) == [
        (_day(0), 1, 1, 5, 0),
        (_day(1), 3, 1, 7, 5),
        (_day(2), 3, 1, 7, 5),
        (_day(3), 2, 1, 2, 0),
    ]


def test_scorecard_counts_streaks_by_date_and_ranks_ties_equally(run):
    def make_claim(party: str, reward: int) -> dict:
        meta = {"meta": {"values": {"amulet.ledger.example/validator-rewards": reward}}}
        return make_transfer(party) | {"exercise_result": meta}

    events = [
        _event_on_day(days, f"r{days}:0", _report_active_payload("a"))
        for days in (0.75, 1, 1.5, 4)
    ]
    events += [
        event("once:0", _report_active_payload("b")),
        event("nobody:0", _report_active_payload(None)),
    ]
    events += [event("c:0", make_claim("b", 5))]
    events += [event("d:0", make_claim("c", 2)), event("e:0", make_claim("c", 3))]

    assert values(run(reports.validator_scorecard, *events).drop("onboarded_at")) == [
        ("a", 4, 3, 2, 216_000, 0, 0, 0, 3),
        ("b", 1, 1, 1, None, 1, 5, 0, 1),
        ("c", 0, 0, 0, None, 2, 5, 0, 1),
    ]


def test_proposal_lifecycle_uses_latest_ballots_and_earliest_result(run):
    def make_vote_events(
        days: float, update_id: str, sv: str | None, accept: bool | None
    ) -> list[dict]:
        vote = make_exercised_event(
            "DsoRules_CastVote", {"vote": {"sv": sv, "accept": accept}}
        )
        vote_request = make_created_event("VoteRequest", {"trackingCid": "p"})
        return [
            _event_on_day(days, f"{update_id}:0", vote),
            _event_on_day(days, f"{update_id}:1", vote_request),
        ]

    def make_request(cid: str) -> dict:
        return event(
            f"{cid}:0",
            make_exercised_event("DsoRules_RequestVote", {}, {"voteRequest": cid}),
        )

    events = [make_request("p"), make_request("q")]
    events += (
        make_vote_events(1, "z", "x", True)
        + make_vote_events(2, "a", "x", True)
        + make_vote_events(2, "b", "x", False)
    )
    events += (
        make_vote_events(1, "c", "y", True)
        + make_vote_events(1, "d", "z", None)
        + make_vote_events(1, "e", None, True)
    )
    events += [
        _event_on_day(3, "g:0", _close_vote_payload("p", ("x", False), ("y", True)))
    ]
    events += [_event_on_day(4, "f:0", _close_vote_payload("p"))]

    result_df = run(reports.proposal_lifecycle, *events)

    assert values(
        result_df, "ballots", "accepts", "rejects", "closed_at", "tally_matches"
    ) == [
        (0, 0, 0, None, None),
        (5, 1, 1, ledger_time(3), True),
    ]


def test_vote_agreement_uses_latest_ballots_on_shared_proposals(run):
    ballots = [
        (1, "p", "a", True),
        (2, "p", "a", False),
        (1, "p", "B", False),
        (1, "p", "c", True),
    ]
    ballots += [(1, "q", "a", False), (1, "q", "a", True), (1, "q", "B", False)]
    ballots += [
        (2, "q", "c", None),
        (1, "q", "c", True),
        (1, "q", None, True),
        (1, "r", "d", True),
    ]
    events = []
    for index, (days, proposal, sv, accept) in enumerate(ballots):
        vote = make_exercised_event(
            "DsoRules_CastVote", {"vote": {"sv": sv, "accept": accept}}
        )
        vote_request = make_created_event("VoteRequest", {"trackingCid": proposal})
        events += [
            _event_on_day(days, f"{index:02}:0", vote),
            _event_on_day(days, f"{index:02}:1", vote_request),
        ]

    assert values(run(reports.sv_vote_agreement, *events)) == [
        ("B", "a", 2, 1, 0.5),
        ("B", "c", 1, 0, 0.0),
        ("a", "c", 1, 0, 0.0),
    ]


def test_closed_vote_without_ballots_produces_one_row(run):
    events = [
        event("u:0", _close_vote_payload("p", ("x", True), ("y", None))),
        event("v:0", _close_vote_payload("q")),
    ]
    assert values(run(closing_ballots, *events, events[0]), "event_id", "accept") == [
        ("u:0", None),
        ("u:0", True),
        ("v:0", None),
    ]


def test_sv_participation_deduplicates_names_per_list_and_closed_vote(run):
    first_close = _close_vote_payload(
        "p", ("x", True), ("x", True), (None, True), abstaining=["x", "X", None]
    )
    events = [
        _event_on_day(1, "u:0", first_close),
        _event_on_day(2, "v:0", _close_vote_payload("p", abstaining=["x"])),
    ]

    assert values(
        run(reports.sv_participation, *events, event("w:0", _close_vote_payload("q")))
    ) == [
        ("X", None, 1, 0, 0, 1, 0, None),
        ("x", None, 2, 1, 0, 2, 0.5, ledger_time(1)),
    ]


def test_validator_offboarding_is_permanent_and_never_precedes_onboarding(run):
    def make_onboarding(days: int, party: str) -> dict:
        payload = make_exercised_event(
            "DsoRules_ConfirmSvOnboarding", {"newSvParty": party}
        )
        return _event_on_day(days, f"in-{party}{days}:0", payload)

    def make_offboarding(days: int, party: str) -> dict:
        return _event_on_day(
            days,
            f"out-{party}{days}:0",
            make_exercised_event("DsoRules_OffboardSv", {"sv": party}),
        )

    events = [
        make_onboarding(0, "a"),
        make_offboarding(3, "a"),
        make_onboarding(5, "a"),
    ]
    events += [make_offboarding(0, "b"), make_onboarding(1, "b")]
    events += [
        _event_on_day(days, f"r{days}:0", _report_active_payload("a"))
        for days in (2, 2.5, 3)
    ]

    assert values(run(reports.validator_set_daily, *events).drop("validator_type")) == [
        (_day(0), 1, 0, 1, 0),
        (_day(1), 1, 1, 1, 0),
        (_day(2), 0, 0, 1, 1),
        (_day(3), 0, 1, 0, 0),
    ]


def test_contract_is_archived_by_first_consuming_choice_even_before_creation(run):
    def make_exercise(choice: str, contract_id: str, consuming: bool) -> dict:
        return make_exercised_event(
            choice, contract_id=contract_id, consuming=consuming
        )

    created_event = event(
        "z:0",
        make_created_event("Thing", {}, "ended"),
        effective_at=ledger_time(milliseconds=500),
    )
    events = [event("u:10", make_exercise("Second", "ended", True))]
    events += [event("u:9", make_exercise("First", "ended", True))]
    events += [
        event("v:0", make_exercise("Look", "old", False)),
        event("w:0", make_created_event("Thing", {}, "new")),
    ]

    result_df = run(reports.contract_lifecycle, created_event, *events)

    columns = (
        "status",
        "archiving_choice",
        "exercises",
        "last_choice",
        "lifetime_seconds",
    )
    assert values(result_df, *columns) == [
        ("active", None, 0, None, None),
        ("archived", "First", 2, "Second", -1),
        ("preexisting", None, 1, "Look", None),
    ]


def test_throughput_uses_first_delivery_for_latency_and_latest_for_counts(sources, run):
    on_time = [
        delivery(update("u"), ledger_time(seconds=3600.9)),
        delivery(update("u", {}, {}), ledger_time(5)),
    ]
    late = delivery(
        update("v", {}, time=ledger_time(hours=2)), ledger_time(hours=3, seconds=1)
    )
    sources.add("raw_updates", [*on_time, late, late])

    assert values(run(reports.update_throughput_hourly)) == [
        (ledger_time(hours=0), 1, 2, 2, 0, 3600),
        (ledger_time(hours=1), 0, 0, 0, 0, None),
        (ledger_time(hours=2), 1, 1, 2, 1, 3601),
    ]


def test_top_counterparties_break_ties_by_name_and_report_share_of_total_volume(
    sources, run
):
    sources.add("address_labels", [make_label("1", "e")])
    outputs = [
        ("d", 1),
        ("c", 1),
        ("B", 1),
        ("e", 2),
        ("e", 3),
        ("a", 9),
        (None, 9),
        ("e", -4),
    ]

    result_df = run(
        reports.top_counterparties, event("u:0", make_transfer("a", *outputs))
    )

    columns = ("receiver_rank", "receiver", "outputs", "volume_share", "receiver_label")
    assert values(result_df, *columns) == [
        (1, "e", 2, 0.625, "exchange"),
        (2, "B", 1, 0.125, None),
        (3, "c", 1, 0.125, None),
    ]


def test_inter_exchange_transfer_counts_for_both_exchanges(sources, run):
    exchange_labels = [
        make_label("1", "x1"),
        make_label("2", "x2"),
        make_label("3", "y", project_name="other"),
    ]
    sources.add("address_labels", exchange_labels)
    sources.add("native_prices", [make_price(1, ledger_time(0), "2")])
    events = [_event_on_day(0, "u:0", make_transfer("a", ("x1", 10)))]
    events += [_event_on_day(2, "v:0", make_transfer("x1", ("y", 3), ("x2", 9)))]

    assert values(run(reports.exchange_daily_net_flow, *events)) == [
        ("exchange", _day(0), 10, 0, 10, 20, 0, 10),
        ("exchange", _day(2), 0, 3, -3, 0, 1, 7),
        ("other", _day(2), 3, 0, 3, 0, 1, 3),
    ]


def test_last_valid_price_is_forward_filled_but_not_backfilled(sources, run):
    invalid_prices = [
        make_price(2, ledger_time(2), "0"),
        make_price(3, ledger_time(3), None),
    ]
    sources.add(
        "native_prices", [make_price(1, ledger_time(1), "0.125"), *invalid_prices]
    )
    events = [
        _event_on_day(days, f"u{days}:0", make_transfer("a", ("b", -1)))
        for days in (0.999, 1, 3.5)
    ]

    result_df = run(reports.transfers_at_last_price, *events)

    assert values(result_df, "price_age_minutes", "amount_usd") == [
        (None, None),
        (0, Decimal("-0.13")),
        (3600, Decimal("-0.13")),
    ]


def test_hop_distance_follows_long_chains_only_in_chronological_order(sources, run):
    sources.add("address_labels", [make_label("1", "p0")])
    chain = [
        _event_on_day(hop, f"u{hop}:0", make_transfer(f"p{hop}", (f"p{hop + 1}", 1)))
        for hop in range(9)
    ]
    direct_transfer = _event_on_day(20, "late:0", make_transfer("p0", ("p8", 1)))
    early_transfer = _event_on_day(1, "early:0", make_transfer("p7", ("unreached", 1)))

    actual = values(
        run(reports.exchange_hop_distance, *chain, direct_transfer, early_transfer)
    )

    assert actual == [
        (f"p{hop}", 1 if hop == 8 else hop, ledger_time(hop - 1))
        for hop in range(1, 10)
    ]
