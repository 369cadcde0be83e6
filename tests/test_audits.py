"""Test audits and scans on synthetic rows, with hand-computed results for nulls, ties and boundaries."""

import json

from ledgerloom.quality import audits
from ledgerloom.sources.pages import page_cursor_audit, page_faults
from ledgerloom.sources.registered_files import scan_all_files, scan_recent_files
from ledgerloom.sources.status import feed_status
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    delivery,
    event,
    make_label,
    make_page,
    make_price,
    make_transfer,
    update,
)
from tests.support.results import values


def _mining_round_event(event_id: str, number: object, **columns: object) -> dict:
    return event(
        event_id,
        make_created_event("IssuingMiningRound", {"round": {"number": number}}),
        **columns,
    )


def test_not_null_check_passes_blank_strings_and_empty_models(run):
    null_sender_event = event("u:0", make_transfer(None, (None, 1), (" ", 1)))
    result_df = run(
        audits.dq_not_null, null_sender_event, event("v:0", make_transfer("", ("", 1)))
    )

    assert result_df.count() == 16
    assert values(result_df.filter("NOT passed").drop("passed")) == [
        ("fact_transfer_summary", "sender", 2, 1),
        ("fact_transfers", "receiver", 3, 1),
        ("fact_transfers", "sender", 3, 2),
    ]


def test_uniqueness_check_ignores_redeliveries_tombstones_other_chains_and_nulls(
    sources, run
):
    updates = [
        update("again"),
        update("again"),
        update("u"),
        update("u", migration_id=2),
    ]
    sources.add("raw_updates", map(delivery, updates))
    labels = [
        make_label("1", "a"),
        make_label("2", "a"),
        make_label("3", "A"),
        make_label("4", "A", is_deleted=True),
    ]
    sources.add("address_labels", [*labels, make_label("5", "A", blockchain="other")])
    duplicate_rounds = [
        _mining_round_event("a:0", 7),
        _mining_round_event("b:0", "7"),
        _mining_round_event("c:0", None),
        _mining_round_event("d:0", "words"),
    ]
    replayed_rounds = [
        _mining_round_event("e:0", 8),
        _mining_round_event("e:0", 8, migration_id=2),
    ]

    assert values(run(audits.dq_unique, *duplicate_rounds, *replayed_rounds)) == [
        ("address", "a", 2),
        ("round_open", "7", 2),
        ("update_id", "u", 2),
    ]


def test_detects_duplicate_merge_keys_from_replays_and_null_parties(run):
    transfer_events = [
        event("u:0", make_transfer("a", ("b", 1)), migration_id=migration_id)
        for migration_id in (1, 1, 2)
    ]
    balance_changes = [[None, {}], [None, {}], ["a", {}], ["A", {}]]
    balance_event = event(
        "v:0", make_transfer("a", ("b", 1), balanceChanges=balance_changes)
    )

    assert values(
        run(audits.dq_unique_combination, *transfer_events, balance_event)
    ) == [
        ("fact_balance_changes", "v:0", None, 2),
        ("fact_transfers", "u:0", "0", 3),
    ]


def test_accepted_values_check_uses_exact_match_and_excludes_nulls(sources, run):
    labels = [make_label("1", "a", project_name=None), make_label("2", "b")]
    sources.add(
        "address_labels", [*labels, make_label("3", "c", blockchain="Quorvane")]
    )

    result_df = run(
        audits.dq_accepted_values, event("u:0", make_transfer("a", ("b", 1), ("c", 1)))
    )

    assert values(result_df.drop("column_name")) == [
        ("address_labels", "Quorvane", 1, False),
        ("address_labels", "quorvane", 2, True),
        ("ez_cex_flows", "withdrawal", 1, True),
        ("fact_transfers", "AmuletRules_Transfer", 2, True),
    ]


def test_range_check_passes_zero_null_and_superseded_values(sources, run):
    price_revisions = [
        make_price(1, ledger_time(0), "-1"),
        make_price(2, ledger_time(0), "0", known_at=ledger_time(1)),
    ]
    sources.add(
        "native_prices",
        [
            *price_revisions,
            make_price(3, ledger_time(1), None),
            make_price(4, ledger_time(2), "-0.5"),
        ],
    )
    transfer_event = event(
        "u:0", make_transfer("a", ("b", 0), ("b", "-0.00000000004"), ("b", -2))
    )

    result_df = run(audits.dq_accepted_range, transfer_event, transfer_event)

    assert values(result_df, "column_name", "row_time", "bad_value") == [
        ("amount", ledger_time(0), -2),
        ("price", ledger_time(2), -0.5),
    ]


def test_freshness_threshold_is_inclusive(sources, run):
    sources.add(
        "address_labels", [make_label("1", "a", modified_timestamp=ledger_time(9))]
    )
    lock_event = event(
        "v:0",
        make_created_event("LockedAmulet", {}),
        effective_at=ledger_time(microseconds=-1),
    )

    result_df = run(
        audits.dq_recency,
        event("u:0", make_transfer("c", ("b", 1))),
        lock_event,
        as_of=ledger_time(1),
    )

    assert result_df.count() == 19
    assert values(result_df.filter("is_fresh OR most_recent IS NOT NULL")) == [
        ("address_labels", 72, ledger_time(9), True),
        ("ez_token_transfers", 24, ledger_time(0), True),
        ("fact_amulet_locks", 24, ledger_time(microseconds=-1), False),
        ("fact_transfers", 24, ledger_time(0), True),
    ]


def test_sequence_check_orders_by_round_number_and_excludes_recent_rounds(run):
    before_cutoff = {"effective_at": ledger_time(microseconds=-1)}
    rounds = [
        _mining_round_event(f"u{number}:0", number, **before_cutoff)
        for number in (9, 5, 6, None)
    ]

    result_df = run(
        audits.dq_sequential_rounds,
        *rounds,
        _mining_round_event("new:0", 7),
        as_of=ledger_time(hours=4),
    )

    assert values(result_df) == [("fact_round_opens", 9, 6, 2)]


def test_locks_and_locked_outputs_are_compared_as_sets(run):
    transfer = make_transfer(
        None, ("a", "1.50"), ("a", 1.5), (None, 2), ("b", 3), ("free", 4)
    )
    for output in transfer["choice_argument"]["transfer"]["outputs"]:
        output["lock"] = None if output["receiver"] == "free" else {}
    locks = [
        make_created_event(
            "LockedAmulet",
            {"amulet": {"owner": owner, "amount": {"initialAmount": amount}}},
        )
        for owner, amount in [("a", 1.5), (None, 2), ("B", 3)]
    ]
    events = [
        event(f"u:{index}", payload) for index, payload in enumerate([transfer, *locks])
    ]

    assert values(run(audits.dq_compare_subset, *events)) == [
        ("in_actual_not_in_expected", "u", "b", 3),
        ("in_expected_not_in_actual", "u", "B", 3),
    ]


def test_scans_require_registration_and_matching_date_partition(sources, run):
    (
        reregistered_file,
        old_file,
        wrong_partition_file,
        unregistered_file,
        missing_file,
    ) = (f"updates/20251001/{number}" for number in range(5))
    pages = [
        make_page(reregistered_file, [None, update("u")]),
        make_page(old_file, "<html>"),
        make_page(unregistered_file, []),
    ]
    sources.add(
        "update_pages",
        [*pages, make_page(wrong_partition_file, [], partition_key=20251002)],
    )
    registrations = [
        (reregistered_file, ledger_time(1)),
        (reregistered_file, ledger_time(2)),
        (old_file, ledger_time(1, seconds=-1)),
    ]
    registrations += [
        (wrong_partition_file, ledger_time(2)),
        (missing_file, ledger_time(2)),
    ]
    sources.add(
        "file_registrations",
        [
            {
                "registration_id": registration_id,
                "file_name": file_name,
                "registered_at": registered_at,
            }
            for registration_id, (file_name, registered_at) in enumerate(registrations)
        ],
    )

    columns = ("file_name", "loaded_at", "update_count")
    recent_df = run(scan_recent_files, as_of=ledger_time(4))
    assert values(recent_df, *columns) == [
        (reregistered_file, ledger_time(1), 2),
        (reregistered_file, ledger_time(2), 2),
    ]
    assert values(run(scan_all_files), *columns) == [
        (reregistered_file, ledger_time(2), 2),
        (*registrations[2], None),
    ]


def test_page_faults_report_first_validation_failure(sources, run):
    updates = [update("u"), update("v") | {"migration_id": [], "record_time": None}, 7]
    malformed_pages = [
        make_page("blank", " "),
        make_page("cut", "{"),
        make_page("object", '{"transactions": {}}'),
    ]
    sources.add(
        "update_pages",
        [make_page("a", updates), make_page("end", []), *malformed_pages],
    )

    assert values(run(page_faults), "file_name", "page_position", "fault") == [
        ("a", 1, "unusable_migration_id"),
        ("a", 2, "unusable_update_id"),
        ("blank", None, "empty_response"),
        ("cut", None, "unparsable_response"),
        ("object", None, "no_transactions"),
    ]


def test_cursor_takes_max_of_each_field_independently(sources, run):
    cursor = {
        "after_migration_id": 2,
        "after_record_time": "2025-10-02T00:00:00.000000Z",
    }
    first_page = make_page(
        "1", [update("u", migration_id=2), None, update("v", time=ledger_time(1))]
    )
    second_page = make_page("2", [], page_no=2, **cursor)
    sources.add(
        "update_pages", [first_page, second_page, make_page("3", "", page_no=3)]
    )

    assert values(run(page_cursor_audit).drop("file_name", "invocation_id")) == [
        (1, 3, *cursor.values(), None),
        (2, 0, None, None, True),
        (3, None, None, None, False),
    ]


def test_current_poll_is_latest_with_numeric_value(sources, run):
    polls = [
        (ledger_time(1), 5),
        (ledger_time(1), "4"),
        (ledger_time(0), 9),
        (ledger_time(2), "soon"),
    ]
    sources.add(
        "status_polls",
        [
            {"poll_id": poll_id, "poll_kind": "chainhead", "polled_at": polled_at}
            | {
                "response": json.dumps(
                    {"data": {"round": round_value, "sv": {"migration_id": 1}}}
                )
            }
            for poll_id, (polled_at, round_value) in enumerate(polls)
        ],
    )
    assert values(
        run(feed_status), "poll_id", "round_number", "migration_id", "is_current"
    ) == [
        (0, 5, None, False),
        (1, 4, None, True),
        (2, 9, None, False),
        (3, None, None, False),
    ]
