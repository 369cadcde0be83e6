"""Test delete+insert loads and schema evolution on synthetic rows against hand-computed results."""

from datetime import datetime, timedelta
from hashlib import md5

import pytest
from ledgerloom.plans.maintenance import append_new_columns, delete_insert_updates
from tests.support.ledger import ledger_time, delivery, event, make_transfer, update
from tests.support.results import values

JUST_BEFORE = ledger_time(1, microseconds=-1)


def _update_delivery(update_id: str, epoch_seconds: int, loaded_at: datetime) -> dict:
    recorded_at = datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)
    return delivery(update(update_id, time=recorded_at), loaded_at)


def test_delete_insert_replaces_matching_updates_only_at_or_above_min_batch_bucket(
    run, sources
):
    existing_rows = [
        ("a", 149_999),
        ("a", 150_000),
        ("a", 900_000),
        ("b", 200_000),
        ("b", 200_000),
    ]
    batch_rows = [("a", 249_999), ("c", 250_000), ("c", 250_000)]
    sources.add(
        "raw_updates", [_update_delivery(*row, JUST_BEFORE) for row in existing_rows]
    )
    sources.add(
        "raw_updates", [_update_delivery(*row, ledger_time(1)) for row in batch_rows]
    )

    result_df = run(delete_insert_updates, batch_from=ledger_time(1))

    assert values(result_df, "update_id", "bucket", "inserted_timestamp") == [
        ("a", 100_000, JUST_BEFORE),
        ("a", 200_000, ledger_time(1)),
        *[("b", 200_000, JUST_BEFORE)] * 2,
        *[("c", 300_000, ledger_time(1))] * 2,
    ]
    assert run(delete_insert_updates, batch_from=ledger_time(2)).count() == len(
        existing_rows + batch_rows
    )


def _transfer_in_round(event_id: str, sender: str, loaded_at: datetime) -> dict:
    payload = make_transfer(sender, ("receiver", 1))
    payload["exercise_result"]["round"] = {"number": "7"}
    return event(event_id, payload, modified_timestamp=loaded_at)


def test_schema_evolution_does_not_backfill_and_retains_dropped_column(run):
    events = [
        _transfer_in_round(event_id, "first", JUST_BEFORE)
        for event_id in ("old:0", "both:0")
    ]
    events += [
        _transfer_in_round(event_id, "second", ledger_time(1))
        for event_id in ("both:0", "new:0")
    ]

    result_df = run(append_new_columns, *events, changed_at=ledger_time(1))

    assert values(result_df, "event_id", "sender", "provider", "round_number") == [
        ("both:0", "second", "provider", 7),
        ("new:0", "second", None, 7),
        ("old:0", "first", "provider", None),
    ]


def test_empty_incremental_load_still_adds_new_columns(run):
    result_df = run(
        append_new_columns,
        _transfer_in_round("old:0", "first", ledger_time(0)),
        changed_at=ledger_time(1),
    )
    assert values(result_df) == [
        ("old:0", ledger_time(0), "first", "provider", 1, None, None)
    ]
