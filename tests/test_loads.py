"""Test incremental loads of individual tables where a merge could differ from a full refresh."""

from decimal import Decimal

import pytest

from ledgerloom.plans.catalog import MODELS
from ledgerloom.plans.loads import Loader, Run
from ledgerloom.plans.warehouse import Warehouse
from tests.support.ledger import (
    ledger_time,
    make_created_event,
    delivery,
    event,
    make_exercised_event,
    make_label,
    make_price,
    make_transfer,
    update,
)
from tests.support.results import assert_same_rows, values
from tests.support.stops import unreadable


@pytest.fixture
def load(spark, sources, warehouse_dir):
    """Provide a function that loads the named models in one run and returns the last model's table."""

    def load_models(*model_names: str, day: int = 0, full_refresh: bool = False):
        warehouse = Warehouse(spark, sources.dir, warehouse_dir)
        loader = Loader(warehouse, Run(ledger_time(day), full_refresh))
        for name in model_names:
            loader.load(MODELS[name])
        return warehouse[model_names[-1]]

    return load_models


def test_incremental_load_upserts_only_new_events_and_preserves_inserted_timestamp(
    sources, load
):
    payload = make_transfer("a", ("b", 1))
    sources.add(
        "ledger_events",
        [
            event("quiet:0", payload),
            event("replayed:0", payload),
            event(
                "newest:0",
                make_exercised_event("Other"),
                modified_timestamp=ledger_time(1),
            ),
        ],
    )
    load("fact_transfers", day=1)
    overrides = {"migration_id": 2, "modified_timestamp": ledger_time(1)}
    sources.add(
        "ledger_events",
        [event(event_id, payload, **overrides) for event_id in ("replayed:0", "new:0")],
    )

    merged_df = load("fact_transfers", day=2)

    columns = ("update_id", "migration_id", "inserted_timestamp", "modified_timestamp")
    assert values(merged_df, *columns) == [
        ("new", 2, ledger_time(2), ledger_time(2)),
        ("quiet", 1, ledger_time(1), ledger_time(1)),
        ("replayed", 2, ledger_time(1), ledger_time(2)),
    ]
    rebuilt_df = load("fact_transfers", day=3, full_refresh=True)
    assert values(rebuilt_df, "inserted_timestamp") == [(ledger_time(3),)] * 3


def test_initial_load_resolves_duplicate_and_conflicting_events(spark, sources, load):
    old_payload = make_exercised_event("Old")
    new_payload = make_exercised_event("New")
    update_ids = ("copied", "copied", "alone", "overlaid", "freed")
    sources.add(
        "ledger_events",
        [event(f"{update_id}:0", old_payload) for update_id in update_ids],
    )
    sources.add(
        "raw_updates",
        [
            delivery(update("sole", new_payload)),
            delivery(update("overlaid", new_payload, new_payload)),
            delivery(update("freed", new_payload)),
            delivery(update("freed"), ledger_time(1)),
            delivery(update("emptied", new_payload)),
            delivery(update("emptied"), ledger_time(1)),
            delivery(update("a", old_payload, old_payload)),
            delivery(update("b") | {"events_by_id": {"a:0": new_payload}}),
        ],
    )
    stored_df = load("merged_events")
    computed_df = Warehouse(spark, sources.dir)["merged_events"]

    assert values(stored_df, "event_id", "choice") == [
        ("a:0", "New"),
        ("a:1", "Old"),
        ("alone:0", "Old"),
        ("copied:0", "Old"),
        ("freed:0", "Old"),
        ("overlaid:0", "New"),
        ("overlaid:1", "New"),
        ("sole:0", "New"),
    ]
    assert_same_rows(stored_df.select(*computed_df.columns), computed_df)


def test_replay_without_outputs_takes_precedence_regardless_of_load_order(
    sources, load
):
    with_outputs = make_transfer("a", ("b", 1), ("c", 2))
    without_outputs = make_transfer("a")
    sources.add(
        "ledger_events",
        [event("u:0", with_outputs), event("v:0", without_outputs, migration_id=2)],
    )
    assert load("fact_transfers", "ez_token_transfers").count() == 2
    sources.add(
        "ledger_events",
        [
            event(
                "u:0",
                without_outputs,
                migration_id=2,
                modified_timestamp=ledger_time(5),
            ),
            event("v:0", with_outputs, modified_timestamp=ledger_time(5)),
        ],
    )

    assert load("ez_token_transfers").count() == 2, "its input has not been loaded yet"
    assert load("fact_transfers").isEmpty()
    assert load("ez_token_transfers").isEmpty()


def test_late_arriving_token_populates_unlock_owner(sources, load):
    unlock_payload = make_exercised_event(
        "LockedAmulet_Unlock", result={"amuletSum": {"amulet": "token"}}
    )
    latest_event = event(
        "other:0", make_exercised_event("Other"), modified_timestamp=ledger_time(2)
    )
    sources.add("ledger_events", [event("u:0", unlock_payload), latest_event])
    assert values(load("fact_amulet_unlocks"), "owner") == [(None,)]

    token_payload = make_created_event("Amulet", {"owner": "a"}, contract_id="token")
    sources.add(
        "ledger_events",
        [event("u:1", token_payload, modified_timestamp=ledger_time(4))],
    )
    assert values(load("fact_amulet_unlocks"), "owner") == [("a",)]


def test_retracted_round_open_falls_back_to_previous_created_event(sources, load):
    payload = make_created_event("IssuingMiningRound", {"round": {"number": "7"}})
    sources.add("raw_updates", [delivery(update("first", payload))])
    sources.add(
        "raw_updates",
        [delivery(update("second", payload, time=ledger_time(1)), ledger_time(1))],
    )
    assert values(load("merged_events", "fact_round_opens"), "update_id") == [
        ("second",)
    ]

    sources.add(
        "raw_updates", [delivery(update("second", time=ledger_time(1)), ledger_time(2))]
    )
    assert values(load("merged_events", "fact_round_opens"), "update_id") == [
        ("first",)
    ]


def test_single_day_batch_prunes_unaffected_fact_partitions(
    sources, load, warehouse_dir
):
    payloads = [
        make_transfer("a", ("b", 1), balanceChanges=[["a", {}]]),
        make_created_event("LockedAmulet", {}),
    ]
    daily_updates = [
        update(f"u{day}", *payloads, time=ledger_time(day)) for day in range(3)
    ]
    sources.add(
        "raw_updates",
        [
            *map(delivery, daily_updates),
            delivery(update("last", time=ledger_time(2)), ledger_time(3)),
        ],
    )
    fact_tables = [
        "fact_transfers",
        "fact_balance_changes",
        "fact_amulet_locks",
        "ez_token_transfers",
    ]
    load("silver_updates", "merged_events", *fact_tables)

    moved_update = update("u1", *payloads, migration_id=2, time=ledger_time(2))
    sources.add("raw_updates", [delivery(moved_update, ledger_time(4))])
    with unreadable(warehouse_dir, "[fes]*/*/effective_date=2025-10-01"):
        load("silver_updates", "merged_events", *fact_tables)

    for name in fact_tables:
        expected = [
            ("u0", ledger_time(0)),
            ("u1", ledger_time(2)),
            ("u2", ledger_time(2)),
        ]
        assert values(load(name), "update_id", "effective_at") == expected


def test_load_without_new_data_reads_no_data_files(sources, load, warehouse_dir):
    sources.add("ledger_events", [event("u:0", make_transfer("a", ("b", 1)))])
    tables = ("merged_events", "fact_transfers", "ez_token_transfers")
    load(*tables)
    with unreadable(sources.dir, "*"), unreadable(warehouse_dir, "*"):
        load(*tables)


def test_event_superseded_by_another_update_is_removed_from_old_partition(
    sources, load
):
    latest_event = event(
        "other:0",
        make_exercised_event("Other"),
        effective_at=ledger_time(9),
        modified_timestamp=ledger_time(9),
    )
    sources.add(
        "ledger_events", [event("u:0", make_transfer("old", ("b", 1))), latest_event]
    )
    load("merged_events", "fact_transfers")

    superseding_update = update("v", time=ledger_time(5)) | {
        "events_by_id": {"u:0": make_transfer("new", ("b", 1))}
    }
    sources.add("raw_updates", [delivery(superseding_update)])
    assert values(load("merged_events", "fact_transfers"), "sender") == [("new",)]


def test_raw_log_is_reread_from_five_minutes_before_watermark(sources, load):
    sources.add(
        "raw_updates",
        [
            delivery(
                update("marked", make_exercised_event("Winner")),
                ledger_time(minutes=10),
            )
        ],
    )
    load("silver_events")
    sources.add(
        "raw_updates",
        [
            delivery(
                update(
                    "marked",
                    make_exercised_event("Loser"),
                    make_exercised_event("Loser"),
                ),
                ledger_time(minutes=9),
            ),
            delivery(
                update("inside", make_exercised_event("Late")), ledger_time(minutes=5)
            ),
            delivery(
                update("outside", make_exercised_event("TooLate")),
                ledger_time(minutes=4),
            ),
        ],
    )
    assert values(load("silver_events"), "choice") == [("Late",), ("Winner",)]


def test_late_arriving_price_updates_transfers_within_six_hour_lookback(sources, load):
    load_times = {
        "old": ledger_time(hours=3),
        "recent": ledger_time(hours=4),
        "newest": ledger_time(hours=10),
    }
    payload = make_transfer("a", ("b", 2))
    sources.add(
        "ledger_events",
        [
            event(f"{update_id}:0", payload, modified_timestamp=loaded_at)
            for update_id, loaded_at in load_times.items()
        ],
    )
    load("ez_prices_hourly", "fact_transfers", "ez_token_transfers")
    sources.add("native_prices", [make_price(1, ledger_time(0), "1.5")])

    priced_df = load("ez_prices_hourly", "fact_transfers", "ez_token_transfers")

    usd_amounts = dict(values(priced_df, "update_id", "amount_usd"))
    assert usd_amounts == {"old": None, "recent": 3, "newest": 3}


def test_prices_are_updated_only_by_versions_strictly_after_watermark(sources, load):
    sources.add(
        "native_prices",
        [make_price(1, ledger_time(0), "1"), make_price(2, ledger_time(hours=1), "2")],
    )
    load("ez_prices_hourly", day=1)
    sources.add(
        "native_prices", [make_price(3, ledger_time(0), None, known_at=ledger_time(1))]
    )

    updated_df = load("ez_prices_hourly", day=2)

    assert values(updated_df, "price", "inserted_timestamp", "modified_timestamp") == [
        (None, ledger_time(1), ledger_time(2)),
        (Decimal(2), ledger_time(1), ledger_time(1)),
    ]


def test_tombstone_permanently_deletes_label(sources, load):
    sources.add(
        "address_labels",
        [
            make_label("1", "deleted-first", is_deleted=True),
            make_label("2", "deleted-later"),
            make_label("3", "renamed", modified_timestamp=ledger_time(1)),
        ],
    )
    assert load("dim_labels").count() == 2
    sources.add(
        "address_labels",
        [
            make_label("4", "deleted-first", modified_timestamp=ledger_time(2)),
            make_label("5", "deleted-later", is_deleted=True),
            make_label(
                "6",
                "renamed",
                project_name="new name",
                modified_timestamp=ledger_time(1),
            ),
            make_label(
                "7",
                "renamed",
                blockchain="other",
                is_deleted=True,
                modified_timestamp=ledger_time(2),
            ),
        ],
    )
    assert values(load("dim_labels"), "address", "label") == [("renamed", "new name")]
