"""Tests for the failure conditions of each data quality check."""

import json
from datetime import timedelta

import pytest

from ledgerloom.plans.tables import dim_labels
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality import audits
from ledgerloom.quality.declared import (
    check_warehouse,
    dq_recent_transfer_tests,
    run_declared_tests,
)
from ledgerloom.quality.suite import (
    accepted_range,
    accepted_values,
    not_null,
    recency,
    run_tests,
    sequential,
    unique,
    unique_combination,
)
from tests.support.ledger import (
    ledger_time,
    event,
    make_exercised_event,
    make_label,
    make_transfer,
)
from tests.support.results import make_df, values

SCHEMA = "number bigint, kind string, effective_at timestamp_ntz"
TESTS = [
    *not_null("number"),
    *not_null("kind", where="number > 0"),
    unique("number"),
    unique_combination("number", "kind"),
    accepted_values("kind", ["a", "it's"]),
    accepted_range("number", 0),
    recency("effective_at", 24),
    sequential("number", settle=timedelta(days=2)),
]


def _read_failures(spark, sources, warehouse_dir, name):
    return Warehouse(spark, sources.dir, warehouse_dir).table(f"failures/{name}").read()


def test_each_check_reports_expected_failure_count(spark):
    invalid_rows = [
        (-1, None, ledger_time(0)),
        (1, "A", ledger_time(0)),
        (2, "A", ledger_time(0)),
        (2, "a ", ledger_time(1)),
        (None, None, ledger_time(0)),
        (None, None, ledger_time(0)),
    ]
    valid_rows = [
        (0, "a", ledger_time(0)),
        (1, "it's", ledger_time(0)),
        (9, "a", ledger_time(2)),
    ]
    models = {"flawed": invalid_rows, "sound": valid_rows, "empty": []}

    report = run_tests(
        spark,
        dict.fromkeys(models, TESTS),
        lambda name: make_df(spark, SCHEMA, models[name]),
        ledger_time(3),
    )

    assert not report.passed
    assert report.results.count() == 3 * len(TESTS)
    assert values(report.results.filter("NOT passed").drop("passed")) == [
        ("empty", "recency", 0, 1),
        ("flawed", "accepted_range", 6, 1),
        ("flawed", "accepted_values", 6, 2),
        ("flawed", "not_null_number", 6, 2),
        ("flawed", "recency", 6, 1),
        ("flawed", "sequential_values", 6, 1),
        ("flawed", "unique", 6, 1),
        ("flawed", "unique_combination", 6, 1),
    ]
    duplicates_df = report.failing_rows.filter("test_name = 'unique'")
    assert values(duplicates_df, "evidence", "occurrences") == [('{"number":2}', 2)]


def test_lookback_window_limits_checked_rows_and_reruns_overwrite_failures(
    spark, sources, warehouse_dir
):
    recent_timestamps = {
        "effective_at": ledger_time(2),
        "modified_timestamp": ledger_time(2),
    }
    sources.add(
        "ledger_events",
        [
            event(
                "anonymous:0",
                make_transfer(None, ("b", 1)),
                modified_timestamp=ledger_time(1, hours=23),
            ),
            event("sound:0", make_transfer("a", ("b", 1)), **recent_timestamps),
        ],
    )

    def find_failing_event_ids(scope_hours: int) -> list[str]:
        dq_recent_transfer_tests(
            spark, sources.dir, warehouse_dir, ledger_time(2), scope_hours
        )
        failures_df = _read_failures(
            spark, sources, warehouse_dir, "recent_transfer_tests"
        )
        return [json.loads(row.evidence)["event_id"] for row in failures_df.collect()]

    assert find_failing_event_ids(scope_hours=25) == ["anonymous:0"]
    assert find_failing_event_ids(scope_hours=24) == []


@pytest.mark.parametrize(("hours_later", "is_fresh"), [(72, True), (73, False)])
def test_freshness_check_includes_rows_outside_lookback_window(
    spark, sources, hours_later, is_fresh
):
    sources.add(
        "address_labels",
        [make_label("1", "a", modified_timestamp=ledger_time(hours=23))],
    )
    warehouse = Warehouse(spark, sources.dir, as_of=ledger_time(hours=23 + hours_later))
    assert check_warehouse(warehouse, 36, ["silver_labels"]).passed == is_fresh


def test_checks_all_rows_by_default_and_reports_missing_models(
    spark, sources, warehouse_dir
):
    old_label = make_label("1", "a")
    new_label = make_label("1", "b", modified_timestamp=ledger_time(20))
    sources.add("address_labels", [old_label, new_label])
    dim_labels(spark, sources.dir, warehouse_dir)

    results_df = run_declared_tests(
        spark, sources.dir, warehouse_dir, as_of=ledger_time(20)
    )

    columns = ("model", "test_name", "checked_rows", "run_passed")
    assert values(results_df.filter("NOT passed"), *columns) == [
        ("dim_labels", "unique", 2, False),
        ("silver_labels", "unique", 2, False),
    ]
    assert ("fact_votes", "is_stored", None) in values(
        results_df, "model", "test_name", "passed"
    )


def test_unconvertible_amounts_are_stored_with_raw_event(spark, sources, warehouse_dir):
    valid_amounts = [None, "-0.123456789012345", "9" * 28]
    invalid_amounts = ["", "9" * 29, "1,5", True, {"b": 1, "a": [2]}]
    invalid_event = event(
        "odd:0",
        make_transfer(
            "a", *(("b", amount) for amount in [*valid_amounts, *invalid_amounts])
        ),
    )
    # The JSON payload is intentionally truncated.
    truncated_event = event(
        "cut:0", '{"choice_argument": {', choice="AmuletRules_Transfer"
    )
    sources.add(
        "ledger_events",
        [
            invalid_event,
            truncated_event,
            event("sound:0", make_transfer("a", ("b", 1))),
        ],
    )

    result_df = audits.dq_unconvertible_amounts(spark, sources.dir, warehouse_dir)

    assert values(result_df, "output_index", "member", "raw_value") == [
        (None, "event_json", None),
        (3, "amount", ""),
        (4, "amount", "9" * 29),
        (5, "amount", "1,5"),
        (6, "amount", "true"),
        (7, "amount", '{"a":[2],"b":1}'),
    ]
    failures_df = _read_failures(spark, sources, warehouse_dir, "unconvertible_amounts")
    assert values(failures_df, "event_json") == [
        (truncated_event["event_json"],),
        (invalid_event["event_json"],),
    ]


def test_sequence_gaps_are_stored_largest_first(spark, sources, warehouse_dir):
    sources.add(
        "ledger_events",
        [event(f"u:{n}", make_exercised_event("Any")) for n in (3, 5, 5, 20, 24)],
    )

    audits.dq_sequence_gaps(spark, sources.dir, warehouse_dir)

    files = sorted(
        _read_failures(spark, sources, warehouse_dir, "sequence_gaps").inputFiles()
    )
    gaps = [row.gap for file in files for row in spark.read.parquet(file).collect()]
    assert gaps == [14, 3, 1, -1]
