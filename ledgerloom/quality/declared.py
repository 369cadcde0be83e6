"""The data tests that the published models must pass, and the job that runs them."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.times import timestamp_literal
from ledgerloom.models.transfers import TRANSFER_CHOICE
from ledgerloom.network import CHAIN
from ledgerloom.operators.keyed import union_all
from ledgerloom.plans.catalog import MERGED_EVENTS, MODELS, View
from ledgerloom.plans.loads import Run
from ledgerloom.plans.runs import load_all_models
from ledgerloom.plans.tables import HISTORY_END
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality.suite import (
    DataTest,
    ValidationReport,
    accepted_range,
    accepted_values,
    not_null,
    recency,
    run_tests,
    sequential,
    unique,
    unique_combination,
)
from ledgerloom.sources.literals import literal_rows
from ledgerloom.storage.scratch import checkpoint

log = logging.getLogger(__name__)

SCOPE_HOURS = 36

# Accepted values for each categorical column.
ACCEPTED_VALUES = {
    "choice": (TRANSFER_CHOICE,),
    "direction": (
        "deposit",
        "withdrawal",
        "internal_transfer",
        "inter_exchange_transfer",
    ),
    "validator_type": ("validator", "super_validator"),
    "onboarding_type": ("validator", "super_validator"),
    "expiration_type": ("dso_initiated", "contract_consumed"),
    "blockchain": (CHAIN,),
}

# Hours after which a model without a new event, or a lookup table without a change, is stale.
EVENT_FRESHNESS_HOURS = {
    "fact_transfers": 24,
    "fact_balance_changes": 24,
    "fact_amulet_locks": 24,
    "fact_amulet_unlocks": 24,
    "fact_app_reward_coupons": 24,
    "fact_app_rewards": 24,
    "fact_round_opens": 24,
    "fact_round_closes": 24,
    "ez_token_transfers": 24,
    "ez_cex_flows": 24,
    "fact_validator_activity": 24,
    "fact_validator_rewards": 24,
    "fact_validator_onboarding_events": 48,
    "fact_vote_requests": 48,
    "fact_votes": 48,
    "fact_vote_results": 48,
}
LOOKUP_FRESHNESS_HOURS = 72

# Mining rounds may be loaded out of order for this long.
ROUND_GRACE_PERIOD = timedelta(hours=4)


def _identifier_tests(column: str, name: str = "unique") -> list[DataTest]:
    return [*not_null(column), unique(column, name)]


def _categorical_tests(column: str) -> list[DataTest]:
    return [*not_null(column), accepted_values(column, ACCEPTED_VALUES[column])]


def _event_row_tests(id_column: str, *required_columns: str) -> list[DataTest]:
    header_columns = ("update_id", "effective_at", "event_id", "event_index")
    return [
        *not_null(*header_columns, *required_columns),
        *_identifier_tests(id_column),
    ]


def _unique_event_tests(id_column: str, *required_columns: str) -> list[DataTest]:
    return [
        *_event_row_tests(id_column, "migration_id", *required_columns),
        unique("event_id", "unique_event"),
    ]


def _transfer_output_tests(id_column: str, *required_columns: str) -> list[DataTest]:
    output_columns = ("output_index", "sender", "receiver", "amount")
    return [
        *_event_row_tests(id_column, *output_columns, *required_columns),
        *_categorical_tests("choice"),
        unique_combination("event_id", "output_index"),
    ]


def _mining_round_tests(id_column: str) -> list[DataTest]:
    return [
        *_event_row_tests(id_column, "migration_id"),
        *_identifier_tests("round_number", "unique_round"),
        sequential("round_number", ROUND_GRACE_PERIOD),
    ]


def _lookup_tests(id_column: str, *required_columns: str) -> list[DataTest]:
    return [
        *not_null("inserted_timestamp", "modified_timestamp", *required_columns),
        *_identifier_tests(id_column),
        *_categorical_tests("blockchain"),
        recency("modified_timestamp", LOOKUP_FRESHNESS_HOURS),
    ]


def _token_lookup_tests(id_column: str, *required_columns: str) -> list[DataTest]:
    return [
        *_lookup_tests(
            id_column, "symbol", "is_native", "token_is_verified", *required_columns
        ),
        *not_null("token_address", where="NOT is_native"),
    ]


_CONTENT_TESTS = {
    "fact_updates": [
        *not_null("migration_id", "effective_at"),
        *_identifier_tests("update_id", "unique_update"),
        *_identifier_tests("fact_update_id"),
        recency("effective_at", 24),
    ],
    MERGED_EVENTS: not_null("update_id", "effective_at", "event_id", "event_index"),
    "fact_transfers": _transfer_output_tests("fact_transfer_id", "provider"),
    "fact_transfer_summary": _unique_event_tests("fact_transfer_summary_id", "sender"),
    "fact_balance_changes": _event_row_tests(
        "fact_balance_change_id", "migration_id", "party"
    ),
    "fact_amulet_locks": _unique_event_tests("fact_lock_id"),
    "fact_amulet_unlocks": _unique_event_tests("fact_amulet_unlocks_id"),
    "fact_app_reward_coupons": _unique_event_tests("fact_app_reward_coupon_id"),
    "fact_app_rewards": _unique_event_tests("fact_app_reward_id"),
    "fact_round_opens": _mining_round_tests("fact_open_round_id"),
    "fact_round_closes": _mining_round_tests("fact_mining_round_id"),
    "ez_token_transfers": [
        *_transfer_output_tests(
            "ez_token_transfers_id", "provider", "amount_raw", "token_is_verified"
        ),
        *not_null("inserted_timestamp", "modified_timestamp"),
        accepted_range("amount", 0),
    ],
    "ez_cex_flows": [
        *not_null("update_id", "effective_at", "event_id"),
        *not_null("sender", "receiver", "amount", "exchange_name"),
        *_categorical_tests("direction"),
    ],
    "fact_validator_activity": [
        *_unique_event_tests("fact_validator_activity_id", "choice"),
        *_categorical_tests("validator_type"),
    ],
    "fact_validator_rewards": _unique_event_tests("fact_validator_reward_id"),
    "fact_validator_onboarding_requests": _unique_event_tests(
        "fact_sv_onboarding_request_id"
    ),
    "fact_validator_onboarding_events": [
        *_unique_event_tests("fact_validator_onboarding_event_id", "choice"),
        *_categorical_tests("onboarding_type"),
    ],
    "fact_validator_onboarding_request_expirations": [
        *_unique_event_tests("fact_sv_onboarding_expiration_id", "choice"),
        *_categorical_tests("expiration_type"),
    ],
    "fact_validator_offboarding_events": _unique_event_tests(
        "fact_validator_offboarding_event_id", "offboarded_sv_party"
    ),
    "fact_vote_requests": _unique_event_tests("fact_vote_request_id", "requester"),
    "fact_votes": _unique_event_tests(
        "fact_vote_id", "choice", "sv", "vote_request_cid"
    ),
    "fact_vote_results": _unique_event_tests(
        "fact_vote_result_id", "request_cid", "outcome"
    ),
    "silver_labels": _lookup_tests("labels_combined_id", "address", "is_deleted"),
    "dim_labels": [
        *_lookup_tests("dim_labels_id"),
        *_identifier_tests("address", "unique_address"),
    ],
    "ez_prices_hourly": [
        *_token_lookup_tests("ez_prices_hourly_id", "price_hour", "price"),
        accepted_range("price", 0),
    ],
    "ez_asset_metadata": [
        *_token_lookup_tests("ez_asset_metadata_id"),
        unique("token_address", "unique_address"),
    ],
}

DECLARED_TESTS = _CONTENT_TESTS | {
    model: [*_CONTENT_TESTS[model], recency("effective_at", max_age_hours)]
    for model, max_age_hours in EVENT_FRESHNESS_HOURS.items()
}


def _in_scope(load_date: Column, as_of: datetime, scope_hours: int) -> Column:
    """Return whether `load_date` started less than `scope_hours` before `as_of`."""
    return load_date > F.to_date(
        timestamp_literal(as_of - timedelta(hours=scope_hours))
    )


def _recent_rows(warehouse: Warehouse, name: str, scope_hours: int | None) -> DataFrame:
    """Return a table's recently written rows, or a view over the recent rows of its first input."""
    if scope_hours is None:
        return warehouse[name]
    model = MODELS.get(name)
    if isinstance(model, View):
        first_input, *other_inputs = model.inputs
        recent_df = _recent_rows(warehouse, first_input, scope_hours)
        return warehouse.build(
            model, recent_df, *(warehouse[source] for source in other_inputs)
        )
    df = warehouse.table(name).read() if model else warehouse.source(name)
    modified_column = (
        "modified_date" if "modified_date" in df.columns else "modified_timestamp"
    )
    return df.filter(
        _in_scope(F.to_date(modified_column), warehouse.as_of, scope_hours)
    )


def _is_loaded(warehouse: Warehouse, name: str) -> bool:
    model = MODELS.get(name)
    if isinstance(model, View):
        return all(_is_loaded(warehouse, source) for source in model.inputs)
    return model is None or warehouse.is_stored(name)


def store_failures(
    warehouse: Warehouse, name: str, failing_rows: DataFrame
) -> DataFrame:
    """Store a test run's failing rows, overwriting the previous run's, and read them back."""
    return warehouse.store(f"failures/{name}", failing_rows)


def _finalize_report(
    warehouse: Warehouse, name: str, report: ValidationReport
) -> ValidationReport:
    stored_failures = store_failures(
        warehouse, name, report.failing_rows.hint("rebalance")
    )
    report = ValidationReport(report.results, stored_failures)
    log.info("%s: %s", name, "passed" if report.passed else "FAILED")
    return report


def _add_missing_model_results(
    report: ValidationReport, missing_models: Sequence[str], fail_on_missing: bool
) -> ValidationReport:
    """Add an `is_stored` result per missing model, either failed or with a null `passed`."""
    spark = report.results.sparkSession
    models = literal_rows(
        spark, [{"model": name} for name in missing_models], "model string"
    )
    missing_df = models.withColumn("test_name", F.lit("is_stored"))
    results = missing_df.selectExpr(
        "*", "0L AS checked_rows", f"bigint({fail_on_missing}) AS failures"
    ).withColumn("passed", F.lit(False if fail_on_missing else None))
    failing_rows = missing_df.filter(F.lit(fail_on_missing)).withColumn(
        "occurrences", F.lit(1)
    )
    return ValidationReport(
        union_all([report.results, results]),
        union_all([report.failing_rows, failing_rows]),
    )


def check_warehouse(
    warehouse: Warehouse,
    scope_hours: int | None = None,
    selected_models: Sequence[str] | None = None,
) -> ValidationReport:
    """Test the stored models, or only their rows from the last `scope_hours`, and store failures.

    Missing models are reported. They fail the run if they were explicitly selected, or if no
    model is stored at all, for example because the warehouse path is mistyped.
    """
    model_names = selected_models or list(DECLARED_TESTS)
    missing_models = [name for name in model_names if not _is_loaded(warehouse, name)]
    if missing_models:
        log.warning("not stored, and so not tested: %s", ", ".join(missing_models))
    report = run_tests(
        warehouse.spark,
        {
            name: DECLARED_TESTS[name]
            for name in model_names
            if name not in missing_models
        },
        lambda name: _recent_rows(warehouse, name, scope_hours).drop(
            *MODELS[name].details
        ),
        warehouse.as_of,
        history_of=None if scope_hours is None else partial(_recent_rows, warehouse),
    )
    fail_on_missing = bool(selected_models) or not any(map(warehouse.is_stored, MODELS))
    return _finalize_report(
        warehouse,
        "declared_tests",
        _add_missing_model_results(report, missing_models, fail_on_missing),
    )


def run_declared_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = HISTORY_END,
    scope_hours: int | None = None,
) -> DataFrame:
    """Run every declared test and return one row per test, with the overall run status.

    All rows are tested by default. Without `warehouse_dir`, all models are first materialized in
    scratch space. The `test` command turns a failed run into a non-zero exit status.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir, as_of=as_of)
    if warehouse_dir is None:
        load_all_models(warehouse, Run(as_of))
    report = check_warehouse(warehouse, scope_hours)
    return report.results.withColumn("run_passed", F.lit(report.passed))


def dq_recent_transfer_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = datetime(2025, 11, 1, 6),
    scope_hours: int = SCOPE_HOURS,
) -> DataFrame:
    """Run the transfer table's tests on the transfers whose events were loaded recently."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    in_scope = _in_scope(F.to_date("loaded_at"), as_of, scope_hours)
    recent_transfers = checkpoint(warehouse["fact_transfers"].filter(in_scope))
    tests = {"fact_transfers": DECLARED_TESTS["fact_transfers"]}
    report = run_tests(spark, tests, lambda _: recent_transfers, as_of)
    return _finalize_report(warehouse, "recent_transfer_tests", report).results.drop(
        "model"
    )
