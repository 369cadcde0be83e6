"""Data quality audits over the full history, one per type of check.

Audits read the models stored in `warehouse_dir` and compute any that are missing. Each overwrites
its own table of failing rows under `failures/` in the warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.models.events import (
    filter_create_events,
    filter_exercise_events,
    keep_latest_version,
)
from ledgerloom.models.mining import CLOSING_TEMPLATE, OPENING_TEMPLATE, ROUND_NUMBER
from ledgerloom.models.transfers import (
    BALANCE_CHANGES,
    OUTPUTS,
    TRANSFER_CHOICE,
    filter_balance_events,
)
from ledgerloom.network import on_chain
from ledgerloom.operators.keyed import union_all
from ledgerloom.plans.catalog import EVENTS, MODELS
from ledgerloom.plans.tables import HISTORY_END
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.quality import checks, payloads
from ledgerloom.quality.declared import (
    ACCEPTED_VALUES,
    EVENT_FRESHNESS_HOURS,
    LOOKUP_FRESHNESS_HOURS,
    ROUND_GRACE_PERIOD,
    store_failures,
)
from ledgerloom.quality.suite import not_null, run_tests
from ledgerloom.session import ModelPool
from ledgerloom.storage.scratch import checkpoint

# Required columns that are extracted from a payload, and so can be null in practice.
_PAYLOAD_COLUMNS = {
    "fact_transfers": ("sender", "provider", "receiver", "amount"),
    "fact_transfer_summary": ("sender",),
    "fact_balance_changes": ("party",),
    "ez_cex_flows": ("exchange_name", "direction"),
    "fact_vote_requests": ("requester",),
    "fact_votes": ("sv", "vote_request_cid"),
    "fact_vote_results": ("request_cid", "outcome"),
    "fact_validator_offboarding_events": ("offboarded_sv_party",),
    "ez_prices_hourly": ("symbol", "price"),
}
_CATEGORICAL_COLUMNS = {
    "fact_validator_activity": "validator_type",
    "fact_validator_onboarding_events": "onboarding_type",
    "fact_validator_onboarding_request_expirations": "expiration_type",
    "fact_transfers": "choice",
    "ez_cex_flows": "direction",
    "address_labels": "blockchain",
    "native_prices": "blockchain",
}
_LOOKUP_TABLES = ("address_labels", "native_prices", "native_assets")


def _add_tag_columns(df: DataFrame, **tags: str) -> DataFrame:
    return df.selectExpr(*(f"'{value}' AS {name}" for name, value in tags.items()), "*")


def dq_not_null(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the nulls in each required column that is extracted from a payload."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    tests = {model: not_null(*columns) for model, columns in _PAYLOAD_COLUMNS.items()}
    report = run_tests(
        spark,
        tests,
        lambda name: warehouse[name].drop(*MODELS[name].details),
        warehouse.as_of,
    )
    store_failures(warehouse, "not_null", report.failing_rows)
    return report.results.selectExpr(
        "model",
        "regexp_replace(test_name, '^not_null_', '') AS column_name",
        "checked_rows",
        "failures AS failing_rows",
        "passed",
    )


def dq_unique(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate updates, addresses and mining rounds in the inputs, before merges hide them."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def get_round_numbers(template: str) -> DataFrame:
        create_events = filter_create_events(warehouse["ledger_events"], template)
        rounds = create_events.withColumn("number", ROUND_NUMBER.integer())
        return keep_latest_version(rounds).selectExpr("string(number)").dropna()

    updates = warehouse["raw_updates"].select("update_id", "migration_id").distinct()
    keys_by_check = {
        "update_id": updates.select("update_id"),
        "address": warehouse["silver_labels"]
        .filter("NOT is_deleted")
        .select("address"),
        "round_open": get_round_numbers(OPENING_TEMPLATE),
        "round_close": get_round_numbers(CLOSING_TEMPLATE),
    }
    keys = union_all(
        _add_tag_columns(df.toDF("unique_field"), check_name=name)
        for name, df in keys_by_check.items()
    )
    return store_failures(
        warehouse, "unique", checks.find_duplicates(keys, keys.columns)
    )


def dq_unique_combination(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate composite merge keys across all events, including copies and replays."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    events = warehouse["ledger_events"]
    outputs = filter_exercise_events(events, TRANSFER_CHOICE).select(
        "event_id", F.posexplode(OUTPUTS.elements()).alias("position", "output")
    )
    balance_keys = filter_balance_events(events).select(
        "event_id",
        F.explode(BALANCE_CHANGES.each(lambda pair: pair[0].text())).alias(
            "second_key"
        ),
    )
    transfer_keys = outputs.selectExpr("event_id", "string(position) AS second_key")
    keys = union_all(
        [
            _add_tag_columns(transfer_keys, model="fact_transfers"),
            _add_tag_columns(balance_keys, model="fact_balance_changes"),
        ]
    )
    duplicates = checks.find_duplicates(keys, keys.columns)
    return store_failures(warehouse, "unique_combination", duplicates)


def dq_accepted_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the values of each categorical column and flag whether each is an accepted value."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def flag_accepted_values(model: str, column: str) -> DataFrame:
        value = F.col(column)
        df = warehouse[model].select(
            value.alias("value_field"),
            value.isin(*ACCEPTED_VALUES[column]).alias("is_accepted"),
        )
        return _add_tag_columns(df, model=model, column_name=column)

    values = union_all(
        flag_accepted_values(*model_column)
        for model_column in _CATEGORICAL_COLUMNS.items()
    )
    counts = checkpoint(
        checks.value_counts(
            values.filter("value_field IS NOT NULL"), values.columns
        ).select("model", "column_name", "value_field", "n_records", "is_accepted")
    )
    store_failures(warehouse, "accepted_values", counts.filter("NOT is_accepted"))
    return counts


def dq_accepted_range(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find negative transfer amounts and negative prices."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def find_negative_values(model: str, column: str, time_column: str) -> DataFrame:
        negative_rows = warehouse[model].filter(f"{column} < 0")
        failure_details = negative_rows.selectExpr(
            f"{model}_id AS row_id",
            f"{time_column} AS row_time",
            f"CAST({column} AS {AMOUNT_TYPE}) AS bad_value",
        )
        return _add_tag_columns(failure_details, model=model, column_name=column)

    failing_rows = union_all(
        [
            find_negative_values("ez_token_transfers", "amount", "effective_at"),
            find_negative_values("ez_prices_hourly", "price", "price_hour"),
        ]
    )
    return store_failures(warehouse, "accepted_range", failing_rows)


def dq_recency(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = datetime(2025, 11, 1, 23),
) -> DataFrame:
    """Report whether each model and lookup table meets its freshness threshold."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def check_freshness(name: str) -> DataFrame:
        df = warehouse[name]
        column = "effective_at"
        max_age_hours = EVENT_FRESHNESS_HOURS.get(name)
        if name in _LOOKUP_TABLES:
            df = on_chain(df)
            column = "modified_timestamp"
            max_age_hours = LOOKUP_FRESHNESS_HOURS
        return _add_tag_columns(
            checks.freshness(df, column, max_age_hours, as_of), model=name
        )

    with ModelPool(spark) as pool:
        report = checkpoint(
            union_all(
                pool.map(check_freshness, [*EVENT_FRESHNESS_HOURS, *_LOOKUP_TABLES])
            )
        )
    store_failures(warehouse, "recency", report.filter("NOT is_fresh"))
    return report


def dq_sequential_rounds(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Find gaps in the round number sequences of opened and of closed mining rounds."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    rounds = union_all(
        _add_tag_columns(
            warehouse[model].select("round_number", "effective_at"), model=model
        )
        for model in ("fact_round_opens", "fact_round_closes")
    )
    eligible_rounds = rounds.filter(
        F.col("effective_at") < timestamp_literal(as_of - ROUND_GRACE_PERIOD)
    )
    gaps = checks.sequence_gaps(eligible_rounds, ["model"], "round_number").selectExpr(
        "model",
        "round_number",
        "previous AS previous_round_number",
        "gap AS missing_rounds",
    )
    return store_failures(warehouse, "sequential_rounds", gaps)


def dq_sequence_gaps(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = datetime(2025, 10, 31),
) -> DataFrame:
    """Find missing and duplicate event indexes within each update, up to the day before `as_of`."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    events = warehouse["ledger_events"].filter(
        F.datediff(timestamp_literal(as_of), "effective_at") > 0
    )
    update_key = ["update_id", "migration_id"]
    gaps = checks.sequence_gaps(events, update_key, "event_index")
    sorted_gaps = gaps.orderBy(
        F.desc("gap"), *update_key, "event_index", "copy"
    ).selectExpr(*update_key, "previous AS prev_event_index", "event_index", "gap")
    return store_failures(warehouse, "sequence_gaps", sorted_gaps)


def dq_compare_subset(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find locked transfer outputs with no matching lock, and locks with no matching output."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    locked_outputs = warehouse["fact_transfers"].filter("lock_json IS NOT NULL")
    differences = checks.set_differences(
        locked_outputs.selectExpr("update_id", "receiver AS party", "amount"),
        warehouse["fact_amulet_locks"].select(
            "update_id", "amulet_owner", "locked_amount"
        ),
    )
    return store_failures(warehouse, "compare_subset", differences)


def dq_unconvertible_amounts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the transfer amounts and fee ratios that the models could not parse as numbers."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    failing_events = payloads.transfers_with_invalid_numbers(warehouse[EVENTS])
    stored_failures = store_failures(warehouse, "unconvertible_amounts", failing_events)
    return stored_failures.select("event_id", F.inline("bad_values"))


def payload_field_census(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile which payload fields are populated, JSON null or missing per event kind, and when."""
    return payloads.profile_payload_fields(
        Warehouse(spark, source_dir, warehouse_dir)[EVENTS]
    )
