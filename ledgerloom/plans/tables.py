"""One entry point per published table or view.

Each table entry point loads its table into `warehouse_dir` and returns its published columns.
Later calls with the same directory incrementally merge new data from `source_dir`. Without
`warehouse_dir`, the table is built in a scratch directory. Views are not materialized.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.catalog import MODELS, IncrementalStrategy
from ledgerloom.plans.loads import AUDIT_COLUMNS, Loader, Run
from ledgerloom.plans.warehouse import Warehouse

# End of the `ledger_events` history, used as the default as-of time for views and reports.
HISTORY_END = datetime(2025, 11, 1)


def _load_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    model = MODELS[name]
    Loader(warehouse, Run()).load(model)
    # Label timestamps come from the source and are part of the published schema.
    audit_columns = (
        () if model.increment is IncrementalStrategy.LABELS else AUDIT_COLUMNS
    )
    return warehouse[name].drop(*audit_columns, *model.layout.derived, *model.details)


def _read_view(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse[name].drop(*MODELS[name].details)


def silver_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest delivery per update and migration, with typed header columns."""
    return _load_model(spark, source_dir, warehouse_dir, "silver_updates")


def silver_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the events from the latest delivery of each update in the raw log."""
    return _load_model(spark, source_dir, warehouse_dir, "silver_events")


def fact_transfers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the token transfers, one row per output."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_transfers")


def fact_transfer_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the transfer events with their fees, context and output totals."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_transfer_summary")


def fact_balance_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the balance changes per event and party."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_balance_changes")


def fact_amulet_locks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the token lock creation events."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_amulet_locks")


def fact_amulet_unlocks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the unlocks, each with the token contract it created."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_amulet_unlocks")


def fact_app_reward_coupons(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the reward coupons issued to application providers."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_app_reward_coupons")


def fact_app_rewards(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the application reward coupons that expired unclaimed."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_app_rewards")


def fact_round_opens(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the mining rounds that began issuing, with their rates per coupon."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_round_opens")


def fact_round_closes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the closed mining rounds, with their issuance settings and token price."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_round_closes")


def fact_validator_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the validator liveness reports."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_validator_activity")


def fact_validator_rewards(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the validator rewards claimed in transfers."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_validator_rewards")


def fact_validator_onboarding_requests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the super validator onboarding requests."""
    return _load_model(
        spark, source_dir, warehouse_dir, "fact_validator_onboarding_requests"
    )


def fact_validator_onboarding_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the completed onboardings of validators and super validators."""
    return _load_model(
        spark, source_dir, warehouse_dir, "fact_validator_onboarding_events"
    )


def fact_validator_onboarding_request_expirations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the onboarding request expirations."""
    return _load_model(
        spark,
        source_dir,
        warehouse_dir,
        "fact_validator_onboarding_request_expirations",
    )


def fact_validator_offboarding_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the super validator offboarding events."""
    return _load_model(
        spark, source_dir, warehouse_dir, "fact_validator_offboarding_events"
    )


def fact_vote_requests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the governance proposals."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_vote_requests")


def fact_votes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the ballots, each linked to its proposal."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_votes")


def fact_vote_results(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the closed proposals with their outcomes and tallies."""
    return _load_model(spark, source_dir, warehouse_dir, "fact_vote_results")


def dim_labels(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the current label for each address and delete tombstoned addresses."""
    return _load_model(spark, source_dir, warehouse_dir, "dim_labels")


def ez_prices_hourly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest known token price for each hour."""
    return _load_model(spark, source_dir, warehouse_dir, "ez_prices_hourly")


def ez_asset_metadata(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest metadata for each native asset."""
    return _load_model(spark, source_dir, warehouse_dir, "ez_asset_metadata")


def ez_token_transfers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the transfers valued in USD. Incremental loads reprice a six-hour lookback window."""
    return _load_model(spark, source_dir, warehouse_dir, "ez_token_transfers")


def silver_labels(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the chain's full label history, including superseded rows and tombstones."""
    return Warehouse(spark, source_dir, warehouse_dir)["silver_labels"]


def fact_updates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ledger updates with their surrogate key."""
    return _read_view(Warehouse(spark, source_dir, warehouse_dir), "fact_updates")


def ez_cex_flows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the priced transfers into, out of, within and between exchanges."""
    return Warehouse(spark, source_dir, warehouse_dir)["ez_cex_flows"]


def closing_ballots(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ballots in effect when each proposal closed."""
    return Warehouse(spark, source_dir, warehouse_dir)["closing_ballots"]


def fact_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per event and migration, with common fields as typed columns."""
    return _read_view(Warehouse(spark, source_dir, warehouse_dir), "fact_events")


def ez_amulet_lock_lifecycle(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Return each token lock with its unlock, status and durations."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir, as_of=as_of)
    return _read_view(warehouse, "ez_amulet_lock_lifecycle")


def ez_validator_onboarding_lifecycle(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Return each validator's lifecycle: request, onboarding, and expiry or offboarding."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir, as_of=as_of)
    return _read_view(warehouse, "ez_validator_onboarding_lifecycle")
