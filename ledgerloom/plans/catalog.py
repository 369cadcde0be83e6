"""Catalog of published tables and views, with their inputs, keys and storage layouts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from enum import Enum, auto

from pyspark.sql import DataFrame

from ledgerloom.models import (
    events,
    labels,
    locks,
    mining,
    prices,
    transfers,
    updates,
    validator_lifecycle,
    validators,
    votes,
)
from ledgerloom.network import on_chain
from ledgerloom.storage.layout import BY_EFFECTIVE_DATE, UNPARTITIONED, Layout

# Raw log events merged with the historical ones in `ledger_events`. The raw log takes precedence.
MERGED_EVENTS = "merged_events"
# Two input aliases. Both resolve to the merged events once those are materialized. Until then the
# first resolves to `ledger_events`, and the second to its deduplicated form.
EVENTS = "events"
DISTINCT_EVENTS = "distinct_events"
EARLIER_EVENTS = "earlier_events"

RAW_LOG = "raw_updates"
RAW_LAYOUT = Layout(("record_date", "migration_id"), date_of="record_time")


class IncrementalStrategy(Enum):
    """Which records an incremental load processes."""

    # The ledger updates that have newly loaded rows.
    UPDATES = auto()
    # The versions that became known strictly after the watermark.
    VERSIONS = auto()
    # The labels changed at or after the watermark, and every tombstone.
    LABELS = auto()


@dataclass(frozen=True)
class Model:
    """A materialized table. `build` takes the sources or models named in `inputs`, in order."""

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...] = (EVENTS,)
    key: tuple[str, ...] = ("event_id",)
    # On a key conflict, the row with the greater values in these columns is kept.
    prefer: tuple[str, ...] = ("migration_id",)
    layout: Layout = BY_EFFECTIVE_DATE
    increment: IncrementalStrategy = IncrementalStrategy.UPDATES
    # Lookback window before the watermark, reprocessed when prices have changed.
    look_back: timedelta = timedelta(0)
    # Columns that are stored for drilling down, but are not part of the published result.
    details: tuple[str, ...] = ()
    # Whether keys can conflict across dates, so that a merge must search all date partitions.
    has_contested_keys: bool = False
    # Takes the layout and the inputs, and returns the rows of `build` already partitioned for writing.
    build_laid_out: Callable[..., DataFrame] | None = None


@dataclass(frozen=True)
class View:
    """A model that is computed when read. If `timed`, `build` also takes the current time."""

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    timed: bool = False
    details: tuple[str, ...] = ()


# Each fact model filters on one choice, so sorting by it lets scans skip most of every file.
_EVENT_LAYOUT = Layout(("effective_date",), date_of="effective_at", sort_by=("choice",))
_VIEW_TIMES = ("inserted_timestamp", "modified_timestamp")

# Each group lists its models in dependency order.
CORE_MODELS = (
    Model(
        "dim_labels",
        labels.current_labels,
        inputs=("address_labels",),
        key=("address",),
        prefer=("modified_timestamp", "dim_labels_id"),
        layout=Layout(("address_bucket",), hash_of="address", buckets=16),
        increment=IncrementalStrategy.LABELS,
    ),
    Model(
        "ez_prices_hourly",
        prices.hourly_prices,
        inputs=("native_prices",),
        key=("price_hour",),
        prefer=(),
        layout=Layout(("price_date",), date_of="price_hour"),
        increment=IncrementalStrategy.VERSIONS,
    ),
    Model(
        "ez_asset_metadata",
        prices.asset_metadata,
        inputs=("native_assets",),
        key=("asset_id",),
        prefer=(),
        layout=UNPARTITIONED,
        increment=IncrementalStrategy.VERSIONS,
    ),
    Model(
        "silver_updates",
        updates.update_headers,
        inputs=(RAW_LOG,),
        key=("update_id", "migration_id"),
        layout=Layout(("effective_date", "migration_id"), date_of="effective_at"),
    ),
    Model(
        MERGED_EVENTS,
        updates.merged_events,
        inputs=(RAW_LOG, "ledger_events"),
        key=("event_id", "migration_id"),
        prefer=("is_from_raw_log", "update_id"),
        layout=_EVENT_LAYOUT,
        has_contested_keys=True,
        build_laid_out=updates.laid_out_events,
    ),
    Model(
        "fact_transfers",
        transfers.transfer_outputs,
        key=("event_id", "output_index"),
        details=("loaded_at",),
    ),
    Model(
        "fact_transfer_summary",
        transfers.transfer_summaries,
        details=tuple(transfers.SUMMARY_DETAILS),
    ),
    Model("fact_balance_changes", transfers.balance_changes, key=("event_id", "party")),
    Model("fact_amulet_locks", locks.amulet_locks, details=events.LOAD_TIME_COLUMNS),
    Model(
        "fact_amulet_unlocks", locks.amulet_unlocks, details=events.LOAD_TIME_COLUMNS
    ),
    Model("fact_app_reward_coupons", mining.app_reward_coupons),
    Model("fact_app_rewards", mining.expired_app_rewards),
    Model(
        "fact_round_opens",
        mining.round_opens,
        key=("round_number",),
        prefer=mining.ROUND_PRECEDENCE,
        has_contested_keys=True,
    ),
    Model(
        "fact_round_closes",
        mining.round_closes,
        key=("round_number",),
        prefer=mining.ROUND_PRECEDENCE,
        has_contested_keys=True,
        details=("issuance_config",),
    ),
    Model(
        "ez_token_transfers",
        transfers.priced_transfers,
        inputs=("fact_transfers", "ez_prices_hourly"),
        key=("event_id", "output_index"),
        look_back=timedelta(hours=6),
    ),
    View("ez_cex_flows", labels.exchange_flows, ("ez_token_transfers", "dim_labels")),
    View(
        "ez_amulet_lock_lifecycle",
        locks.lock_lifecycle,
        ("fact_amulet_locks", "fact_amulet_unlocks"),
        timed=True,
        details=_VIEW_TIMES,
    ),
)

GOVERNANCE_MODELS = (
    Model("fact_validator_activity", validators.liveness_reports),
    Model(
        "fact_validator_rewards",
        validators.reward_claims,
        details=tuple(validators.REWARD_DETAILS),
    ),
    Model(
        "fact_validator_onboarding_requests",
        validators.onboarding_requests,
        details=events.LOAD_TIME_COLUMNS,
    ),
    Model(
        "fact_validator_onboarding_events",
        validators.onboardings,
        details=events.LOAD_TIME_COLUMNS,
    ),
    Model(
        "fact_validator_onboarding_request_expirations", validators.request_expirations
    ),
    Model("fact_validator_offboarding_events", validators.offboardings),
    Model("fact_vote_requests", votes.vote_requests),
    Model("fact_votes", votes.ballots),
    Model(
        "fact_vote_results",
        votes.vote_results,
        details=("dso_action_value", "amulet_rules_value"),
    ),
    View(
        "ez_validator_onboarding_lifecycle",
        validator_lifecycle.onboarding_lifecycle,
        (
            "fact_validator_onboarding_requests",
            "fact_validator_onboarding_events",
            "fact_validator_onboarding_request_expirations",
            "fact_validator_offboarding_events",
        ),
        timed=True,
        details=(
            *_VIEW_TIMES,
            "expiration_choice",
            "ez_validator_onboarding_lifecycle_id",
        ),
    ),
)

_UNSCHEDULED_MODELS = (
    # Raw log events only, for deployments with no historical events to merge them into.
    Model(
        "silver_events",
        updates.update_events,
        inputs=(RAW_LOG,),
        key=("update_id", "migration_id", "event_id"),
        layout=_EVENT_LAYOUT,
    ),
    # Historical events only, partitioned by load date for incremental reads.
    Model(
        EARLIER_EVENTS,
        events.without_copies,
        inputs=("ledger_events",),
        key=("event_id", "migration_id"),
        layout=Layout(("loaded_date",)),
        has_contested_keys=True,
    ),
    View(
        "fact_updates", updates.public_updates, ("silver_updates",), details=_VIEW_TIMES
    ),
    View(
        "fact_events",
        events.public_events,
        (DISTINCT_EVENTS,),
        details=(*_VIEW_TIMES, "modified_date", "event_json"),
    ),
    View("silver_labels", on_chain, ("address_labels",)),
    View("silver_prices", on_chain, ("native_prices",)),
    View("silver_assets", on_chain, ("native_assets",)),
    View("closing_ballots", votes.closing_ballots, (EVENTS,)),
)

MODELS = {
    model.name: model
    for model in (*CORE_MODELS, *GOVERNANCE_MODELS, *_UNSCHEDULED_MODELS)
}
