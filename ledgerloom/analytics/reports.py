"""One entry point per report.

Each report reads the models materialized in `warehouse_dir` and computes any missing ones from
`source_dir`. Fitted models and summaries are persisted to the warehouse, or to scratch storage if
no warehouse is given.
"""

import logging
from dataclasses import asdict
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.analytics import (
    anomalies,
    classifier,
    governance,
    lineage,
    locks,
    membership,
    mining,
    monitoring,
    parties,
    payment_graph,
    segments,
    sketches,
    volumes,
)
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.models.locks import lock_lifecycle
from ledgerloom.models.transfers import filter_payments
from ledgerloom.plans.catalog import EVENTS
from ledgerloom.plans.tables import HISTORY_END
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.literals import literal_rows
from ledgerloom.storage.scratch import checkpoint

log = logging.getLogger(__name__)

Record = TypeVar("Record")


def _read_payments(warehouse: Warehouse) -> DataFrame:
    return filter_payments(warehouse["fact_transfers"])


def _save_and_reload(
    warehouse: Warehouse, name: str, record: Record, schema: str
) -> Record:
    """Persist a fitted model or its metrics as a single-row table and read it back."""
    stored_df = warehouse.store(
        name, literal_rows(warehouse.spark, [asdict(record)], schema)
    )
    return type(record)(**stored_df.first().asDict())


def daily_transfer_volume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report daily transfer counts, active parties and volume, with a rolling seven-day total."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return volumes.compute_daily_volume(warehouse["ez_token_transfers"])


def provider_daily_fees(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the transfer fees per facilitating validator and day."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return volumes.compute_daily_fees_by_provider(warehouse["fact_transfer_summary"])


def transfer_value_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find transfers whose inputs do not equal the sum of their outputs, fees and change."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return volumes.find_unbalanced_transfers(warehouse[EVENTS])


def exchange_daily_net_flow(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each exchange's daily inflow, outflow and cumulative net flow."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return volumes.compute_daily_exchange_flows(warehouse["ez_cex_flows"])


def transfers_at_last_price(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Value transfers at the last valid price, forward-filling gaps in the price series."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return volumes.value_at_asof_price(
        warehouse["fact_transfers"], warehouse["ez_prices_hourly"]
    )


def party_running_balances(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each party's cumulative balance change after each event."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return parties.build_party_statements(warehouse["fact_balance_changes"])


def top_counterparties(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    count: int = 3,
) -> DataFrame:
    """List each sender's top receivers, with their labels and share of the sender's volume."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return parties.get_top_receivers(
        _read_payments(warehouse), warehouse["dim_labels"], count
    )


def party_interactions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the graph linking acting parties to the parties whose contracts they act on."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return parties.summarize_interactions(warehouse[EVENTS])


def locked_supply_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the end-of-day locked token supply and its overdue portion."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return locks.compute_daily_locked_supply(
        warehouse["fact_amulet_locks"], warehouse["fact_amulet_unlocks"]
    )


def lock_durations_by_holder(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Report lock outcomes and durations per lock holder."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    unlocks = locks.get_first_unlocks(warehouse["fact_amulet_unlocks"])
    return locks.summarize_durations_by_holder(
        lock_lifecycle(warehouse["fact_amulet_locks"], unlocks, as_of)
    )


def app_coupon_outcomes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each application provider's coupon value and how much of it expired."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return mining.summarize_coupon_outcomes(
        warehouse["fact_app_reward_coupons"],
        warehouse["fact_app_rewards"],
        warehouse["fact_round_opens"],
    )


def round_economics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each mining round's phases, price, transfers, fees, coupons and rewards."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return mining.summarize_round_economics(
        warehouse["fact_round_opens"],
        warehouse["fact_round_closes"],
        warehouse["fact_transfer_summary"],
        warehouse["fact_app_reward_coupons"],
        warehouse["fact_validator_rewards"],
    )


def validator_scorecard(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank validators by rewards, with their onboarding, liveness and longest activity gap."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return governance.build_validator_scorecards(
        warehouse["fact_validator_onboarding_events"],
        warehouse["fact_validator_activity"],
        warehouse["fact_validator_rewards"],
    )


def proposal_lifecycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each proposal from request through voting to result, and recompute its vote counts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return governance.build_proposal_histories(
        warehouse["fact_vote_requests"],
        warehouse["fact_votes"],
        warehouse["fact_vote_results"],
    )


def sv_vote_agreement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report pairwise vote agreement between super validators to identify voting blocs."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return governance.compute_vote_agreement(warehouse["fact_votes"])


def sv_participation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each super validator's participation in closed proposals, by action type."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return membership.participation(warehouse["fact_vote_results"])


def validator_set_daily(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the daily validator set size and counts of joining, leaving and active validators."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return membership.daily_validator_set(
        warehouse["ez_validator_onboarding_lifecycle"],
        warehouse["fact_validator_activity"],
    )


def update_throughput_hourly(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report hourly throughput, redeliveries and load latency. Outages appear as empty hours."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return monitoring.compute_hourly_throughput(warehouse["raw_updates"])


def chainhead_load_lag(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the lag from announcement to load for each closed mining round."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return monitoring.compute_round_load_lags(
        warehouse["status_polls"], warehouse["ledger_events"]
    )


def contract_lifecycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each contract's creation, exercises and archival."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return lineage.build_contract_histories(warehouse[EVENTS])


def event_tree_paths(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve each event's parent, root, depth and descendants in its update's event tree."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return lineage.build_event_trees(warehouse[EVENTS])


def amulet_lineage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Trace each transfer back through its input tokens to the root of its spending chain."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return lineage.build_spending_chains(warehouse[EVENTS])


def party_clusters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find connected components in the payment graph, excluding payments involving exchanges."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return payment_graph.find_party_clusters(
        _read_payments(warehouse), warehouse["dim_labels"]
    )


def party_flow_rank(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank parties by PageRank over the payment graph."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return payment_graph.compute_pagerank(_read_payments(warehouse))


def exchange_hop_distance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute hop distances from exchanges along time-ordered payment paths."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return payment_graph.compute_exchange_reachability(
        _read_payments(warehouse), warehouse["dim_labels"]
    )


def approx_active_parties(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Persist daily HyperLogLog sketches and merge them to estimate active parties per period."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    daily_sketches = warehouse.store(
        "party_sketches", sketches.build_daily_party_sketches(warehouse[EVENTS])
    )
    return sketches.estimate_active_parties(daily_sketches)


def approx_amount_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the daily median and upper quantiles of transfer amounts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return sketches.estimate_amount_quantiles(warehouse["fact_transfers"])


def exchange_party_classifier(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train an exchange classifier on the labelled addresses and score every party."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    examples = checkpoint(
        classifier.build_party_examples(
            _read_payments(warehouse), warehouse["dim_labels"]
        )
    )
    model = classifier.fit_classifier(examples)
    stored_model = _save_and_reload(
        warehouse, "exchange_classifier", model, classifier.CLASSIFIER_SCHEMA
    )
    scores = classifier.score_parties(examples, stored_model)

    metrics = classifier.evaluate_classifier(scores)
    _save_and_reload(
        warehouse, "exchange_classifier_quality", metrics, classifier.METRICS_SCHEMA
    )
    log.info("the exchange classifier reaches %s", metrics)
    return scores


def party_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster parties into six segments by their sent and received payment totals."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    totals = checkpoint(segments.compute_party_totals(_read_payments(warehouse)))
    model = segments.fit_segments(totals)
    stored_model = _save_and_reload(
        warehouse, "party_segmentation", model, segments.SEGMENTATION_SCHEMA
    )
    return segments.assign_segments(totals, stored_model)


def transfer_anomaly_scores(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    history_end: datetime = datetime(2025, 10, 20),
) -> DataFrame:
    """Fit per-sender amount profiles on payments before `history_end` and score the rest."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    columns = ["event_id", "output_index", "effective_at", "sender", "amount"]
    payments = checkpoint(_read_payments(warehouse).select(*columns))
    is_historical = F.coalesce(
        F.col("effective_at") < timestamp_literal(history_end), F.lit(False)
    )
    profiles = warehouse.store(
        "payment_profiles", anomalies.fit_profiles(payments.filter(is_historical))
    )
    return anomalies.score_payments(payments.filter(~is_historical), profiles)
