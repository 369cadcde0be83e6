"""Validator performance and proposal voting reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import or_zero, sum_or_zero
from ledgerloom.functions.times import epoch_seconds, whole_seconds_between
from ledgerloom.operators.keyed import first_per_key, lookup, union_all
from ledgerloom.operators.ordered import running_totals
from ledgerloom.operators.pairs import aggregate_pairs
from ledgerloom.storage.scratch import checkpoint


def _aggregate_daily_reports(reports: DataFrame) -> DataFrame:
    """Compute the report count, first and last timestamps, and longest gap per validator and day.

    Gaps are measured in whole seconds, so reports can be pre-aggregated by second. This caps
    each window partition at 86,400 rows, regardless of how often a validator reports.
    """
    time_bounds = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    per_second = (
        reports.selectExpr(
            "validator_party", "effective_at AS first_at", "effective_at AS last_at"
        )
        .groupBy("validator_party", epoch_seconds(F.col("first_at")))
        .agg(*time_bounds, F.count("*").alias("reports"))
        .withColumn("day", F.to_date("first_at"))
    )
    daily_window = Window.partitionBy("validator_party", "day").orderBy("first_at")
    seconds_since_previous = whole_seconds_between(
        F.lag("last_at").over(daily_window), F.col("first_at")
    )
    gap_seconds = F.greatest(seconds_since_previous, F.when(F.col("reports") > 1, 0))
    return (
        per_second.withColumn("silence", gap_seconds)
        .groupBy("validator_party", "day")
        .agg(
            *time_bounds,
            F.sum("reports").alias("reports"),
            F.max("silence").alias("silence")
        )
    )


def _find_reporting_streaks(reports: DataFrame) -> DataFrame:
    """Return one row per validator and streak of consecutive reporting days."""
    validator_window = Window.partitionBy("validator_party").orderBy("day")
    cross_day_gap = whole_seconds_between(
        F.lag("last_at").over(validator_window), F.col("first_at")
    )
    return (
        _aggregate_daily_reports(reports)
        .withColumns(
            {
                "silence": F.greatest("silence", cross_day_gap),
                "streak": F.date_sub("day", F.row_number().over(validator_window)),
            }
        )
        .groupBy("validator_party", "streak")
        .agg(
            F.count("day").alias("days"),
            F.sum("reports").alias("reports"),
            F.max("silence").alias("silence"),
        )
    )


def build_validator_scorecards(
    onboardings: DataFrame, reports: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Summarize each validator's onboarding time, reporting activity, rewards and reward rank."""
    facts = union_all(
        [
            onboardings.selectExpr("validator_party", "effective_at AS onboarded_at"),
            _find_reporting_streaks(reports),
            rewards.select(
                "validator_party", "event_id", "reward_amount", "net_reward_amount"
            ),
        ]
    )
    scorecards = checkpoint(
        facts.filter("validator_party IS NOT NULL")
        .groupBy("validator_party")
        .agg(
            F.min("onboarded_at").alias("onboarded_at"),
            sum_or_zero("reports").alias("reports"),
            sum_or_zero("days").alias("active_days"),
            or_zero(F.max("days")).alias("longest_streak_days"),
            F.max("silence").alias("longest_silence_seconds"),
            F.count("event_id").alias("claims"),
            sum_or_zero("reward_amount").alias("reward_amount"),
            sum_or_zero("net_reward_amount").alias("net_reward_amount"),
        )
    )
    tie_counts = scorecards.groupBy("reward_amount").count()
    cumulative_counts = running_totals(
        tie_counts, [], [F.desc("reward_amount")], {"so_far": F.col("count")}
    )
    return lookup(scorecards, cumulative_counts, "reward_amount").selectExpr(
        *scorecards.columns, "so_far - count + 1 AS reward_rank"
    )


def _get_latest_votes(ballots: DataFrame) -> DataFrame:
    """Return the ballot count and latest vote per proposal and super validator."""
    latest_ballot = F.max(F.struct("effective_at", "event_index", "event_id", "accept"))
    return (
        ballots.filter("tracking_cid IS NOT NULL AND sv IS NOT NULL")
        .groupBy("tracking_cid", "sv")
        .agg(F.count("*").alias("ballots"), latest_ballot["accept"].alias("accept"))
    )


def build_proposal_histories(
    requests: DataFrame, ballots: DataFrame, results: DataFrame
) -> DataFrame:
    """Recount each proposal's votes and reconcile the tally with its recorded result."""
    recounts = (
        _get_latest_votes(ballots)
        .groupBy(F.col("tracking_cid").alias("vote_request_cid"))
        .agg(
            F.sum("ballots").alias("ballots"),
            F.count_if("accept").alias("accepts"),
            F.count_if(~F.col("accept")).alias("rejects"),
        )
    )
    closing_events = results.selectExpr(
        "coalesce(tracking_cid, request_cid) AS vote_request_cid",
        "event_id AS closing_event_id",
        "effective_at AS closed_at",
        "outcome",
        "accept_votes",
        "reject_votes",
    )
    first_closing_events = first_per_key(
        closing_events,
        ["vote_request_cid"],
        [F.asc_nulls_last("closed_at"), "closing_event_id"],
    )
    decisions = recounts.join(first_closing_events, "vote_request_cid", "full")
    return (
        lookup(requests, decisions, "vote_request_cid")
        .fillna(0, ["ballots", "accepts", "rejects"])
        .selectExpr(
            "event_id",
            "vote_request_cid",
            "requester",
            "action",
            "effective_at AS requested_at",
            "ballots",
            "accepts",
            "rejects",
            "outcome",
            "closed_at",
            "accept_votes = accepts AND reject_votes = rejects AS tally_matches",
        )
    )


def compute_vote_agreement(ballots: DataFrame) -> DataFrame:
    """Compute the shared proposal count and agreement rate for each pair of super validators."""
    votes = checkpoint(_get_latest_votes(ballots).filter("accept IS NOT NULL"))
    return aggregate_pairs(
        votes.selectExpr("tracking_cid", "sv AS sv_a", "accept AS accept_a"),
        votes.selectExpr("tracking_cid", "sv AS sv_b", "accept AS accept_b"),
        group="tracking_cid",
        pair=("sv_a", "sv_b"),
        keep=F.expr("sv_a < sv_b"),
        aggregates=[
            F.count("*").alias("shared_proposals"),
            F.expr("count_if(accept_a = accept_b) AS agreements"),
        ],
    ).withColumn("agreement_rate", F.col("agreements") / F.col("shared_proposals"))
