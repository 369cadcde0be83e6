"""Locked supply and lock duration reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import AMOUNT_TYPE, or_zero, sum_or_zero
from ledgerloom.functions.times import seconds_between
from ledgerloom.operators.keyed import first_per_key, lookup
from ledgerloom.operators.ordered import exact_median
from ledgerloom.operators.timeline import fill_calendar, trailing_days_window
from ledgerloom.storage.scratch import checkpoint

_LOCK_KEY = "locked_amulet_contract_id"


def get_first_unlocks(unlocks: DataFrame) -> DataFrame:
    """Return the earliest unlock for each lock, which marks the end of that lock."""
    return first_per_key(
        unlocks, [_LOCK_KEY], [F.asc_nulls_last("effective_at"), "event_id"]
    )


def _build_supply_deltas(locks: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Build up to three supply deltas per lock, for its open, overdue and end dates."""
    unlock_dates = get_first_unlocks(unlocks).selectExpr(
        _LOCK_KEY, "date(effective_at) AS unlocked_on"
    )
    opened_on = F.to_date("effective_at")
    expires_on = F.to_date("lock_expires_at")
    ended_on = F.when(F.isnotnull("unlocked_on"), F.greatest("unlocked_on", opened_on))
    overdue_on = F.when(F.isnotnull(expires_on), F.greatest(expires_on, opened_on))
    periods = lookup(locks, unlock_dates, _LOCK_KEY).select(
        "amulet_owner",
        or_zero("locked_amount").alias("amount"),
        opened_on.alias("opened_on"),
        # If a lock ended without becoming overdue, use its end date so the overdue deltas cancel.
        F.least(overdue_on, ended_on).alias("overdue_on"),
        ended_on.alias("ended_on"),
    )
    return periods.filter("opened_on IS NOT NULL").selectExpr(
        "amulet_owner",
        f"""stack(
            3,
            opened_on, 1, amount, CAST(0 AS {AMOUNT_TYPE}),
            overdue_on, 0, CAST(0 AS {AMOUNT_TYPE}), amount,
            ended_on, -1, -amount, -amount
        ) AS (supply_date, open_locks, locked_amount, overdue_amount)""",
    )


def compute_daily_locked_supply(locks: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Compute end-of-day open lock and owner counts, and locked and overdue amounts, for each day.

    Uses running totals of daily deltas, so the cost does not grow with lock duration.
    """
    sum_columns = ("starts_and_ends", "open_locks", "locked_amount", "overdue_amount")
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    per_owner = (
        _build_supply_deltas(locks, unlocks)
        .filter("supply_date IS NOT NULL")
        .withColumn("starts_and_ends", F.abs("open_locks"))
        .groupBy("amulet_owner", "supply_date")
        .agg(*sum_exprs)
    )
    open_lock_count = F.sum("open_locks").over(
        Window.partitionBy("amulet_owner").orderBy("supply_date")
    )
    owner_count_delta = (
        "if(amulet_owner IS NULL, 0, int(held > 0) - int(held - open_locks > 0))"
    )
    daily_deltas = checkpoint(
        per_owner.withColumn("held", open_lock_count)
        .groupBy("supply_date")
        .agg(*sum_exprs, F.expr(f"sum({owner_count_delta}) AS owners"))
    )
    # Expiry dates may be far in the future, so they must not extend the date range.
    last_event_date = (
        daily_deltas.filter("starts_and_ends > 0").agg(F.max("supply_date")).scalar()
    )
    filled_deltas = fill_calendar(
        daily_deltas.filter(F.col("supply_date") <= last_event_date),
        "supply_date",
        "1 DAY",
    )
    metric_columns = ("open_locks", "owners", "locked_amount", "overdue_amount")
    cumulative_window = trailing_days_window("supply_date")
    return filled_deltas.select(
        "supply_date",
        *(F.sum(name).over(cumulative_window).alias(name) for name in metric_columns),
    )


def summarize_durations_by_holder(lifecycle: DataFrame) -> DataFrame:
    """Summarize lock outcomes and durations per holder. Expects one input row per lock."""
    duration_hours = (
        seconds_between(F.col("locked_at"), F.col("unlocked_at")).cast("double") / 3600
    )
    holder_locks = checkpoint(
        lifecycle.select(
            F.explode(F.array_distinct(F.array_compact("lock_holders"))).alias(
                "holder"
            ),
            "lock_status",
            "was_unlocked_after_expiry",
            "locked_amount",
            duration_hours.alias("hours"),
        )
    )
    status = F.col("lock_status")
    is_late = (status == "unlocked") & F.col("was_unlocked_after_expiry")
    outcomes = holder_locks.groupBy("holder").agg(
        F.count("*").alias("locks"),
        F.count_if(status == "unlocked").alias("unlocked"),
        F.count_if(status == "expired").alias("expired"),
        F.count_if(status == "locked").alias("still_locked"),
        F.count_if(is_late).alias("unlocked_late"),
        sum_or_zero("locked_amount").alias("locked_amount"),
        F.avg("hours").alias("mean_hours"),
    )
    medians = exact_median(holder_locks, ["holder"], "hours").selectExpr(
        "holder", "median AS median_hours"
    )
    return outcomes.join(medians, "holder", "left")
