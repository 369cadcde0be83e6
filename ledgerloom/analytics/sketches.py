"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.parties import PARTY_LIST_COLUMNS
from ledgerloom.functions.json_values import DOCUMENT
from ledgerloom.models.events import parse_events
from ledgerloom.operators.timeline import trailing_days_window

# 2**15 registers: at most 32 KiB per day, for a standard error of 0.6%.
HLL_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_party_sketches(events: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog `sketch` of the parties in `events`. Duplicates have no effect."""
    party_arrays = [
        F.coalesce(DOCUMENT[name].texts(), F.array()) for name in PARTY_LIST_COLUMNS
    ]
    return (
        parse_events(events)
        .select(
            F.to_date("effective_at").alias("effective_date"),
            F.explode(F.concat(*party_arrays)).alias("party"),
        )
        .dropna()
        .groupBy("effective_date")
        # Hash first, because `hll_sketch_agg` ignores empty strings.
        .agg(F.hll_sketch_agg(F.xxhash64("party"), HLL_PRECISION).alias("sketch"))
    )


def estimate_active_parties(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct party counts."""

    def estimate_rolling_distinct(days: int | None) -> Column:
        merged_sketch = F.hll_union_agg("sketch").over(
            trailing_days_window("effective_date", days)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return sketches.select(
        "effective_date",
        F.hll_sketch_estimate("sketch").alias("parties_1d"),
        estimate_rolling_distinct(7).alias("parties_7d"),
        estimate_rolling_distinct(None).alias("parties_to_date"),
    )


def estimate_amount_quantiles(outputs: DataFrame) -> DataFrame:
    """Compute the daily count and approximate amount quantiles of positive transfer outputs."""
    quantiles = F.percentile_approx(
        F.col("amount").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        outputs.filter("amount > 0")
        .groupBy(F.to_date("effective_at").alias("effective_date"))
        .agg(
            F.count("*").alias("outputs"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
