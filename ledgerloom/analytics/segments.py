"""Behavioural segments of parties, learned by k-means from how much they send and receive."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.parties import explode_payment_sides
from ledgerloom.storage.scratch import checkpoint

MEASURES = ("sent_count", "received_count", "sent_amount", "received_amount")
NUM_SEGMENTS = 6
SEGMENTATION_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)

_POINTS_PER_TASK = 250_000
_MIN_TASKS = 8
_SEEDS = range(5)
# Fitted numbers are cut to this many places, so that the order of summation cannot show in them.
_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class Segmentation:
    """How the log measures are standardised, and the centre of each segment."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]


def compute_party_totals(payments: DataFrame) -> DataFrame:
    """Per party: how many payments it sent and received, and their amounts."""
    return (
        explode_payment_sides(payments)
        .groupBy("party")
        .agg(
            F.expr("count_if(is_sent) AS sent_count"),
            F.expr("count_if(NOT is_sent) AS received_count"),
            F.expr("sum(if(is_sent, amount, 0)) AS sent_amount"),
            F.expr("sum(if(is_sent, 0, amount)) AS received_amount"),
        )
    )


def _build_feature_vector(means: Sequence[float], scales: Sequence[float]) -> Column:
    standardised = zip(MEASURES, means, scales, strict=True)
    return F.array(
        *((F.log1p(name) - mean) * scale for name, mean, scale in standardised)
    )


def fit_segments(totals: DataFrame) -> Segmentation:
    """Learn the segments from `party_totals`. Equal input gives equal centres on any cluster."""
    logs = [F.log1p(name) for name in MEASURES]
    parties, averages, deviations = totals.agg(
        F.count("*"), F.array(*map(F.avg, logs)), F.array(*map(F.stddev_pop, logs))
    ).first()
    if parties == 0:
        origin = [0.0] * len(MEASURES)
        return Segmentation(origin, origin, [origin])

    means = [round(average, _DECIMAL_PLACES) for average in averages]
    spreads = [round(deviation, _DECIMAL_PLACES) for deviation in deviations]
    scales = [1 / spread if spread else 0.0 for spread in spreads]
    # The seeding draws from each partition in row order, so both are fixed by the data alone.
    points = checkpoint(
        totals.groupBy(_build_feature_vector(means, scales).alias("point"))
        .count()
        .repartition(max(_MIN_TASKS, math.ceil(parties / _POINTS_PER_TASK)), "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(F.col("point")).alias("features"), "count")
    )
    return Segmentation(means, scales, _fit_centroids(points))


def _fit_centroids(points: DataFrame) -> list[list[float]]:
    """The centres from the first seed that leaves no segment empty."""
    attainable = min(NUM_SEGMENTS, points.count())
    # Unlike the block solver, the row solver accepts fewer distinct points than segments.
    k_means = KMeans(
        k=NUM_SEGMENTS, maxIter=100, tol=0.01, weightCol="count", solver="row"
    )
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == attainable:
            return sorted(
                centre.round(_DECIMAL_PLACES).tolist()
                for centre in model.clusterCenters()
            )
    raise RuntimeError(
        f"each of {len(_SEEDS)} seeds left one of the {attainable} segments empty"
    )


def assign_segments(totals: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Add to `party_totals` the number of the nearest centre."""

    def squared_distance(centre: Sequence[float]) -> Column:
        return F.expr(
            " + ".join(f"pow(point[{i}] - {x!r}D, 2)" for i, x in enumerate(centre))
        )

    return (
        totals.withColumn(
            "point", _build_feature_vector(segmentation.means, segmentation.scales)
        )
        .withColumn("distances", F.array(*map(squared_distance, segmentation.centres)))
        .selectExpr(
            *totals.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS segment",
        )
    )
