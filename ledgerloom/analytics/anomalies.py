"""Anomaly detection for payments that are unusually large or small for their sender.

Log amounts are scored with the modified z-score (Iglewicz and Hoaglin, 1993), which is robust
to outliers because it uses the median and the median absolute deviation (MAD).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import join_on_key
from ledgerloom.operators.ordered import exact_median
from ledgerloom.storage.scratch import checkpoint

MIN_HISTORY_PAYMENTS = 8
MAD_TO_SIGMA = 0.6745
ANOMALY_THRESHOLD = 3.5
_SCORE_EPSILON = 1e-9


def fit_profiles(history: DataFrame) -> DataFrame:
    """Compute the `median` and `mad` of log amounts per sender, and overall under a null sender.

    Senders with too few payments or a zero MAD (mostly identical amounts) get no profile.
    """
    log_amounts = history.selectExpr(
        "explode(array(sender, NULL)) AS sender", "ln(amount) AS size"
    )
    medians = checkpoint(
        exact_median(log_amounts, ["sender"], "size").filter(
            f"sender IS NULL OR count >= {MIN_HISTORY_PAYMENTS}"
        )
    )
    deviations = join_on_key(log_amounts, medians, ["sender"], "inner").selectExpr(
        "sender", "median AS centre", "abs(size - median) AS deviation"
    )
    return (
        exact_median(deviations, ["sender", "centre"], "deviation")
        .selectExpr("sender", "count AS payments", "centre AS median", "median AS mad")
        .filter("mad > 0")
    )


def score_payments(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each payment against its sender's profile, falling back to the overall profile."""
    overall_profile = (
        profiles.filter("sender IS NULL").select(F.struct("median", "mad")).scalar()
    )
    sender_profiles = profiles.selectExpr("sender", "struct(median, mad) AS own")
    z_score = F.expr(f"{MAD_TO_SIGMA}D * (ln(amount) - used.median) / used.mad")
    score = F.when(F.abs(z_score) <= _SCORE_EPSILON, 0.0).otherwise(z_score)
    return (
        payments.join(sender_profiles, "sender", "left")
        .withColumn("used", F.coalesce("own", overall_profile))
        .select(
            "event_id",
            "output_index",
            "sender",
            "amount",
            F.expr("if(own IS NULL, 'overall', 'sender') AS profile"),
            score.alias("score"),
            F.coalesce(F.abs(score) > ANOMALY_THRESHOLD, F.lit(False)).alias(
                "is_anomaly"
            ),
        )
    )
