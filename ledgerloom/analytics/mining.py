"""Fee, coupon and reward summaries for mining rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.volumes import transfer_fees
from ledgerloom.functions.amounts import sum_or_zero
from ledgerloom.operators.keyed import lookup, union_all


def summarize_coupon_outcomes(
    coupons: DataFrame, expirations: DataFrame, round_opens: DataFrame
) -> DataFrame:
    """Summarize total and expired coupon value per application provider and featured status."""
    expired_coupons = expirations.selectExpr(
        "contract_id AS coupon_contract_id", "true AS is_expired"
    )
    # Pre-aggregate coupons before joining the rates to avoid skew from high-volume mining rounds.
    per_round = (
        lookup(coupons, expired_coupons.distinct(), "coupon_contract_id")
        .groupBy("app_provider", "is_featured_app", "round_number")
        .agg(
            F.count("*").alias("coupons"),
            F.sum("coupon_amount").alias("coupon_amount"),
            F.count("is_expired").alias("expired_coupons"),
            F.expr("sum(if(is_expired, coupon_amount, 0)) AS expired_amount"),
        )
    )
    is_featured = F.col("is_featured_app")
    issuance_rate = (
        F.when(is_featured, F.col("issuance_per_featured_app_coupon"))
        .when(~is_featured, F.col("issuance_per_unfeatured_app_coupon"))
        .cast("double")
    )
    return (
        lookup(per_round, round_opens, "round_number")
        .groupBy("app_provider", "is_featured_app")
        .agg(
            F.sum("coupons").alias("coupons"),
            sum_or_zero("coupon_amount").alias("coupon_amount"),
            F.sum("expired_coupons").alias("expired_coupons"),
            sum_or_zero("expired_amount").alias("expired_amount"),
            sum_or_zero(F.when(F.isnull(issuance_rate), F.col("coupons"))).alias(
                "unrated_coupons"
            ),
            sum_or_zero(issuance_rate * F.col("coupon_amount")).alias("reward_value"),
            sum_or_zero(issuance_rate * F.col("expired_amount")).alias("expired_value"),
        )
    )


def summarize_round_economics(
    round_opens: DataFrame,
    round_closes: DataFrame,
    transfer_summaries: DataFrame,
    coupons: DataFrame,
    rewards: DataFrame,
) -> DataFrame:
    """Summarize timing, price, fees, coupons and rewards for each mining round in any input."""
    per_validator = rewards.groupBy("round_number", "validator_party").agg(
        F.sum("reward_amount").alias("reward_amount")
    )
    facts = union_all(
        [
            round_opens.selectExpr("round_number", "effective_at AS opened_at"),
            round_closes.selectExpr(
                "round_number", "effective_at AS closed_at", "amulet_price_usd"
            ),
            transfer_summaries.select("round_number", transfer_fees().alias("fees")),
            coupons.selectExpr("round_number", "1 AS coupon", "coupon_amount"),
            per_validator,
        ]
    )
    return (
        facts.filter("round_number IS NOT NULL")
        .groupBy("round_number")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("opened_at", "closed_at", "amulet_price_usd")
            ),
            F.count("fees").alias("transfers"),
            sum_or_zero("fees").alias("fees"),
            F.count("coupon").alias("coupons"),
            sum_or_zero("coupon_amount").alias("coupon_amount"),
            sum_or_zero("reward_amount").alias("validator_rewards"),
            F.count("validator_party").alias("rewarded_validators"),
        )
    )
