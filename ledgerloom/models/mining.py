"""Mining round and application reward models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.models.events import (
    CHOICE_ARGUMENT,
    CREATE_ARGUMENTS,
    HEADER_COLUMNS,
    EXERCISE_RESULT,
    filter_create_events,
    build_event_fact,
    filter_exercise_events,
    top_level_columns,
)
from ledgerloom.operators.keyed import latest_per_key

OPENING_TEMPLATE = "IssuingMiningRound"
CLOSING_TEMPLATE = "SummarizingMiningRound"
ROUND_NUMBER = CREATE_ARGUMENTS["round"]["number"]

# If a mining round has multiple create events, keep the latest, ordered by these columns.
ROUND_PRECEDENCE = ("migration_id", "effective_at", "event_id")

# Mappings from output column to source payload field.
_ISSUANCE_RATES = {
    "issuance_per_featured_app_coupon": "issuancePerFeaturedAppRewardCoupon",
    "issuance_per_unfeatured_app_coupon": "issuancePerUnfeaturedAppRewardCoupon",
    "issuance_per_validator_coupon": "issuancePerValidatorRewardCoupon",
    "issuance_per_sv_coupon": "issuancePerSvRewardCoupon",
    "issuance_per_validator_faucet_coupon": "optIssuancePerValidatorFaucetCoupon",
}
_ISSUANCE_SETTINGS = {
    "amulet_to_issue_per_year": "amuletToIssuePerYear",
    "validator_reward_percentage": "validatorRewardPercentage",
    "app_reward_percentage": "appRewardPercentage",
    "validator_reward_cap": "validatorRewardCap",
    "featured_app_reward_cap": "featuredAppRewardCap",
    "unfeatured_app_reward_cap": "unfeaturedAppRewardCap",
    "validator_faucet_cap": "optValidatorFaucetCap",
}


def _build_round_fact(
    create_events: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    rounds = create_events.select(
        ROUND_NUMBER.integer().alias("round_number"), *HEADER_COLUMNS, *columns
    )
    return latest_per_key(rounds, ["round_number"], ROUND_PRECEDENCE).withColumn(
        id_column, surrogate_key("round_number")
    )


def round_opens(events: DataFrame) -> DataFrame:
    """Return one row per issuing mining round, with the issuance rate for each coupon type."""
    return _build_round_fact(
        filter_create_events(events, OPENING_TEMPLATE),
        "fact_open_round_id",
        CREATE_ARGUMENTS["opensAt"].timestamp().alias("opens_at"),
        CREATE_ARGUMENTS["targetClosesAt"].timestamp().alias("target_closes_at"),
        *(
            CREATE_ARGUMENTS[field].amount().alias(name)
            for name, field in _ISSUANCE_RATES.items()
        ),
        CREATE_ARGUMENTS["dso"].text().alias("dso_party"),
        "contract_id",
        *top_level_columns("template_id", "created_at", "signatories", "observers"),
    )


def round_closes(events: DataFrame) -> DataFrame:
    """Return one row per closed mining round, with its issuance settings and token price."""
    config = CREATE_ARGUMENTS["issuanceConfig"]
    return _build_round_fact(
        filter_create_events(events, CLOSING_TEMPLATE),
        "fact_mining_round_id",
        *(
            config[field].amount().alias(name)
            for name, field in _ISSUANCE_SETTINGS.items()
        ),
        CREATE_ARGUMENTS["amuletPrice"].amount().alias("amulet_price_usd"),
        CREATE_ARGUMENTS["tickDuration"]["microseconds"]
        .integer()
        .alias("tick_duration_microseconds"),
        CREATE_ARGUMENTS["dso"].text().alias("dso_party"),
        *top_level_columns("event_type"),
        "contract_id",
        *top_level_columns(
            "package_name", "template_id", "created_at", "signatories", "observers"
        ),
        config.json().alias("issuance_config"),
    )


def app_reward_coupons(events: DataFrame) -> DataFrame:
    """Return one row per reward coupon issued to an application provider."""
    return build_event_fact(
        filter_create_events(events, "AppRewardCoupon"),
        "fact_app_reward_coupon_id",
        CREATE_ARGUMENTS["amount"].amount().alias("coupon_amount"),
        CREATE_ARGUMENTS["provider"].text().alias("app_provider"),
        CREATE_ARGUMENTS["beneficiary"].text().alias("beneficiary"),
        CREATE_ARGUMENTS["featured"].boolean().alias("is_featured_app"),
        ROUND_NUMBER.integer().alias("round_number"),
        CREATE_ARGUMENTS["dso"].text().alias("dso_party"),
        *top_level_columns("event_type"),
        F.col("contract_id").alias("coupon_contract_id"),
        *top_level_columns(
            "package_name", "template_id", "created_at", "signatories", "observers"
        ),
    )


def expired_app_rewards(events: DataFrame) -> DataFrame:
    """Return one row per application reward coupon that expired unclaimed."""
    return build_event_fact(
        filter_exercise_events(events, "AppRewardCoupon_DsoExpire"),
        "fact_app_reward_id",
        "choice",
        *top_level_columns("acting_parties"),
        CHOICE_ARGUMENT["closedRoundCid"].text().alias("closed_round_cid"),
        EXERCISE_RESULT["amount"].amount().alias("reward_amount"),
        EXERCISE_RESULT["featured"].boolean().alias("is_featured_app"),
        "contract_id",
        *top_level_columns("template_id"),
    )
