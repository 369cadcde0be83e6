"""Token transfer and balance change models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import array_sum, or_zero, usd_value
from ledgerloom.functions.json_values import Json
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.times import truncate_to_hour
from ledgerloom.models.events import (
    CHOICE_ARGUMENT,
    HEADER_COLUMNS,
    META,
    EXERCISE_RESULT,
    build_event_fact,
    filter_exercise_events,
    keep_latest_version,
    payload_may_contain,
    parse_events,
    top_level_columns,
)
from ledgerloom.network import TX_KIND_KEY
from ledgerloom.operators.keyed import latest_per_key, lookup

TRANSFER_CHOICE = "AmuletRules_Transfer"

TRANSFER = CHOICE_ARGUMENT["transfer"]
CONTEXT = CHOICE_ARGUMENT["context"]
OUTPUTS = TRANSFER["outputs"]
SUMMARY = EXERCISE_RESULT["summary"]
BALANCE_CHANGES = SUMMARY["balanceChanges"]

# Payload fields stored as JSON in the summary table, for queries its typed columns don't cover.
SUMMARY_DETAILS = {
    "inputs": TRANSFER["inputs"],
    "outputs": OUTPUTS,
    "beneficiaries": TRANSFER["beneficiaries"],
    "balance_changes": BALANCE_CHANGES,
    "issuing_mining_rounds": CONTEXT["issuingMiningRounds"],
    "validator_rights": CONTEXT["validatorRights"],
    "created_amulets": EXERCISE_RESULT["createdAmulets"],
    "transfer_meta": META,
}


def transfer_outputs(events: DataFrame) -> DataFrame:
    """Return one row per transfer output. A missing receiver defaults to the sender."""
    transfers = filter_exercise_events(events, TRANSFER_CHOICE).select(
        *HEADER_COLUMNS,
        "choice",
        TRANSFER["sender"].text().alias("sender"),
        TRANSFER["provider"].text().alias("provider"),
        META[TX_KIND_KEY].text().alias("tx_kind"),
        OUTPUTS.elements().alias("outputs"),
        F.col("modified_timestamp").alias("loaded_at"),
    )
    outputs = keep_latest_version(transfers).select(
        "*", F.posexplode("outputs").alias("output_index", "output")
    )
    output = Json("output")
    return outputs.select(
        *HEADER_COLUMNS,
        "choice",
        "output_index",
        "sender",
        "provider",
        F.coalesce(output["receiver"].text(), "sender").alias("receiver"),
        or_zero(output["amount"].amount()).alias("amount"),
        output["receiverFeeRatio"].amount().alias("receiver_fee_ratio"),
        output["lock"].json().alias("lock_json"),
        "tx_kind",
        surrogate_key("event_id", "output_index").alias("fact_transfer_id"),
        "loaded_at",
    )


def filter_payments(outputs: DataFrame) -> DataFrame:
    """Return the outputs that transfer a positive amount between distinct, non-null parties."""
    return outputs.filter("amount > 0 AND sender <> receiver")


def total_output_fees() -> Column:
    """Sum a parsed transfer's output fees, ignoring fee entries with no corresponding output."""
    return array_sum(
        F.slice(SUMMARY["outputFees"].each(Json.amount), 1, OUTPUTS.length())
    )


def transfer_summaries(events: DataFrame) -> DataFrame:
    """Return one row per transfer, with its fees, context and output totals."""
    sender = TRANSFER["sender"].text()
    receivers = OUTPUTS.each(
        lambda output: F.coalesce(output["receiver"].text(), sender)
    )
    fee_ratios = OUTPUTS.each(lambda output: output["receiverFeeRatio"].amount())
    return build_event_fact(
        filter_exercise_events(events, TRANSFER_CHOICE),
        "fact_transfer_summary_id",
        "choice",
        *top_level_columns("acting_parties"),
        sender.alias("sender"),
        TRANSFER["provider"].text().alias("provider"),
        F.when(OUTPUTS.length() > 0, F.array_compact(receivers)).alias("receivers"),
        SUMMARY["senderChangeFee"].amount().alias("sender_change_fee"),
        SUMMARY["holdingFees"].amount().alias("holding_fees"),
        F.nullifzero(OUTPUTS.length()).alias("num_outputs"),
        array_sum(fee_ratios).alias("total_receiver_fee_ratio"),
        total_output_fees().alias("total_output_fees"),
        SUMMARY["amuletPrice"].amount().alias("amulet_price"),
        SUMMARY["inputAmuletAmount"].amount().alias("input_amulet_amount"),
        SUMMARY["senderChangeAmount"].amount().alias("sender_change_amount"),
        CHOICE_ARGUMENT["expectedDso"].text().alias("expected_dso"),
        CONTEXT["featuredAppRight"].text().alias("featured_app_right"),
        CONTEXT["openMiningRound"].text().alias("open_mining_round"),
        EXERCISE_RESULT["round"]["number"].integer().alias("round_number"),
        EXERCISE_RESULT["senderChangeAmulet"].text().alias("sender_change_amulet"),
        META[TX_KIND_KEY].text().alias("tx_kind"),
        "contract_id",
        *top_level_columns("template_id", "consuming"),
        *(value.json().alias(name) for name, value in SUMMARY_DETAILS.items()),
    )


def filter_balance_events(events: DataFrame) -> DataFrame:
    """Return the parsed events that contain balance changes, regardless of choice."""
    return parse_events(events.filter(payload_may_contain("balanceChanges"))).filter(
        BALANCE_CHANGES.is_present()
    )


def _parse_balance_change(pair: Json) -> Column:
    change = pair[1]
    return F.struct(
        pair[0].text().alias("party"),
        change["changeToHoldingFeesRate"].amount().alias("change_to_holding_fees_rate"),
        change["changeToInitialAmountAsOfRoundZero"]
        .amount()
        .alias("change_to_initial_amount"),
    )


def extract_balance_change_lists(events: DataFrame) -> DataFrame:
    """Extract balance changes into a `changes` array, retaining duplicate and replayed events."""
    return filter_balance_events(events).select(
        *HEADER_COLUMNS,
        "choice",
        *top_level_columns("acting_parties"),
        BALANCE_CHANGES.each(_parse_balance_change).alias("changes"),
        SUMMARY["amuletPrice"].amount().alias("amulet_price"),
    )


def explode_balance_changes(change_lists: DataFrame) -> DataFrame:
    """Explode `changes` into one row per event and party, keeping each party's last entry.

    Expects one input row per event.
    """
    entries = change_lists.select(
        "*", F.posexplode("changes").alias("position", "change")
    )
    entries = entries.select("*", "change.*").drop("changes", "change")
    return latest_per_key(entries, ["event_id", "party"], ["position"]).drop("position")


def balance_changes(events: DataFrame) -> DataFrame:
    """Return one balance change row per event and affected party."""
    return explode_balance_changes(
        keep_latest_version(extract_balance_change_lists(events))
    ).select(
        *HEADER_COLUMNS,
        "choice",
        "acting_parties",
        "party",
        "change_to_holding_fees_rate",
        "change_to_initial_amount",
        "amulet_price",
        surrogate_key("event_id", "party").alias("fact_balance_change_id"),
    )


def priced_transfers(outputs: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """Value each output in USD at its hourly price. Unmatched rows are kept with a null price."""
    prices = hourly_prices.select("price_hour", "price", "symbol", "decimals")
    outputs_with_hour = outputs.withColumn(
        "price_hour", truncate_to_hour("effective_at")
    )
    return lookup(outputs_with_hour, prices, "price_hour").select(
        *HEADER_COLUMNS,
        "choice",
        "output_index",
        "sender",
        "provider",
        "receiver",
        F.col("amount").alias("amount_raw"),
        "amount",
        usd_value(F.col("amount"), F.col("price")).alias("amount_usd"),
        "price",
        "symbol",
        "decimals",
        F.lit(True).alias("token_is_verified"),
        "receiver_fee_ratio",
        "lock_json",
        "tx_kind",
        F.col("fact_transfer_id").alias("ez_token_transfers_id"),
    )
