"""Token transfer volumes, fees and USD valuations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import add, array_sum, or_zero, sum_or_zero, usd_value
from ledgerloom.functions.times import whole_seconds_between
from ledgerloom.models.events import filter_exercise_events, keep_latest_version
from ledgerloom.models.transfers import (
    OUTPUTS,
    SUMMARY,
    TRANSFER,
    TRANSFER_CHOICE,
    total_output_fees,
)
from ledgerloom.operators.timeline import as_of_join, trailing_days_window


def _effective_date() -> Column:
    return F.to_date("effective_at").alias("effective_date")


def transfer_fees() -> Column:
    """Return the total fees of a transfer summary, treating null fees as zero."""
    return add(
        *map(or_zero, ("total_output_fees", "sender_change_fee", "holding_fees"))
    )


def compute_daily_volume(priced_transfers: DataFrame) -> DataFrame:
    """Aggregate daily transfers, active parties, token and USD volume, and seven-day volume."""
    daily_totals = priced_transfers.groupBy(_effective_date()).agg(
        # Every transfer with outputs has exactly one output at index 0.
        F.count_if(F.col("output_index") == 0).alias("transfers"),
        F.count("*").alias("outputs"),
        F.count_if(F.isnull("amount_usd")).alias("unpriced_outputs"),
        F.count_distinct("sender").alias("senders"),
        F.count_distinct("receiver").alias("receivers"),
        F.sum("amount").alias("amount"),
        F.sum("amount_usd").alias("amount_usd"),
    )
    return daily_totals.withColumn(
        "amount_7d", F.sum("amount").over(trailing_days_window("effective_date", 7))
    )


def compute_daily_fees_by_provider(summaries: DataFrame) -> DataFrame:
    """Sum each fee type per facilitating validator and day, using per-transfer prices for USD."""
    fees_usd = F.col("fees").cast("double") * F.col("amulet_price").cast("double")
    return (
        summaries.withColumn("fees", transfer_fees())
        .groupBy("provider", _effective_date())
        .agg(
            F.count("*").alias("transfers"),
            sum_or_zero("total_output_fees").alias("output_fees"),
            sum_or_zero("sender_change_fee").alias("sender_change_fees"),
            sum_or_zero("holding_fees").alias("holding_fees"),
            F.sum("fees").alias("total_fees"),
            sum_or_zero(fees_usd).alias("total_fees_usd"),
        )
    )


def find_unbalanced_transfers(events: DataFrame) -> DataFrame:
    """Return transfers with a nonzero `residual`: inputs minus outputs, fees and change."""

    def get_summary_amounts(*fields: str) -> list[Column]:
        return [or_zero(SUMMARY[field].amount()) for field in fields]

    inputs = get_summary_amounts(
        "inputAmuletAmount", "inputAppRewardAmount", "inputValidatorRewardAmount"
    )
    fees = [
        *get_summary_amounts("holdingFees", "senderChangeFee"),
        or_zero(total_output_fees()),
    ]
    paid_out = array_sum(OUTPUTS.each(lambda output: output["amount"].amount()))
    transfer_totals = filter_exercise_events(events, TRANSFER_CHOICE).select(
        "event_id",
        "migration_id",
        "effective_at",
        TRANSFER["sender"].text().alias("sender"),
        add(*inputs).alias("value_in"),
        or_zero(paid_out).alias("paid_out"),
        add(*fees).alias("fees"),
        or_zero(SUMMARY["senderChangeAmount"].amount()).alias("sender_change"),
    )
    residual = add(
        F.col("value_in"), *map(F.negative, ("paid_out", "fees", "sender_change"))
    )
    return (
        keep_latest_version(transfer_totals)
        .drop("migration_id")
        .withColumn("residual", residual)
        .filter("residual <> 0")
    )


def compute_daily_exchange_flows(flows: DataFrame) -> DataFrame:
    """Aggregate inflow, outflow and net flow per exchange and day.

    An inter-exchange transfer counts for both the sending and the receiving exchange.
    """
    sending_exchange = "if(direction IN ('withdrawal', 'inter_exchange_transfer'), exchange_name, NULL)"
    receiving_exchange = "if(direction = 'deposit', exchange_name, inter_exchange_transfer_receiving_exchange)"
    legs = flows.selectExpr(
        "effective_at",
        "amount",
        "amount_usd",
        f"stack(2, {receiving_exchange}, true, {sending_exchange}, false) AS (exchange_name, is_inflow)",
    )
    daily_flows = (
        legs.filter("exchange_name IS NOT NULL")
        .groupBy("exchange_name", _effective_date())
        .agg(
            F.expr("sum(if(is_inflow, amount, 0)) AS inflow"),
            F.expr("sum(if(is_inflow, 0, amount)) AS outflow"),
            F.expr("sum(if(is_inflow, amount, -amount)) AS net_flow"),
            sum_or_zero(F.expr("if(is_inflow, amount_usd, -amount_usd)")).alias(
                "net_flow_usd"
            ),
            F.count_if(F.isnull("amount_usd")).alias("unpriced_flows"),
        )
    )
    cumulative_window = Window.partitionBy("exchange_name").orderBy("effective_date")
    return daily_flows.withColumn(
        "cumulative_net_flow", F.sum("net_flow").over(cumulative_window)
    )


def value_at_asof_price(outputs: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """As-of join transfer outputs to the latest positive price, adding USD value and price age."""
    valid_prices = hourly_prices.filter("price > 0").select("price_hour", "price")
    age_seconds = whole_seconds_between(F.col("price_hour"), F.col("effective_at"))
    return as_of_join(outputs, "effective_at", valid_prices, "price_hour").select(
        "event_id",
        "output_index",
        "effective_at",
        "amount",
        "price_hour",
        "price",
        F.floor(age_seconds / 60).alias("price_age_minutes"),
        usd_value(F.col("amount"), F.col("price")).alias("amount_usd"),
    )
