"""Address labels and the exchange flows derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.network import on_chain
from ledgerloom.operators.keyed import latest_per_key, lookup

EXCHANGE_TYPE = "cex"


def get_deleted_addresses(address_labels: DataFrame) -> DataFrame:
    """Return the addresses with a tombstone on this chain, even if they have a newer label."""
    return on_chain(address_labels).filter("is_deleted").select("address").distinct()


def current_labels(address_labels: DataFrame) -> DataFrame:
    """Return the latest label for each address that has no tombstone."""
    precedence_cols = ["is_deleted", "modified_timestamp", "labels_combined_id"]
    return (
        latest_per_key(on_chain(address_labels), ["address"], precedence_cols)
        .filter("NOT is_deleted")
        .select(
            "address",
            "blockchain",
            "creator",
            "label_type",
            "label_subtype",
            F.col("project_name").alias("label"),
            "address_name",
            F.col("labels_combined_id").alias("dim_labels_id"),
            "inserted_timestamp",
            "modified_timestamp",
        )
    )


def with_exchange_labels(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `<side>_is_exchange` flag and a `<side>_exchange` name for the sender and receiver."""
    exchanges = labels.filter(F.col("label_type") == EXCHANGE_TYPE)
    for side in ("sender", "receiver"):
        exchange_lookup = exchanges.selectExpr(
            f"address AS {side}",
            f"label AS {side}_exchange",
            f"true AS {side}_is_exchange",
        )
        transfers = lookup(transfers, exchange_lookup, side)
    return transfers.fillna(False, ["sender_is_exchange", "receiver_is_exchange"])


def exchange_flows(priced_transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the transfers into, out of, within and between exchanges.

    `direction` is null for a transfer between two exchange addresses if either name is null.
    """
    sender_exchange = F.col("sender_exchange")
    receiver_exchange = F.col("receiver_exchange")
    direction = (
        F.when(~F.col("receiver_is_exchange"), "withdrawal")
        .when(~F.col("sender_is_exchange"), "deposit")
        .when(sender_exchange == receiver_exchange, "internal_transfer")
        .when(sender_exchange != receiver_exchange, "inter_exchange_transfer")
    )
    inter_exchange_receiver = F.when(
        sender_exchange != receiver_exchange, receiver_exchange
    )
    return (
        with_exchange_labels(priced_transfers, labels)
        .filter("sender_is_exchange OR receiver_is_exchange")
        .select(
            *priced_transfers.columns,
            F.coalesce(sender_exchange, receiver_exchange).alias("exchange_name"),
            direction.alias("direction"),
            inter_exchange_receiver.alias("inter_exchange_transfer_receiving_exchange"),
        )
    )
