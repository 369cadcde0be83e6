"""Per-party balance statements, top receivers and interaction summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.events import (
    keep_latest_version,
    parse_events,
    top_level_columns,
)
from ledgerloom.operators.keyed import lookup, top_per_key
from ledgerloom.operators.ordered import running_totals
from ledgerloom.operators.pairs import aggregate_pairs
from ledgerloom.storage.scratch import checkpoint

PARTY_LIST_COLUMNS = ("acting_parties", "signatories", "observers")


def build_party_statements(balance_changes: DataFrame) -> DataFrame:
    """Number each party's balance changes in ledger order and compute running totals."""
    ledger_order = ["effective_at", "update_id", "event_index", "event_id"]
    changes = balance_changes.filter("party IS NOT NULL").select(
        "party",
        *ledger_order,
        "change_to_initial_amount",
        "change_to_holding_fees_rate",
    )
    totals = {
        "entry_no": F.lit(1),
        "running_initial_amount": F.col("change_to_initial_amount"),
        "running_fee_rate": F.col("change_to_holding_fees_rate"),
    }
    return running_totals(changes, ["party"], ledger_order, totals).select(
        "party",
        "event_id",
        "effective_at",
        "entry_no",
        "change_to_initial_amount",
        "running_initial_amount",
        "running_fee_rate",
    )


def get_top_receivers(payments: DataFrame, labels: DataFrame, top_n: int) -> DataFrame:
    """Return each sender's `top_n` receivers by amount, with labels and share of sender volume."""
    pair_totals = checkpoint(
        payments.groupBy("sender", "receiver").agg(
            F.count("*").alias("outputs"), F.sum("amount").alias("amount")
        )
    )
    sender_volumes = pair_totals.groupBy("sender").agg(F.sum("amount").alias("volume"))
    receiver_labels = labels.selectExpr("address AS receiver", "label", "label_type")
    top_receivers = top_per_key(
        pair_totals, ["sender"], [F.desc("amount"), "receiver"], top_n, "receiver_rank"
    )
    return lookup(
        top_receivers.join(sender_volumes, "sender"), receiver_labels, "receiver"
    ).selectExpr(
        "sender",
        "receiver_rank",
        "receiver",
        "outputs",
        "amount",
        "double(amount) / double(volume) AS volume_share",
        "label AS receiver_label",
        "label_type AS receiver_label_type",
    )


def explode_payment_sides(payments: DataFrame) -> DataFrame:
    """Expand each payment into two rows: one for the sender (`is_sent`), one for the receiver."""
    return payments.selectExpr(
        "stack(2, sender, receiver, true, receiver, sender, false) AS (party, partner, is_sent)",
        "amount",
    )


def _tag_parties_with_role(column: str) -> Column:
    """Map an array of parties to (party, role) structs, using the column name as the role."""
    return F.expr(
        f"transform(coalesce({column}, array()), party -> (party, '{column}' AS role))"
    )


def summarize_interactions(events: DataFrame) -> DataFrame:
    """Count the updates each actor shares with each other stakeholder, with first and last times."""
    parsed_events = parse_events(events).select(
        "event_id",
        "migration_id",
        "update_id",
        "effective_at",
        *top_level_columns(*PARTY_LIST_COLUMNS),
    )
    role = F.col("role")
    # Keep events without parties as null-party rows, since they can determine the update timestamp.
    party_roles = checkpoint(
        keep_latest_version(parsed_events)
        .select(
            "update_id",
            "effective_at",
            F.inline_outer(F.concat(*map(_tag_parties_with_role, PARTY_LIST_COLUMNS))),
        )
        .groupBy("update_id", "party")
        .agg(
            F.min("effective_at").alias("effective_at"),
            F.bool_or(role == "acting_parties").alias("acts"),
            F.bool_or(role == "signatories").alias("signs"),
            F.bool_or(role == "observers").alias("observes"),
        )
    )
    update_times = party_roles.groupBy("update_id").agg(
        F.min("effective_at").alias("update_time")
    )
    actors = party_roles.filter("acts").selectExpr("update_id", "party AS actor")
    stakeholders = party_roles.filter("signs OR observes")
    return aggregate_pairs(
        lookup(actors, update_times, "update_id"),
        stakeholders.selectExpr("update_id", "party AS stakeholder", "signs"),
        group="update_id",
        pair=("actor", "stakeholder"),
        keep=F.expr("actor <> stakeholder"),
        aggregates=[
            F.count("*").alias("updates"),
            F.count_if("signs").alias("signed_updates"),
            F.min("update_time").alias("first_at"),
            F.max("update_time").alias("last_at"),
        ],
    )
