"""Event lineage: contract histories, per-update event trees and token spending chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import or_zero
from ledgerloom.functions.json_values import Json
from ledgerloom.functions.times import whole_seconds_between
from ledgerloom.models.events import (
    HEADER_COLUMNS,
    EXERCISE_RESULT,
    filter_exercise_events,
    keep_latest_version,
    payload_may_contain,
    parse_events,
    top_level_columns,
)
from ledgerloom.models.transfers import TRANSFER, TRANSFER_CHOICE
from ledgerloom.operators.graphs import Forest
from ledgerloom.operators.keyed import latest_per_key, lookup, top_per_key
from ledgerloom.storage.scratch import checkpoint


def build_contract_histories(events: DataFrame) -> DataFrame:
    """Summarize each contract's creation, exercises and archival.

    First and last events are selected with min and max, which support partial aggregation.
    This avoids data skew from the rules contract, a hot key that every transfer exercises.
    """
    contract_events = keep_latest_version(
        parse_events(events).select(
            *HEADER_COLUMNS,
            "contract_id",
            "choice",
            *top_level_columns("event_type", "consuming", "template_id")
        )
    )
    ledger_order = ("effective_at", "update_id", "event_index", "event_id")
    is_creation = F.col("event_type") == "created_event"
    is_exercise = F.col("event_type") == "exercised_event"
    exercise = F.when(is_exercise, F.struct(*ledger_order, "choice"))
    contracts = contract_events.groupBy("contract_id").agg(
        F.min(F.struct(*ledger_order, "template_id")).alias("first_event"),
        F.min(F.when(is_creation, F.struct("effective_at"))).alias("creation"),
        F.min(F.when(F.col("consuming"), exercise)).alias("archival"),
        F.max(exercise).alias("last_exercise"),
        F.count_if(is_exercise).alias("exercises"),
    )
    created_at = F.col("creation.effective_at")
    archived_at = F.col("archival.effective_at")
    status = (
        F.when(F.isnotnull("archival"), "archived")
        .when(F.isnotnull("creation"), "active")
        .otherwise("preexisting")
    )
    return contracts.select(
        "contract_id",
        "first_event.template_id",
        created_at.alias("created_at"),
        archived_at.alias("archived_at"),
        F.col("archival.choice").alias("archiving_choice"),
        "exercises",
        F.col("last_exercise.choice").alias("last_choice"),
        whole_seconds_between(created_at, archived_at).alias("lifetime_seconds"),
        status.alias("status"),
    )


def _find_parent_links(nodes: DataFrame) -> DataFrame:
    """Find each event's parent: the nearest earlier event in its update listing it as a child."""
    candidate_links = nodes.selectExpr(
        "update_id",
        "explode(child_event_ids) AS node",
        "node AS parent",
        "event_index AS parent_index",
    )
    valid_links = candidate_links.join(nodes, ["update_id", "node"]).filter(
        "parent_index < event_index"
    )
    return latest_per_key(valid_links, ["node"], ["parent_index", "parent"]).select(
        "node", "parent"
    )


def build_event_trees(events: DataFrame) -> DataFrame:
    """Compute each event's parent, root event, depth and descendant count."""
    payload_if_parent = F.when(
        payload_may_contain("child_event_ids"), F.col("event_json")
    )
    parsed_events = parse_events(
        events.withColumn("event_json", payload_if_parent)
    ).select(*HEADER_COLUMNS, "choice", *top_level_columns("child_event_ids"))
    nodes = checkpoint(
        keep_latest_version(parsed_events).selectExpr(
            "event_id AS node", "update_id", "event_index", "choice", "child_event_ids"
        )
    )
    forest = Forest(_find_parent_links(nodes))
    return (
        nodes.select("node")
        .join(forest.roots(), "node", "left")
        .join(forest.descendants(), "node", "left")
        .withColumn("top_event_id", F.coalesce("root", "node"))
        .join(
            nodes.selectExpr("node AS top_event_id", "choice AS top_choice"),
            "top_event_id",
        )
        .select(
            F.col("node").alias("event_id"),
            F.col("parent").alias("parent_event_id"),
            "top_event_id",
            "top_choice",
            or_zero("steps").cast("int").alias("depth"),
            or_zero("descendants").alias("descendants"),
        )
    )


def _extract_token_spends(events: DataFrame) -> DataFrame:
    """Extract each transfer's first input token contract and all of its output token contracts."""
    input_amulets = F.filter(
        TRANSFER["inputs"].elements(),
        lambda transfer_input: Json(transfer_input)["tag"].text() == "InputAmulet",
    )
    created_ids = EXERCISE_RESULT["createdAmulets"].each(
        lambda amulet: amulet["value"].text()
    )
    change_id = EXERCISE_RESULT["senderChangeAmulet"].text()
    output_ids = F.array_union(F.coalesce(created_ids, F.array()), F.array(change_id))
    transfers = filter_exercise_events(events, TRANSFER_CHOICE).select(
        "event_id",
        "migration_id",
        TRANSFER["sender"].text().alias("sender"),
        Json(F.get(input_amulets, 0))["value"].text().alias("spent"),
        F.array_compact(output_ids).alias("made"),
    )
    return keep_latest_version(transfers).selectExpr(
        "event_id AS node", "sender", "spent", "made"
    )


def build_spending_chains(events: DataFrame) -> DataFrame:
    """Link each transfer to the transfer that produced its input token and to the chain origin."""
    transfers = checkpoint(_extract_token_spends(events))
    # Two producers per contract are enough to find the smallest ID other than the spender's own.
    producers = transfers.selectExpr("explode(made) AS spent", "node AS parent")
    candidate_parents = top_per_key(producers, ["spent"], ["parent"], 2, "maker_rank")
    parent_links = (
        lookup(transfers, candidate_parents, "spent", how="inner")
        .filter("parent <> node")
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    origins = transfers.selectExpr("node AS origin_event_id", "sender AS origin_sender")
    return (
        transfers.select("node")
        .join(Forest(parent_links).roots(), "node", "left")
        .withColumn("origin_event_id", F.expr("if(parent IS NULL, node, root)"))
        .join(origins, "origin_event_id", "left")
        .selectExpr(
            "node AS event_id",
            "parent AS previous_event_id",
            "origin_event_id",
            "origin_sender",
            "if(parent IS NULL, 0, steps) AS hops",
        )
    )
