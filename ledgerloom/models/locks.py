"""Token lock, unlock and lock lifecycle models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import DOCUMENT
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.models.events import (
    CHOICE_ARGUMENT,
    CREATE_ARGUMENTS,
    HEADER_COLUMNS,
    LOAD_TIME_COLUMNS,
    META,
    EXERCISE_RESULT,
    value_by_choice,
    filter_create_events,
    lifecycle_load_times,
    parse_events,
    build_event_fact_with_load_times,
    top_level_columns,
)
from ledgerloom.network import REASON_KEY, TX_KIND_KEY
from ledgerloom.operators.keyed import (
    first_per_key,
    lookup,
    lookup_many,
    bloom_semi_join,
)

LOCK_TEMPLATE = "LockedAmulet"
LOCKED_AMOUNT = CREATE_ARGUMENTS["amulet"]["amount"]["initialAmount"]
LOCK_OWNER = CREATE_ARGUMENTS["amulet"]["owner"]
LOCK_EXPIRY = CREATE_ARGUMENTS["lock"]["expiresAt"]

# Maps each choice that releases a lock to its `unlock_action` value.
UNLOCK_ACTIONS = {
    "LockedAmulet_Unlock": "unlock",
    "LockedAmulet_OwnerExpireLock": "expire_lock",
}


def amulet_locks(events: DataFrame) -> DataFrame:
    """Return one row per lock creation event."""
    amulet = CREATE_ARGUMENTS["amulet"]
    lock = CREATE_ARGUMENTS["lock"]
    return build_event_fact_with_load_times(
        filter_create_events(events, LOCK_TEMPLATE),
        "fact_lock_id",
        LOCKED_AMOUNT.amount().alias("locked_amount"),
        amulet["amount"]["createdAt"]["number"]
        .integer()
        .alias("amount_created_at_round"),
        amulet["amount"]["ratePerRound"]["rate"].amount().alias("rate_per_round"),
        LOCK_OWNER.text().alias("amulet_owner"),
        lock.json().alias("lock_details"),
        LOCK_EXPIRY.timestamp().alias("lock_expires_at"),
        lock["holders"].texts().alias("lock_holders"),
        F.col("contract_id").alias("locked_amulet_contract_id"),
        *top_level_columns(
            "created_at", "signatories", "observers", "package_name", "template_id"
        ),
    )


def _created_token_contracts(events: DataFrame, update_ids: DataFrame) -> DataFrame:
    """Return the token contracts created in `update_ids`, without parsing other updates."""
    amount = CREATE_ARGUMENTS["amount"]
    amulets = filter_create_events(
        bloom_semi_join(events, update_ids), ":Amulet"
    ).select(
        "event_id",
        "migration_id",
        "update_id",
        F.col("contract_id").alias("unlocked_amulet_cid"),
        F.col("contract_id").alias("created_amulet_contract_id"),
        amount["initialAmount"].amount().alias("unlocked_amount"),
        amount["createdAt"]["number"].integer().alias("created_at_round"),
        amount["ratePerRound"]["rate"].amount().alias("rate_per_round"),
        CREATE_ARGUMENTS["owner"].text().alias("owner"),
        DOCUMENT["created_at"].timestamp().alias("amulet_created_at"),
    )
    return first_per_key(
        amulets,
        ["update_id", "unlocked_amulet_cid"],
        [F.desc("migration_id"), "event_id"],
    ).drop("event_id", "migration_id")


def amulet_unlocks(events: DataFrame) -> DataFrame:
    """Return one row per root unlock event, with the token contract it created in that update."""
    root_events = events.filter(
        F.col("is_root_event") & F.col("choice").isin(*UNLOCK_ACTIONS)
    )
    amulet_summary = EXERCISE_RESULT["amuletSum"]
    unlocks = build_event_fact_with_load_times(
        parse_events(root_events),
        "fact_amulet_unlocks_id",
        "choice",
        CHOICE_ARGUMENT["openRoundCid"].text().alias("open_round_cid"),
        amulet_summary["amulet"].text().alias("unlocked_amulet_cid"),
        amulet_summary["amuletPrice"].amount().alias("amulet_price"),
        amulet_summary["round"]["number"].integer().alias("round_number"),
        META[REASON_KEY].text().alias("unlock_reason"),
        META[TX_KIND_KEY].text().alias("tx_kind"),
        F.col("contract_id").alias("locked_amulet_contract_id"),
        *top_level_columns("acting_parties", "event_type", "consuming"),
    )
    amulets = _created_token_contracts(
        events, root_events.select("update_id").distinct()
    )
    return lookup(unlocks, amulets, "update_id", "unlocked_amulet_cid").select(
        *HEADER_COLUMNS,
        "choice",
        "acting_parties",
        value_by_choice(UNLOCK_ACTIONS).alias("unlock_action"),
        "open_round_cid",
        "unlocked_amulet_cid",
        "amulet_price",
        "round_number",
        "unlock_reason",
        "tx_kind",
        "unlocked_amount",
        "created_at_round",
        "rate_per_round",
        "owner",
        "amulet_created_at",
        "event_type",
        "locked_amulet_contract_id",
        "consuming",
        "created_amulet_contract_id",
        "fact_amulet_unlocks_id",
        *LOAD_TIME_COLUMNS,
    )


def lock_lifecycle(locks: DataFrame, unlocks: DataFrame, as_of: datetime) -> DataFrame:
    """Join each lock to its unlock, if any, and compute its status and age at `as_of`.

    A lock with multiple unlocks produces one row per unlock.
    """
    lock_events = locks.withColumnsRenamed(
        {"event_id": "lock_event_id", "effective_at": "locked_at"}
    )
    lock_events = lock_events.withColumn("lock_loads", F.struct(*LOAD_TIME_COLUMNS))
    unlock_events = unlocks.selectExpr(
        "locked_amulet_contract_id",
        "event_id AS unlock_event_id",
        "effective_at AS unlocked_at",
        "amulet_price AS unlock_amulet_price",
        "round_number AS unlock_round_number",
        "unlocked_amount",
        "unlock_action",
        "unlock_reason",
        "tx_kind",
        "created_amulet_contract_id",
        "struct(first_loaded_at, loaded_at) AS unlock_loads",
    )
    now = timestamp_literal(as_of)
    expiry = F.col("lock_expires_at")
    is_unlocked = F.isnotnull("unlock_event_id")
    status = (
        F.when(is_unlocked, "unlocked")
        .when(expiry < now, "expired")
        .otherwise("locked")
    )
    days_locked = F.when(~is_unlocked & (expiry >= now), F.datediff(now, "locked_at"))
    is_past_expiry = F.coalesce(expiry < F.coalesce("unlocked_at", now), F.lit(False))
    return lookup_many(lock_events, unlock_events, "locked_amulet_contract_id").select(
        "lock_event_id",
        "unlock_event_id",
        "locked_amulet_contract_id",
        "amulet_owner",
        "lock_holders",
        "locked_at",
        "lock_expires_at",
        "unlocked_at",
        "locked_amount",
        "unlocked_amount",
        "amount_created_at_round",
        "rate_per_round",
        "unlock_action",
        "unlock_reason",
        "tx_kind",
        "unlock_amulet_price",
        "unlock_round_number",
        "created_amulet_contract_id",
        status.alias("lock_status"),
        F.datediff("unlocked_at", "locked_at").alias("days_locked_before_unlock"),
        days_locked.alias("days_locked_current"),
        is_past_expiry.alias("was_unlocked_after_expiry"),
        F.coalesce("unlocked_at", "locked_at").alias("most_recent_activity"),
        "created_at",
        "signatories",
        "observers",
        surrogate_key("lock_event_id").alias("ez_amulet_lock_lifecycle_id"),
        *lifecycle_load_times("lock_loads", "unlock_loads"),
    )
