"""Deduplicate the raw log's repeated deliveries into updates and their events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import DOCUMENT, Json, parse_json, to_integer
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.verbatim import (
    restore_verbatim_json,
    parse_with_wrapped_numbers,
)
from ledgerloom.operators.keyed import (
    broadcast_if_small,
    latest_per_key,
    split_by_bloom_filter,
    union_all,
    semi_join,
)
from ledgerloom.storage.layout import Layout
from ledgerloom.storage.scratch import checkpoint

_UPDATE_KEY = ["update_id", "migration_id"]
_EVENT_KEY = ["event_id", "migration_id"]


def _select_deliveries(raw_updates: DataFrame) -> DataFrame:
    return raw_updates.selectExpr(
        *_UPDATE_KEY, "inserted_timestamp AS loaded_at", "record_time", "update_json"
    )


def latest_deliveries(raw_updates: DataFrame) -> DataFrame:
    """Return the latest delivery for each update and migration, with its JSON parsed.

    Deliveries are ordered by load time. Ties are broken by record time and then JSON text, so the
    result never depends on the row order of the log.
    """
    deliveries = _select_deliveries(raw_updates)
    latest = latest_per_key(
        deliveries, _UPDATE_KEY, ["loaded_at", "record_time", "update_json"]
    )
    return parse_json(latest, "update_json")


def effective_times(raw_updates: DataFrame) -> DataFrame:
    """Return the `effective_at` of every delivery, including superseded ones."""
    effective_at = DOCUMENT["effective_at"].timestamp().alias("effective_at")
    return parse_json(raw_updates, "update_json").select(effective_at)


def _parse_header() -> Column:
    return F.struct(
        DOCUMENT["effective_at"].timestamp().alias("effective_at"),
        DOCUMENT["synchronizer_id"].text().alias("synchronizer_id"),
        DOCUMENT["workflow_id"].text().alias("workflow_id"),
        DOCUMENT["root_event_ids"].texts().alias("root_event_ids"),
        DOCUMENT["events_by_id"].member_names().alias("event_ids"),
    ).alias("header")


def latest_headers_with_counts(raw_updates: DataFrame) -> DataFrame:
    """Return the headers of `latest_deliveries`, with a `deliveries` count and `first_loaded_at`.

    Only headers are shuffled. The full JSON text is compared only for updates whose latest
    deliveries tie on load time and record time but differ in content.
    """
    headers = parse_json(raw_updates, "update_json").select(
        *_UPDATE_KEY,
        F.col("inserted_timestamp").alias("loaded_at"),
        "record_time",
        F.xxhash64("update_json").alias("digest"),
        _parse_header(),
    )
    updates = headers.groupBy(*_UPDATE_KEY).agg(
        F.expr("max(struct(loaded_at, record_time, digest, header)) AS latest"),
        F.expr(
            "~max(struct(loaded_at, record_time, ~digest AS flipped)).flipped AS least_digest"
        ),
        F.count("*").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    updates = checkpoint(updates).select("*", "latest.*")
    tied = updates.filter("digest <> least_digest").drop("header")
    tied_deliveries = semi_join(
        raw_updates, broadcast_if_small(tied.select(*_UPDATE_KEY))
    )
    resolved = tied.join(
        latest_deliveries(tied_deliveries).select(*_UPDATE_KEY, _parse_header()),
        _UPDATE_KEY,
    )
    return union_all([updates.filter("digest = least_digest"), resolved]).select(
        *_UPDATE_KEY,
        "record_time",
        "header.*",
        F.array_size("header.event_ids").alias("event_count"),
        "loaded_at",
        "deliveries",
        "first_loaded_at",
    )


def update_headers(raw_updates: DataFrame) -> DataFrame:
    """Return one row per update and migration, with its typed header and event ids."""
    return latest_headers_with_counts(raw_updates).drop("deliveries", "first_loaded_at")


def public_updates(headers: DataFrame) -> DataFrame:
    """Select the published update columns. A replayed update keeps its id in the new migration."""
    return headers.select(
        "update_id",
        "migration_id",
        "record_time",
        "effective_at",
        "synchronizer_id",
        "workflow_id",
        "root_event_ids",
        "event_count",
        surrogate_key("update_id").alias("fact_update_id"),
        F.col("loaded_at").alias("inserted_timestamp"),
        F.col("loaded_at").alias("modified_timestamp"),
    )


def update_events(raw_updates: DataFrame) -> DataFrame:
    """Return one row per event in the latest delivery of each update and migration."""
    return _explode_events(latest_deliveries(raw_updates))


def _explode_events(parsed_deliveries: DataFrame) -> DataFrame:
    updates = parsed_deliveries.withColumns(
        {
            "effective_at": DOCUMENT["effective_at"].timestamp(),
            "root_event_ids": DOCUMENT["root_event_ids"].texts(),
            "wrapped": parse_with_wrapped_numbers("update_json")[
                "events_by_id"
            ].members(),
        }
    )
    events = updates.select(
        "*", F.explode(DOCUMENT["events_by_id"].members()).alias("event_id", "event")
    )
    index_text = F.replace(F.replace("event_id", "update_id"), F.lit(":"))
    is_listed_root = F.array_contains("root_event_ids", F.col("event_id"))
    wrapped_event = F.try_element_at("wrapped", "event_id")
    return events.select(
        "event_id",
        "update_id",
        "migration_id",
        "record_time",
        "effective_at",
        to_integer(index_text).alias("event_index"),
        F.coalesce(is_listed_root, F.lit(False)).alias("is_root_event"),
        Json("event")["choice"].text().alias("choice"),
        Json("event")["contract_id"].text().alias("contract_id"),
        restore_verbatim_json(F.to_json("event"), F.to_json(wrapped_event)).alias(
            "event_json"
        ),
        "loaded_at",
    )


def _align_event_sources(
    log_events: DataFrame, earlier_events: DataFrame
) -> list[DataFrame]:
    """Align raw log events and historical events to the merged event schema."""
    historical_events = earlier_events.withColumn(
        "loaded_at", F.col("modified_timestamp")
    )
    return [
        events.select(
            *log_events.columns,
            F.lit(events is log_events).alias("is_from_raw_log"),
            F.to_date("loaded_at").alias("loaded_date"),
        )
        for events in (log_events, historical_events)
    ]


def merged_events(raw_updates: DataFrame, earlier_events: DataFrame) -> DataFrame:
    """Merge raw log and historical events into one row per event and migration.

    The raw log takes precedence over the historical events that predate it.
    """
    events = union_all(_align_event_sources(update_events(raw_updates), earlier_events))
    return latest_per_key(events, _EVENT_KEY, ["is_from_raw_log", "update_id"])


def _find_duplicate_candidates(
    raw_updates: DataFrame, earlier_events: DataFrame
) -> DataFrame:
    """Return the `_id` of each row that shares an event key or update key with another row.

    Only hashes are shuffled. Hash collisions produce false positives, which are harmless.
    """
    event_ids = F.coalesce(DOCUMENT["events_by_id"].member_names(), F.array())
    event_hashes = F.transform(
        event_ids, lambda event_id: F.xxhash64(event_id, "migration_id")
    )
    key_hash = F.explode(F.array_append(event_hashes, F.col("_id"))).alias("claim")
    log_hashes = checkpoint(
        parse_json(raw_updates, "update_json").select("_id", key_hash)
    )
    historical_hashes = earlier_events.selectExpr("_id AS claim", "true AS is_earlier")
    duplicates = checkpoint(
        union_all([log_hashes, historical_hashes])
        .groupBy("claim")
        .agg(F.count("*").alias("claims"), F.bool_or("is_earlier").alias("is_earlier"))
        .filter("claims > 1")
    )
    delivery_ids = semi_join(
        log_hashes, duplicates.select("claim").hint("shuffle_hash")
    ).select("_id")
    return checkpoint(
        delivery_ids.union(duplicates.filter("is_earlier").select("claim"))
    )


def laid_out_events(
    layout: Layout, raw_updates: DataFrame, earlier_events: DataFrame
) -> DataFrame:
    """Return the rows of `merged_events`, partitioned for writing in `layout`.

    Only duplicate candidates are shuffled for deduplication. Other raw log events are shuffled
    once. Other historical events skip the shuffle if their files are already clustered by date.
    """
    raw_updates = raw_updates.withColumn("_id", F.xxhash64(*_UPDATE_KEY))
    earlier_events = earlier_events.withColumn("_id", F.xxhash64(*_EVENT_KEY))
    candidate_ids = _find_duplicate_candidates(raw_updates, earlier_events)
    candidate_updates, unique_updates = split_by_bloom_filter(
        raw_updates, candidate_ids
    )
    candidate_events, unique_events = split_by_bloom_filter(
        earlier_events, candidate_ids
    )

    log_events = _explode_events(
        parse_json(_select_deliveries(unique_updates), "update_json")
    )
    log_events, historical_events = _align_event_sources(log_events, unique_events)
    events_to_shuffle = union_all(
        [log_events, merged_events(candidate_updates, candidate_events)]
    )
    if layout.is_gathered(earlier_events):
        return union_all(
            [layout.apply(historical_events), layout.gather(events_to_shuffle)]
        )
    return layout.gather(union_all([historical_events, events_to_shuffle]))
