"""Shared helpers for event models, and the public events view.

Source events may be duplicated, and are replayed with a higher `migration_id` when the network
migrates. Models filter to the relevant events and project the columns they need from the payload
before shuffling to deduplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import (
    DOCUMENT,
    Json,
    is_valid_json,
    may_contain,
    parse_json,
)
from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.verbatim import (
    restore_verbatim_json,
    parse_with_wrapped_numbers,
)
from ledgerloom.operators.keyed import (
    is_broadcastable,
    latest_per_key,
    union_all,
    semi_join,
    anti_join,
)
from ledgerloom.storage.scratch import checkpoint

HEADER_COLUMNS = (
    "event_id",
    "update_id",
    "migration_id",
    "record_time",
    "effective_at",
    "event_index",
)
# Load timestamps of an event's first version and of its latest version.
LOAD_TIME_COLUMNS = ("first_loaded_at", "loaded_at")

PAYLOAD_SECTIONS = ("choice_argument", "exercise_result", "create_arguments")
CHOICE_ARGUMENT = DOCUMENT["choice_argument"]
EXERCISE_RESULT = DOCUMENT["exercise_result"]
META = EXERCISE_RESULT["meta"]["values"]
CREATE_ARGUMENTS = DOCUMENT["create_arguments"]

_TOP_LEVEL_TYPES = {
    "event_type": Json.text,
    "template_id": Json.text,
    "package_name": Json.text,
    "interface_id": Json.text,
    "consuming": Json.boolean,
    "created_at": Json.timestamp,
    "acting_parties": Json.texts,
    "signatories": Json.texts,
    "observers": Json.texts,
    "child_event_ids": Json.texts,
}


def top_level_columns(*names: str) -> list[Column]:
    """Extract top-level fields of a parsed event as typed columns with the same names."""
    return [_TOP_LEVEL_TYPES[name](DOCUMENT[name]).alias(name) for name in names]


def parse_events(events: DataFrame) -> DataFrame:
    """Parse each event's JSON payload.

    Required by `CHOICE_ARGUMENT`, `EXERCISE_RESULT`, `CREATE_ARGUMENTS` and `top_level_columns`.
    """
    return parse_json(events, "event_json")


def payload_may_contain(substring: str) -> Column:
    """Return a prefilter that avoids parsing payloads that cannot contain `substring`."""
    return may_contain("event_json", substring)


def filter_exercise_events(events: DataFrame, *choices: str) -> DataFrame:
    """Return the parsed events that exercise one of `choices`."""
    return parse_events(events.filter(F.col("choice").isin(*choices)))


def filter_create_events(events: DataFrame, template_suffix: str) -> DataFrame:
    """Return the parsed contract creation events whose template ID ends in `template_suffix`."""
    candidates = events.filter(
        payload_may_contain(f'{template_suffix}"')
        & payload_may_contain("created_event")
    )
    return parse_events(candidates).filter(
        (DOCUMENT["event_type"].text() == "created_event")
        & DOCUMENT["template_id"].text().endswith(template_suffix)
    )


def value_by_choice(mapping: dict[str, str]) -> Column:
    """Look up the event's choice in `mapping`, returning null if it is missing."""
    literals = [F.lit(text) for pair in mapping.items() for text in pair]
    return F.try_element_at(F.create_map(*literals), F.col("choice"))


def keep_latest_version(df: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, keeping the row with the highest `migration_id`."""
    return latest_per_key(df, ["event_id"], ["migration_id"])


def build_event_fact(
    events: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Return one row per event with the header, `columns` and a surrogate key `id_column`."""
    return keep_latest_version(events.select(*HEADER_COLUMNS, *columns)).withColumn(
        id_column, surrogate_key("event_id")
    )


def build_event_fact_with_load_times(
    events: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Build the same fact table as `build_event_fact`, plus the `LOAD_TIME_COLUMNS`."""
    version = F.struct(
        *HEADER_COLUMNS, *columns, F.col("modified_timestamp").alias("loaded_at")
    )
    return (
        events.select(
            "event_id", "migration_id", "modified_timestamp", version.alias("version")
        )
        .groupBy("event_id")
        .agg(
            F.max_by("version", "migration_id").alias("latest"),
            F.min("modified_timestamp").alias("first_loaded_at"),
        )
        .select(
            "latest.*", "first_loaded_at", surrogate_key("event_id").alias(id_column)
        )
    )


def lifecycle_load_times(start_col: str, end_col: str) -> list[Column]:
    """Derive audit timestamps as the field-wise maximum of two `LOAD_TIME_COLUMNS` structs.

    Both timestamps are null if either struct is null.
    """
    has_both = F.isnotnull(start_col) & F.isnotnull(end_col)
    return [
        F.when(
            has_both, F.greatest(f"{start_col}.{field}", f"{end_col}.{field}")
        ).alias(name)
        for field, name in zip(
            LOAD_TIME_COLUMNS, ("inserted_timestamp", "modified_timestamp")
        )
    ]


def without_copies(events: DataFrame) -> DataFrame:
    """Deduplicate by event and migration, and add `loaded_at` and `loaded_date`.

    If the duplicate keys fit in a broadcast, the payloads of all other events avoid a shuffle.
    Single-file input is always shuffled, which distributes it across the available cores.
    """
    key_cols = ["event_id", "migration_id"]
    events = events.withColumnRenamed("modified_timestamp", "loaded_at")
    events = events.withColumn("loaded_date", F.to_date("loaded_at"))
    if len(events.inputFiles()) > 1:
        duplicate_keys = checkpoint(
            events.groupBy(*key_cols).count().filter("count > 1").select(*key_cols)
        )
        if is_broadcastable(duplicate_keys):
            deduplicated = latest_per_key(
                semi_join(events, F.broadcast(duplicate_keys)), key_cols, ["update_id"]
            )
            return union_all(
                [anti_join(events, F.broadcast(duplicate_keys)), deduplicated]
            )
    return latest_per_key(events, key_cols, ["update_id"])


def public_events(events: DataFrame) -> DataFrame:
    """Build the public view from deduplicated events, with common fields as typed columns."""
    wrapped_payload = F.when(
        is_valid_json(), parse_with_wrapped_numbers("event_json").value()
    )
    parsed_events = parse_events(events).withColumn("wrapped", wrapped_payload)
    wrapped = Json("wrapped")
    return parsed_events.select(
        *HEADER_COLUMNS,
        "is_root_event",
        *top_level_columns("event_type"),
        "choice",
        *top_level_columns("consuming"),
        "contract_id",
        *top_level_columns("template_id", "package_name", "interface_id"),
        *top_level_columns(
            "acting_parties",
            "signatories",
            "observers",
            "child_event_ids",
            "created_at",
        ),
        *(
            restore_verbatim_json(DOCUMENT[name].json(), wrapped[name].json()).alias(
                name
            )
            for name in PAYLOAD_SECTIONS
        ),
        surrogate_key("event_id").alias("fact_event_id"),
        "event_json",
        F.col("loaded_at").alias("inserted_timestamp"),
        F.col("loaded_at").alias("modified_timestamp"),
        F.col("loaded_date").alias("modified_date"),
    )
