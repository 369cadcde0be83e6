"""Validation and profiling of event payloads, for issues that the typed models silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.functions.json_values import DOCUMENT, Json, is_valid_json
from ledgerloom.models.events import (
    PAYLOAD_SECTIONS,
    filter_exercise_events,
    keep_latest_version,
    parse_events,
)
from ledgerloom.models.transfers import OUTPUTS, TRANSFER_CHOICE
from ledgerloom.storage.scratch import checkpoint

# Matches decimal notation whose integer part fits in the amount type.
_AMOUNT_PATTERN = r"\A[+-]?(0*[0-9]{1,28}(\.[0-9]*)?|\.[0-9]+)\z"


def _bad_value_struct(
    output_index: Column, field_name: str, raw_value: Column
) -> Column:
    return F.struct(
        output_index.alias("output_index"),
        F.lit(field_name).alias("member"),
        raw_value.alias("raw_value"),
    )


def _is_invalid_amount(raw_value: Column) -> Column:
    return F.isnull(raw_value.try_cast(AMOUNT_TYPE)) & ~raw_value.rlike(_AMOUNT_PATTERN)


def _invalid_numbers(field_name: str) -> Column:
    values = F.transform(
        OUTPUTS.elements(),
        lambda output, index: _bad_value_struct(
            index, field_name, Json(output)[field_name].text()
        ),
    )
    return F.filter(values, lambda value: _is_invalid_amount(value["raw_value"]))


def transfers_with_invalid_numbers(events: DataFrame) -> DataFrame:
    """Return transfers with malformed JSON or invalid numbers in outputs, listed in `bad_values`.

    Only failing rows carry their payload through the shuffle that deduplicates event versions.
    """
    bad_values = F.when(
        is_valid_json(),
        F.concat(_invalid_numbers("amount"), _invalid_numbers("receiverFeeRatio")),
    ).otherwise(F.array(_bad_value_struct(F.lit(None), "event_json", F.lit(None))))
    has_bad_values = F.array_size("bad_values") > 0
    checked_transfers = (
        filter_exercise_events(events, TRANSFER_CHOICE)
        .select(
            "event_id", "migration_id", bad_values.alias("bad_values"), "event_json"
        )
        .withColumn("event_json", F.when(has_bad_values, F.col("event_json")))
    )
    return keep_latest_version(checked_transfers).filter(has_bad_values)


def _section_null_flags(name: str) -> Column:
    """Build a struct of the section name and a map from each field to whether it is JSON null."""
    null_flags = F.transform_values(
        DOCUMENT[name].members(), lambda _, value: F.is_variant_null(value)
    )
    return F.struct(F.lit(name).alias("section"), null_flags.alias("members"))


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Count populated, JSON null and missing values per event kind, section and field."""
    entity_name = F.substring_index(DOCUMENT["template_id"].text(), ":", -1)
    event_sections = parse_events(events).select(
        "event_id",
        "migration_id",
        "effective_at",
        F.coalesce("choice", entity_name, F.lit("unknown")).alias("kind"),
        F.array(*map(_section_null_flags, PAYLOAD_SECTIONS)).alias("sections"),
    )
    # Append a null sentinel entry to count the section itself, even when it is empty.
    field_counts = checkpoint(
        keep_latest_version(event_sections)
        .select("kind", "effective_at", F.inline("sections"))
        .selectExpr(
            "*", "inline(array_append(map_entries(members), NULL)) AS (member, is_null)"
        )
        .groupBy("kind", "section", "member")
        .agg(
            F.count("*").alias("present"),
            F.count_if("is_null").alias("json_null_count"),
            F.min("effective_at").alias("first_seen"),
            F.max("effective_at").alias("last_seen"),
        )
    )
    section_counts = field_counts.filter("member IS NULL").selectExpr(
        "kind", "section", "present AS events"
    )
    return (
        field_counts.filter("member IS NOT NULL")
        .join(section_counts, ["kind", "section"])
        .selectExpr(
            "kind",
            "section",
            "member",
            "present - json_null_count AS value_count",
            "json_null_count",
            "events - present AS missing_count",
            "first_seen",
            "last_seen",
        )
    )
