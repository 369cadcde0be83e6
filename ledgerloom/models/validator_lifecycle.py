"""Validator lifecycle, from request through onboarding to expiration or offboarding."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import surrogate_key
from ledgerloom.functions.times import timestamp_literal
from ledgerloom.models.events import lifecycle_load_times
from ledgerloom.operators.keyed import (
    first_per_key,
    join_on_key,
    lookup,
    lookup_many,
    union_all,
)
from ledgerloom.storage.scratch import checkpoint

_ONBOARDING_JOIN_KEY = ["party", "contract_id"]
_VALIDATOR_COLUMNS = ["validator_party", "validator_name"]


def _build_applications(requests: DataFrame, onboardings: DataFrame) -> DataFrame:
    """Join each candidate's first request to its onboardings and add onboardings with no request.

    An onboarding that matches only a later request is dropped along with that request. Requests
    are deduplicated before the join to avoid fan-out for candidates with many requests.
    """
    request_events = requests.selectExpr(
        "candidate_party AS party",
        "contract_id",
        "event_id AS request_event_id",
        "if(candidate_party IS NULL, event_id, NULL) AS anonymous_request",
        "effective_at AS request_created_at",
        "sponsor AS request_sponsor",
        "candidate_name",
        "onboarding_request_contract_id",
        "struct(first_loaded_at, loaded_at) AS request_loads",
    )
    onboarding_events = onboardings.selectExpr(
        "validator_party AS party",
        "contract_id",
        "event_id AS onboarding_event_id",
        "effective_at AS onboarded_at",
        "sponsor AS onboarding_sponsor",
        "validator_name",
        "onboarding_type",
        "contact_point",
        "version",
        "validator_license",
        "sv_party",
        "sv_reward_weight",
        "sv_onboarding_confirmed",
        "struct(first_loaded_at, loaded_at) AS onboarding_loads",
    )
    first_requests = first_per_key(
        request_events,
        ["party", "anonymous_request"],
        [F.asc_nulls_last("request_created_at"), "request_event_id"],
    )
    unmatched_onboardings = lookup(
        onboarding_events,
        request_events.select(*_ONBOARDING_JOIN_KEY).distinct(),
        *_ONBOARDING_JOIN_KEY,
        how="left_anti",
    )
    joined_requests = lookup_many(
        first_requests, onboarding_events, *_ONBOARDING_JOIN_KEY
    )
    return union_all([joined_requests, unmatched_onboardings]).withColumns(
        {
            "validator_party": F.coalesce("sv_party", "party"),
            "validator_name": F.coalesce("validator_name", "candidate_name"),
            "validator_type": F.coalesce("onboarding_type", F.lit("super_validator")),
            "onboarding_request_contract_id": F.coalesce(
                "onboarding_request_contract_id", "sv_onboarding_confirmed"
            ),
        }
    )


def _with_expirations_and_offboardings(
    applications: DataFrame, expirations: DataFrame, offboardings: DataFrame
) -> DataFrame:
    expiration_events = expirations.filter(
        "expiration_type = 'dso_initiated'"
    ).selectExpr(
        "onboarding_request_contract_id",
        "event_id AS expiration_event_id",
        "effective_at AS expired_at",
        "choice AS expiration_choice",
        "expiration_type",
    )
    offboarding_events = offboardings.selectExpr(
        "offboarded_sv_party AS validator_party",
        "event_id AS offboarding_event_id",
        "effective_at AS offboarded_at",
    )
    last_event_at = F.greatest(
        "request_created_at", "onboarded_at", "expired_at", "offboarded_at"
    )
    with_expirations = lookup_many(
        applications, expiration_events, "onboarding_request_contract_id"
    )
    return lookup_many(
        with_expirations, offboarding_events, "validator_party"
    ).withColumn("most_recent_timestamp", last_event_at)


def onboarding_lifecycle(
    requests: DataFrame,
    onboardings: DataFrame,
    expirations: DataFrame,
    offboardings: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per application and terminal event, with its status and durations at `as_of`.

    A row is current if it is active or has the latest timestamp for its validator party and name.
    """
    applications = _build_applications(requests, onboardings)
    lifecycles = checkpoint(
        _with_expirations_and_offboardings(applications, expirations, offboardings)
    )
    latest = lifecycles.groupBy(*_VALIDATOR_COLUMNS).agg(
        F.max("most_recent_timestamp").alias("latest")
    )
    status = (
        F.when(F.isnotnull("offboarding_event_id"), "offboarded")
        .when(F.isnotnull("onboarding_event_id"), "active")
        .when(F.isnotnull("expiration_event_id"), "request_expired")
        .otherwise("request_pending")
    )
    is_active = status == "active"
    is_latest = F.col("most_recent_timestamp").eqNullSafe(F.col("latest"))
    return join_on_key(lifecycles, latest, _VALIDATOR_COLUMNS, "left").select(
        "request_event_id",
        "onboarding_event_id",
        "expiration_event_id",
        "offboarding_event_id",
        *_VALIDATOR_COLUMNS,
        "validator_type",
        "onboarding_request_contract_id",
        "request_created_at",
        "request_sponsor",
        "onboarded_at",
        "contact_point",
        "onboarding_sponsor",
        "version",
        "validator_license",
        "sv_reward_weight",
        "expired_at",
        "expiration_type",
        "offboarded_at",
        status.alias("validator_status"),
        F.datediff("onboarded_at", "request_created_at").alias(
            "days_from_request_to_onboarding"
        ),
        F.datediff("offboarded_at", "onboarded_at").alias(
            "days_active_before_offboarding"
        ),
        F.when(is_active, F.datediff(timestamp_literal(as_of), "onboarded_at")).alias(
            "days_active_current"
        ),
        "most_recent_timestamp",
        (is_active | is_latest).alias("is_current"),
        "expiration_choice",
        surrogate_key("validator_party").alias("ez_validator_onboarding_lifecycle_id"),
        *lifecycle_load_times("request_loads", "onboarding_loads"),
    )
