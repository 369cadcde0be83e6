"""Validator fact tables: liveness, rewards, onboarding and offboarding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import add
from ledgerloom.functions.json_values import DOCUMENT
from ledgerloom.models.events import (
    CHOICE_ARGUMENT,
    META,
    EXERCISE_RESULT,
    value_by_choice,
    build_event_fact,
    filter_exercise_events,
    payload_may_contain,
    build_event_fact_with_load_times,
    top_level_columns,
)
from ledgerloom.models.transfers import CONTEXT, SUMMARY, TRANSFER, TRANSFER_CHOICE
from ledgerloom.network import BURNED_KEY, VALIDATOR_REWARDS_KEY

# The source choices for each table, mapped to their published type.
LIVENESS_TYPES = {
    "ValidatorLicense_ReportActive": "super_validator",
    "ValidatorLicense_RecordValidatorLivenessActivity": "validator",
}
ONBOARDING_TYPES = {
    "DsoRules_OnboardValidator": "validator",
    "DsoRules_ConfirmSvOnboarding": "super_validator",
}
EXPIRATION_TYPES = {
    "DsoRules_ExpireSvOnboardingRequest": "dso_initiated",
    "SvOnboardingRequest_Expire": "contract_consumed",
}
REQUEST_CHOICE = "DsoRules_StartSvOnboarding"
OFFBOARDING_CHOICE = "DsoRules_OffboardSv"

REPORTER = DOCUMENT["acting_parties"][0]

# Payload fields stored as JSON in the reward table.
REWARD_DETAILS = {
    "validator_rights": CONTEXT["validatorRights"],
    "issuing_mining_rounds": CONTEXT["issuingMiningRounds"],
    "all_meta_values": META,
    "transfer_summary": SUMMARY,
}


def _exercise_context_columns() -> list[Column | str]:
    return [
        *top_level_columns(
            "acting_parties", "child_event_ids", "consuming", "event_type"
        ),
        "contract_id",
        *top_level_columns("package_name", "template_id", "interface_id"),
    ]


def liveness_reports(events: DataFrame) -> DataFrame:
    """Return one row per validator liveness report."""
    return build_event_fact(
        filter_exercise_events(events, *LIVENESS_TYPES),
        "fact_validator_activity_id",
        "choice",
        REPORTER.text().alias("validator_party"),
        value_by_choice(LIVENESS_TYPES).alias("validator_type"),
        CHOICE_ARGUMENT["openRoundCid"].text().alias("open_round_cid"),
        CHOICE_ARGUMENT["closedRoundCid"].text().alias("closed_round_cid"),
        EXERCISE_RESULT["couponCid"].text().alias("coupon_cid"),
        EXERCISE_RESULT["licenseCid"].text().alias("license_cid"),
        "contract_id",
        *top_level_columns("template_id"),
    )


def reward_claims(events: DataFrame) -> DataFrame:
    """Return one row per transfer with validator reward metadata, even if the amount is missing."""
    reward = META[VALIDATOR_REWARDS_KEY]
    burned = META[BURNED_KEY]
    transfers = filter_exercise_events(events, TRANSFER_CHOICE).filter(
        payload_may_contain(VALIDATOR_REWARDS_KEY)
    )
    return build_event_fact(
        transfers.filter(reward.is_present()),
        "fact_validator_reward_id",
        "choice",
        *top_level_columns("acting_parties"),
        CONTEXT["issuingMiningRounds"][0][0]["number"].integer().alias("mining_round"),
        TRANSFER["sender"].text().alias("validator_party"),
        reward.amount().alias("reward_amount"),
        burned.amount().alias("burned_amount"),
        add(reward.amount(), -burned.amount()).alias("net_reward_amount"),
        EXERCISE_RESULT["round"]["number"].integer().alias("round_number"),
        "contract_id",
        *(value.json().alias(name) for name, value in REWARD_DETAILS.items()),
    )


def onboarding_requests(events: DataFrame) -> DataFrame:
    """Return one row per super validator onboarding request."""
    return build_event_fact_with_load_times(
        filter_exercise_events(events, REQUEST_CHOICE),
        "fact_sv_onboarding_request_id",
        "choice",
        CHOICE_ARGUMENT["candidateName"].text().alias("candidate_name"),
        CHOICE_ARGUMENT["candidateParticipantId"]
        .text()
        .alias("candidate_participant_id"),
        CHOICE_ARGUMENT["candidateParty"].text().alias("candidate_party"),
        CHOICE_ARGUMENT["sponsor"].text().alias("sponsor"),
        CHOICE_ARGUMENT["token"].text().alias("onboarding_token"),
        EXERCISE_RESULT["onboardingRequest"]
        .text()
        .alias("onboarding_request_contract_id"),
        *_exercise_context_columns(),
    )


def onboardings(events: DataFrame) -> DataFrame:
    """Return one row per completed validator or super validator onboarding."""
    validator = CHOICE_ARGUMENT["validator"].text()
    sv_party = CHOICE_ARGUMENT["newSvParty"].text()
    sv_name = CHOICE_ARGUMENT["newSvName"].text()
    return build_event_fact_with_load_times(
        filter_exercise_events(events, *ONBOARDING_TYPES),
        "fact_validator_onboarding_event_id",
        "choice",
        value_by_choice(ONBOARDING_TYPES).alias("onboarding_type"),
        F.coalesce(validator, sv_party).alias("validator_party"),
        F.coalesce(validator, sv_name).alias("validator_name"),
        CHOICE_ARGUMENT["contactPoint"].text().alias("contact_point"),
        CHOICE_ARGUMENT["sponsor"].text().alias("sponsor"),
        CHOICE_ARGUMENT["version"].text().alias("version"),
        EXERCISE_RESULT["validatorLicense"].text().alias("validator_license"),
        CHOICE_ARGUMENT["newParticipantId"].text().alias("sv_participant_id"),
        sv_party.alias("sv_party"),
        sv_name.alias("sv_name"),
        CHOICE_ARGUMENT["newSvRewardWeight"].amount().alias("sv_reward_weight"),
        CHOICE_ARGUMENT["reason"].text().alias("sv_onboarding_reason"),
        EXERCISE_RESULT["onboardingConfirmed"].text().alias("sv_onboarding_confirmed"),
        *_exercise_context_columns(),
    )


def request_expirations(events: DataFrame) -> DataFrame:
    """Return one row per DSO-initiated onboarding expiration and one per request it consumed."""
    request_cid = CHOICE_ARGUMENT["cid"].text()
    return build_event_fact(
        filter_exercise_events(events, *EXPIRATION_TYPES),
        "fact_sv_onboarding_expiration_id",
        "choice",
        value_by_choice(EXPIRATION_TYPES).alias("expiration_type"),
        request_cid.alias("expired_request_cid"),
        CHOICE_ARGUMENT["sv"].text().alias("sv_party"),
        F.coalesce(request_cid, "contract_id").alias("onboarding_request_contract_id"),
        EXERCISE_RESULT.text().alias("exercise_result"),
        *_exercise_context_columns(),
    )


def offboardings(events: DataFrame) -> DataFrame:
    """Return one row per super validator offboarding."""
    return build_event_fact(
        filter_exercise_events(events, OFFBOARDING_CHOICE),
        "fact_validator_offboarding_event_id",
        "choice",
        CHOICE_ARGUMENT["sv"].text().alias("offboarded_sv_party"),
        EXERCISE_RESULT["newDsoRules"].text().alias("new_dso_rules_contract_id"),
        *_exercise_context_columns(),
    )
