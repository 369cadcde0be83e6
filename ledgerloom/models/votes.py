"""Governance: proposals, ballots and results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import Json
from ledgerloom.models.events import (
    CHOICE_ARGUMENT,
    CREATE_ARGUMENTS,
    HEADER_COLUMNS,
    EXERCISE_RESULT,
    build_event_fact,
    filter_exercise_events,
    keep_latest_version,
    payload_may_contain,
    parse_events,
    top_level_columns,
)
from ledgerloom.operators.keyed import first_per_key, lookup

PROPOSE_CHOICE = "DsoRules_RequestVote"
CAST_CHOICE = "DsoRules_CastVote"
CLOSE_CHOICE = "DsoRules_CloseVoteRequest"


def _proposal_columns(proposal: Json) -> list[Column]:
    """Extract a proposal's action and reason. Open and closed proposals share this schema."""
    action = proposal["action"]
    dso_action = action["value"]["dsoAction"]
    rules_action = action["value"]["amuletRulesAction"]
    return [
        action["tag"].text().alias("action"),
        dso_action["tag"].text().alias("dso_action"),
        dso_action["value"].json().alias("dso_action_value"),
        rules_action["tag"].text().alias("amulet_rules_action"),
        rules_action["value"].json().alias("amulet_rules_value"),
        proposal["reason"]["body"].text().alias("reason_body"),
        proposal["reason"]["url"].text().alias("reason_url"),
    ]


def vote_requests(events: DataFrame) -> DataFrame:
    """Return one row per proposal."""
    return build_event_fact(
        filter_exercise_events(events, PROPOSE_CHOICE),
        "fact_vote_request_id",
        "choice",
        *top_level_columns("acting_parties"),
        CHOICE_ARGUMENT["requester"].text().alias("requester"),
        CHOICE_ARGUMENT["targetEffectiveAt"].timestamp().alias("target_effective_at"),
        CHOICE_ARGUMENT["voteRequestTimeout"]["microseconds"]
        .integer()
        .alias("vote_timeout_microseconds"),
        *_proposal_columns(CHOICE_ARGUMENT),
        EXERCISE_RESULT["voteRequest"].text().alias("vote_request_cid"),
        "contract_id",
    )


def _parse_vote(vote: Json) -> Column:
    return F.struct(
        vote["sv"].text().alias("sv"),
        vote["accept"].boolean().alias("accept"),
        vote["optCastAt"].timestamp().alias("opt_cast_at"),
        vote["reason"].json().alias("reason"),
    )


def _vote_child_events(events: DataFrame) -> DataFrame:
    """Return one vote child event per update, normally the new version of the proposal contract."""
    is_vote = F.col("choice").isin(CAST_CHOICE, PROPOSE_CHOICE)
    child_events = events.filter(
        ~F.col("is_root_event") & (is_vote | payload_may_contain("trackingCid"))
    )
    candidates = (
        parse_events(child_events)
        .filter(is_vote | CREATE_ARGUMENTS["trackingCid"].is_present())
        .select(
            *HEADER_COLUMNS,
            CREATE_ARGUMENTS["trackingCid"].text().alias("tracked_cid"),
            _parse_vote(CREATE_ARGUMENTS["votes"][0][1]).alias("opening_ballot"),
        )
    )
    order_by = [F.desc("migration_id"), F.asc_nulls_last("event_index"), "event_id"]
    return first_per_key(candidates, ["update_id"], order_by).select(
        "update_id", "tracked_cid", "opening_ballot"
    )


def ballots(events: DataFrame) -> DataFrame:
    """Return one row per ballot, including the proposer's implicit opening ballot.

    Every vote replaces the proposal's contract, so `request_cid` changes from ballot to ballot.
    `tracking_cid` is the id of the first version and is a stable key across a proposal's ballots.
    """
    votes = build_event_fact(
        filter_exercise_events(
            events.filter("is_root_event"), CAST_CHOICE, PROPOSE_CHOICE
        ),
        "fact_vote_id",
        "choice",
        "contract_id",
        CHOICE_ARGUMENT["requestCid"].text().alias("voted_cid"),
        _parse_vote(CHOICE_ARGUMENT["vote"]).alias("cast_ballot"),
        EXERCISE_RESULT["voteRequest"].text().alias("vote_request_cid"),
    )

    def select_by_choice(cast_column: str, proposal_column: str) -> Column:
        is_cast = F.col("choice") == CAST_CHOICE
        return F.when(is_cast, F.col(cast_column)).otherwise(F.col(proposal_column))

    return (
        lookup(votes, _vote_child_events(events), "update_id")
        .withColumn("ballot", select_by_choice("cast_ballot", "opening_ballot"))
        .select(
            *HEADER_COLUMNS,
            "choice",
            select_by_choice("voted_cid", "vote_request_cid").alias("request_cid"),
            select_by_choice("tracked_cid", "vote_request_cid").alias("tracking_cid"),
            "ballot.*",
            "contract_id",
            "vote_request_cid",
            "fact_vote_id",
        )
    )


def _extract_voters(votes: Json, accept: bool) -> Column:
    return F.array_compact(
        votes.each(
            lambda pair: F.when(pair[1]["accept"].boolean() == accept, pair[0].text())
        )
    )


def vote_results(events: DataFrame) -> DataFrame:
    """Return one row per closed proposal, with its outcome, voter lists and vote counts."""
    proposal = EXERCISE_RESULT["request"]
    outcome = EXERCISE_RESULT["outcome"]
    accept_voters = F.coalesce(
        _extract_voters(proposal["votes"], accept=True), F.array()
    )
    reject_voters = F.coalesce(
        _extract_voters(proposal["votes"], accept=False), F.array()
    )
    return build_event_fact(
        filter_exercise_events(events, CLOSE_CHOICE),
        "fact_vote_result_id",
        "choice",
        *top_level_columns("acting_parties"),
        CHOICE_ARGUMENT["requestCid"].text().alias("request_cid"),
        CHOICE_ARGUMENT["amuletRulesCid"].text().alias("amulet_rules_cid"),
        CHOICE_ARGUMENT["sv"].text().alias("closing_sv"),
        outcome["tag"].text().alias("outcome"),
        outcome["value"]["effectiveAt"].timestamp().alias("outcome_effective_at"),
        EXERCISE_RESULT["completedAt"].timestamp().alias("completed_at"),
        accept_voters.alias("accepted_svs"),
        reject_voters.alias("rejected_svs"),
        EXERCISE_RESULT["abstainingSvs"].texts().alias("abstaining_svs"),
        EXERCISE_RESULT["offboardedVoters"].texts().alias("offboarded_voters"),
        proposal["trackingCid"].text().alias("tracking_cid"),
        proposal["requester"].text().alias("requester"),
        proposal["targetEffectiveAt"].timestamp().alias("target_effective_at"),
        proposal["voteBefore"].timestamp().alias("vote_before"),
        *_proposal_columns(proposal),
        proposal["votes"].length().alias("total_votes_cast"),
        EXERCISE_RESULT["abstainingSvs"].length().alias("abstaining_count"),
        EXERCISE_RESULT["offboardedVoters"].length().alias("offboarded_count"),
        F.array_size(accept_voters).alias("accept_votes"),
        F.array_size(reject_voters).alias("reject_votes"),
        "contract_id",
    )


def closing_ballots(events: DataFrame) -> DataFrame:
    """Return one row per ballot of each closed proposal, or one null ballot if it has none."""
    close_events = filter_exercise_events(events, CLOSE_CHOICE).select(
        *HEADER_COLUMNS,
        CHOICE_ARGUMENT["requestCid"].text().alias("request_cid"),
        EXERCISE_RESULT["outcome"]["tag"].text().alias("outcome"),
        EXERCISE_RESULT["request"]["votes"].elements().alias("votes"),
    )
    exploded_votes = keep_latest_version(close_events).select(
        "*", F.posexplode_outer("votes").alias("ballot_index", "pair")
    )
    return exploded_votes.withColumn("ballot", _parse_vote(Json("pair")[1])).select(
        "event_id",
        "effective_at",
        "request_cid",
        "outcome",
        "ballot_index",
        Json("pair")[0].text().alias("sv_name"),
        "ballot.*",
    )
