"""Streaming aggregates that count each ledger event once, at its highest migration ID."""

from abc import abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import or_zero
from ledgerloom.functions.times import epoch_seconds, truncate_to_hour
from ledgerloom.models.events import filter_exercise_events
from ledgerloom.models.transfers import (
    OUTPUTS,
    TRANSFER,
    TRANSFER_CHOICE,
    extract_balance_change_lists,
    explode_balance_changes,
)
from ledgerloom.models.validators import LIVENESS_TYPES, REPORTER
from ledgerloom.operators.keyed import union_all, anti_join
from ledgerloom.storage.layout import Layout
from ledgerloom.storage.table import Table
from ledgerloom.streaming.job import EventStreamJob, batch_watermark, is_batch_committed

SESSION_GAP = timedelta(minutes=30)

_EVENT_VERSION_COLUMNS = ("event_id", "migration_id", "effective_at")


class EventTotals(EventStreamJob):
    """Merges each micro-batch's new events into the stored aggregates of their partitions.

    Aggregates such as maxima and sessions do not support retraction, so per-event contributions
    are also stored, with the same partitioning as the result. They are read only when a replay
    changes an already aggregated event, to recompute that event's partitions.
    """

    group: ClassVar[tuple[str, ...]]

    @abstractmethod
    def parts(self, extracted_events: DataFrame) -> DataFrame:
        """Return each event's contributions as rows with `event_id` and the result columns."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates, which may be per-event contributions or earlier totals."""

    def open_result(self) -> Table:
        return self.warehouse.bucketed_table(self.own("result"), self.group[0])

    def revise(self, added: DataFrame, retracted: DataFrame, batch_id: int) -> None:
        layout = self.result.layout
        watermark = batch_watermark(batch_id)
        parts_table = self.warehouse.table(self.own("parts"), layout)
        new_parts = layout.apply(self.parts(added))
        to_recompute = layout.partitions_of(self.parts(retracted))
        to_increment = layout.partitions_of(new_parts) - to_recompute
        if not self.result.exists:
            parts_table.overwrite(new_parts, watermark)
            self.result.overwrite(self.combine(new_parts), watermark)
            return

        if not is_batch_committed(parts_table, batch_id):
            retained = anti_join(
                parts_table.read(to_recompute), retracted.select("event_id")
            )
            parts_table.replace_partitions(
                to_recompute, union_all([retained, new_parts]), watermark
            )
        increments = new_parts.filter(~layout.partition_name().isin(*to_recompute))
        partials = union_all(
            [parts_table.read(to_recompute), self.result.read(to_increment), increments]
        )
        self.result.replace_partitions(
            to_recompute | to_increment, self.combine(partials), watermark
        )


class HourlyVolume(EventTotals):
    """Maintains the transfer volume per hour and provider."""

    name = "hourly_volume"
    group = ("window_start", "provider")

    def open_result(self) -> Table:
        date_layout = Layout(("window_date",), date_of="window_start")
        return self.warehouse.table(self.own("result"), date_layout)

    def extract(self, events: DataFrame) -> DataFrame:
        return filter_exercise_events(events, TRANSFER_CHOICE).select(
            *_EVENT_VERSION_COLUMNS,
            TRANSFER["provider"].text().alias("provider"),
            OUTPUTS.each(lambda output: or_zero(output["amount"].amount())).alias(
                "amounts"
            ),
        )

    def parts(self, extracted_events: DataFrame) -> DataFrame:
        return extracted_events.select(
            "*", F.posexplode("amounts").alias("output_index", "amount")
        ).select(
            "event_id",
            truncate_to_hour("effective_at").alias("window_start"),
            "provider",
            F.expr("int(output_index = 0) AS transfers"),
            F.lit(1).alias("outputs"),
            "amount",
            F.col("amount").alias("max_amount"),
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self.group).agg(
            *(F.sum(name).alias(name) for name in ("transfers", "outputs", "amount")),
            F.max("max_amount").alias("max_amount"),
        )


class PartyBalances(EventTotals):
    """Maintains the net balance change per party."""

    name = "party_balances"
    group = ("party",)

    def extract(self, events: DataFrame) -> DataFrame:
        return extract_balance_change_lists(events).select(
            *_EVENT_VERSION_COLUMNS, "changes"
        )

    def parts(self, extracted_events: DataFrame) -> DataFrame:
        changes = explode_balance_changes(extracted_events).filter("party IS NOT NULL")
        return changes.selectExpr(
            "event_id",
            "party",
            "1 AS changes",
            "coalesce(change_to_initial_amount, 0) AS net_initial_amount",
            "coalesce(change_to_holding_fees_rate, 0) AS net_fee_rate",
            "effective_at AS first_at",
            "effective_at AS last_at",
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        sum_columns = ("changes", "net_initial_amount", "net_fee_rate")
        return partials.groupBy(*self.group).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )


class ValidatorSessions(EventTotals):
    """Maintains uptime sessions per validator. A late-arriving report can merge two sessions."""

    name = "validator_sessions"
    group = ("validator_party",)

    def extract(self, events: DataFrame) -> DataFrame:
        reports = filter_exercise_events(events, *LIVENESS_TYPES)
        return reports.select(
            *_EVENT_VERSION_COLUMNS, REPORTER.text().alias("validator_party")
        )

    def parts(self, extracted_events: DataFrame) -> DataFrame:
        return extracted_events.filter("validator_party IS NOT NULL").selectExpr(
            "event_id",
            "validator_party",
            "effective_at AS session_start",
            "effective_at AS session_end",
            "1 AS reports",
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        # Intervals starting in the same gap-sized time slot always share a session. Pre-aggregating
        # them caps the window input at 48 rows per day, however often a validator reports.
        slot = F.floor(
            epoch_seconds(F.col("session_start")) / SESSION_GAP.total_seconds()
        )
        slot_sessions = _merge_sessions(partials.withColumn("slot", slot), "slot")

        window = Window.partitionBy("validator_party").orderBy("session_start")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = slot_sessions.withColumn(
            "is_new", F.col("session_start") - previous_end > F.lit(SESSION_GAP)
        ).withColumn("session", F.count_if("is_new").over(window))
        return _merge_sessions(sessionized, "session")


def _merge_sessions(intervals: DataFrame, group_column: str) -> DataFrame:
    return (
        intervals.groupBy("validator_party", group_column)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("reports").alias("reports"),
        )
        .drop(group_column)
    )
