"""The streaming job that tracks open token locks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.models import locks
from ledgerloom.models.events import filter_create_events
from ledgerloom.operators.keyed import union_all, anti_join
from ledgerloom.storage.table import Table
from ledgerloom.streaming.job import EventStreamJob, batch_watermark, is_batch_committed

_CONTRACT_ID_COLUMN = "locked_amulet_contract_id"


class OpenLocks(EventStreamJob):
    """Track unreleased locks, handling releases that arrive before their lock.

    The open locks and releases tables are both bucketed by contract ID.
    """

    name = "open_locks"

    def open_result(self) -> Table:
        return self.warehouse.bucketed_table(self.own("result"), _CONTRACT_ID_COLUMN)

    def extract(self, events_df: DataFrame) -> DataFrame:
        created_df = filter_create_events(events_df, locks.LOCK_TEMPLATE).select(
            F.expr("named_struct('is_release', false, 'id', event_id) AS event_id"),
            "migration_id",
            F.col("event_id").alias("lock_event_id"),
            F.col("contract_id").alias(_CONTRACT_ID_COLUMN),
            locks.LOCK_OWNER.text().alias("amulet_owner"),
            locks.LOCKED_AMOUNT.amount().alias("locked_amount"),
            F.col("effective_at").alias("locked_at"),
            locks.LOCK_EXPIRY.timestamp().alias("lock_expires_at"),
        )
        # Replays never retract a release, so releases are deduplicated by contract ID.
        released_df = events_df.filter(
            F.col("choice").isin(*locks.UNLOCK_ACTIONS)
        ).selectExpr(
            "named_struct('is_release', true, 'id', contract_id) AS event_id",
            f"contract_id AS {_CONTRACT_ID_COLUMN}",
        )
        return union_all([created_df, released_df])

    def revise(
        self, added_df: DataFrame, retracted_df: DataFrame, batch_id: int
    ) -> None:
        new_releases_df = added_df.filter("event_id.is_release").select(
            _CONTRACT_ID_COLUMN
        )
        releases_table = self.warehouse.bucketed_table(
            self.own("releases"), _CONTRACT_ID_COLUMN
        )
        if not is_batch_committed(releases_table, batch_id):
            releases_table.append(new_releases_df, batch_watermark(batch_id))

        new_locks_df = added_df.filter("NOT event_id.is_release").drop("event_id")
        released_df = releases_table.read(
            releases_table.partitions_of(new_locks_df)
        ).select(_CONTRACT_ID_COLUMN)
        open_locks_df = anti_join(new_locks_df, released_df)
        affected_partitions = self.result.partitions_of(added_df, retracted_df)
        if self.result.exists:
            existing_df = self.result.read(affected_partitions).select(
                *new_locks_df.columns
            )
            retained_df = anti_join(existing_df, retracted_df.select("lock_event_id"))
            open_locks_df = union_all(
                [anti_join(retained_df, new_releases_df), open_locks_df]
            )
        self.result.replace_partitions(
            affected_partitions, open_locks_df, batch_watermark(batch_id)
        )
