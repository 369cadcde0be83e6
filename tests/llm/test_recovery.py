"""Test that every step returns the same rows after partial shuffle loss, as on executor failure."""

import pytest

from ledgerloom.llm import queries, staging
from ledgerloom.storage.scratch import materialize


def get_shuffle_statuses(spark):
    """Return the MapOutputTracker status of each executed shuffle, keyed by shuffle ID."""
    statuses = spark.sparkContext._jsc.env().mapOutputTracker().shuffleStatuses()
    return dict(spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(statuses))


def recompute_after_shuffle_loss(df):
    """Assert `df` is unchanged after dropping every other map output; return the rerun task count."""
    spark = df.sparkSession
    existing_shuffle_ids = set(get_shuffle_statuses(spark))
    baseline = sorted(map(repr, df.collect()))

    spark_env = spark.sparkContext._jsc.env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    new_statuses = {
        shuffle_id: status
        for shuffle_id, status in get_shuffle_statuses(spark).items()
        if shuffle_id not in existing_shuffle_ids
    }
    for shuffle_id, status in new_statuses.items():
        for map_index in range(0, status.numAvailableMapOutputs(), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    num_remaining_outputs = sum(
        status.numAvailableMapOutputs() for status in new_statuses.values()
    )

    assert sorted(map(repr, df.collect())) == baseline
    return (
        sum(status.numAvailableMapOutputs() for status in new_statuses.values())
        - num_remaining_outputs
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.near_duplicate_groups,
        queries.cross_entropy_scores,
        queries.repeated_passage_removal,
    ],
)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, configure, monkeypatch, sample_dir, query
):
    rerun_counts = []

    def materialize_after_shuffle_loss(df):
        spark.conf.set(staging._SHUFFLE_CLEANUP_CONF, "false")
        rerun_counts.append(recompute_after_shuffle_loss(df))
        return materialize(df)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(staging, "materialize", materialize_after_shuffle_loss)
    rerun_counts.append(recompute_after_shuffle_loss(query(spark, sample_dir)))
    assert sum(rerun_counts) > 0
