"""Test rendezvous hashing: shard distribution, rebalancing and slot assignment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.support import make_corpus, uses_python_workers
from tests.support.results import values


def test_shard_sizes_match_weights_and_slots_are_contiguous(spark, configure):
    weights = {0: 1, 3: 2, 7: 5}
    assigned_df = assign_shards(spark.range(16_000), "id", weights)
    assignments = values(assigned_df, "shard", "slot", "id")
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert shard_sizes == pytest.approx({0: 2000, 3: 4000, 7: 10_000}, rel=0.06)
    expected = [
        (shard, slot) for shard in weights for slot in range(shard_sizes[shard])
    ]
    assert [assignment[:2] for assignment in assignments] == expected
    assert not uses_python_workers(assigned_df)

    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned_df = assign_shards(spark.range(16_000), "id", weights)
    assert values(repartitioned_df, "shard", "slot", "id") == assignments


@pytest.mark.parametrize(
    ("after", "side", "shard", "share"),
    [
        (equal_weights(9), "new_shard", 8, 1 / 9),
        (equal_weights(7), "old_shard", 7, 1 / 8),
        (equal_weights(8) | {2: 3}, "new_shard", 2, 3 / 10 - 1 / 8),
    ],
)
def test_rebalancing_minimizes_row_movement(spark, after, side, shard, share):
    moved_df = find_moved_rows(spark.range(20_000), "id", equal_weights(8), after)
    assert values(moved_df.groupBy(side).count()) == [
        (shard, pytest.approx(20_000 * share, rel=0.06))
    ]


def test_null_and_duplicate_keys_get_unique_slots_and_other_columns_are_preserved(
    spark,
):
    rows = [(None, None), (None, ""), (1, "a"), (1, "a"), (1, "b" * 1_000_000)]
    conflicting_columns = {
        name: F.lit("mine") for name in ("owner", "part", "count", "shard")
    }
    documents_df = make_corpus(spark, rows).withColumns(conflicting_columns)
    assignments = assign_shards(
        documents_df, "doc_id", equal_weights(4), order_by=["text"]
    ).collect()
    assert len({(row.doc_id, row.shard) for row in assignments}) == 2
    assert len({(row.shard, row.slot) for row in assignments}) == len(rows)
    assert {(row.owner, row.part, row["count"]) for row in assignments} == {
        ("mine",) * 3
    }
    assert (
        assign_shards(make_corpus(spark, []), "doc_id", equal_weights(4)).collect()
        == []
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), "id", equal_weights(3)), str(tmp_path / "out")
    )
    shard_files = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in tmp_path.glob("out/shard=*")
    ]
    shard_slots = [pq.read_table(files)["slot"].to_pylist() for files in shard_files]
    assert [slots == list(range(len(slots))) for slots in shard_slots] == [True] * 3
    assert sum(map(len, shard_slots)) == 500


@pytest.mark.parametrize("weights", [{}, {0: 1, 1: 0}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), weights)
