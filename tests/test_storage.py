"""Test that table commits are atomic and scratch data uses the configured directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from ledgerloom.storage.layout import BY_EFFECTIVE_DATE
from ledgerloom.storage.scratch import (
    checkpoint,
    materialize,
    scratch_folder,
    shared_folder,
)
from ledgerloom.storage.table import MAX_WRITES_PER_PARTITION, Table
from tests.support.ledger import ledger_time
from tests.support.results import make_df, physical_plan, values
from tests.support.stops import SimulatedCrash, stopping_before_commit


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a folder" / "table"), BY_EFFECTIVE_DATE)


def _create_df(spark, *rows):
    return make_df(spark, "id int, effective_at timestamp_ntz", rows)


def test_rows_and_watermarks_persist_across_table_instances(spark, open_table):
    open_table().append(
        _create_df(spark, (1, ledger_time(0)), (2, None)), {"a": 1, "b": 1}
    )
    open_table().append(_create_df(spark, (3, ledger_time(0))), {"a": 2})

    table = open_table()
    effective_date = date(2025, 10, 1)
    assert values(table.read(), "id", "effective_date") == [
        (1, effective_date),
        (2, None),
        (3, effective_date),
    ]
    assert table.marks == {"a": 2, "b": 1}
    assert values(table.written_after(1), "id") == [(3,)]
    assert table.partitions == table.partitions_of(table.read())


def test_repeated_appends_trigger_compaction(spark, open_table):
    for i in range(MAX_WRITES_PER_PARTITION + 1):
        open_table().append(_create_df(spark, (i, ledger_time(0))), {"last": i})

    table = open_table()
    assert values(table.read(), "id") == [
        (i,) for i in range(MAX_WRITES_PER_PARTITION + 1)
    ]
    assert len(table.read().inputFiles()) == 2
    assert values(table.written_after(table.version - 1), "id") == [
        (table.marks["last"],)
    ]


def test_crash_before_commit_leaves_table_unchanged(spark, open_table):
    open_table().append(_create_df(spark, (1, ledger_time(0))), {"mark": 1})
    with stopping_before_commit("table"), pytest.raises(SimulatedCrash):
        open_table().overwrite(
            _create_df(spark, (2, ledger_time(0)), (3, ledger_time(1))), {"mark": 2}
        )

    table = open_table()
    assert values(table.read(), "id") == [(1,)]
    assert table.marks == {"mark": 1}
    (orphaned_dir,) = table.unused_folders()
    assert values(spark.read.parquet(orphaned_dir), "id") == [(2,), (3,)]


def test_layout_persists_and_unused_folders_exclude_live_files(spark, tmp_path):
    Table(spark, str(tmp_path)).append(_create_df(spark, (0, ledger_time(0))))
    Table(spark, str(tmp_path), BY_EFFECTIVE_DATE).overwrite(
        _create_df(spark, (1, ledger_time(0)), (2, ledger_time(1)))
    )

    table = Table(spark, str(tmp_path))
    table.replace_partitions(
        ["effective_date=2025-10-01"], _create_df(spark, (3, ledger_time(0)))
    )

    assert values(table.read(), "id") == [(2,), (3,)]
    unused_dirs = tuple(table.unused_folders())
    assert len(unused_dirs) == 2
    live_files = [file.replace("///", "/") for file in table.read().inputFiles()]
    assert not any(file.startswith(unused_dirs) for file in live_files)


def test_reader_keeps_snapshot_after_overwrite(spark, open_table):
    table = open_table()
    table.append(_create_df(spark, (1, ledger_time(0))), {"mark": 1})
    snapshot_df = table.read()
    table.overwrite(_create_df(spark))

    assert values(snapshot_df, "id") == [(1,)]
    assert table.read().dtypes == snapshot_df.dtypes
    assert table.read().isEmpty()
    assert table.marks == {}


def test_stale_writer_fails_with_commit_conflict(spark, open_table):
    stale_writer = open_table()
    concurrent_writer = open_table()
    concurrent_writer.append(_create_df(spark, (1, ledger_time(0))))
    with pytest.raises(FileExistsError):
        stale_writer.append(_create_df(spark, (2, ledger_time(0))))
    assert values(open_table().read(), "id") == [(1,)]


def test_append_rejects_column_type_change(spark, open_table):
    table = open_table()
    table.append(_create_df(spark, (1, ledger_time(0))))
    with pytest.raises(TypeError, match="id is stored as int"):
        table.append(
            make_df(
                spark, "id string, effective_at timestamp_ntz", [("a", ledger_time(0))]
            )
        )


def test_reading_missing_table_raises(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_date_filter_prunes_partitions(spark, open_table):
    table = open_table()
    table.append(_create_df(spark, (1, ledger_time(0)), (2, ledger_time(1))))
    plan = physical_plan(table.read().filter("effective_date = '2025-10-02'"))
    assert "PartitionFilters: [isnotnull(effective_date" in plan


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))

    assert scratch_folder(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(checkpointed_df).inputFiles()
    )
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_hex_ids_are_compressed_efficiently(spark, open_table):
    df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS id", "timestamp_ntz '2025-10-01' AS effective_at"
    )
    open_table().append(df)

    for stored_df in (open_table().read(), materialize(df)):
        (file,) = stored_df.inputFiles()
        id_metadata = (
            pq.read_metadata(unquote(urlparse(file).path)).row_group(0).column(0)
        )
        assert (
            id_metadata.total_compressed_size
            < 0.6 * id_metadata.total_uncompressed_size
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(Mock(sparkContext=spark_context, conf={}))
    spark_context.setCheckpointDir.assert_not_called()
