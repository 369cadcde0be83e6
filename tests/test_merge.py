"""Tests for merging batches into stored tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.merge import delete_insert, upsert
from ledgerloom.operators.scans import scan_by_keys
from ledgerloom.storage.layout import BY_EFFECTIVE_DATE, Layout
from ledgerloom.storage.table import Table
from tests.support.ledger import ledger_time
from tests.support.results import make_df, values

SCHEMA = "id string, version int, effective_at timestamp_ntz"


@pytest.fixture
def table(spark, tmp_path):
    target = Table(spark, str(tmp_path / "table"), BY_EFFECTIVE_DATE)
    rows = [
        ("a", 2, ledger_time(0)),
        ("b", 2, ledger_time(1)),
        (None, 2, None),
        ("c", 2, ledger_time(2)),
    ]
    upsert(
        target, make_df(spark, SCHEMA, rows), ["id"], on_insert={"first_run": F.lit(1)}
    )
    return target


def test_upsert_updates_inserts_and_preserves_first_run(spark, table):
    batch_df = make_df(
        spark,
        SCHEMA,
        [("a", 1, ledger_time(0)), (None, 3, None), ("d", 1, ledger_time(0))],
    )
    for _ in range(2):
        upsert(table, batch_df, ["id"], on_insert={"first_run": F.lit(2)})
        assert values(table.read(), "id", "version", "first_run") == [
            (None, 3, 1),
            ("a", 1, 1),
            ("b", 2, 1),
            ("c", 2, 1),
            ("d", 1, 2),
        ]


def test_upsert_keeps_higher_stored_version_and_prefers_batch_on_tie(spark, table):
    batch_df = make_df(
        spark, SCHEMA, [("a", 1, ledger_time(5)), ("b", 2, ledger_time(5))]
    )
    upsert(table, batch_df, ["id"], prefer=["version"])
    matched_df = table.read().filter("id IN ('a', 'b')")
    assert values(matched_df, "id", "effective_at") == [
        ("a", ledger_time(0)),
        ("b", ledger_time(5)),
    ]


def test_upsert_moves_row_between_partitions_without_rewriting_others(spark, table):
    original_files = set(table.read().inputFiles())
    upsert(table, make_df(spark, SCHEMA, [("a", 3, ledger_time(1))]), ["id"])

    assert values(table.read().filter("id = 'a'"), "effective_at") == [
        (ledger_time(1),)
    ]
    assert "effective_date=2025-10-01" not in table.partitions
    unchanged_partitions = {
        file.split("/")[-2] for file in original_files & set(table.read().inputFiles())
    }
    assert unchanged_partitions == {
        "effective_date=2025-10-03",
        "effective_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_upsert_appends_new_keys_without_rewriting_partitions(spark, table):
    original_files = set(table.read().inputFiles())
    batch_df = make_df(
        spark,
        SCHEMA,
        [
            ("d", 1, ledger_time(0)),
            ("twice", 1, ledger_time(5)),
            ("twice", 2, ledger_time(6)),
        ],
    )
    upsert(
        table, batch_df, ["id"], prefer=["version"], on_insert={"first_run": F.lit(2)}
    )

    assert original_files < set(table.read().inputFiles())
    assert values(table.written_after(1), "id", "version", "first_run") == [
        ("d", 1, 2),
        ("twice", 2, 2),
    ]


def test_upsert_overwrites_or_deletes_replaced_keys(spark, table):
    replaced_keys_df = make_df(spark, "id string", [("a",), ("b",)])
    batch_df = make_df(spark, SCHEMA, [("a", 1, ledger_time(0))])
    upsert(table, batch_df, ["id"], prefer=["version"], replacing=replaced_keys_df)
    assert values(table.read(), "id", "version", "first_run") == [
        (None, 2, 1),
        ("a", 1, 1),
        ("c", 2, 1),
    ]


def test_empty_batch_only_updates_watermarks(spark, table):
    original_files = table.read().inputFiles()
    upsert(table, make_df(spark, SCHEMA, []), ["id"])
    assert table.version == 1

    upsert(table, make_df(spark, SCHEMA, []), ["id"], marks={"read_up_to": 5})
    assert table.marks == {"read_up_to": 5}
    assert table.read().inputFiles() == original_files


def test_upsert_adds_new_columns_and_preserves_omitted_columns(spark, table):
    batch_rows = [("a", ledger_time(0), "x"), ("d", ledger_time(0), "y")]
    upsert(
        table,
        make_df(
            spark, "id string, effective_at timestamp_ntz, note string", batch_rows
        ),
        ["id"],
    )
    assert values(table.read().filter("id <> 'b'"), "id", "version", "note") == [
        ("a", 2, "x"),
        ("c", 2, None),
        ("d", None, "y"),
    ]


def test_empty_batch_still_evolves_schema(spark, table):
    upsert(table, make_df(spark, f"{SCHEMA}, note string", []), ["id"])
    assert values(table.read(), "note") == [(None,)] * 4


def test_delete_insert_preserves_rows_below_lower_bound(spark, tmp_path):
    schema = "id string, bucket int"
    table = Table(spark, str(tmp_path / "table"), Layout(("bucket",)))
    table.append(
        make_df(spark, schema, [("a", 1), ("a", 2), ("a", 3), ("b", 3), ("b", 3)])
    )
    first_bucket_files = table.read(["bucket=1"]).inputFiles()

    delete_insert(table, make_df(spark, schema, []), ["id"], "bucket")
    delete_insert(table, make_df(spark, schema, [("a", 2), ("a", 2)]), ["id"], "bucket")

    assert values(table.read()) == [("a", 1), ("a", 2), ("a", 2), ("b", 3), ("b", 3)]
    assert table.version == 2
    assert table.read(["bucket=1"]).inputFiles() == first_bucket_files


def test_scan_by_keys_reads_only_files_with_matching_keys(spark, table):
    matched_df = scan_by_keys(
        table.read(), make_df(spark, "id string", [("b",), (None,), ("z",)])
    )
    (pruned_file,) = table.read(["effective_date=2025-10-01"]).inputFiles()
    # Corrupt the file so the job fails if it reads it again.
    Path(urlparse(pruned_file).path).write_text("not Parquet")

    assert values(matched_df, "id") == [(None,), ("b",)]
