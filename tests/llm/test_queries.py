"""Test the reports on the sample corpus against SQL or Python reference implementations."""

from zlib import crc32

import pytest

from ledgerloom import plain_sql
from ledgerloom.llm import queries
from ledgerloom.llm.tables import read_table
from tests.llm.support import collect_by_id, query_duckdb
from tests.support.results import assert_same_rows


@pytest.mark.parametrize(
    "report", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    expected = query_duckdb(sample_dir, plain_sql.statement(report.__name__))
    assert_same_rows(report(spark, sample_dir), expected)


def test_conversation_digests_match_reference_sql(spark, sample_dir):
    digests_df = queries.conversation_digests(
        read_table(spark, sample_dir, "conversations")
    )
    assert_same_rows(
        digests_df,
        query_duckdb(sample_dir, plain_sql.statement("conversation_digests")),
    )


def test_every_document_is_sharded_and_moves_only_to_added_shard(spark, sample_dir):
    assignments = collect_by_id(queries.document_shards(spark, sample_dir))
    assert {row.shard for row in assignments.values()} == set(range(8))
    for doc_id, document in collect_by_id(
        read_table(spark, sample_dir, "documents")
    ).items():
        row, text_bytes = assignments[doc_id], document.text.encode()
        assert (row.size, row.text_crc32) == (len(text_bytes) + 1, crc32(text_bytes))
        assert row.grown_shard in (row.shard, 8)
