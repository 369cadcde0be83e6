"""End-to-end tests of the five pipeline stages on a synthetic corpus with a case for each stage."""

import pytest

import corpus_pipeline
from ledgerloom.llm.piece_sampling import decode_pieces
from ledgerloom.llm.staging import settle
from ledgerloom.llm.tables import SCHEMAS, read_table
from tests.llm.support import replace_random_words, random_text, table
from tests.support.results import values

_CONFLICTING_COLUMNS_SCHEMA = "score string, ambiguous int, component_id int, matches int, document int, spans int"
LEAKED_TEXT = random_text(50, 12)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows):
        documents = [(*row, None, len(row[1] or ""), "mine", *range(5)) for row in rows]
        schema = f"{SCHEMAS['documents']}, {_CONFLICTING_COLUMNS_SCHEMA}"
        table(spark, schema, documents).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = table(spark, SCHEMAS["benchmark"], [(1, LEAKED_TEXT)])
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_applies_and_preserves_clean_documents(spark, write_corpus):
    clean_rows = [(doc_id, random_text(doc_id, 100), "aa") for doc_id in range(5)]
    clean_rows += [
        (doc_id, random_text(doc_id, 100, ["zy", "qu", "xh"]), "bb")
        for doc_id in range(5, 10)
    ]
    clean_rows += [
        (10, random_text(10, 30_000), None),
        (None, random_text(11, 100), "aa"),
    ]
    pii_template = random_text(12, 50) + " {} " + random_text(13, 50)
    dirty_rows = [(20, None, "aa"), (21, "", None), (22, "12 34", "aa")]
    dirty_rows += [
        clean_rows[0],
        (23, clean_rows[1][1], "aa"),
        (24, replace_random_words(clean_rows[2][1], 1, 2), "aa"),
    ]
    dirty_rows += [
        (25, f"{random_text(14, 80)} {LEAKED_TEXT}", "aa"),
        (26, pii_template.format("a@example.com"), "aa"),
    ]
    source_dir = write_corpus(clean_rows + dirty_rows)

    documents_df = input_df = read_table(spark, source_dir, "documents")
    remaining_ids_by_stage = [[0, 23, 24, 25, 26], [25, 26], [26], [26]]
    for (_, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, remaining_ids_by_stage
    ):
        documents_df = settle(stage(spark, documents_df, source_dir))
        assert documents_df.dtypes == input_df.dtypes
        expected_ids = [None, *sorted([*range(11), *remaining_ids])]
        assert values(documents_df, "doc_id", "score", "spans") == [
            (doc_id, "mine", 4) for doc_id in expected_ids
        ]
    assert documents_df.filter("n_chars <> length(text)").isEmpty()

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, source_dir)
    decoded_rows = set(encoded_df.select("doc_id", decode_pieces("ids")).collect())
    assert decoded_rows == {row[:2] for row in clean_rows} | {
        (26, pii_template.format("[EMAIL]"))
    }


def test_empty_corpus_produces_no_tokens(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).collect() == []
