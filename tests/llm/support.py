"""Helpers for building synthetic corpora and inspecting results."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.tables import SCHEMAS
from tests.support.results import physical_plan

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "bé")


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with up to three partitions from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct))
    ).coalesce(3)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def words(seed: int, count: int, syllables: Iterable[str] = _SYLLABLES) -> list[str]:
    rng, syllables = Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(
    seed: int, word_count: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    return " ".join(words(seed, word_count, syllables))


def replace_random_words(text: str, seed: int, count: int) -> str:
    """Replace `count` randomly chosen words with unique tokens."""
    tokens = text.split(" ")
    for position in Random(seed).sample(range(len(tokens)), count):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[object, Row]:
    return {row[key]: row for row in df.collect()}


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))


def query_duckdb(source_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the corpus tables and return the rows as dicts."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return connection.sql(query).to_arrow_table().to_pylist()
