"""Helpers for running the reference SQL and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom import plain_sql
from ledgerloom.sources.literals import literal_rows
from ledgerloom.sources.tables import SCHEMAS

# JSON string columns, normalized before comparison because their formatting may differ.
_JSON_COLUMNS = {
    "update_json",
    "event_json",
    "lock_json",
    "lock_details",
    "choice_argument",
    "exercise_result",
    "create_arguments",
    "dso_action_value",
    "amulet_rules_value",
    "reason",
}


class DuckDbReference:
    """An in-memory DuckDB database with a copy of the input tables."""

    def __init__(self, source_dir: str):
        self.database = duckdb.connect()
        for table in SCHEMAS:
            self.database.execute(
                f"CREATE TABLE {table} AS FROM '{source_dir}/{table}.parquet'"
            )

    def query(self, statement: str) -> list[dict]:
        return self.database.sql(statement).to_arrow_table().to_pylist()

    def rows(self, query_name: str) -> list[dict]:
        return self.query(plain_sql.statement(query_name))

    def replace(self, table: str, statement: str) -> None:
        self.database.execute(f"CREATE OR REPLACE TABLE {table} AS {statement}")


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame from tuples of JSON-compatible values, timestamps and decimals."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return literal_rows(spark, json.loads(json.dumps(records, default=str)), schema)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including AQE changes once `df` has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(column: str, value: object) -> object:
    if column in _JSON_COLUMNS and value is not None:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _normalize_and_sort(rows: Iterable[Mapping]) -> list[dict]:
    normalized_rows = [
        {column: _normalize_value(column, row[column]) for column in sorted(row)}
        for row in rows
    ]

    def sort_key(row: dict) -> list:
        exact_values = (
            value for value in row.values() if not isinstance(value, float | list)
        )
        return [(type(value).__name__, value) for value in exact_values]

    return sorted(normalized_rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Mapping]
) -> None:
    actual_rows = _normalize_and_sort(collect_dicts(actual))
    expected_rows = _normalize_and_sort(
        collect_dicts(expected) if isinstance(expected, DataFrame) else expected
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {expected_row}"
