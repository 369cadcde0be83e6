"""Parquet input tables that tests populate with their own rows."""

import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 4),
}


def _build_arrow_schema(table: str) -> pa.Schema:
    columns = re.findall(r"(\w+) (\w+)", SCHEMAS[table])
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def read_table_rows(source_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


class SourceTables:
    """All input tables, initially empty. Each call to `add` appends a new Parquet file."""

    def __init__(self, root_dir: Path):
        self.dir = str(root_dir)
        for table in SCHEMAS:
            Path(self.folder(table)).mkdir(parents=True)
            self.add(table, [])

    def folder(self, table: str) -> str:
        return f"{self.dir}/{table}.parquet"

    def add(self, table: str, rows: Iterable[dict]) -> str:
        table_dir = Path(self.folder(table))
        file_path = str(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), _build_arrow_schema(table)), file_path
        )
        return file_path
