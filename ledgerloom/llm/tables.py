"""Corpus tables, each stored as a `<name>.parquet` file or directory in one source directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import source_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with all of its columns, not just the expected ones listed in `SCHEMAS`."""
    return spark.read.parquet(source_path(source_dir, name))
