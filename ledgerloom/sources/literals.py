"""Small DataFrames built from literal values, such as fitted coefficients or test names."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame by embedding `rows` as a literal in the query plan.

    Unlike `createDataFrame`, this needs no Python workers.
    """
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = F.from_json(F.lit(json.dumps(list(rows))), ArrayType(row_type))
    return spark.range(0, 1, numPartitions=1).select(F.inline(values))
