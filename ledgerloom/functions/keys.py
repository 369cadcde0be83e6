"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The string hashed in place of a null field. Published keys depend on it, so it must not change.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*fields: Column | str) -> Column:
    """Return the MD5 hex digest of the fields, cast to strings and joined with hyphens."""
    columns = [F.col(field) if isinstance(field, str) else field for field in fields]
    string_columns = [
        F.coalesce(column.cast("string"), F.lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return F.md5(F.concat_ws("-", *string_columns))
