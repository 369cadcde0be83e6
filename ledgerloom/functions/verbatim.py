"""Extract JSON fragments from a payload while preserving numeric literals exactly.

A round trip through a variant drops an unquoted number's trailing zeros, and most of its precision
if it has more than 38 digits. The few affected payloads are parsed a second time with their numbers
wrapped in marker-prefixed strings, which are unwrapped in the output JSON.
"""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.json_values import NON_NUMBER_PATTERN, Json, parse_array

# Randomly generated per process so that input strings cannot be mistaken for wrapped numbers.
_NUMBER_MARKER = token_hex(12)
# Matches the end of a number with a fraction or 39+ digits. Anchored on the delimiter for speed.
_LOSSY_NUMBER_PATTERN = (
    r"[ \t\r\n,\]}](?<=[0-9][^0-9])(?<=(?:\.[0-9]{1,38}|[0-9]{39})[^0-9])"
)
# Captures the text before the next unquoted number (skipping string literals), then the number.
_NEXT_NUMBER = rf"\G((?:{NON_NUMBER_PATTERN})*+)([0-9.eE+-]++)"


def parse_with_wrapped_numbers(text_column: str) -> Json:
    """Parse JSON with numbers wrapped as strings. Values are null if no number needs wrapping."""
    wrapped = F.regexp_replace(text_column, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    parsed = parse_array(
        F.concat(F.lit("["), wrapped, F.lit("]")), F.octet_length(text_column)
    )
    return Json(
        F.when(F.regexp_like(text_column, F.lit(_LOSSY_NUMBER_PATTERN)), parsed)
    )[0]


def restore_verbatim_json(plain_json: Column, wrapped_json: Column) -> Column:
    """Unwrap the numbers in `wrapped_json`, falling back to `plain_json` if it is null."""
    return F.coalesce(
        F.regexp_replace(wrapped_json, f'"{_NUMBER_MARKER}([^"]*)"', "$1"), plain_json
    )
