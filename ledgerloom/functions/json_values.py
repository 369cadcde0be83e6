"""Typed, permissive access to JSON payloads.

`parse_json` parses a string column once per row. Use `DOCUMENT` to access its values by path:

    parsed = parse_json(events, "event_json")
    parsed.select(DOCUMENT["exercise_result"]["round"]["number"].integer())

Missing values, JSON nulls and failed casts return null, so a malformed payload never fails a load.
The audits in `ledgerloom.quality` report such values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import AMOUNT_TYPE

_PARSED_COLUMN = "_document"
# Randomly generated per process so that input data cannot spoof it.
_END_SENTINEL = token_hex(16)

# Matches a complete JSON string literal or a span of text containing no numbers.
NON_NUMBER_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"0-9-]++'
# Spark parses unquoted numbers over 38 digits as doubles. Matching on their end is fastest.
_LONG_NUMBER = r"(?=-?[0-9.]{39})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?=\s*+[,\]}])"
_LONG_NUMBER_END = r"[ \t\r\n,\]}](?<=[0-9][^0-9])(?<=[0-9.]{39}[^0-9])"
_NEXT_LONG_NUMBER = (
    rf"\G((?:{NON_NUMBER_PATTERN}|(?!{_LONG_NUMBER})[0-9.eE+-]++)*+)({_LONG_NUMBER})"
)

# The default parser rejects strings over the first limit. JSON text over the second limit may
# overflow a variant.
_DEFAULT_MAX_STRING_LENGTH = 20_000_000
_MAX_SAFE_TEXT_LENGTH = 40_000_000
_STRICT_LONG_STRING_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def to_integer(text: Column) -> Column:
    """Cast a decimal string to bigint, rounding half away from zero; return null on failure."""
    return text.try_cast("decimal(38,0)").try_cast("bigint")


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column. Index by key or array position to access nested values."""

    root: Column | str
    path: str = "$"

    def __getitem__(self, key: str | int) -> Json:
        suffix = f"[{key}]" if isinstance(key, int) else f'["{key}"]'
        return Json(self.root, self.path + suffix)

    def _as(self, data_type: str) -> Column:
        return F.try_variant_get(self.root, self.path, data_type)

    def value(self) -> Column:
        """Return the value as a variant, which can be wrapped in `Json` again."""
        return self._as("variant")

    def is_present(self) -> Column:
        """Check whether the path exists. JSON null counts as present."""
        return F.isnotnull(self.value())

    def text(self) -> Column:
        """Return a string's content, or compact JSON with sorted keys for any other value."""
        return self._as("string")

    def json(self) -> Column:
        """Serialize the value as a JSON string."""
        return F.nullif(F.to_json(self.value()), F.lit("null"))

    def amount(self) -> Column:
        """Parse a quoted or unquoted number, rounding half away from zero to ten decimal places."""
        return self.text().try_cast(AMOUNT_TYPE)

    def integer(self) -> Column:
        """Parse a quoted or unquoted number as a bigint, rounding half away from zero."""
        return to_integer(self.text())

    def boolean(self) -> Column:
        """Parse `true` or `false`. Unlike a cast, this returns null for strings such as `yes`."""
        return F.try_element_at(
            F.expr("map('true', true, 'false', false)"), self.text()
        )

    def timestamp(self) -> Column:
        """Parse an ISO-8601 UTC timestamp."""
        return self._as("timestamp_ntz")

    def texts(self) -> Column:
        """Return an array's elements as strings, preserving order."""
        return self._as("array<string>")

    def elements(self) -> Column:
        """Return an array's elements as variants, each of which can be wrapped in `Json` again."""
        return self._as("array<variant>")

    def each(self, func: Callable[[Json], Column]) -> Column:
        """Return an array with `func` applied to every element."""
        return F.transform(self.elements(), lambda element: func(Json(element)))

    def length(self) -> Column:
        """Return an array's length. Casting to booleans avoids copying nested elements."""
        return F.array_size(self._as("array<boolean>"))

    def members(self) -> Column:
        """Return an object as a map from key to variant."""
        return self._as("map<string,variant>")

    def member_names(self) -> Column:
        """Return an object's keys, sorted bytewise."""
        return F.sort_array(F.map_keys(self._as("map<string,boolean>")))


DOCUMENT = Json(_PARSED_COLUMN)[0]


def parse_array(text: Column, size_bytes: Column) -> Column:
    """Parse a JSON array of about `size_bytes` bytes as a variant, returning null if invalid.

    Valid JSON that exceeds the 128 MiB variant size limit fails the job.
    """
    long_string_fallback = F.from_json(
        text, "array<variant>", _STRICT_LONG_STRING_OPTIONS
    )
    is_too_large = (size_bytes > _MAX_SAFE_TEXT_LENGTH) & F.isnotnull(
        F.json_array_length(text)
    )
    error_message = F.format_string(
        "valid JSON of %d bytes is too large for a variant", size_bytes
    )
    return F.coalesce(
        F.try_parse_json(text),
        F.when(
            size_bytes > _DEFAULT_MAX_STRING_LENGTH,
            long_string_fallback.cast("variant"),
        ),
        F.when(is_too_large, F.raise_error(error_message)),
    )


def parse_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse `text_column` for access through `DOCUMENT`. Malformed JSON yields nulls.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with an end sentinel, and is valid only if the sentinel is the second element.
    Unquoted numbers too long for a decimal are quoted first to preserve precision. The
    single-element `explode` stops the optimizer from inlining the parse into every filter on the
    document.
    """
    text = F.col(_PARSED_COLUMN)
    quoted = F.regexp_replace(text, _NEXT_LONG_NUMBER, '$1"$2"')
    is_fully_parsed = (
        f"try_variant_get({_PARSED_COLUMN}, '$[1]', 'string') = '{_END_SENTINEL}'"
    )
    return (
        df.withColumn(
            _PARSED_COLUMN,
            F.expr(f"""concat('[', {text_column}, ',"{_END_SENTINEL}"]')"""),
        )
        .withColumn(
            _PARSED_COLUMN, F.when(text.rlike(_LONG_NUMBER_END), quoted).otherwise(text)
        )
        .withColumn(_PARSED_COLUMN, parse_array(text, F.octet_length(text)))
        .withColumn(
            _PARSED_COLUMN,
            F.expr(f"explode(array(if({is_fully_parsed}, {_PARSED_COLUMN}, null)))"),
        )
    )


def is_valid_json() -> Column:
    """Check whether the text passed to `parse_json` was valid JSON."""
    return F.isnotnull(_PARSED_COLUMN)


def may_contain(text_column: str, substring: str) -> Column:
    """Build a cheap prefilter for unparsed JSON whose strings may contain an ASCII `substring`.

    There are no false negatives: text with escapes that could encode the substring also matches.
    """
    text = F.col(text_column)
    may_match = text.contains(substring) | text.contains("\\u00")
    return may_match | text.contains("\\/") if "/" in substring else may_match
