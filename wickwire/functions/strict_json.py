"""Strict JSON parsing that preserves scalar types and numeric precision, entirely in the JVM.

On its own, `from_json` does not distinguish `5` from `"5"`, converts long numbers to doubles and ignores content
after the first value. A preprocessing pass therefore rewrites each string `"abc"` to `"|abc"` and each number `1.50`
to `"1.50|"`. These *marked* values can be read as strings losslessly. An unmarked sentinel, which no input can
forge, is appended after the document to verify that the parser consumed all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    substr,
    to_json,
    transform,
    when,
)

from wickwire.functions.columns import ColumnOrName, let

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
PLAIN_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

Members = Mapping[str, Column]

_STRING_OR_NUMBER_PATTERN = (
    rf'(?s)"((?:[^"\\]++|\\.)*+)"?|(?<!\d)({NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
_MARKED_VALUE_PATTERN = r'(?s)(")\|((?:[^"\\]++|\\.)*+")|"([^"|]++)\|"'
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKED_DECIMAL_PATTERN = rf"\A(?:\|{PLAIN_DECIMAL_PATTERN}|[-\d.]++\|)\z"

# Numbers of this magnitude overflow every decimal type.
_DECIMAL_MAGNITUDE_LIMIT = 1e39


def _parse_with_sentinel(
    text: ColumnOrName, sentinel: str, element_type: str
) -> Column:
    marked = regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$2|$1"')
    return from_json(
        concat(lit("["), marked, lit(f",{sentinel}]")),
        f"array<{element_type}>",
        _STRICT_OPTIONS,
    )


def parse_object(
    text: ColumnOrName, fields: Sequence[str], extract: Callable[[Members], Column]
) -> Column:
    """Parse a JSON object and apply `extract` to the marked values of `fields` (null if missing or JSON null).

    Returns null unless `text` is exactly one well-formed JSON object.
    """

    def extract_if_complete(parsed: Column) -> Column:
        document = get(parsed, 0)
        members = {field: document[f"|{field}"] for field in fields}
        return when(get(parsed, 1)["end"] & document.isNotNull(), extract(members))

    fields_ddl = "".join(f"`|{field}`: string, " for field in fields)
    return let(
        _parse_with_sentinel(text, '{"end":true}', f"struct<{fields_ddl}end: boolean>"),
        extract_if_complete,
    )


def parse_array_elements(text: ColumnOrName) -> Column:
    """Return each element as compact JSON, or null if `text` is not exactly one well-formed JSON array."""

    def extract_if_complete(parsed: Column) -> Column:
        return when(
            get(get(parsed, 1), 0) == "end", transform(get(parsed, 0), _strip_markers)
        )

    return let(
        _parse_with_sentinel(text, '["end"]', "array<string>"), extract_if_complete
    )


def _strip_markers(value: Column) -> Column:
    text = when(value.startswith("|") | value.endswith("|"), quoted(value)).otherwise(
        value
    )
    return coalesce(regexp_replace(text, _MARKED_VALUE_PATTERN, "$1$2$3"), lit("null"))


def string_text(value: Column) -> Column:
    """Return the text of a marked string, or null for any other value."""
    return when(value.startswith("|"), substr(value, lit(2)))


def number_text(value: Column) -> Column:
    """Return the original text of a marked number, or null for any other value."""
    return when(value.endswith("|") & ~value.startswith("|"), replace(value, lit("|")))


def integer_text(value: Column) -> Column:
    """Return the text of a marked number with no fraction or exponent, or null for any other value."""
    return when(value.rlike(r"\A-?\d++\|\z"), replace(value, lit("|")))


def decimal_text(value: Column) -> Column:
    """Prepare a marked number or plain decimal string for casting to decimal. Returns null for any other value."""
    is_plain = value.rlike(_MARKED_DECIMAL_PATTERN)
    return when(is_plain, replace(value, lit("|"))).otherwise(
        limit_to_decimal_range(number_text(value))
    )


def limit_to_decimal_range(number: Column) -> Column:
    """Replace a numeric string with "0" on underflow or null on overflow; expanding its exponent could take minutes."""
    magnitude = F.abs(number.try_cast("double"))
    return when(magnitude == 0, "0").when(magnitude < _DECIMAL_MAGNITUDE_LIMIT, number)


def quoted(text: ColumnOrName) -> Column:
    """Encode a string as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def build_object(**members: Column) -> Column:
    """Build a JSON object from values that are already JSON-encoded."""
    pairs = [concat(lit(f'"{name}":'), text) for name, text in members.items()]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
