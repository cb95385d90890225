"""Parse exchange responses (JSON arrays of positional arrays) into typed bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)

from wickwire.functions.clock import parse_epoch_millis
from wickwire.functions.columns import any_null, evaluate_once, first_matching_label
from wickwire.functions.prices import SERIES_NATURAL_KEY
from wickwire.functions.strict_json import (
    NUMBER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    parse_array_elements,
    limit_to_decimal_range,
)
from wickwire.ingest.verdicts import is_ok
from wickwire.operators.balance import spread
from wickwire.sources.schemas import AMOUNTS
from wickwire.sources.warehouse import read_table

# The leading fields of a kline array, in positional order.
KLINE_FIELD_ORDER = [
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
]
ARRIVAL_ORDER = ["response_id", "element_no"]

_BAR_FIELDS_PATTERN = (
    rf'\A\[(-?\d++(?:,(?:"{PLAIN_DECIMAL_PATTERN}"|{NUMBER_PATTERN})){{5}},-?\d++)[,\]]'
)

# Match the exchange's usual format: arrays of simple scalars with no whitespace.
_SCALAR_PATTERN = rf'(?:"[-\w.]*+"|{NUMBER_PATTERN}|null)'
_FLAT_ARRAY_PATTERN = rf"\[{_SCALAR_PATTERN}(?:,{_SCALAR_PATTERN})*+\]"
_FAST_PATH_BODY_PATTERN = rf"\A\[{_FLAT_ARRAY_PATTERN}(?:,{_FLAT_ARRAY_PATTERN})*+\]\z"


def _split_elements(body: Column) -> Column:
    """Split a body into one JSON string per element. A regex fast path skips the JSON parser for the usual format."""
    fast_path_elements = regexp_extract_all(body, lit(r"\[[^\[\]]++\]"), 0)
    return when(body.rlike(_FAST_PATH_BODY_PATTERN), fast_path_elements).otherwise(
        parse_array_elements(body)
    )


def entry(field: str) -> Column:
    """Return the raw JSON text of a kline field."""
    return get("entries", KLINE_FIELD_ORDER.index(field))


def _parse_amount(field: str) -> Column:
    text = btrim(entry(field), lit('"'))
    has_exponent = ~entry(field).startswith('"') & text.rlike("[eE]")
    return (
        when(has_exponent, limit_to_decimal_range(text))
        .otherwise(text)
        .try_cast(AMOUNTS[field])
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per array element, and one per response that is rejected entirely. Supports streaming input.

    `verdict` is `bad_status`, `bad_body`, `bad_element` or `ok`. `received` holds the body or element it applies to.
    """
    succeeded = coalesce(col("http_status").between(200, 399), lit(False))
    body = col("response_body")
    bodies = evaluate_once(
        spread(responses, "response_id"),
        elements=when(succeeded, _split_elements(body)),
    )
    rejection_reason = first_matching_label(
        {"bad_status": ~succeeded, "bad_body": col("elements").isNull()}
    )
    elements = (
        bodies.withColumns(
            {
                "refusal": rejection_reason,
                "refused_body": when(rejection_reason.isNotNull(), body),
            }
        )
        .select("*", posexplode_outer("elements").alias("element_no", "element"))
        .filter(col("element_no").isNotNull() | col("refusal").isNotNull())
    )
    typed = evaluate_once(
        evaluate_once(
            elements,
            entries=split(regexp_extract("element", _BAR_FIELDS_PATTERN, 1), ","),
        ),
        open_time=parse_epoch_millis(entry("open_time")),
        close_time=parse_epoch_millis(entry("close_time")),
        **{field: _parse_amount(field) for field in AMOUNTS},
    )
    return typed.select(
        *ARRIVAL_ORDER,
        *SERIES_NATURAL_KEY,
        *KLINE_FIELD_ORDER,
        "fetched_at",
        "entries",
        coalesce(
            "refusal",
            first_matching_label({"bad_element": any_null(*KLINE_FIELD_ORDER)}, "ok"),
        ).alias("verdict"),
        coalesce("refused_body", "element").alias("received"),
    )


def extract_response_bars(responses: DataFrame) -> DataFrame:
    """Return the valid elements as typed bars with their response's `fetched_at`. Duplicates are kept."""
    valid_bars = decode_responses(responses).filter(is_ok())
    return valid_bars.select(
        *ARRIVAL_ORDER,
        *SERIES_NATURAL_KEY,
        "open_time",
        "close_time",
        *AMOUNTS,
        "fetched_at",
    )


def kline_response_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bars from all landed responses. An invalid element does not invalidate its whole response."""
    return extract_response_bars(read_table(spark, data_dir, "kline_responses")).drop(
        "fetched_at"
    )
