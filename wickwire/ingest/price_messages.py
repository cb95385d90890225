"""Parse price messages into typed bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_replace,
    split,
    transform,
    when,
)

from wickwire.functions import strict_json
from wickwire.functions.clock import parse_epoch_millis, round_to_second
from wickwire.functions.columns import any_null, evaluate_once, first_matching_label
from wickwire.functions.prices import SERIES_NATURAL_KEY
from wickwire.ingest.verdicts import accepted, has_valid_length, with_verdict
from wickwire.operators.balance import spread
from wickwire.sources.schemas import AMOUNTS
from wickwire.sources.warehouse import read_table

DEFAULT_INTERVAL = "1h"

# Maps each output column to its message field, in the order the fields are published.
MESSAGE_FIELDS = {
    "symbol_name": "symbol",
    "interval_name": "interval",
    "open_time": "open_time",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "volume": "volume",
    "close_time": "close_time",
}
TIME_COLUMNS = ["open_time", "close_time"]
BAR_COLUMNS = [*SERIES_NATURAL_KEY, *TIME_COLUMNS, *AMOUNTS]

_FAST_PATH_VALUE_PATTERNS = {
    **dict.fromkeys(SERIES_NATURAL_KEY, r'"(\w++)"'),
    **dict.fromkeys(TIME_COLUMNS, r"([1-9]\d*+)"),
    **dict.fromkeys(AMOUNTS, f'"({strict_json.PLAIN_DECIMAL_PATTERN})"'),
}
_FAST_PATH_MEMBERS_PATTERN = ", ?".join(
    f'"{field}": ?{_FAST_PATH_VALUE_PATTERNS[column]}'
    for column, field in MESSAGE_FIELDS.items()
)
_FAST_PATH_MESSAGE_PATTERN = (
    rf'\{{{_FAST_PATH_MEMBERS_PATTERN}(?:, ?"fetched_at": ?"[-+:.\w]*+")?\}}'
)


def _extract_fields_fast_path(payload: Column) -> Column:
    """Extract `BAR_COLUMNS` as strings if the payload matches the publisher's layout, otherwise return null.

    Nearly all messages match, and a single regex match is much cheaper than the full JSON parser.
    """
    group_refs = ",".join(
        f"${list(MESSAGE_FIELDS).index(column) + 1}" for column in BAR_COLUMNS
    )
    csv_values = regexp_replace(
        payload, rf"(?s)\A(?:{_FAST_PATH_MESSAGE_PATTERN}\z|.*+)", group_refs
    )
    return split(nullif(csv_values, lit("," * (len(BAR_COLUMNS) - 1))), ",")


def _extract_fields_from_members(members: strict_json.Members) -> Column:
    """Extract `BAR_COLUMNS` as strings from any JSON object. Fields of the wrong type become null."""
    symbol = members["symbol"]
    interval = members["interval"]
    times, amounts = (
        array(*(members[MESSAGE_FIELDS[column]] for column in columns))
        for columns in (TIME_COLUMNS, AMOUNTS)
    )
    return concat(
        array(strict_json.string_text(symbol)),
        array(
            when(interval.isNull(), DEFAULT_INTERVAL).otherwise(
                strict_json.string_text(interval)
            )
        ),
        transform(times, strict_json.integer_text),
        transform(amounts, strict_json.decimal_text),
    )


def decode_price_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each message's `verdict`, its `keep` columns and, if `ok`, its typed bar. Supports streaming input."""
    payload = col("payload")
    fallback_fields = strict_json.parse_object(
        payload, list(MESSAGE_FIELDS.values()), _extract_fields_from_members
    )
    raw_fields = {
        column: get("texts", index) for index, column in enumerate(BAR_COLUMNS)
    }
    typed = evaluate_once(
        evaluate_once(
            spread(messages, "msg_id"),
            texts=coalesce(_extract_fields_fast_path(payload), fallback_fields),
        ),
        **{column: raw_fields[column] for column in SERIES_NATURAL_KEY},
        **{column: parse_epoch_millis(raw_fields[column]) for column in TIME_COLUMNS},
        **{
            column: raw_fields[column].try_cast(data_type)
            for column, data_type in AMOUNTS.items()
        },
    )
    rejection_rules = {
        "bad_json": col("texts").isNull(),
        "bad_symbol": ~has_valid_length("symbol_name"),
        "bad_interval": ~has_valid_length("interval_name"),
        "bad_time": any_null(*TIME_COLUMNS),
        "bad_number": any_null(*AMOUNTS),
    }
    return with_verdict(
        typed, first_matching_label(rejection_rules, "ok"), BAR_COLUMNS, keep
    )


def decode_valid_bars(messages: DataFrame) -> DataFrame:
    """Return the typed bar of each valid message, including redeliveries. Supports streaming input."""
    return accepted(decode_price_messages(messages))


def round_bar_times(bars: DataFrame) -> DataFrame:
    """Round open and close times to the nearest second, so a close at 59.999 aligns with the next bar's open."""
    return bars.withColumns({name: round_to_second(name) for name in TIME_COLUMNS})


def price_message_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct price message, with its typed bar or its first validation failure."""
    decoded = decode_price_messages(read_table(spark, data_dir, "price_messages"))
    return decoded.select("msg_id", "verdict", *BAR_COLUMNS).distinct()
