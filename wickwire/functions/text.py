"""Text helpers for tokenization, ticker symbols, news outlets and name normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_extract_all,
    transform,
    upper,
    when,
)

from wickwire.functions.columns import ColumnOrName

QUOTE_CURRENCY = "USD"


def letter_tokens(text: ColumnOrName, min_length: int = 1) -> Column:
    """Extract maximal runs of at least `min_length` Unicode letters, preserving case."""
    return regexp_extract_all(text, lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase words. Tokenization comes first because lowercasing can add combining marks."""
    return transform(letter_tokens(text), lambda token: lower(token))


def ticker_tokens(text: ColumnOrName) -> Column:
    """Extract maximal runs of Unicode letters and decimal digits, preserving case."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]++"), 0)


def ticker_to_symbol(ticker: ColumnOrName) -> Column:
    return concat(ticker, lit(QUOTE_CURRENCY))


def tag_to_symbol(tag: ColumnOrName) -> Column:
    """Convert a ticker tag to its symbol name."""
    return ticker_to_symbol(upper(tag))


def extract_outlet(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or `unknown` if it has none."""
    host = lower(regexp_extract(url, "://([^/?#]*)", 1))
    return when(host != "", host).otherwise("unknown")


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).lower()


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(_normalize_name, na_action="ignore")


def folded(name: ColumnOrName) -> Column:
    """Lowercase a name and strip its accents. Uses a UDF because Spark has no built-in Unicode decomposition."""
    return pandas_udf(_normalize_names, "string")(name)
