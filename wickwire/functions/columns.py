"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does not inline generators.
    A generator also starts a new codegen method, which keeps methods small enough for the JVM to compile.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(*columns: str) -> Column:
    return any_of(col(column).isNull() for column in columns)


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up `key` in a small mapping, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def explode_labels(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in `label_column`."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return df.withColumn(label_column, explode(labels)).filter(
        col(label_column).isNotNull()
    )


def count_if(condition: Column) -> Column:
    """Count the rows where `condition` is true. Can also be used over a window."""
    return count(when(condition, 1))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero. The `/` operator would cast to double."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, limit: float) -> Column:
    """Clamp a non-null value to the range [-limit, limit]."""
    return greatest(least(value, lit(limit)), lit(-limit))
