"""Chronological split of examples into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickwire.operators.numbering import number_rows

TRAINING_PERCENT = 80


def split_by_time(examples: DataFrame, *order_by: str) -> DataFrame:
    """Materialize the examples with an `is_training` flag that is true for exactly the first 80%, rounded down."""
    numbered, count = number_rows(examples.orderBy(*order_by), "_place")
    return numbered.withColumn(
        "is_training", col("_place") <= count * TRAINING_PERCENT // 100
    ).drop("_place")
