"""Assign surrogate keys to new symbols, intervals and tags."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wickwire.functions.prices import SERIES_NATURAL_KEY
from wickwire.ingest.news_messages import deduplicate_articles
from wickwire.ingest.price_messages import decode_valid_bars
from wickwire.operators.numbering import number_rows
from wickwire.scratch import materialize
from wickwire.session import run_concurrently
from wickwire.sources.schemas import (
    INTERVAL_DIM,
    NEWS_FACT,
    STAR_SCHEMA,
    SYMBOL_DIM,
    TAG_DIM,
    TableSpec,
)
from wickwire.sources.warehouse import Warehouse, read_tables


def get_first_message_ids(messages: DataFrame, *key_columns: str) -> DataFrame:
    """Return the minimum `msg_id` per key, ignoring rows with a null key column."""
    return (
        messages.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.min("msg_id").alias("msg_id"))
    )


def upsert_dimension(
    warehouse: Warehouse, dimension: TableSpec, messages: DataFrame
) -> DataFrame:
    """Insert new names with surrogate keys assigned in arrival order, and return the full dimension."""
    table, (name_column,) = warehouse.table(dimension), dimension.key
    new_names = get_first_message_ids(messages, name_column).join(
        table.read(), name_column, "left_anti"
    )
    numbered, new_count = number_rows(new_names.orderBy("msg_id"), "place")
    if new_count:
        table.append(
            numbered.withColumn(
                dimension.id_column,
                col("place") + _get_max_used_id(warehouse, dimension),
            )
        )
    return table.read()


def _get_max_used_id(warehouse: Warehouse, dimension: TableSpec) -> int:
    """Return the highest surrogate key in use, so that new names never reuse an orphaned key from imported facts.

    Only the first insert needs to check the fact tables. After that, the dimension itself holds the maximum.
    """
    table = warehouse.table(dimension)
    id_column = dimension.id_column
    if table.has_appends():
        return table.max_id()
    id_dfs = [
        warehouse.read(spec).select(id_column)
        for spec in STAR_SCHEMA
        if id_column in spec.columns
    ]
    return reduce(DataFrame.union, id_dfs).agg(F.max(id_column)).first()[0] or 0


def _upsert_and_compare(
    warehouse: Warehouse, dimension: TableSpec, messages: DataFrame
) -> DataFrame:
    before = warehouse.read(dimension).toDF("old_id", "dim_name")
    after = (
        upsert_dimension(warehouse, dimension, messages)
        .toDF("dim_id", "dim_name")
        .dropna()
    )
    first_message_ids = get_first_message_ids(messages, *dimension.key).toDF(
        "dim_name", "first_msg_id"
    )
    label = lit(dimension.name.removesuffix("_dim")).alias("dimension")
    return (
        after.join(before, "dim_name", "left")
        .join(first_message_ids, "dim_name", "left")
        .select(label, "*")
    )


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three dimensions from the topics and return each name with its id before and after."""
    warehouse = Warehouse.temporary(spark, data_dir)
    prices, news = read_tables(spark, data_dir, "price_messages", "news_messages")
    new_articles = deduplicate_articles(news, "tag_name").join(
        warehouse.read(NEWS_FACT), "url", "left_anti"
    )
    series, tags = run_concurrently(
        spark,
        lambda: materialize(
            get_first_message_ids(decode_valid_bars(prices), *SERIES_NATURAL_KEY)
        ),
        lambda: materialize(get_first_message_ids(new_articles, "tag_name")),
    )
    incoming = [(SYMBOL_DIM, series), (INTERVAL_DIM, series), (TAG_DIM, tags)]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(_upsert_and_compare, warehouse, *pair) for pair in incoming),
        ),
    )
