"""Job pipelines for scheduled runs. Each terminates on its own and resumes from its last checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    when,
)

from wickwire.functions.prices import BAR_NATURAL_KEY, SERIES_NATURAL_KEY
from wickwire.operators.indicators import INDICATORS, with_indicators
from wickwire.operators.lookups import with_series_names
from wickwire.plans.indicator_load import load_indicators
from wickwire.plans.news_load import read_added_articles, load_news
from wickwire.plans.news_publish import NewsSources, publish_news
from wickwire.plans.price_load import load_prices
from wickwire.plans.price_publish import publish_prices
from wickwire.scratch import new_scratch_path
from wickwire.sources.schemas import (
    INDICATOR_FACT,
    INDICATOR_TYPE_DIM,
    INTERVAL_DIM,
    KLINE_FACT,
    SYMBOL_DIM,
    TAG_DIM,
)
from wickwire.sources.topics import FolderTopic, Topic, get_exported_topic
from wickwire.sources.warehouse import Warehouse, export_path, read_table

# Link prefix templates for outlets that use more than one prefix, keyed by feed host suffix.
OUTLET_PREFIXES = {
    "wire.example": ["https://%s/", "https://%s.promo.test/"],
    "-post.example": ["https://%s/", "http://%s/"],
}


def refresh_prices(topic: Topic, warehouse: Warehouse) -> DataFrame:
    """Load pending price messages and, only if that succeeds, append and return the missing indicators."""
    load_prices(topic, warehouse)
    return load_indicators(warehouse)


def run_price_flow(
    responses_path: str, warehouse: Warehouse, topic: Topic | None = None
) -> None:
    """Publish responses, load the bars and compute indicators. Defaults to a topic stored in the warehouse."""
    topic = topic or FolderTopic(warehouse.topic_folder("prices")).create(
        warehouse.spark
    )
    publish_prices(responses_path, topic, warehouse, period=None)
    refresh_prices(topic, warehouse)


def run_news_flow(
    sources: NewsSources, warehouse: Warehouse, topic: Topic | None = None
) -> None:
    """Publish feeds and pages as scored messages and load the articles. Defaults to a topic stored in the warehouse."""
    topic = topic or FolderTopic(warehouse.topic_folder("news")).create(warehouse.spark)
    publish_news(sources, topic, warehouse, period=None)
    load_news(topic, warehouse)


def _with_names(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return with_series_names(
        df, warehouse.read(SYMBOL_DIM), warehouse.read(INTERVAL_DIM)
    )


def _select_named_indicators(indicators: DataFrame, warehouse: Warehouse) -> DataFrame:
    enriched = _with_names(indicators, warehouse).join(
        warehouse.read(INDICATOR_TYPE_DIM), "type_id"
    )
    return enriched.select(
        *SERIES_NATURAL_KEY, "type_name", "bar_time", "indicator_value"
    )


def stored_indicators(warehouse: Warehouse) -> DataFrame:
    """Return a denormalized view of the indicator table for dashboards, with one row per `indicator_id`.

    A name is null if its id has no dimension row. `has_value` is false for keys that were imported without a value.
    """
    indicators = warehouse.read(INDICATOR_FACT).withColumn(
        "has_value", col("indicator_value").isNotNull()
    )
    for dimension in (SYMBOL_DIM, INTERVAL_DIM, INDICATOR_TYPE_DIM):
        indicators = indicators.join(
            warehouse.read(dimension), dimension.id_column, "left"
        )
    name_columns = [*SERIES_NATURAL_KEY, "type_name"]
    return indicators.select(
        "indicator_id",
        "symbol_id",
        *name_columns,
        "bar_time",
        "indicator_value",
        "has_value",
    )


def hourly_price_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse seeded from the exports and return the new indicator values with dimension names."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return _select_named_indicators(
        refresh_prices(get_exported_topic(data_dir, "price_messages"), warehouse),
        warehouse,
    )


def indicator_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the indicators, then return the values that an incremental refresh adds from the new bars onward."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load_indicators(warehouse)
    return _select_named_indicators(
        refresh_prices(get_exported_topic(data_dir, "price_messages"), warehouse),
        warehouse,
    )


def stored_indicator_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the indicators and return the table with dimension names, one rounded value per row."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load_indicators(warehouse)
    return stored_indicators(warehouse)


def price_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price flow on an empty warehouse and return every stored bar with its unrounded indicators."""
    warehouse = Warehouse.temporary(spark)
    run_price_flow(export_path(data_dir, "kline_responses"), warehouse)
    bars = _with_names(with_indicators(warehouse.read(KLINE_FACT)), warehouse)
    return bars.select(*BAR_NATURAL_KEY, "close_time", "close_price", *INDICATORS)


def news_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the news flow on a warehouse seeded from the exports and return the new articles."""
    warehouse = Warehouse.temporary(spark, data_dir)
    run_news_flow(NewsSources.in_folder(data_dir), warehouse)
    new_tags = (
        warehouse.table(TAG_DIM)
        .appended_since(0)
        .select("tag_id", lit(True).alias("new_tag"))
    )
    new_articles = (
        read_added_articles(warehouse)
        .join(new_tags, "tag_id", "left")
        .fillna({"new_tag": False})
    )
    return new_articles.select(
        "url", "title", "sentiment_score", "created_date", "tag_name", "new_tag"
    )


def _outlet_link_rules(snapshots: DataFrame) -> DataFrame:
    host = col("feed_host")
    prefixes = (
        when(
            host.endswith(suffix),
            array(*(format_string(template, host) for template in templates)),
        )
        for suffix, templates in OUTLET_PREFIXES.items()
    )
    return (
        snapshots.select(host)
        .distinct()
        .select(host, explode(coalesce(*prefixes)).alias("prefix"))
    )


def news_full_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the news flow with outlet-specific link rules and all sentiment rules, and return the new articles."""
    warehouse = Warehouse.temporary(spark, data_dir)
    link_rules_path = new_scratch_path(spark, "link-rules")
    _outlet_link_rules(read_table(spark, data_dir, "feed_snapshots")).write.parquet(
        link_rules_path
    )
    table_names = ("feed_snapshots", "article_pages", "full_lexicon", "opinion_pages")
    feeds_path, pages_path, lexicon_path, opinions_path = (
        export_path(data_dir, name) for name in table_names
    )
    run_news_flow(
        NewsSources(
            feeds_path, pages_path, lexicon_path, "all", link_rules_path, opinions_path
        ),
        warehouse,
    )
    return read_added_articles(warehouse).select(
        "url", "title", "sentiment_score", "created_date", "tag_name"
    )
