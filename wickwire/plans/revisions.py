"""Apply corrections to stored bars, indicator values and sentiment scores, since the load jobs are insert-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from wickwire.functions.columns import first_matching_label, alias_columns
from wickwire.functions.prices import (
    BAR_KEY,
    BAR_NATURAL_KEY,
    SERIES_NATURAL_KEY,
    SERIES_KEY,
)
from wickwire.ingest.pages import extract_selected_page_texts
from wickwire.ingest.price_messages import decode_valid_bars, round_bar_times
from wickwire.operators.dedup import last_per_key, filter_to_incoming_keys
from wickwire.operators.indicators import to_values
from wickwire.operators.lookups import with_series_ids
from wickwire.operators.sentiment import score_words
from wickwire.operators.spans import get_time_span
from wickwire.plans.bar_changes import get_affected_indicators
from wickwire.plans.dimensions import upsert_dimension
from wickwire.plans.price_load import load_prices
from wickwire.scratch import materialize
from wickwire.session import run_concurrently
from wickwire.sources.schemas import (
    AMOUNTS,
    INDICATOR_KEY,
    INTERVAL_DIM,
    KLINE_FACT,
    NEWS_FACT,
    SYMBOL_DIM,
    TableSpec,
)
from wickwire.sources.table import DELETED
from wickwire.sources.topics import get_exported_topic
from wickwire.sources.warehouse import (
    Warehouse,
    build_indicator_type_dim,
    read_table,
    read_tables,
)

# A value is restated if its relative change exceeds this threshold.
RESTATEMENT_THRESHOLD = 1e-6

# Unrounded indicator values that, unlike `indicator_fact`, may be restated.
INDICATOR_RECORD = TableSpec(
    "indicator_record",
    {**INDICATOR_KEY, "indicator_value": "double"},
    key=tuple(INDICATOR_KEY),
    time="bar_time",
)

_REVISABLE_COLUMNS = ["close_time", *AMOUNTS]


def merge_revisions(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Upsert the latest version of each bar, then read back and return the changed bars with their `action`.

    An updated bar keeps its `kline_id`. Only changed rows are written.
    """
    table = warehouse.table(KLINE_FACT)
    bar_versions = round_bar_times(decode_valid_bars(messages)).drop("sent_at")
    latest_bars = materialize(last_per_key(bar_versions, BAR_NATURAL_KEY, "msg_id"))
    symbols, intervals, time_span = run_concurrently(
        warehouse.spark,
        lambda: upsert_dimension(warehouse, SYMBOL_DIM, latest_bars),
        lambda: upsert_dimension(warehouse, INTERVAL_DIM, latest_bars),
        lambda: get_time_span(latest_bars, "open_time"),
    )

    existing_bars = table.read(time_span).select(
        *BAR_KEY, "kline_id", struct(*_REVISABLE_COLUMNS).alias("old")
    )
    action = first_matching_label(
        {
            "insert": col("kline_id").isNull(),
            "update": col("old") != struct(*_REVISABLE_COLUMNS),
        }
    )
    joined = with_series_ids(latest_bars, symbols, intervals).join(
        existing_bars, BAR_KEY, "left"
    )
    changes = joined.withColumns(
        {"action": action, "old_close_price": col("old.close_price")}
    ).drop("old")
    changes = materialize(changes.filter(col("action").isNotNull()))

    inserts, updates = (
        changes.filter(col("action") == action_name)
        for action_name in ("insert", "update")
    )
    if not inserts.isEmpty():
        table.insert(inserts)
    if not updates.isEmpty():
        table.upsert(updates)
    merged = table.read(time_span).join(
        changes.select(*BAR_KEY, *SERIES_NATURAL_KEY, "action", "old_close_price"),
        BAR_KEY,
    )
    return merged.select(
        *BAR_NATURAL_KEY, "action", *_REVISABLE_COLUMNS, "old_close_price"
    )


def record_indicators(warehouse: Warehouse) -> None:
    """Overwrite `indicator_record` with the unrounded indicator values of all stored bars."""
    record_table = warehouse.table(INDICATOR_RECORD)
    current_version = warehouse.table(KLINE_FACT).version()
    computed, _ = get_affected_indicators(warehouse, record_table, None)
    record_table.replace(to_values(computed, build_indicator_type_dim(warehouse.spark)))
    warehouse.set_mark(INDICATOR_RECORD.name, current_version)


def restate_indicators(warehouse: Warehouse) -> DataFrame:
    """Restate the indicator values affected by bars added or revised since the last run, and return the corrections.

    Each series is recomputed only around those bars. Values for new bars are also recorded so that a later run can
    restate them, but they are not returned as corrections.
    """
    record_table = warehouse.table(INDICATOR_RECORD)
    bar_table = warehouse.table(KLINE_FACT)
    current_version = bar_table.version()
    processed_version = warehouse.mark(INDICATOR_RECORD.name)
    if processed_version is None:
        raise ValueError(
            "there is nothing to restate before the indicators have been recorded"
        )
    computed, recorded = get_affected_indicators(
        warehouse, record_table, processed_version
    )
    old_values = materialize(recorded)
    new_values = to_values(computed, build_indicator_type_dim(warehouse.spark))

    changes = materialize(_diff_indicators(old_values, new_values))
    if not changes.isEmpty():
        new_value = col("new_value")
        record_table.upsert(
            changes.withColumns(
                {"indicator_value": new_value, DELETED: new_value.isNull()}
            )
        )
    warehouse.set_mark(INDICATOR_RECORD.name, current_version)
    return filter_to_incoming_keys(
        changes, old_values, [*SERIES_KEY, "bar_time"]
    ).select(*changes.columns)


def _diff_indicators(old_values: DataFrame, new_values: DataFrame) -> DataFrame:
    joined = old_values.withColumnRenamed("indicator_value", "old_value").join(
        new_values.withColumnRenamed("indicator_value", "new_value"),
        list(INDICATOR_KEY),
        "full",
    )
    old_value = col("old_value")
    new_value = col("new_value")
    exceeds_threshold = F.abs(new_value - old_value) > RESTATEMENT_THRESHOLD * greatest(
        F.abs(new_value), F.abs(old_value)
    )
    action = first_matching_label(
        {
            "insert": old_value.isNull(),
            "delete": new_value.isNull(),
            "update": exceeds_threshold,
        }
    )
    return joined.select(
        *INDICATOR_KEY, action.alias("action"), old_value, new_value
    ).filter(col("action").isNotNull())


def rescore_articles(
    warehouse: Warehouse, pages: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Update each stored article's score from its latest successfully fetched page; return the old and new scores."""
    table = warehouse.table(NEWS_FACT)
    valid_pages = pages.filter((col("http_status") == 200) & col("html").isNotNull())
    articles = materialize(
        table.read().join(
            valid_pages.groupBy("url").agg(F.max("page_id").alias("page_id")), "url"
        )
    )
    scores = score_words(
        extract_selected_page_texts(pages, articles.select("page_id")),
        ["page_id"],
        lexicon,
    )
    rescored = articles.join(
        scores.select("page_id", col("score").cast("float")), "page_id"
    )
    updates = materialize(rescored.filter(col("score") != col("sentiment_score")))
    if not updates.isEmpty():
        table.upsert(updates.withColumn("sentiment_score", col("score")))
    old_scores = articles.select(
        "news_id", "page_id", *alias_columns(old_score=col("sentiment_score"))
    )
    return old_scores.join(
        table.read().select(
            "news_id", *alias_columns(new_score=col("sentiment_score"))
        ),
        "news_id",
    )


def kline_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the price topic's latest bar versions into the exported warehouse and return the inserts and updates."""
    return merge_revisions(
        Warehouse.temporary(spark, data_dir),
        read_table(spark, data_dir, "price_messages"),
    )


def indicator_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported bars' indicator values that change after loading late-arriving bars from the price topic."""
    warehouse = Warehouse.temporary(spark, data_dir)
    record_indicators(warehouse)
    load_prices(get_exported_topic(data_dir, "price_messages"), warehouse)
    return restate_indicators(warehouse)


def news_rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the exported articles with the current lexicon and return their old and new scores."""
    pages, lexicon = read_tables(spark, data_dir, "article_pages", "sentiment_lexicon")
    return rescore_articles(Warehouse.temporary(spark, data_dir), pages, lexicon)
