"""End-to-end pipeline audits: constraints, topic/warehouse reconciliation, unfinished bars, feeds and rejections."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    struct,
    when,
)

from wickwire.functions.clock import SECOND, to_date, to_micros
from wickwire.functions.columns import any_of, count_if, alias_columns, explode_labels
from wickwire.functions.prices import BAR_NATURAL_KEY, SERIES_NATURAL_KEY, SERIES_KEY
from wickwire.ingest.feeds import ITEM_KEY, decode_feeds, deduplicate_items
from wickwire.ingest.news_messages import decode_news_messages
from wickwire.ingest.price_messages import (
    decode_price_messages,
    decode_valid_bars,
    round_bar_times,
)
from wickwire.ingest.responses import (
    ARRIVAL_ORDER,
    decode_responses,
    extract_response_bars,
)
from wickwire.operators.dedup import last_per_key
from wickwire.operators.lookups import with_series_names
from wickwire.operators.segments import filter_strictly_increasing
from wickwire.operators.spans import get_time_span
from wickwire.scratch import materialize
from wickwire.sources.schemas import AMOUNTS, INDICATOR_KEY, INDICATOR_TYPES, MAX_LENGTH
from wickwire.sources.warehouse import read_table, read_tables


def _find_violations(
    table_name: str, df: DataFrame, id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    return explode_labels(df, "rule", rules).select(
        *alias_columns(table_name=lit(table_name), row_id=col(id_col)), "rule"
    )


def _max_length_rule(*columns: str) -> dict[str, Column]:
    return {
        "too_long": any_of(length(column) > MAX_LENGTH[column] for column in columns)
    }


def find_constraint_violations(
    bars: DataFrame,
    indicators: DataFrame,
    news: DataFrame,
    symbols: DataFrame,
    intervals: DataFrame,
    tags: DataFrame,
) -> DataFrame:
    """Return one row per record and violated constraint; file storage does not enforce keys or length limits."""
    foreign_key_rules = {
        "unknown_symbol": col("symbol_name").isNull(),
        "unknown_interval": col("interval_name").isNull(),
    }
    has_time = col("bar_time").isNotNull()
    indicator_rules = {
        "unknown_type": ~col("type_id").isin(*INDICATOR_TYPES),
        "null_time": ~has_time,
    }
    bar_keys = bars.select(*SERIES_KEY, col("close_time").alias("bar_time"))
    orphaned_indicators = indicators.filter(has_time).join(
        bar_keys, [*SERIES_KEY, "bar_time"], "left_anti"
    )

    # Wrap the key in a struct to make the join null-safe: null struct fields compare as equal.
    indicator_keys = indicators.select(
        "indicator_id", struct(*INDICATOR_KEY).alias("key")
    )
    key_counts = indicator_keys.groupBy("key").agg(
        *alias_columns(first_id=F.min("indicator_id"), copies=count("*"))
    )
    duplicates = indicator_keys.join(
        materialize(key_counts.filter(col("copies") > 1)), "key"
    )

    news_with_tags = news.join(
        tags.select("tag_id", lit(True).alias("is_known")), "tag_id", "left"
    )
    news_rules = {
        "unknown_tag": col("tag_id").isNotNull() & col("is_known").isNull(),
        **_max_length_rule("title", "url"),
    }
    named_bars, named_indicators = (
        with_series_names(df, symbols, intervals, "left") for df in (bars, indicators)
    )
    is_duplicate = col("indicator_id") > col("first_id")
    violations = [
        _find_violations("kline_fact", named_bars, "kline_id", foreign_key_rules),
        _find_violations(
            "indicator_keys",
            named_indicators,
            "indicator_id",
            foreign_key_rules | indicator_rules,
        ),
        _find_violations(
            "indicator_keys", orphaned_indicators, "indicator_id", {"no_bar": has_time}
        ),
        _find_violations(
            "indicator_keys", duplicates, "indicator_id", {"repeated_key": is_duplicate}
        ),
        _find_violations("news_fact", news_with_tags, "news_id", news_rules),
        _find_violations(
            "symbol_dim", symbols, "symbol_id", _max_length_rule("symbol_name")
        ),
        _find_violations(
            "interval_dim", intervals, "interval_id", _max_length_rule("interval_name")
        ),
        _find_violations("tag_dim", tags, "tag_id", _max_length_rule("tag_name")),
    ]
    return reduce(DataFrame.union, violations)


def reconcile_topic(
    messages: DataFrame, bars: DataFrame, symbols: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Count topic-only, warehouse-only, matching and conflicting bars per series."""
    bar_values = struct("close_time", *AMOUNTS)
    # All messages for a bar match the stored bar if their minimum and maximum both do.
    version_aggs = alias_columns(
        messages=count("*"), least=F.min(bar_values), greatest=F.max(bar_values)
    )
    topic_bars = (
        round_bar_times(decode_valid_bars(messages).distinct())
        .groupBy(*BAR_NATURAL_KEY)
        .agg(*version_aggs)
    )
    unique_version = when(col("least") == col("greatest"), col("least")).alias("sent")
    topic_bars = materialize(
        topic_bars.select(*BAR_NATURAL_KEY, "messages", unique_version)
    )

    # Stored bars outside the topic's time range cannot match, so count them without joining them.
    bars_in_range = with_series_names(
        bars.filter(get_time_span(topic_bars, "open_time").holds("open_time")),
        symbols,
        intervals,
    )
    joined_by_series = topic_bars.join(
        bars_in_range.select(*BAR_NATURAL_KEY, bar_values.alias("stored")),
        BAR_NATURAL_KEY,
        "left",
    ).groupBy(*SERIES_NATURAL_KEY)
    topic_counts = joined_by_series.agg(
        *alias_columns(
            message_count=F.sum("messages"),
            topic_only=count_if(col("stored").isNull()),
            shared=count("stored"),
            agreeing=count_if(col("sent") == col("stored")),
        )
    )
    warehouse_counts = with_series_names(
        bars.groupBy(*SERIES_KEY).count(), symbols, intervals
    ).drop(*SERIES_KEY)
    return (
        topic_counts.join(warehouse_counts, SERIES_NATURAL_KEY, "full")
        .fillna(0)
        .select(
            *SERIES_NATURAL_KEY,
            "message_count",
            "topic_only",
            (col("count") - col("shared")).alias("warehouse_only"),
            "agreeing",
            (col("shared") - col("agreeing")).alias("conflicting"),
        )
    )


def find_unfinished_bars(responses: DataFrame) -> DataFrame:
    """Return bars published before they closed, joined to their latest finished version from any response."""
    is_finished = (col("fetched_at") > col("close_time")).alias("is_finished")
    response_bars = materialize(
        extract_response_bars(responses).select(
            *ARRIVAL_ORDER,
            *BAR_NATURAL_KEY,
            "fetched_at",
            "close_price",
            "volume",
            is_finished,
        )
    )
    unfinished_bars = filter_strictly_increasing(
        response_bars, SERIES_NATURAL_KEY, ARRIVAL_ORDER, "open_time"
    ).filter(~col("is_finished"))
    final_bars = last_per_key(
        response_bars.filter("is_finished"), BAR_NATURAL_KEY, *ARRIVAL_ORDER
    )
    close = col("close_price")
    volume = col("volume")
    return unfinished_bars.select(
        *BAR_NATURAL_KEY,
        "fetched_at",
        *alias_columns(published_close=close, published_volume=volume),
    ).join(
        final_bars.select(
            *BAR_NATURAL_KEY, *alias_columns(final_close=close, final_volume=volume)
        ),
        BAR_NATURAL_KEY,
        "left",
    )


def compute_feed_health(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute fetch counts, item outcomes, missing pages and mean discovery delay per outlet and day."""
    group_cols = ["feed_host", "fetch_date"]
    delay_seconds = (to_micros("fetched_at") - to_micros("created_date")) / SECOND
    items = materialize(
        decode_feeds(snapshots).select(
            *ITEM_KEY,
            "feed_host",
            "url",
            "fault",
            *alias_columns(fetch_date=to_date("fetched_at"), delay=delay_seconds),
        )
    )
    is_item = col("item_no").isNotNull()
    fetch_stats = items.groupBy(*group_cols).agg(
        *alias_columns(
            snapshots=count_if(~is_item | (col("item_no") == 0)),
            empty_snapshots=count_if(~is_item),
            faultless=count_if(col("fault").isNull()),
            rejected=count_if(is_item & col("fault").isNotNull()),
        )
    )
    first_pages = pages.groupBy("url").agg(
        min_by(col("html").isNotNull(), "page_id").alias("has_page")
    )
    accepted_aggs = alias_columns(
        accepted=count("*"),
        pages_missing=count("*") - count_if(col("has_page")),
        mean_delay_seconds=avg("delay"),
    )
    accepted_stats = (
        deduplicate_items(items)
        .join(first_pages, "url", "left")
        .groupBy(*group_cols)
        .agg(*accepted_aggs)
    )
    duplicate_count = (col("faultless") - col("accepted")).alias("seen")
    daily_stats = fetch_stats.join(accepted_stats, group_cols, "left").fillna(
        0, ["accepted", "pages_missing"]
    )
    return daily_stats.select(
        *group_cols,
        "snapshots",
        "empty_snapshots",
        "accepted",
        duplicate_count,
        "rejected",
        "pages_missing",
        "mean_delay_seconds",
    )


def count_rejections(
    responses: DataFrame, snapshots: DataFrame, prices: DataFrame, news: DataFrame
) -> DataFrame:
    """Count rejected records per source, unit, day and reason, with their share of that source and unit's daily total.

    A unit is a whole `fetch`, a single `entry` within a fetch, or a `message`. Redelivered messages count once.
    """

    def get_fetch_statuses(
        df: DataFrame, entry_index_col: str, status: Column
    ) -> DataFrame:
        is_entry = col(entry_index_col).isNotNull()
        units = explode_labels(
            df,
            "unit",
            {"fetch": ~is_entry | (col(entry_index_col) == 0), "entry": is_entry},
        )
        reason = when(is_entry & (col("unit") == "fetch"), "ok").otherwise(status)
        return units.select("unit", to_date("fetched_at"), reason)

    def get_message_statuses(df: DataFrame) -> DataFrame:
        deduplicated = df.select("msg_id", "sent_at", "verdict").distinct()
        return deduplicated.select(lit("message"), to_date("sent_at"), "verdict")

    statuses_by_source = {
        "responses": get_fetch_statuses(
            decode_responses(responses), "element_no", col("verdict")
        ),
        "feeds": get_fetch_statuses(
            decode_feeds(snapshots), "item_no", coalesce("fault", lit("ok"))
        ),
        "prices": get_message_statuses(decode_price_messages(prices)),
        "news": get_message_statuses(decode_news_messages(news)),
    }
    group_cols = ["source", "unit", "arrival_date"]
    status_dfs = (
        df.select(lit(source), "*").toDF(*group_cols, "reason")
        for source, df in statuses_by_source.items()
    )
    counts = (
        reduce(DataFrame.union, status_dfs)
        .groupBy(*group_cols, "reason")
        .agg(count("*").alias("records"))
    )
    share = col("records") / F.sum("records").over(Window.partitionBy(*group_cols))
    return counts.withColumn("day_share", share).filter(col("reason") != "ok")


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key, unique key and length violations; the result is empty if the warehouse is valid."""
    table_names = [
        "kline_fact",
        "indicator_keys",
        "news_fact",
        "symbol_dim",
        "interval_dim",
        "tag_dim",
    ]
    return find_constraint_violations(*read_tables(spark, data_dir, *table_names))


def topic_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the price topic against the stored bars for each series."""
    return reconcile_topic(
        *read_tables(
            spark,
            data_dir,
            "price_messages",
            "kline_fact",
            "symbol_dim",
            "interval_dim",
        )
    )


def unfinished_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bars published before they closed, with their final close and volume."""
    return find_unfinished_bars(read_table(spark, data_dir, "kline_responses"))


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed health metrics for each outlet."""
    return compute_feed_health(
        *read_tables(spark, data_dir, "feed_snapshots", "article_pages")
    )


def rejection_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejection reasons per source and day to help detect producers that send malformed input."""
    table_names = [
        "kline_responses",
        "feed_snapshots",
        "price_messages",
        "news_messages",
    ]
    return count_rejections(*read_tables(spark, data_dir, *table_names))
