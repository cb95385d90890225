"""Streaming sentiment windows, burst detection and URL deduplication for the news topic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.clock import DAY, HOUR, floor_time, shift
from wickwire.functions.columns import alias_columns
from wickwire.ingest.verdicts import deduplicate_messages
from wickwire.operators.cooldown import throttle_per_key
from wickwire.operators.dedup import filter_to_incoming_keys
from wickwire.operators.spans import get_time_span
from wickwire.scratch import materialize
from wickwire.sources.schemas import TIME, TableSpec
from wickwire.sources.table import DELETED
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.url_index import UrlIndex
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.arrivals import (
    stream_new_tagged_articles,
    stream_valid_articles,
)
from wickwire.streaming.runner import run_batches

WINDOW_HOURS = 6
BURST_GAP = HOUR
MIN_BURST_ARTICLES = 3
URL_DEDUP_COOLDOWN = DAY

_STATS_COLUMNS = {"article_count": "bigint", "mean_score": "double"}

TAG_WINDOWS = TableSpec(
    "live_tag_windows",
    {
        "tag_name": "string",
        "window_start": TIME,
        **_STATS_COLUMNS,
        "min_score": "double",
        "max_score": "double",
    },
    key=("tag_name", "window_start"),
    time="window_start",
)
# Sessions of any size are stored, since a late article can merge two short sessions into a burst.
TAG_SESSIONS = TableSpec(
    "live_tag_runs",
    {"tag_name": "string", "burst_start": TIME, "burst_end": TIME, **_STATS_COLUMNS},
    key=("tag_name", "burst_end"),
    time="burst_end",
)
DEDUPLICATED_NEWS = TableSpec(
    "passed_news",
    {
        "msg_id": "bigint",
        "url": "string",
        "sent_at": TIME,
        "title": "string",
        "pass_no": "int",
    },
    time="sent_at",
)
DEDUPLICATED_URLS = UrlIndex(DEDUPLICATED_NEWS, ("sent_at", "pass_no"))


def _sentiment_aggregates() -> list[Column]:
    return alias_columns(article_count=count("*"), mean_score=avg("sentiment_score"))


def _merged_sentiment_aggregates() -> list[Column]:
    total_count = F.sum("article_count")
    return alias_columns(
        article_count=total_count,
        mean_score=F.sum(col("mean_score") * col("article_count")) / total_count,
    )


def follow_tag_windows(
    news: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Maintain `live_tag_windows` with per-tag sentiment over six-hour windows that slide hourly."""
    articles = stream_new_tagged_articles(warehouse.spark, news)
    checkpoint_dir = warehouse.progress_folder(TAG_WINDOWS.name)
    return run_batches(
        articles, partial(_update_windows, warehouse), checkpoint_dir, period
    )


def _update_windows(warehouse: Warehouse, articles: DataFrame, batch: str) -> None:
    table = warehouse.table(TAG_WINDOWS)
    hourly_stats = articles.groupBy(
        "tag_name", floor_time("created_date", HOUR).alias("hour")
    ).agg(
        *_sentiment_aggregates(),
        *alias_columns(
            min_score=F.min("sentiment_score"), max_score=F.max("sentiment_score")
        ),
    )
    window_starts = array(
        *(shift("hour", -hours_back * HOUR) for hours_back in range(WINDOW_HOURS))
    )
    partial_stats = hourly_stats.withColumn(
        "window_start", explode(window_starts)
    ).drop("hour")
    if table.is_written(before=batch):
        partial_stats = materialize(partial_stats)
        stored_windows = table.read(
            get_time_span(partial_stats, "window_start"), before=batch
        )
        partial_stats = partial_stats.unionByName(
            filter_to_incoming_keys(stored_windows, partial_stats, TAG_WINDOWS.key)
        )
    min_max_aggregates = alias_columns(
        min_score=F.min("min_score"), max_score=F.max("max_score")
    )
    table.upsert(
        partial_stats.groupBy(*TAG_WINDOWS.key).agg(
            *_merged_sentiment_aggregates(), *min_max_aggregates
        ),
        batch,
    )


def follow_bursts(
    news: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Maintain `live_tag_runs` with per-tag sessions in which consecutive articles are at most an hour apart."""
    articles = stream_new_tagged_articles(warehouse.spark, news)
    checkpoint_dir = warehouse.progress_folder(TAG_SESSIONS.name)
    return run_batches(
        articles, partial(_update_sessions, warehouse), checkpoint_dir, period
    )


def _update_sessions(warehouse: Warehouse, articles: DataFrame, batch: str) -> None:
    table = warehouse.table(TAG_SESSIONS)
    # A tag's articles in the same clock hour always share a session, so even a hot tag reduces to one row per hour.
    partial_sessions = (
        articles.groupBy("tag_name", floor_time("created_date", BURST_GAP))
        .agg(
            *alias_columns(
                burst_start=F.min("created_date"), burst_end=F.max("created_date")
            ),
            *_sentiment_aggregates(),
        )
        .select(*TAG_SESSIONS.columns)
    )
    if not table.is_written(before=batch):
        table.upsert(_merge_sessions(partial_sessions), batch)
        return
    candidate_sessions = table.read(
        get_time_span(articles, "created_date").widened(before=BURST_GAP).onward(),
        before=batch,
    )
    stored_sessions = materialize(
        filter_to_incoming_keys(candidate_sessions, articles, ["tag_name"])
    )
    merged_sessions = materialize(
        _merge_sessions(partial_sessions.unionByName(stored_sessions))
    )
    tombstones = stored_sessions.join(
        merged_sessions, list(TAG_SESSIONS.key), "left_anti"
    ).withColumn(DELETED, lit(True))
    upserts = merged_sessions.join(
        stored_sessions, [*TAG_SESSIONS.key, "article_count"], "left_anti"
    ).withColumn(DELETED, lit(False))
    table.upsert(upserts.unionByName(tombstones), batch)


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    tag_window = Window.partitionBy("tag_name").orderBy("burst_start", "burst_end")
    max_previous_end = F.max("burst_end").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = partial_sessions.withColumn(
        "is_break", col("burst_start") > shift(max_previous_end, BURST_GAP)
    )
    return (
        with_boundaries.withColumn("run", count_if("is_break").over(tag_window))
        .groupBy("tag_name", "run")
        .agg(
            *alias_columns(
                burst_start=F.min("burst_start"), burst_end=F.max("burst_end")
            ),
            *_merged_sentiment_aggregates(),
        )
        .drop("run")
    )


def read_bursts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(TAG_SESSIONS).filter(
        col("article_count") >= MIN_BURST_ARTICLES
    )


def follow_fresh_versions(
    news: Topic, warehouse: Warehouse, period: float | None = None
) -> StreamingQuery:
    """Append each message to `passed_news` unless its URL was emitted in the 24 hours before its `sent_at`."""
    messages = stream_valid_articles(warehouse.spark, news).select(
        "msg_id", "url", "sent_at", "title"
    )
    return run_batches(
        messages,
        partial(_deduplicate_news, warehouse),
        warehouse.progress_folder(DEDUPLICATED_NEWS.name),
        period,
    )


def _deduplicate_news(warehouse: Warehouse, messages: DataFrame, batch: str) -> None:
    table = warehouse.table(DEDUPLICATED_NEWS)
    previously_emitted = DEDUPLICATED_URLS.find(warehouse, messages, before=batch)
    table.append(
        throttle_per_key(
            deduplicate_messages(messages),
            previously_emitted,
            ["url"],
            "sent_at",
            URL_DEDUP_COOLDOWN,
        ),
        batch,
    )


def stream_tag_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the news topic and return per-tag sentiment over sliding six-hour windows."""
    warehouse = Warehouse.temporary(spark)
    follow_tag_windows(get_exported_topic(data_dir, "news_messages"), warehouse)
    return warehouse.read(TAG_WINDOWS)


def stream_news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the news topic and return the per-tag sessions with at least three articles."""
    warehouse = Warehouse.temporary(spark)
    follow_bursts(get_exported_topic(data_dir, "news_messages"), warehouse)
    return read_bursts(warehouse)


def stream_url_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the news topic and return its messages deduplicated by URL with a 24-hour cooldown."""
    warehouse = Warehouse.temporary(spark)
    follow_fresh_versions(get_exported_topic(data_dir, "news_messages"), warehouse)
    return warehouse.read(DEDUPLICATED_NEWS)
