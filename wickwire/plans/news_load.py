"""Load the news topic into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wickwire.ingest.news_messages import ARTICLE_COLUMNS, decode_news_messages
from wickwire.ingest.verdicts import accepted, refused
from wickwire.operators.dedup import first_per_key
from wickwire.operators.numbering import iter_ordered_batches
from wickwire.plans.dimensions import upsert_dimension
from wickwire.plans.quarantine import BAD_NEWS_MESSAGES, set_aside
from wickwire.scratch import materialize
from wickwire.session import run_concurrently
from wickwire.sources.schemas import NEWS_FACT, TAG_DIM
from wickwire.sources.topics import Topic, get_exported_topic
from wickwire.sources.url_index import UrlIndex
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.runner import run_batches

STORED_URLS = UrlIndex(NEWS_FACT)


def load_news(
    topic: Topic,
    warehouse: Warehouse,
    period: float | None = None,
    messages_per_batch: int | None = None,
) -> StreamingQuery:
    """Load articles deduplicated by URL, keeping the first message. Existing articles are never updated.

    `period` is the trigger interval in seconds. Without it, the job processes all pending messages and stops.
    `messages_per_batch` limits how many are written at a time.
    """
    if messages_per_batch is not None and messages_per_batch < 1:
        raise ValueError("messages_per_batch must be positive")

    decoded = decode_news_messages(
        topic.stream(warehouse.spark, messages_per_batch)
    ).drop("content")
    checkpoint_path = warehouse.progress_folder("load_news")
    return run_batches(
        decoded,
        lambda df, _: store_articles(warehouse, df, messages_per_batch),
        checkpoint_path,
        period,
    )


def store_articles(
    warehouse: Warehouse, decoded: DataFrame, rows_per_write: int | None = None
) -> None:
    """Write one micro-batch of decoded messages. Tags are inserted first, and only for new articles.

    Existing URLs are looked up once, even if `rows_per_write` splits the batch into several writes.
    """
    table = warehouse.table(NEWS_FACT)
    valid = accepted(decoded)

    def insert_articles() -> None:
        new_articles = first_per_key(valid, ["url"], "msg_id").join(
            STORED_URLS.find(warehouse, valid), "url", "left_anti"
        )
        articles = materialize(new_articles.select("msg_id", *ARTICLE_COLUMNS))
        tags = upsert_dimension(warehouse, TAG_DIM, articles)
        for chunk in iter_ordered_batches(articles, "msg_id", rows_per_write):
            table.insert(
                chunk.join(tags, "tag_name", "left").withColumn(
                    "view_number", lit(None)
                )
            )

    run_concurrently(
        warehouse.spark,
        insert_articles,
        lambda: set_aside(warehouse, BAD_NEWS_MESSAGES, refused(decoded)),
    )


def read_added_articles(warehouse: Warehouse) -> DataFrame:
    """Return the articles appended since the initial exports, with their `tag_name`."""
    return (
        warehouse.table(NEWS_FACT)
        .appended_since(0)
        .join(warehouse.read(TAG_DIM), "tag_id", "left")
    )


def news_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the news topic into a warehouse seeded from the exports and return the new articles."""
    warehouse = Warehouse.temporary(spark, data_dir)
    load_news(get_exported_topic(data_dir, "news_messages"), warehouse)
    new_articles = read_added_articles(warehouse)
    return new_articles.select(
        "url", "title", "sentiment_score", "created_date", "view_number", "tag_name"
    )
