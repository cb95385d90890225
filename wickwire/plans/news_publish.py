"""Publish landed feeds and pages as news messages with sentiment scores."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from wickwire.functions.columns import alias_columns
from wickwire.ingest.feeds import ITEM_KEY, decode_feeds, deduplicate_items
from wickwire.ingest.pages import extract_selected_page_texts
from wickwire.operators.dedup import filter_to_incoming_keys
from wickwire.operators.sentiment import score_in_context, score_words
from wickwire.operators.sentiment_rules import score_with_all_rules
from wickwire.plans.page_files import (
    PAGE_FILES,
    PREFERRED_PAGE_FILES,
    read_candidate_pages,
)
from wickwire.plans.quarantine import BAD_FEED_ITEMS, set_aside
from wickwire.scratch import materialize
from wickwire.session import run_concurrently
from wickwire.sources.schemas import (
    ARTICLE_PAGES,
    FEED_SNAPSHOTS,
    SENTIMENT_LEXICON,
    TableSpec,
)
from wickwire.sources.topics import (
    FolderTopic,
    Topic,
    read_landing_files,
    stream_landing_files,
)
from wickwire.sources.url_index import UrlIndex
from wickwire.sources.warehouse import Warehouse, export_path
from wickwire.streaming.runner import run_batches

# Trigger interval in seconds for picking up new feeds.
NEWS_PERIOD = 30

SCORERS = {
    "words": score_words,
    "context": score_in_context,
    "all": score_with_all_rules,
}

LINK_RULES = TableSpec("link_rules", {"feed_host": "string", "prefix": "string"})
PUBLISHED_URLS = TableSpec("published_urls", {"url": "string"})
PUBLISHED_INDEX = UrlIndex(PUBLISHED_URLS)
MESSAGE_FIELDS = "url string, title string, created_date string, tag string, content string, sentiment_score double"


@dataclass(frozen=True)
class NewsSources:
    """Input paths for feed snapshots, article pages and the lexicon, and the `SCORERS` entry to use.

    `link_rules` is a Parquet table of `feed_host` and `prefix`, as expected by `decode_feeds`. `preferred_pages` is an
    alternative page source that takes precedence over `pages` for any URL it contains.
    """

    feeds: str
    pages: str
    lexicon: str
    rules: str = "words"
    link_rules: str | None = None
    preferred_pages: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> NewsSources:
        specs = (FEED_SNAPSHOTS, ARTICLE_PAGES, SENTIMENT_LEXICON)
        return cls(*(export_path(data_dir, spec.name) for spec in specs))


def publish_news(
    sources: NewsSources,
    topic: Topic,
    warehouse: Warehouse,
    period: float | None = NEWS_PERIOD,
) -> StreamingQuery:
    """Publish the first complete item per URL that matches its feed's link rule, with its page text and score.

    Pages and the lexicon are reloaded for every micro-batch. The warehouse stores the checkpoint, published URLs, page
    file index and quarantined rows. With `period=None`, the job processes the available files and stops.
    """
    link_rules = (
        read_landing_files(warehouse.spark, sources.link_rules, LINK_RULES)
        if sources.link_rules
        else None
    )
    items = decode_feeds(
        stream_landing_files(warehouse.spark, sources.feeds, FEED_SNAPSHOTS), link_rules
    )
    checkpoint_path = warehouse.progress_folder("publish_news")
    return run_batches(
        items, partial(_publish, sources, topic, warehouse), checkpoint_path, period
    )


def _publish(
    sources: NewsSources,
    topic: Topic,
    warehouse: Warehouse,
    items: DataFrame,
    batch: str,
) -> None:
    spark = warehouse.spark
    published_table = warehouse.table(PUBLISHED_URLS)

    def read_pages(
        index: UrlIndex, folder: str, requested_items: DataFrame
    ) -> DataFrame:
        # Skip the index for the first batch: it covers the whole feed backlog, so it needs most pages anyway.
        if not published_table.is_written(before=batch):
            return read_landing_files(spark, folder, ARTICLE_PAGES)
        return read_candidate_pages(warehouse, index, folder, requested_items)

    def publish_new_items() -> None:
        published_urls = PUBLISHED_INDEX.find(warehouse, items, before=batch)
        new_items = materialize(
            deduplicate_items(items).join(published_urls, "url", "left_anti")
        )
        if new_items.isEmpty():
            return
        indexed_folders = [
            (PREFERRED_PAGE_FILES, sources.preferred_pages),
            (PAGE_FILES, sources.pages),
        ]
        page_sources = [
            read_pages(index, folder, new_items)
            for index, folder in indexed_folders
            if folder
        ]
        lexicon = read_landing_files(spark, sources.lexicon, SENTIMENT_LEXICON)
        topic.publish(
            compose_messages(new_items, page_sources, lexicon, sources.rules),
            ITEM_KEY,
            batch,
        )
        published_table.append(new_items, batch)

    rejected = items.filter(col("fault").isNotNull()).withColumnRenamed(
        "fault", "reason"
    )
    run_concurrently(
        spark,
        publish_new_items,
        partial(set_aside, warehouse, BAD_FEED_ITEMS, rejected),
    )


def _extract_first_page_texts(
    items: DataFrame, page_sources: list[DataFrame]
) -> DataFrame:
    """Return `url` and `content` for each item, parsing only its earliest page in the first source that has one."""
    texts = []
    for pages in page_sources:
        first_page_ids = materialize(
            filter_to_incoming_keys(pages, items, ["url"])
            .groupBy("url")
            .agg(F.min("page_id").alias("page_id"))
        )
        texts.append(
            extract_selected_page_texts(pages, first_page_ids).select("url", "content")
        )
        items = items.join(first_page_ids, "url", "left_anti")
    return materialize(reduce(DataFrame.union, texts))


def compose_messages(
    items: DataFrame, page_sources: list[DataFrame], lexicon: DataFrame, rules: str
) -> DataFrame:
    """Build one unkeyed JSON message per item. Items without a page get a sentiment score of 0."""
    texts = _extract_first_page_texts(items, page_sources)
    scored = items.join(texts, "url", "left").join(
        SCORERS[rules](texts, ["url"], lexicon), "url", "left"
    )
    fields = alias_columns(
        title=col("title"),
        url=col("url"),
        created_date=col("local_date"),
        tag=col("tag"),
        content=coalesce("content", lit("")),
        sentiment_score=coalesce("score", lit(0.0)),
    )
    payload = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return scored.select(
        *ITEM_KEY, *alias_columns(msg_key=lit(None).cast("string"), payload=payload)
    )


def news_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landed feeds to a new topic and return the parsed messages."""
    warehouse = Warehouse.temporary(spark)
    topic = FolderTopic(warehouse.topic_folder("news"))
    publish_news(NewsSources.in_folder(data_dir), topic, warehouse, period=None)
    return topic.read(spark).select(inline(array(from_json("payload", MESSAGE_FIELDS))))
