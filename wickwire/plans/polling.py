"""Poll the exchange or news outlets once and land the raw responses for the publishing jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    lit,
    parse_url,
    url_encode,
)

from wickwire.functions.prices import BARS_PER_REQUEST, POLLED_INTERVALS
from wickwire.ingest.feeds import decode_feeds
from wickwire.operators.dedup import filter_to_incoming_keys
from wickwire.operators.numbering import number_rows
from wickwire.scratch import materialize
from wickwire.sources.schemas import ARTICLE_PAGES, FEED_SNAPSHOTS, KLINE_RESPONSES
from wickwire.sources.table import Table
from wickwire.sources.web import CONNECTIONS, HttpGetter, fetch, http_get


def poll_prices(
    endpoint: str,
    symbols: DataFrame,
    responses_path: str,
    intervals: Sequence[str] = POLLED_INTERVALS,
    get: HttpGetter = http_get,
    connections: int = CONNECTIONS,
) -> None:
    """Fetch the latest bars for each `symbol_name` and interval, and write the responses to `responses_path`."""
    series = symbols.select(
        "symbol_name", explode(lit(list(intervals))).alias("interval_name")
    )
    query = format_string(
        f"?symbol=%s&interval=%s&limit={BARS_PER_REQUEST}",
        *map(url_encode, series.columns),
    )
    responses = fetch(
        series.withColumn("url", concat(lit(endpoint), query)), get, connections
    )
    Table(symbols.sparkSession, responses_path, KLINE_RESPONSES).insert(
        responses.withColumnRenamed("body", "response_body")
    )


def poll_news(
    feed_urls: DataFrame,
    feeds_path: str,
    pages_path: str,
    get: HttpGetter = http_get,
    connections: int = CONNECTIONS,
    link_rules: DataFrame | None = None,
) -> None:
    """Fetch each feed's `url` and any pages of its valid items that have not been fetched yet.

    Only links allowed by `link_rules` are followed, by default those on the feed's own host. Pages are written before
    feeds so that no item is published without its page.
    """
    spark = feed_urls.sparkSession
    feeds_table = Table(spark, feeds_path, FEED_SNAPSHOTS)
    pages_table = Table(spark, pages_path, ARTICLE_PAGES)
    responses = fetch(
        feed_urls.select("url", parse_url("url", lit("HOST")).alias("feed_host")),
        get,
        connections,
    )
    snapshots, _ = number_rows(
        responses.withColumnRenamed("body", "feed_xml"),
        "snapshot_id",
        feeds_table.max_id(),
    )

    links = materialize(
        decode_feeds(snapshots, link_rules)
        .filter(col("fault").isNull())
        .select("url")
        .distinct()
    )
    unfetched = links.join(
        filter_to_incoming_keys(pages_table.read(), links, ["url"]), "url", "left_anti"
    )
    pages_table.insert(
        fetch(unfetched, get, connections).withColumnRenamed("body", "html")
    )
    feeds_table.append(snapshots)
