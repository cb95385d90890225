"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickwire.catalog import discover_queries
from wickwire.commands import build_command_parser, run_command, summary
from wickwire.functions.prices import POLLED_INTERVALS
from wickwire.models.neural import classify_articles
from wickwire.plans import (
    dump,
    flows,
    indicator_load,
    mirror,
    news_load,
    news_publish,
    polling,
    price_load,
    price_publish,
    revisions,
    upkeep,
)
from wickwire.plans.news_publish import NEWS_PERIOD, SCORERS, NewsSources
from wickwire.plans.price_publish import PRICE_PERIOD
from wickwire.plans.setup import seeded_types, initialize_warehouse
from wickwire.sources import schemas
from wickwire.sources.database import Database
from wickwire.sources.topics import open_topic, read_landing_files
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming.indicators import follow_indicators
from wickwire.streaming.monitor import follow_ingest
from wickwire.streaming.news import (
    follow_bursts,
    follow_fresh_versions,
    follow_tag_windows,
)
from wickwire.streaming.pairing import follow_pairs
from wickwire.streaming.prices import follow_alerts, follow_candles, follow_quotes

# Streaming job name -> (start function, input topics).
STREAMING_JOBS = {
    "indicators": (follow_indicators, ["prices"]),
    "quotes": (follow_quotes, ["prices"]),
    "candles": (follow_candles, ["prices"]),
    "alerts": (follow_alerts, ["prices"]),
    "tag-windows": (follow_tag_windows, ["news"]),
    "bursts": (follow_bursts, ["news"]),
    "fresh-versions": (follow_fresh_versions, ["news"]),
    "pairs": (follow_pairs, ["prices", "news"]),
    "ingest": (follow_ingest, ["prices", "news"]),
}

_TOPIC_HELP = "kafka://servers/name, or a folder"

OPTIONS = {
    "warehouse": {
        "help": "the warehouse folder, which also keeps progress and quarantine"
    },
    "exports": {"help": "a folder of exported tables, each named <table>.parquet"},
    "in_place": {
        "action": "store_true",
        "help": "read the exports where they lie instead of copying them",
    },
    "endpoint": {"help": "the url at which the exchange serves bars"},
    "symbols": {"nargs": "+", "help": "the symbols to ask for"},
    "intervals": {"nargs": "+", "help": "the intervals to ask for"},
    "feed_urls": {"nargs": "+", "help": "the urls of the RSS feeds"},
    "responses": {"help": "the folder of landed exchange responses"},
    "feeds": {"help": "the folder of landed feed snapshots"},
    "pages": {"help": "the folder of landed article pages"},
    "lexicon": {"help": "the sentiment lexicon, as Parquet"},
    "rules": {"choices": SCORERS, "help": "the sentiment rules"},
    "topic": {"help": _TOPIC_HELP},
    "prices": {"help": f"the price topic: {_TOPIC_HELP}"},
    "news": {"help": f"the news topic: {_TOPIC_HELP}"},
    "messages": {"help": "a topic's messages, as Parquet"},
    "period": {"type": float, "help": "keep running and poll every so many seconds"},
    "once": {"action": "store_true", "help": "take what has landed and end"},
    "closed_only": {
        "action": "store_true",
        "help": "hold back bars that are still forming",
    },
    "link_rules": {
        "help": "a Parquet table of feed_host and prefix: the links that each feed may publish"
    },
    "preferred_pages": {
        "help": "a folder of pages that stand in for the landed ones wherever they have the url"
    },
    "target_bytes": {"type": int, "help": "the size that merged files should have"},
    "messages_per_batch": {"type": int, "help": "the most messages to store at a time"},
    "full": {
        "action": "store_true",
        "help": "go through the whole history, not only what new bars change",
    },
    "url": {"help": "the JDBC url"},
    "properties": {
        "type": Path,
        "help": "a file of name=value lines with user, password and other JDBC settings",
    },
    "names": {
        "nargs": "+",
        "metavar": "OURS=THEIRS",
        "help": "what the database calls tables and columns",
    },
    "folder": {"help": "the folder of the JSON-lines dump"},
    "model": {"help": "the folder of an exported text classifier"},
    "job": {"choices": STREAMING_JOBS},
    "table": {
        "choices": upkeep.TABLES,
        "metavar": "TABLE",
        "help": "one of %(choices)s",
    },
    "name": {"help": "a name that the command `queries` lists"},
    "data": {"help": "a warehouse, or a folder of <table>.parquet files"},
    "output": {
        "help": "a new folder for the result; without one, the first rows are printed"
    },
    "file_format": {"choices": ["parquet", "csv", "json"]},
}


def setup(spark, warehouse, exports=None, in_place=False):
    """Create the star schema, seed the indicator types and import exported rows."""
    if exports and in_place:
        seeded_types(Warehouse.on_top_of(spark, exports, warehouse))
    else:
        initialize_warehouse(Warehouse(spark, warehouse), exports)


def poll_prices(spark, endpoint, symbols, responses, intervals=POLLED_INTERVALS):
    """Poll the exchange once for the latest bars of every symbol and interval."""
    polling.poll_prices(
        endpoint,
        spark.createDataFrame(zip(symbols), "symbol_name string"),
        responses,
        intervals,
    )


def publish_prices(
    spark,
    responses,
    topic,
    warehouse,
    period=PRICE_PERIOD,
    once=False,
    closed_only=False,
):
    """Publish each landed bar once, in time order within its series."""
    targets = open_topic(topic), Warehouse(spark, warehouse)
    streaming_query = price_publish.publish_prices(
        responses, *targets, None if once else period, closed_only=closed_only
    )
    streaming_query.awaitTermination()


def load_prices(spark, topic, warehouse, period=None):
    """Load bars from the price topic into the warehouse."""
    price_load.load_prices(
        open_topic(topic), Warehouse(spark, warehouse), period
    ).awaitTermination()


def load_indicators(spark, warehouse, full=False):
    """Append missing SMA, RSI and Bollinger Band values to the warehouse."""
    indicator_load.load_indicators(Warehouse(spark, warehouse), full)


def refresh_prices(spark, topic, warehouse):
    """Run the hourly refresh: load pending bars, then append their indicators."""
    flows.refresh_prices(open_topic(topic), Warehouse(spark, warehouse))


def price_flow(spark, responses, warehouse):
    """Publish bars, load them and compute their indicators in one run."""
    flows.run_price_flow(responses, Warehouse(spark, warehouse))


def poll_news(spark, feed_urls, feeds, pages, link_rules=None):
    """Poll every feed once and fetch the pages of its new items."""
    link_rules_df = (
        read_landing_files(spark, link_rules, news_publish.LINK_RULES)
        if link_rules
        else None
    )
    polling.poll_news(
        spark.createDataFrame(zip(feed_urls), "url string"),
        feeds,
        pages,
        link_rules=link_rules_df,
    )


def publish_news(
    spark,
    feeds,
    pages,
    lexicon,
    topic,
    warehouse,
    rules="words",
    link_rules=None,
    period=NEWS_PERIOD,
    once=False,
):
    """Publish each landed article once, with its text and sentiment."""
    sources = NewsSources(feeds, pages, lexicon, rules, link_rules)
    targets = open_topic(topic), Warehouse(spark, warehouse)
    news_publish.publish_news(
        sources, *targets, None if once else period
    ).awaitTermination()


def load_news(spark, topic, warehouse, period=None, messages_per_batch=None):
    """Load articles from the news topic into the warehouse."""
    news_load.load_news(
        open_topic(topic), Warehouse(spark, warehouse), period, messages_per_batch
    ).awaitTermination()


def news_flow(
    spark,
    feeds,
    pages,
    lexicon,
    warehouse,
    rules="words",
    link_rules=None,
    preferred_pages=None,
):
    """Publish and load the news in one run."""
    sources = NewsSources(feeds, pages, lexicon, rules, link_rules, preferred_pages)
    flows.run_news_flow(sources, Warehouse(spark, warehouse))


def database_indicators(spark, url, properties=None, names=()):
    """Append missing indicator values to a relational database."""
    indicator_load.load_database_indicators(
        _build_database(spark, url, properties, names)
    )


def mirror_to_database(spark, warehouse, url, properties=None, names=()):
    """Replicate new and updated star schema rows to a relational database."""
    mirror.mirror_tables(
        Warehouse(spark, warehouse), _build_database(spark, url, properties, names)
    )


def follow(spark, job, warehouse, prices=None, news=None, period=None):
    """Run a streaming job to keep its output table up to date."""
    start_job, required_topics = STREAMING_JOBS[job]
    addresses = [{"prices": prices, "news": news}[topic] for topic in required_topics]
    if not all(addresses):
        raise SystemExit(
            f"{job} needs " + " and ".join(f"--{topic}" for topic in required_topics)
        )
    start_job(
        *map(open_topic, addresses), Warehouse(spark, warehouse), period
    ).awaitTermination()


def merge_revisions(spark, messages, warehouse):
    """Update each bar with the values from its latest message."""
    revisions.merge_revisions(
        Warehouse(spark, warehouse),
        read_landing_files(spark, messages, schemas.MESSAGES),
    )


def record_indicators(spark, warehouse):
    """Snapshot all unrounded indicator values for later restatement."""
    revisions.record_indicators(Warehouse(spark, warehouse))


def restate_indicators(spark, warehouse, output=None):
    """Restate recorded indicator values affected by late-arriving bars and list the corrections."""
    _write_or_show(revisions.restate_indicators(Warehouse(spark, warehouse)), output)


def rescore_news(spark, pages, lexicon, warehouse):
    """Rescore each stored article using its latest valid page."""
    inputs = read_landing_files(
        spark, pages, schemas.ARTICLE_PAGES
    ), read_landing_files(spark, lexicon, schemas.SENTIMENT_LEXICON)
    revisions.rescore_articles(Warehouse(spark, warehouse), *inputs)


def classify_news(spark, messages, model, output=None):
    """Score articles from the news topic with a pretrained language model."""
    _write_or_show(
        classify_articles(read_landing_files(spark, messages, schemas.MESSAGES), model),
        output,
    )


def dump_topic(spark, messages, folder):
    """Back up the price topic as JSON Lines."""
    dump.dump_topic(read_landing_files(spark, messages, schemas.MESSAGES), folder)


def rebuild_history(spark, folder, warehouse):
    """Rebuild the bar history from a dump, partitioning it by interval and day."""
    dump.rebuild_history(folder, Warehouse(spark, warehouse))


def compact(spark, warehouse, target_bytes=upkeep.TARGET_FILE_BYTES):
    """Compact each table's small files and list the directories that can then be deleted."""
    print(
        *upkeep.compact_warehouse(Warehouse(spark, warehouse), target_bytes), sep="\n"
    )


def show(spark, table, warehouse, output=None, file_format="parquet"):
    """Show or export a star schema, streaming output or quarantine table."""
    _write_or_show(
        Warehouse(spark, warehouse).read(upkeep.TABLES[table]), output, file_format
    )


def query(spark, name, data, output=None, file_format="parquet"):
    """Run one of the named queries."""
    if name not in discover_queries():
        raise SystemExit(f"there is no query {name}; the command `queries` lists them")
    _write_or_show(discover_queries()[name](spark, data), output, file_format)


def queries():
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{summary(function)}")


COMMANDS = [
    setup,
    poll_prices,
    publish_prices,
    load_prices,
    load_indicators,
    refresh_prices,
    price_flow,
    poll_news,
    publish_news,
    load_news,
    news_flow,
    database_indicators,
    mirror_to_database,
    follow,
    merge_revisions,
    record_indicators,
    restate_indicators,
    rescore_news,
    classify_news,
    dump_topic,
    rebuild_history,
    compact,
    show,
    query,
    queries,
]


def _parse_key_values(lines: Sequence[str]) -> dict[str, str]:
    entries = (
        line.partition("=")
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in entries}


def _build_database(
    spark: SparkSession, url: str, properties: Path | None, names: Sequence[str]
) -> Database:
    jdbc_properties = (
        _parse_key_values(properties.read_text().splitlines()) if properties else {}
    )
    return Database(spark, url, jdbc_properties, names=_parse_key_values(names))


def _write_or_show(
    df: DataFrame, output: str | None, file_format: str = "parquet"
) -> None:
    if output:
        df.write.format(file_format).option("header", True).save(output)
    else:
        df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    return build_command_parser(
        "wickwire", "Market bars and news on Spark.", COMMANDS, OPTIONS
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)
