"""Parse RSS snapshots into typed items and validate them for publishing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    length,
    lit,
    posexplode_outer,
    substr,
)

from wickwire.functions.clock import feed_date_to_offset_time, parse_offset_time
from wickwire.functions.columns import evaluate_once, first_matching_label
from wickwire.functions.markup import limit_arrow_batch_size, rss_items
from wickwire.operators.balance import spread
from wickwire.operators.dedup import first_per_key
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_table

ITEM_KEY = ["snapshot_id", "item_no"]


def _with_prefixes(snapshots: DataFrame, link_rules: DataFrame | None) -> DataFrame:
    default_prefixes = array(concat(lit("https://"), "feed_host", lit("/")))
    if link_rules is None:
        return snapshots.withColumn("prefixes", default_prefixes)
    prefixes_by_host = (
        link_rules.dropna(subset="prefix")
        .groupBy("feed_host")
        .agg(collect_set("prefix").alias("prefixes"))
    )
    joined = snapshots.join(materialize(prefixes_by_host), "feed_host", "left")
    return joined.withColumn("prefixes", coalesce("prefixes", default_prefixes))


def _url_matches_prefix(prefix: Column) -> Column:
    next_char = substr("url", length(prefix) + 1, lit(1))
    return (
        col("url").isNotNull()
        & col("url").startswith(prefix)
        & next_char.rlike("[a-z0-9-]")
    )


def decode_feeds(
    snapshots: DataFrame, link_rules: DataFrame | None = None
) -> DataFrame:
    """Return one row per item, and one with a null `item_no` per snapshot without items. Supports streaming input.

    `fault` is `bad_feed`, `no_items`, `bad_link`, `incomplete` or null. `local_date` is the publication time in
    the feed's time zone, and `created_date` is the same instant in UTC.

    A link must start with a `prefix` listed in `link_rules` for its `feed_host`, followed by a-z, 0-9 or a hyphen.
    A feed without rules may only link to its own host, over HTTPS.
    """
    limit_arrow_batch_size(snapshots.sparkSession)
    feeds = _with_prefixes(spread(snapshots, "snapshot_id"), link_rules).withColumn(
        "items", rss_items("feed_xml")
    )
    feed_columns = ["snapshot_id", "feed_host", "fetched_at", "prefixes", "is_broken"]
    flagged_feeds = feeds.withColumn("is_broken", col("items").isNull())
    items = flagged_feeds.select(
        *feed_columns, posexplode_outer("items").alias("item_no", "item")
    )
    items = evaluate_once(
        items.select("*", "item.*"), local_date=feed_date_to_offset_time("pub_date")
    )
    items = evaluate_once(items, created_date=parse_offset_time("local_date"))
    rejection_rules = {
        "bad_feed": col("is_broken"),
        "no_items": col("item_no").isNull(),
        "bad_link": ~exists("prefixes", _url_matches_prefix),
        "incomplete": col("title").isNull() | col("created_date").isNull(),
    }
    return items.select(
        *ITEM_KEY,
        "feed_host",
        "fetched_at",
        "url",
        "title",
        "pub_date",
        "local_date",
        "created_date",
        coalesce("category", "creator").alias("tag"),
        first_matching_label(rejection_rules).alias("fault"),
    )


def deduplicate_items(decoded: DataFrame) -> DataFrame:
    """Return the first valid item for each URL."""
    return first_per_key(
        decoded.filter(col("fault").isNull()).drop("fault"), ["url"], *ITEM_KEY
    )


def validate_items(snapshots: DataFrame) -> DataFrame:
    """Label each item with a `verdict` of `bad_link`, `incomplete`, `seen` or `accepted`.

    Accepted items are joined back on `ITEM_KEY` instead of `url`, so a URL present in every snapshot causes no skew.
    """
    decoded = decode_feeds(snapshots).filter(col("item_no").isNotNull())
    items = materialize(decoded.select(*ITEM_KEY, "feed_host", "url", "fault"))
    accepted_items = deduplicate_items(items.drop("feed_host")).select(
        *ITEM_KEY, lit("accepted").alias("outcome")
    )
    verdict = coalesce("fault", "outcome", lit("seen"))
    return items.join(accepted_items, ITEM_KEY, "left").select(
        *ITEM_KEY, "feed_host", "url", verdict.alias("verdict")
    )


def feed_item_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, title, publication time and tag of each item in the well-formed snapshots."""
    decoded = decode_feeds(read_table(spark, data_dir, "feed_snapshots"))
    return decoded.filter(col("item_no").isNotNull()).select(
        *ITEM_KEY, "url", "title", "created_date", "tag"
    )


def feed_item_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feed item is accepted for publishing, or why it is rejected."""
    return validate_items(read_table(spark, data_dir, "feed_snapshots"))
