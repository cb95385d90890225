"""Symbol mentions in news articles and connected components of the co-mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wickwire.functions.columns import count_if, alias_columns
from wickwire.functions.text import tag_to_symbol, ticker_to_symbol, ticker_tokens
from wickwire.ingest.news_messages import deduplicate_articles
from wickwire.operators.components import connected_components
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_tables

_POSITIONS_PER_TASK = 64


def count_symbol_mentions(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count exact ticker matches in the title and content per article (`url` and `msg_id`) and symbol."""
    articles = deduplicate_articles(messages, "title", "content", "tag_name")
    article_cols = ["url", "msg_id", "tag_name"]
    texts = articles.select(
        *article_cols, posexplode(array("title", "content")).alias("part", "text")
    )
    tokens = texts.select(
        *article_cols, "part", explode(ticker_tokens("text")).alias("token")
    )
    mentions = tokens.join(symbols, ticker_to_symbol("token") == col("symbol_name"))
    return mentions.groupBy("url", "msg_id", "symbol_id").agg(
        *alias_columns(
            title_mentions=count_if(col("part") == 0).cast("int"),
            content_mentions=count_if(col("part") == 1).cast("int"),
            tagged=F.max(tag_to_symbol("tag_name").eqNullSafe(col("symbol_name"))),
        )
    )


def find_co_mention_pairs(mentions: DataFrame) -> DataFrame:
    """Return the symbol pairs (`low < high`) that are mentioned together in at least two articles.

    This is a set-overlap join with a prefix filter. Articles are ordered by the number of symbols they mention.
    The first article shared by a qualifying pair cannot be the last for either symbol, so each symbol's last
    article is excluded from candidate generation. As a result, neither a market summary that mentions every symbol
    nor a symbol mentioned once generates candidates. Last articles are only looked up to verify candidates seen once.
    """
    symbol_count = count("*").over(Window.partitionBy("msg_id"))
    ranked_mentions = materialize(
        mentions.select(
            "msg_id",
            "symbol_id",
            struct(symbol_count.alias("width"), "msg_id").alias("rank"),
        )
    )
    last_ranks = (
        ranked_mentions.groupBy("symbol_id")
        .agg(F.max("rank").alias("last"))
        .hint("rebalance")
    )
    prefixes = ranked_mentions.join(last_ranks, "symbol_id").filter(
        col("rank") < col("last")
    )

    # Deduplicate the filtered symbol lists so each is paired once. List size is bounded by one article's length.
    member = struct("symbol_id", "last")
    symbol_lists = prefixes.groupBy("msg_id").agg(
        sort_array(collect_list(member)).alias("members")
    )
    symbol_lists = (
        symbol_lists.filter(size("members") > 1)
        .groupBy("members")
        .agg(count("*").alias("copies"))
    )
    # Repartition by block of positions before slicing, so pair generation for a long list is spread across tasks.
    blocks = symbol_lists.withColumn(
        "first", explode(sequence(lit(1), size("members"), lit(_POSITIONS_PER_TASK)))
    )
    low_members = posexplode(
        F.slice("members", col("first"), lit(_POSITIONS_PER_TASK))
    ).alias("place", "low")
    high_members = F.slice(
        "members", col("first") + col("place") + 1, size("members")
    ).alias("later")
    suffixes = (
        blocks.repartition("members", "first")
        .select("*", low_members)
        .select("copies", "low", high_members)
    )
    candidate_pairs = (
        suffixes.select("copies", "low", explode("later").alias("high"))
        .groupBy("low", "high")
        .agg(F.sum("copies").alias("shared"))
        .select("low.*", "high.*", "shared")
        .toDF("low", "low_last", "high", "high_last", "shared")
    )

    # Only the earlier of the two symbols' last articles can mention both symbols.
    low_ends_first = col("low_last") <= col("high_last")
    pairs_with_last_mention = candidate_pairs.withColumns(
        {
            "msg_id": least("low_last", "high_last")["msg_id"],
            "symbol_id": when(low_ends_first, col("high")).otherwise(col("low")),
        }
    ).join(ranked_mentions, ["msg_id", "symbol_id"], "left")
    return pairs_with_last_mention.filter(
        (col("shared") > 1) | col("rank").isNotNull()
    ).select("low", "high")


def find_co_mention_groups(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return each symbol's connected component (identified by its lowest symbol id), component size and degree."""
    edges = materialize(find_co_mention_pairs(count_symbol_mentions(messages, symbols)))
    roots = connected_components(edges).toDF("symbol_id", "root")
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    endpoints = edges.select(explode(array("low", "high")).alias("symbol_id"))
    return (
        symbols.join(roots, "symbol_id", "left")
        .join(
            endpoints.groupBy("symbol_id").agg(count("*").alias("link_count")),
            "symbol_id",
            "left",
        )
        .withColumn("group_id", coalesce("root", "symbol_id"))
        .join(group_sizes.hint("rebalance"), "group_id", "left")
        .fillna({"group_size": 1, "link_count": 0})
        .select("symbol_id", "group_id", "group_size", "link_count")
    )


def article_symbol_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol an article mentions and whether the article is also tagged with it."""
    return count_symbol_mentions(
        *read_tables(spark, data_dir, "news_messages", "symbol_dim")
    ).drop("msg_id")


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of symbols linked directly or transitively by co-mentions."""
    return find_co_mention_groups(
        *read_tables(spark, data_dir, "news_messages", "symbol_dim")
    )
