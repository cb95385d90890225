"""News volume and sentiment reports by tag and outlet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    stddev_samp,
    trunc,
    unix_date,
)

from wickwire.functions.clock import to_date
from wickwire.functions.columns import count_if, alias_columns
from wickwire.functions.text import folded, extract_outlet
from wickwire.operators.ranking import top_per_group
from wickwire.operators.sentiment import NEUTRAL_THRESHOLD
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_table, read_tables

TREND_DAYS = 7
TRENDING_TAGS = 10
MIN_TRENDING_ARTICLES = 3


def with_tag_names(news: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per article with its `tag_name`, which is null if the tag is missing or unknown."""
    return news.join(tags, "tag_id", "left").select(
        "news_id", "title", "sentiment_score", "tag_name", "created_date"
    )


def _aggregate_by_tag_and_day(news: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per tag and day, so that window functions scan days instead of articles."""
    score = col("sentiment_score")
    grouped = news.filter(col("tag_id").isNotNull()).groupBy(
        "tag_id", to_date("created_date").alias("news_date")
    )
    return grouped.agg(
        *alias_columns(
            article_count=count("*"),
            positive_count=count_if(score >= NEUTRAL_THRESHOLD),
            negative_count=count_if(score <= -NEUTRAL_THRESHOLD),
            mean_score=avg(score),
            score_sum=F.sum(score),
        )
    )


def _calendar_day_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("tag_id")
        .orderBy(unix_date("news_date"))
        .rangeBetween(start, end)
    )


def compute_sentiment_trend(news: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute article counts and sentiment per tag, daily and over a rolling window of seven calendar days."""
    window_7d = _calendar_day_window(1 - TREND_DAYS, 0)
    daily_stats = _aggregate_by_tag_and_day(news).withColumns(
        {
            "count_7d": F.sum("article_count").over(window_7d),
            "sum_7d": F.sum("score_sum").over(window_7d),
        }
    )
    count_cols = ["article_count", "positive_count", "negative_count"]
    weekly_mean = (col("sum_7d") / col("count_7d")).alias("mean_7d")
    return daily_stats.join(tags, "tag_id", "left").select(
        "tag_id",
        "news_date",
        "tag_name",
        *count_cols,
        "mean_score",
        "count_7d",
        weekly_mean,
    )


def rank_trending_tags(
    news: DataFrame, tags: DataFrame, top_n: int = TRENDING_TAGS
) -> DataFrame:
    """Rank each day's top tags by lift: article count / (1 + mean daily count over the previous seven days)."""
    prior_count = coalesce(
        F.sum("article_count").over(_calendar_day_window(-TREND_DAYS, -1)), lit(0)
    )
    day_count = col("article_count")
    baseline = col("prior_count") + TREND_DAYS
    candidates = (
        _aggregate_by_tag_and_day(news)
        .withColumn("prior_count", prior_count)
        .filter(day_count >= MIN_TRENDING_ARTICLES)
    )
    # 26 decimal places are enough to distinguish any two ratios of counts below a trillion.
    exact_lift = day_count.cast("decimal(24,12)") / baseline.cast("decimal(13,0)")
    ranked = top_per_group(
        candidates,
        ["news_date"],
        [exact_lift.desc(), day_count.desc(), "tag_id"],
        top_n,
        "place",
    )
    lift = (TREND_DAYS * day_count / baseline).alias("lift")
    return ranked.join(tags, "tag_id", "left").select(
        "news_date",
        "place",
        "tag_id",
        "tag_name",
        "article_count",
        "prior_count",
        lift,
        "mean_score",
    )


def roll_up_outlet_sentiment(news: DataFrame) -> DataFrame:
    """Aggregate article counts and sentiment by outlet and week; `ALL` marks subtotal rows."""
    score = col("sentiment_score")
    with_dimensions = news.withColumns(
        {
            "outlet": extract_outlet("url"),
            "week_start": trunc(to_date("created_date"), "week").cast("string"),
        }
    )
    totals = with_dimensions.cube("outlet", "week_start").agg(
        *alias_columns(
            article_count=count("*"),
            tag_count=count_distinct("tag_id"),
            zero_count=count_if(score == 0),
            mean_score=avg(score),
            score_stddev=stddev_samp(score),
        )
    )
    return totals.filter(col("article_count") > 0).fillna(
        "ALL", ["outlet", "week_start"]
    )


def map_tag_variants(tags: DataFrame, news: DataFrame) -> DataFrame:
    """Map each tag to its canonical tag: the oldest with the same name ignoring case, accents and Unicode form."""
    counts = news.groupBy("tag_id").agg(count("*").alias("article_count"))
    variants = tags.filter(col("tag_name").isNotNull()).withColumn(
        "folded", folded("tag_name")
    )
    variants = materialize(
        variants.join(counts, "tag_id", "left").fillna(0, ["article_count"])
    )
    canonical_tags = variants.groupBy("folded").agg(
        *alias_columns(
            canonical_id=F.min("tag_id"),
            canonical_name=min_by("tag_name", "tag_id"),
            group_article_count=F.sum("article_count"),
        )
    )
    return variants.join(canonical_tags.hint("rebalance"), "folded").select(
        "tag_id",
        "tag_name",
        "canonical_id",
        "canonical_name",
        "article_count",
        "group_article_count",
    )


def news_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored articles with their tag names."""
    return with_tag_names(*read_tables(spark, data_dir, "news_fact", "tag_dim"))


def tag_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's daily news volume and sentiment, with a seven-day trend."""
    return compute_sentiment_trend(
        *read_tables(spark, data_dir, "news_fact", "tag_dim")
    )


def trending_tags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tags by lift in article count over the previous week."""
    return rank_trending_tags(*read_tables(spark, data_dir, "news_fact", "tag_dim"))


def outlet_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly news volume and sentiment per outlet, with subtotals and a grand total."""
    return roll_up_outlet_sentiment(read_table(spark, data_dir, "news_fact"))


def tag_variant_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's canonical tag under a case- and accent-insensitive collation, with article counts."""
    return map_tag_variants(*read_tables(spark, data_dir, "tag_dim", "news_fact"))
