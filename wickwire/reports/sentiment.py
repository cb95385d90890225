"""Lexicon-based article sentiment scores and candidate words for extending the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, avg, col, explode, lit

from wickwire.functions.columns import alias_columns
from wickwire.functions.text import words
from wickwire.ingest.news_messages import deduplicate_articles, extract_message_texts
from wickwire.ingest.pages import extract_page_texts
from wickwire.operators.balance import spread
from wickwire.operators.sentiment import score_in_context, score_words
from wickwire.operators.sentiment_rules import score_with_all_rules
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_tables

MIN_ARTICLES = 5
# Shrink each word's weight toward 0 as if it also appeared in this many neutral articles.
SHRINKAGE = 20


def find_lexicon_candidates(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find words not in the lexicon, weighted by the deviation of their articles' mean score from the global mean."""
    articles = deduplicate_articles(messages, "content", "sentiment_score").filter(
        col("content") != ""
    )
    articles = materialize(articles.drop("url"))
    global_mean = articles.agg(avg("sentiment_score")).first()[0]
    article_words = spread(articles, "msg_id").withColumn(
        "word", explode(array_distinct(words("content")))
    )
    count = F.count("*")
    weight = count / (count + SHRINKAGE) * (avg("sentiment_score") - lit(global_mean))
    word_weights = article_words.groupBy("word").agg(
        *alias_columns(article_count=count, weight=weight)
    )
    return word_weights.filter(col("article_count") >= MIN_ARTICLES).join(
        lexicon, "word", "left_anti"
    )


def article_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each news message from -1 to 1 by its lexicon terms, ignoring word order."""
    messages, lexicon = read_tables(
        spark, data_dir, "news_messages", "sentiment_lexicon"
    )
    return score_words(extract_message_texts(messages), ["msg_id"], lexicon)


def article_sentiment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each news message with negation, booster and contrast rules, so that "not strong" is negative."""
    messages, lexicon = read_tables(
        spark, data_dir, "news_messages", "sentiment_lexicon"
    )
    return score_in_context(extract_message_texts(messages), ["msg_id"], lexicon)


def article_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score article and opinion pages with all rules; `fetch_ok` distinguishes failed fetches from neutral text."""
    articles, opinions, lexicon = read_tables(
        spark, data_dir, "article_pages", "opinion_pages", "full_lexicon"
    )
    texts = extract_page_texts(articles).withColumn("edition", lit("article"))
    texts = texts.union(
        extract_page_texts(opinions).withColumn("edition", lit("opinion"))
    )
    return score_with_all_rules(
        texts, ["edition", "page_id", "url", "fetch_ok"], lexicon
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate words for the lexicon, derived from scored articles."""
    return find_lexicon_candidates(
        *read_tables(spark, data_dir, "news_messages", "sentiment_lexicon")
    )
