"""Unsupervised discovery of news themes by clustering the articles' weighted bag-of-words vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    split,
    struct,
)

from wickwire.functions.clock import to_date
from wickwire.functions.columns import alias_columns
from wickwire.models.articles import (
    prepare_article_texts,
    build_weighting_stages,
    build_hashing_tf,
    build_tokenizer,
)
from wickwire.operators.balance import spread
from wickwire.operators.ranking import top_per_group
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_table

NUM_THEMES = 10
NO_THEME = -1
# K-means converges when no centroid moves by more than this cosine distance.
TOLERANCE = 1e-4
# A poor initialization can merge two themes and split another, so keep the lowest-cost fit of several.
NUM_INITIALIZATIONS = 3
# Words that appear in more than this fraction of the articles are treated as stop words.
COMMON_WORD_FRACTION = 0.35
# Rare words cannot define a theme and are downweighted: a word in this fraction of the articles gets half weight.
RARE_WORD_FRACTION = 0.06
NUM_LABEL_WORDS = 6


def with_themes(
    articles: DataFrame, themes: int = NUM_THEMES, seed: int = 7
) -> DataFrame:
    """Add each article's cluster as `theme_no` and that cluster's most distinctive words as `theme_words`.

    Articles are encoded as IDF-weighted bag-of-words vectors and clustered with k-means using cosine distance.
    With Euclidean distance, short articles would end up in singleton clusters. An article with only stop words
    has a zero vector and is assigned `NO_THEME`.
    """
    num_docs = articles.count()
    tokenized = build_tokenizer().transform(articles)
    frequencies = (
        tokenized.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    # Safe to collect: the number of stop words is at most three times the average article's word count.
    stop_words = " ".join(
        word
        for word, _ in frequencies.filter(
            col("count") > COMMON_WORD_FRACTION * num_docs
        ).collect()
    )
    filtered = tokenized.withColumn(
        "words", array_except("words", split(lit(stop_words), " "))
    )
    no_theme_cols = alias_columns(theme_no=lit(NO_THEME), theme_words=lit(""))
    unassigned = filtered.filter(size("words") == 0).select(
        *articles.columns, *no_theme_cols
    )
    hashed = build_hashing_tf().transform(filtered.filter(size("words") > 0))
    if hashed.isEmpty():
        return unassigned

    doc_freq = hashed.agg(Summarizer.sum(col("hashed"))).first()[0].toArray()
    idf = np.log((num_docs + 1) / np.maximum(doc_freq, 1))
    damping = doc_freq / (doc_freq + RARE_WORD_FRACTION * num_docs)
    vectors = PipelineModel(
        build_weighting_stages(idf * damping, "features")
    ).transform(hashed)
    kmeans = KMeans(
        k=themes,
        tol=TOLERANCE,
        maxIter=2**31 - 1,
        distanceMeasure="cosine",
        predictionCol="theme_no",
    )
    models = (
        kmeans.setSeed(seed + run).fit(vectors) for run in range(NUM_INITIALIZATIONS)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )
    labelled = clustered.join(_build_theme_labels(clustered, num_docs), "theme_no")
    return labelled.select(*articles.columns, "theme_no", "theme_words").union(
        unassigned
    )


def _build_theme_labels(clustered: DataFrame, num_docs: int) -> DataFrame:
    """Label each theme with the words whose document frequency most exceeds that expected from the whole corpus."""
    counts = materialize(
        clustered.select("theme_no", explode("words").alias("word"))
        .groupBy("theme_no", "word")
        .count()
    )
    stats = counts.join(
        clustered.groupBy("theme_no").agg(count("*").alias("size")), "theme_no"
    )
    excess = col("count") - F.sum("count").over(
        Window.partitionBy("word")
    ) / num_docs * col("size")
    top_words = top_per_group(
        stats.withColumn("lead", excess),
        ["theme_no"],
        [desc("lead"), "word"],
        NUM_LABEL_WORDS,
        "place",
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return materialize(
        top_words.groupBy("theme_no").agg(
            array_join(sorted_words, " ").alias("theme_words")
        )
    )


def themes_by_day(clustered: DataFrame) -> DataFrame:
    """Compute the article count, mean sentiment and share of the day's articles for each day and theme."""
    daily_stats = clustered.groupBy(
        to_date("created_date").alias("news_date"), "theme_no", "theme_words"
    ).agg(*alias_columns(article_count=count("*"), mean_score=avg("sentiment_score")))
    daily_total = F.sum("article_count").over(Window.partitionBy("news_date"))
    return daily_stats.withColumn("theme_share", col("article_count") / daily_total)


def news_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the news articles into themes and report each theme's daily share and sentiment."""
    articles = spread(
        prepare_article_texts(read_table(spark, data_dir, "news_messages")), "msg_id"
    )
    return themes_by_day(with_themes(articles))
