"""Models that predict an article's sentiment and tag from its text.

Every word is hashed to a feature, with no upfront vocabulary filtering. Training assigns weight to the features whose
association with the label is stronger than expected by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    desc,
    get,
    lit,
    stddev_pop,
)

from wickwire.functions.columns import clamp, alias_columns
from wickwire.ingest.news_messages import deduplicate_articles
from wickwire.models.holdout import split_by_time
from wickwire.operators.balance import spread
from wickwire.scratch import materialize, new_scratch_path
from wickwire.sources.warehouse import read_table

NUM_WORD_FEATURES = 2**18
# Lasso penalty in standard errors of the mean score, so regularization weakens as the training set grows.
# Kept below 1 so that a word can get a nonzero weight even with only two articles.
SENTIMENT_L1_PENALTY = 0.8

NUM_TOP_TAGS = 10


def prepare_article_texts(messages: DataFrame) -> DataFrame:
    """Materialize the deduplicated articles that have content, concatenating title and content into `text`."""
    articles = deduplicate_articles(
        messages, "title", "content", "created_date", "sentiment_score", "tag_name"
    )
    texts = articles.filter(col("content") != "").withColumn(
        "text", concat_ws(" ", "title", "content")
    )
    return materialize(texts.drop("title", "content"))


def build_article_examples(messages: DataFrame) -> DataFrame:
    """Prepare the article texts and split them chronologically into training and holdout examples."""
    return spread(
        split_by_time(prepare_article_texts(messages), "created_date", "msg_id"),
        "msg_id",
    )


def build_tokenizer() -> RegexTokenizer:
    return RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False
    )


def build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=NUM_WORD_FEATURES, binary=True
    )


def build_weighting_stages(weights: np.ndarray, output_col: str) -> list:
    """Build pipeline stages that select the `hashed` features with nonzero weight and scale each by its weight."""
    indices = np.flatnonzero(weights).tolist() or [0]
    return [
        VectorSlicer(inputCol="hashed", outputCol="used", indices=indices),
        ElementwiseProduct(
            scalingVec=Vectors.dense(weights[indices]),
            inputCol="used",
            outputCol=output_col,
        ),
    ]


def _hash_words(articles: DataFrame) -> DataFrame:
    return build_hashing_tf().transform(build_tokenizer().transform(articles))


def train_sentiment(training: DataFrame) -> PipelineModel | None:
    """Fit a lasso regression of `sentiment_score` on the words in `text`. Return None if `training` is empty."""
    aggregates = (
        F.count("*"),
        stddev_pop("sentiment_score"),
        Summarizer.max(col("hashed")),
    )
    if training.isEmpty():
        return None
    count, score_stddev, feature_presence = (
        _hash_words(training).agg(*aggregates).first()
    )
    penalty = SENTIMENT_L1_PENALTY * score_stddev / np.sqrt(count)
    stages = [
        build_tokenizer(),
        build_hashing_tf(),
        *build_weighting_stages(feature_presence.toArray(), "presence"),
        Normalizer(inputCol="presence", outputCol="features"),
        LinearRegression(
            labelCol="sentiment_score",
            solver="l-bfgs",
            regParam=penalty,
            elasticNetParam=1,
            tol=1e-3,
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def predict_sentiment(articles: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_score`, clamped to [-1, 1], using the model saved at `model_path`."""
    predictions = PipelineModel.load(model_path).transform(articles)
    return predictions.select(
        *articles.columns, clamp(col("prediction"), 1.0).alias("predicted_score")
    )


def score_held_out(examples: DataFrame, model_path: str) -> DataFrame:
    """Train a model, save it to the new directory `model_path` and score the holdout set.

    Every predicted score is 0 if there is no training data.
    """
    model = train_sentiment(examples.filter("is_training"))
    holdout = examples.filter(~col("is_training"))
    if model:
        model.save(model_path)
        scored = predict_sentiment(holdout, model_path)
    else:
        scored = holdout.withColumn("predicted_score", lit(0.0))
    return scored.select(
        "url", col("sentiment_score").alias("actual_score"), "predicted_score"
    )


def suggest_tags(examples: DataFrame) -> DataFrame:
    """Train naive Bayes on the top tags and predict for untagged articles and holdout articles with a top tag."""
    tag = col("tag_name")
    is_training = col("is_training")
    tag_counts = (
        examples.filter(is_training & tag.isNotNull())
        .groupBy(tag)
        .count()
        .orderBy(desc("count"), tag)
    )
    top_tags = dict(tag_counts.take(NUM_TOP_TAGS))
    classes = lit(list(top_tags)).cast("array<string>")
    to_predict = examples.filter(
        (tag.isNull() & lit(bool(top_tags))) | (~is_training & tag.isin(*top_tags))
    )
    if len(top_tags) < 2:
        predictions = to_predict.withColumn("prediction", lit(0))
    else:
        label = array_position(classes, tag) - 1
        training = examples.filter(is_training & tag.isin(*top_tags)).withColumn(
            "label", label
        )
        stages = [
            build_tokenizer(),
            build_hashing_tf(),
            *build_weighting_stages(_compute_tag_feature_weights(training), "features"),
            NaiveBayes(),
        ]
        predictions = Pipeline(stages=stages).fit(training).transform(to_predict)
    predicted_tag = get(classes, col("prediction").cast("int"))
    return predictions.select(
        "url", *alias_columns(actual_tag=tag, predicted_tag=predicted_tag)
    )


def _compute_tag_feature_weights(training: DataFrame) -> np.ndarray:
    """Weight each feature from 0 to 1 by how far its chi-squared statistic across tags exceeds chance level."""
    per_tag = (
        _hash_words(training)
        .groupBy("label")
        .agg(Summarizer.sum(col("hashed")))
        .collect()
    )
    observed = np.array([counts.toArray() for _, counts in per_tag])
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    # Add 1 to the denominator so that rare words do not score highly by chance.
    chi_squared = ((observed - expected) ** 2 / (expected + 1)).sum(axis=0)
    return 1 - len(observed) / np.maximum(chi_squared, len(observed))


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted sentiment for the latest 20% of articles, training on the earlier ones."""
    examples = build_article_examples(read_table(spark, data_dir, "news_messages"))
    return score_held_out(examples, new_scratch_path(spark, "sentiment-model"))


def article_tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tag for every untagged article, and for the holdout articles used to evaluate the model."""
    return suggest_tags(
        build_article_examples(read_table(spark, data_dir, "news_messages"))
    )
