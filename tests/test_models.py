"""Evaluate the trained models on held-out data."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split

from tests.building import at, bars, create_df, create_df_from_columns
from tests.comparing import collect_rows, run_sql
from wickwire.ingest.expected_sql import ARTICLES
from wickwire.models.articles import (
    article_tag_model,
    prepare_article_texts,
    score_held_out,
    sentiment_model,
)
from wickwire.models.prices import (
    build_direction_examples,
    next_bar_direction_model,
    symbol_behaviour_clusters,
)
from wickwire.models.themes import NO_THEME, news_topic_model, with_themes
from wickwire.sources.schemas import KLINE_FACT, TIME
from wickwire.sources.warehouse import read_table


@pytest.fixture(scope="module")
def articles(medium):
    """Split the articles chronologically into training (80%) and held-out (20%) sets."""
    rows = run_sql(
        medium, f"FROM ({ARTICLES}) WHERE content <> '' ORDER BY created_date, msg_id"
    ).to_pylist()
    return rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]


def test_sentiment_model_beats_mean_baseline(spark, medium, articles):
    training, held_out = articles
    predictions = {
        row["url"]: row["predicted_score"]
        for row in collect_rows(sentiment_model(spark, medium))
    }
    training_mean = fmean(row["sentiment_score"] for row in training)

    assert predictions.keys() == {row["url"] for row in held_out}
    assert all(-1 <= score <= 1 for score in predictions.values())
    mae = fmean(
        abs(predictions[row["url"]] - row["sentiment_score"]) for row in held_out
    )
    assert mae <= 0.85 * fmean(
        abs(training_mean - row["sentiment_score"]) for row in held_out
    )


def test_held_out_labels_do_not_leak_into_saved_model(spark, tmp_path):
    rows = [("a", "up", 0.8), ("b", "down", -0.8), ("y", "up", -1.0), ("z", "up", 1.0)]
    examples_df = create_df_from_columns(
        spark, rows, url="string", text="string", sentiment_score="double"
    )
    first_row, second_row = score_held_out(
        examples_df.withColumn("is_training", col("url") < "c"), str(tmp_path / "m")
    ).collect()
    assert first_row["predicted_score"] == second_row["predicted_score"] > 0
    assert (tmp_path / "m" / "metadata").exists()


def test_tag_model_beats_majority_class_baseline(spark, medium, articles):
    training, held_out = articles
    tag_counts = Counter(row["tag_name"] for row in training if row["tag_name"])
    classes = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:10]
    test_rows = [row for row in held_out if row["tag_name"] in classes]
    untagged_rows = [row for row in training + held_out if row["tag_name"] is None]

    predictions = {
        row["url"]: row["predicted_tag"]
        for row in collect_rows(article_tag_model(spark, medium))
    }

    assert predictions.keys() == {row["url"] for row in test_rows + untagged_rows}
    assert set(predictions.values()) <= set(classes)
    accuracy = fmean(predictions[row["url"]] == row["tag_name"] for row in test_rows)
    assert accuracy >= fmean(row["tag_name"] == classes[0] for row in test_rows) + 0.1


def test_direction_model_auc_beats_chance(spark, medium):
    predictions = next_bar_direction_model(spark, medium).toArrow().to_pandas()
    num_positives = predictions["went_up"].sum()
    mann_whitney_u = (
        predictions["up_probability"].rank()[predictions["went_up"]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert predictions["up_probability"].between(0, 1).all()
    assert mann_whitney_u / (num_positives * (len(predictions) - num_positives)) >= 0.52


def test_direction_features_have_no_lookahead_bias(spark):
    past_closes = [5, 7, 6] * 5
    hourly_df = create_df(
        spark,
        KLINE_FACT,
        bars([*past_closes, 9]) + bars([*past_closes, 1], symbol_id=2, first_id=101),
    )
    news_rows = [(1, at(14.5), 0.5), (2, at(14.5), 0.5), (2, at(15), -1.0)]
    articles_df = create_df_from_columns(
        spark, news_rows, symbol_id="bigint", created_date=TIME, sentiment_score="float"
    )
    rising, falling = collect_rows(
        build_direction_examples(hourly_df, articles_df).orderBy("kline_id")
    )
    assert (rising["went_up"], rising["mood_1h"]) == (True, 0.5)
    assert falling == rising | {"kline_id": 115, "went_up": False}


def test_symbol_clusters_have_low_within_cluster_variance(spark, medium):
    symbols = symbol_behaviour_clusters(spark, medium).toArrow().to_pandas()
    features = symbols[["volatility", "mean_range", "activity"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(symbols["cluster_no"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == symbols["cluster_no"]) >= 0.95
    assert (
        np.choose(symbols["cluster_no"].to_numpy(), squared_distances.T).sum()
        <= (scaled_features.to_numpy() ** 2).sum() / 2
    )


def test_topic_model_recovers_synthetic_themes(spark):
    rng = random.Random(2)
    words_by_stem = {
        stem: [stem + suffix for suffix in "abcdefgh"]
        for stem in ("mine", "law", "hack", "fund")
    }
    texts = [
        (stem, " ".join(["the", *rng.sample(words_by_stem[stem], 6)]))
        for stem in list(words_by_stem) * 30
    ]
    themed_df = with_themes(
        create_df_from_columns(
            spark, [*texts, (None, "the 42")], stem="string", text="string"
        ),
        themes=4,
    )
    unassigned_row, *theme_rows = (
        themed_df.select("theme_no", "stem", "theme_words")
        .distinct()
        .orderBy("theme_no")
        .collect()
    )
    assert unassigned_row == (NO_THEME, None, "")
    assert [row["theme_no"] for row in theme_rows] == [0, 1, 2, 3]
    assert all(
        set(row["theme_words"].split()) <= set(words_by_stem[row["stem"]])
        for row in theme_rows
    )


def test_unsupervised_themes_align_with_url_sections(spark, medium):
    themed_df = with_themes(
        prepare_article_texts(read_table(spark, medium, "news_messages"))
    ).where(col("theme_no") != NO_THEME)
    counts = (
        themed_df.groupBy("theme_no", split("url", "/")[3].alias("section"))
        .count()
        .toArrow()
        .to_pandas()
    )
    counts_by_theme, counts_by_section = (
        counts.groupby(column)["count"] for column in ("theme_no", "section")
    )
    assert counts_by_theme.sum().min() >= 10
    assert counts_by_theme.max().sum() >= 2 * counts_by_section.sum().max()


def test_daily_theme_totals_count_each_article_once(spark, small):
    daily_totals_df = (
        news_topic_model(spark, small)
        .groupBy("news_date")
        .agg(F.sum("article_count"), F.sum("theme_share"))
    )
    sql = f"SELECT created_date::DATE, count(*) FROM ({ARTICLES}) WHERE content <> '' GROUP BY 1 ORDER BY 1"
    expected = run_sql(small, sql)
    assert sorted(daily_totals_df.collect()) == [
        (*row.values(), pytest.approx(1)) for row in expected.to_pylist()
    ]
