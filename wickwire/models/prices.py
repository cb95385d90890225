"""Models trained on hourly bars: next-bar direction, next-bar range and symbol clustering."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lead,
    lit,
    log1p,
    max_by,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from wickwire.functions.clock import DAY, HOUR
from wickwire.functions.columns import clamp, alias_columns
from wickwire.functions.prices import (
    CLOSING_ORDER,
    SERIES_KEY,
    bar_range,
    is_valid_bar,
    ratio,
)
from wickwire.functions.statistics import slope
from wickwire.models.holdout import split_by_time
from wickwire.operators.frames import PERIOD, with_frame_indicators
from wickwire.operators.lookups import filter_by_interval
from wickwire.operators.recent import with_recent_sentiment
from wickwire.operators.segments import segment_series
from wickwire.reports.news_prices import read_hourly_bars_and_articles
from wickwire.scratch import materialize
from wickwire.sources.warehouse import read_tables

NEWS_LOOKBACKS = {"1h": HOUR, "4h": 4 * HOUR, "24h": DAY}

MIN_RANGE_EXAMPLES = 30
MIN_RANGE_SPAN = 1e-9

NUM_CLUSTERS = 5
MIN_CLUSTER_BARS = 24


def _impute_and_clip(value: Column, limit: float) -> Column:
    """Replace nulls with a neutral 0 and clip to [-limit, limit] so that a bad price cannot dominate the fit."""
    return clamp(coalesce(value, lit(0.0)), limit)


def build_direction_examples(hourly_bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Build one example per bar that has a full window frame and a next bar.

    The label is `went_up`, and the features use only data available at the bar's close.
    """
    segments = segment_series(
        hourly_bars, SERIES_KEY, CLOSING_ORDER, before=PERIOD, after=1
    )
    went_up = lead("close_price").over(segments.window) > col("close_price")
    indicators = with_frame_indicators(
        segments.numbered.withColumn("went_up", went_up), segments.window
    )
    eligible = segments.own(indicators).filter(
        (col("position") >= PERIOD) & col("went_up").isNotNull()
    )
    close = col("close_price").cast("double")
    sma = col("sma")
    half_band = col("bb_up") - sma
    price_features = {
        "band_position": _impute_and_clip(try_divide(close - sma, half_band), 2.0),
        "last_move": _impute_and_clip(
            try_divide(col("price_change").cast("double"), half_band), 2.0
        ),
        "mean_distance": _impute_and_clip(try_divide(close, sma) - 1, 0.1),
        "strength": _impute_and_clip(col("rsi") / 50 - 1, 1.0),
    }
    bars = eligible.select(
        "kline_id",
        "symbol_id",
        "close_time",
        "went_up",
        *alias_columns(**price_features),
    )
    sentiment_features = {
        f"mood_{name}": _impute_and_clip(col(f"mean_{name}"), 1.0)
        for name in NEWS_LOOKBACKS
    }
    enriched = with_recent_sentiment(bars, articles, "close_time", NEWS_LOOKBACKS)
    return enriched.select(
        "kline_id",
        "close_time",
        "went_up",
        *price_features,
        *alias_columns(**sentiment_features),
    )


def predict_direction(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the earlier examples and predict `up_probability` for the later ones."""
    input_cols = [
        column
        for column in examples.columns
        if column not in ("kline_id", "close_time", "went_up")
    ]
    examples = split_by_time(examples, "close_time", "kline_id").withColumn(
        "label", col("went_up").cast("double")
    )
    training = examples.filter("is_training")
    holdout = examples.filter(~col("is_training"))
    positive_rate = training.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        up_probability = lit(0.5 if positive_rate is None else positive_rate)
    else:
        stages = [
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            LogisticRegression(regParam=1e-3, tol=1e-5),
        ]
        holdout = Pipeline(stages=stages).fit(training).transform(holdout)
        up_probability = vector_to_array(col("probability"))[1]
    return holdout.select("kline_id", "went_up", up_probability.alias("up_probability"))


def forecast_ranges(hourly_bars: DataFrame) -> DataFrame:
    """Fit a per-symbol least-squares regression of the next bar's range on the mean range of the last 14 valid bars.

    The fit uses streaming moment aggregates, so a symbol's examples are never collected in one place.
    """
    ranges = hourly_bars.filter(is_valid_bar()).select(
        "symbol_id", "open_time", bar_range().alias("range")
    )
    segments = segment_series(
        ranges, ["symbol_id"], ["open_time"], before=PERIOD - 1, after=1
    )
    windowed = segments.numbered.withColumns(
        {
            "recent": avg("range").over(segments.window.rowsBetween(1 - PERIOD, 0)),
            "y": lead("range").over(segments.window),
        }
    )
    examples = segments.own(windowed).filter(col("position") >= PERIOD - 1)
    examples = examples.withColumn("x", when(col("y").isNotNull(), col("recent")))
    fitted_slope = slope("x", "y")
    intercept = avg("y") - fitted_slope * avg("x")
    regressions = examples.groupBy("symbol_id").agg(
        *alias_columns(
            example_count=count("y"),
            slope=fitted_slope,
            intercept=intercept,
            rmse=sqrt(
                greatest(var_pop("y") - fitted_slope * covar_pop("x", "y"), lit(0.0))
            ),
            forecast=intercept + fitted_slope * max_by("recent", "open_time"),
            span=F.max("x") - F.min("x"),
        )
    )
    is_valid_fit = (col("example_count") >= MIN_RANGE_EXAMPLES) & (
        col("span") > MIN_RANGE_SPAN
    )
    return regressions.filter(is_valid_fit).drop("span")


def cluster_symbols(
    hourly_bars: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 7
) -> DataFrame:
    """Cluster symbols with k-means on their standardized volatility, range and trading activity."""
    traded_value = col("close_price").cast("double") * F.abs("volume").cast("double")
    features = {
        "volatility": stddev_samp(ratio("close_price", "open_price")),
        "mean_range": avg(bar_range()),
        "activity": avg(log1p(traded_value)),
    }
    profiles = (
        hourly_bars.filter(is_valid_bar())
        .groupBy("symbol_id")
        .agg(*alias_columns(**features, bars=count("*")))
    )
    profiles = materialize(
        profiles.filter(col("bars") >= MIN_CLUSTER_BARS).drop("bars")
    )
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_no"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(profiles)
        .transform(profiles)
        .select(*profiles.columns, "cluster_no")
    )


def next_bar_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a higher next close and the outcome for the latest 20% of hourly bars."""
    return predict_direction(
        build_direction_examples(*read_hourly_bars_and_articles(spark, data_dir))
    )


def range_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per symbol and forecast the next hour's price range."""
    return forecast_ranges(
        filter_by_interval(
            *read_tables(spark, data_dir, "kline_fact", "interval_dim"), "1h"
        )
    )


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility and trading activity."""
    return cluster_symbols(
        filter_by_interval(
            *read_tables(spark, data_dir, "kline_fact", "interval_dim"), "1h"
        )
    )
