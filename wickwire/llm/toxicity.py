"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). An n-gram's term frequency (TF) weight saturates as in BM25,
but without length normalization, so a slur has the same weight in short and long texts. Each ratio is first shrunk
towards zero based on its standard error, because a long text contains thousands of n-grams whose ratios are just
noise. The n-grams whose ratios remain positive, indicating toxicity, are selected as features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    greatest,
    lit,
    log,
    signum,
    sqrt,
    when,
)
from pyspark.sql.types import StructType

from wickwire.llm.batches import (
    map_text_slices,
    run_start_mask,
    broadcast_model,
    text_slices,
)
from wickwire.llm.ngrams import hashed_ngrams
from wickwire.llm.training import sample_per_label
from wickwire.scratch import materialize, scratch_scope

NGRAM_LENGTHS = range(3, 8)
# Enough bits to keep hash collisions rare, even in book-length texts.
HASH_BITS = 31
# An n-gram's TF weight is 1 for a single occurrence and saturates at this value.
MAX_NGRAM_WEIGHT = 5

_PREFILTER_BITS = 21
_SLICE_BYTES = 2**18
_COUNT_SLICE_BYTES = 2**19
_PSEUDO_COUNT = 2.0
# Multiples of this step sum exactly in floating point, so weight totals do not depend on task order.
_NGRAM_WEIGHT_STEP = 1 / 16
_COUNTS_SCHEMA = pa.schema(
    {"hash": pa.int64(), "clean": pa.float64(), "toxic": pa.float64()}
)


class _FeatureIndex:
    """Sorted hashes of a model's n-grams, with a small prefilter that quickly rejects most unknown n-grams."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, 2**HASH_BITS)
        self.screen = np.zeros(2**_PREFILTER_BITS + 1, bool)
        self.screen[hashes >> (HASH_BITS - _PREFILTER_BITS)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, feature index and TF weight of each distinct (text, feature) match, in sorted order."""
        rows, hashes, tf_weights = _compute_ngram_weights(texts, self.screen)
        indices = np.searchsorted(self.hashes, hashes)
        is_known = self.hashes[indices] == hashes
        return rows[is_known], indices[is_known], tf_weights[is_known]


def _compute_ngram_weights(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and TF weight of each distinct n-gram per text, applying `prefilter` if given."""
    rows, hashes_by_length = hashed_ngrams(texts, NGRAM_LENGTHS, HASH_BITS)
    key_arrays = []
    for hashes in hashes_by_length:
        mask = (
            hashes < 2**HASH_BITS
            if prefilter is None
            else prefilter.take(hashes >> (HASH_BITS - _PREFILTER_BITS))
        )
        positions = np.flatnonzero(mask)
        key_arrays.append(rows[positions] << HASH_BITS | hashes[positions])
    keys = np.concatenate(key_arrays)
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    steps = np.round(
        MAX_NGRAM_WEIGHT / _NGRAM_WEIGHT_STEP * counts / (counts + MAX_NGRAM_WEIGHT - 1)
    )
    return (
        unique_keys >> HASH_BITS,
        unique_keys & (2**HASH_BITS - 1),
        steps * _NGRAM_WEIGHT_STEP,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with an intercept and one weight per feature, premultiplied by its log-count ratio."""

    features: _FeatureIndex
    weights: np.ndarray
    intercept: float

    @classmethod
    def constant(cls, intercept: float) -> ToxicityModel:
        return cls(_FeatureIndex(np.zeros(0, np.int64)), np.zeros(0), intercept)

    def score(self, texts: pa.Array) -> pa.Array:
        rows, indices, tf_weights = self.features.find(texts)
        logits = (
            np.bincount(rows, self.weights[indices] * tf_weights, len(texts))
            + self.intercept
        )
        return pa.array(np.exp(-np.logaddexp(0, -logits)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 5_000,
    shrinkage: float = 2.0,
    reg_param: float = 1e-3,
) -> ToxicityModel:
    """Train a classifier on full document texts, using `labels` with columns `doc_id` and `toxic` (0 or 1).

    At most `per_class` documents per class are sampled with `training.sample_per_label`, which also bounds the model
    size. Classes are weighted equally. Ratios are shrunk by `shrinkage` standard errors, and `reg_param` is the L2
    regularization strength. Other values of `toxic` are ignored. With no toxic examples all texts score 0; with only
    toxic examples all score 1.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    with scratch_scope(docs.sparkSession):
        sample, class_counts = sample_per_label(docs, valid_labels, per_class)
        if len(class_counts) < 2:
            return ToxicityModel.constant(np.inf if 1 in class_counts else -np.inf)
        toxic_ngrams = (
            log_count_ratios(_count_ngrams(sample), shrinkage)
            .filter("ratio > 0")
            .toArrow()
            .sort_by("hash")
        )
        if not len(toxic_ngrams):
            return ToxicityModel.constant(np.log(class_counts[1] / class_counts[0]))
        features = _FeatureIndex(toxic_ngrams["hash"].to_numpy())
        ratios = toxic_ngrams["ratio"].to_numpy()
        class_weight = 0.5 / when(col("label") == 1, class_counts[1]).otherwise(
            class_counts[0]
        )
        examples = materialize(
            _build_scaled_vectors(sample, features, ratios).withColumn(
                "weight", class_weight
            )
        )
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, weightCol="weight", tol=1e-2
        )
        model = estimator.fit(
            examples.union(_build_variance_padding_row(docs.sparkSession, len(ratios)))
        )
    return ToxicityModel(
        features, model.coefficients.toArray() * ratios, model.intercept
    )


def _count_ngrams(sample: DataFrame) -> DataFrame:
    """Sum the TF weights per n-gram `hash`, separately for `clean` and `toxic` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for examples in (
                batch[rows] for rows in text_slices(batch["text"], _COUNT_SLICE_BYTES)
            ):
                rows, hashes, tf_weights = _compute_ngram_weights(examples["text"])
                unique_hashes, indices = np.unique(hashes, return_inverse=True)
                toxic = np.bincount(
                    indices, tf_weights * examples["label"].to_numpy()[rows]
                )
                yield pa.record_batch(
                    [unique_hashes, np.bincount(indices, tf_weights) - toxic, toxic],
                    schema=_COUNTS_SCHEMA,
                )

    partials = sample.mapInArrow(
        count_partition, "hash long, clean double, toxic double"
    )
    return materialize(
        partials.groupBy("hash").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )


def log_count_ratios(counts: DataFrame, shrinkage: float) -> DataFrame:
    """Compute the log-count `ratio` of `toxic` to `clean` per n-gram `hash`, shrunk by `shrinkage` standard errors."""
    sums = (greatest(F.sum(name), lit(1)).alias(name) for name in ("clean", "toxic"))
    totals = counts.agg(*sums).first().asDict()
    clean, toxic = (
        col(name) + _PSEUDO_COUNT * total / sum(totals.values())
        for name, total in totals.items()
    )
    ratio = log(toxic / totals["toxic"]) - log(clean / totals["clean"])
    shrunk = greatest(F.abs(ratio) - shrinkage * sqrt(1 / clean + 1 / toxic), lit(0))
    return counts.select("hash", (signum(ratio) * shrunk).alias("ratio"))


def _build_scaled_vectors(
    sample: DataFrame, features: _FeatureIndex, ratios: np.ndarray
) -> DataFrame:
    """Return `label` and a sparse `features` vector of TF weights scaled by their log-count ratios."""
    broadcast = broadcast_model(sample.sparkSession, (features, ratios))

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_index, feature_ratios = broadcast.value
        for examples in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], _SLICE_BYTES)
        ):
            rows, indices, tf_weights = feature_index.find(examples["text"])
            offsets = np.searchsorted(rows, np.arange(len(examples) + 1))
            fields = [
                np.zeros(len(examples), np.int8),
                np.full(len(examples), len(feature_ratios), np.int32),
                pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
                pa.ListArray.from_arrays(offsets, feature_ratios[indices] * tf_weights),
            ]
            sparse_vectors = pa.StructArray.from_arrays(
                fields, VectorUDT.sqlType().names
            )
            yield pa.record_batch(
                {"label": examples["label"], "features": sparse_vectors}
            )

    return sample.mapInArrow(
        vectorize_partition,
        StructType().add("label", "double").add("features", VectorUDT()),
    )


def _build_variance_padding_row(spark: SparkSession, n_features: int) -> DataFrame:
    """Build a synthetic row that adds 1 to every feature's variance, with a weight too small to affect the optimum.

    Spark's solver always divides features by their standard deviation. This inflates rare n-grams, and it would take
    thousands of iterations for their coefficients to converge to the regularized values.
    """
    values = array_to_vector(array_repeat(col("id").cast("double") + 1e8, n_features))
    return spark.range(1, numPartitions=1).select(lit(0.0), values, lit(1e-16))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add `output_col` with the toxicity score of the full `text`, from 0 to 1. A score >= 0.5 means likely toxic.

    Null and empty texts are scored using only the intercept. Rows are scored independently, regardless of other
    columns or duplicates.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    return docs.withColumn(
        output_col,
        map_text_slices(
            lambda texts: broadcast.value.score(texts), "double", _SLICE_BYTES
        ),
    )
