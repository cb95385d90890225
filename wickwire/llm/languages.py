"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel of Ionescu, Popescu and Cahill, "String Kernels for Native Language
Identification" (2016): the number of distinct n-grams, up to a maximum length, that two texts share, normalized by
the geometric mean of their distinct n-gram counts. With the Nyström approximation (Williams and Seeger, 2001), each
language's one-vs-rest score is a weighted sum of kernel values between a text and a few training texts (landmarks).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wickwire.llm.batches import flatten_bytes, map_text_slices, broadcast_model
from wickwire.llm.ngrams import hashed_ngrams
from wickwire.llm.training import sample_per_label, sum_over_sample
from wickwire.scratch import scratch_scope

UNDETERMINED = "und"
NGRAM_LENGTHS = range(1, 5)
FEATURE_BITS = 15

_SLICE_BYTES = 2**18
_TEXTS_PER_MATMUL = 128


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. Each `weights` column sums the landmark spectra weighted by a language's dual coefficients.

    Multiplying a text's spectrum by `weights` is equivalent to multiplying its kernel values by the coefficients, but
    the cost is independent of the number of landmarks.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                _project_spectra(presence, self.weights)
                for presence in _presence_matrices(texts)
            ]
        )
        labels = pa.array(self.languages).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1).astype(float)], ["language", "score"]
        )


def _presence_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean presence matrix (texts by hashed n-grams) for each batch of texts."""
    width = 2**FEATURE_BITS + 1
    for start in range(0, len(texts), _TEXTS_PER_MATMUL):
        batch = texts[start : start + _TEXTS_PER_MATMUL]
        rows, features_by_length = hashed_ngrams(batch, NGRAM_LENGTHS, FEATURE_BITS)
        presence = np.zeros(len(batch) * width, bool)
        row_starts = rows * width
        for features in features_by_length:
            presence[row_starts + features] = True
        yield presence.reshape(-1, width)[:, :-1]


def _project_spectra(presence: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Multiply the texts' spectra (L2-normalized presence vectors) by the `projection` matrix."""
    vectors = presence.astype(np.float32)
    return vectors @ projection / np.sqrt(vectors.sum(axis=1, keepdims=True))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def fit_languages(
    docs: DataFrame,
    max_per_language: int = 2_000,
    landmarks: int = 512,
    ridge: float = 1e-5,
) -> LanguageModel:
    """Train a classifier that predicts `lang` from the full text.

    Uses `training.sample_per_label` to sample up to `max_per_language` documents per language, then selects up to
    `landmarks` of them as landmarks, balanced across languages. `ridge` is the regularization penalty per example.
    Texts with no letters are excluded. With no training examples, the model predicts `und` for every text.
    """
    labels_df = docs.select("doc_id", col("lang").cast("string").alias("label"))
    with scratch_scope(docs.sparkSession):
        sample_df, label_counts = sample_per_label(
            docs.filter(_has_letter()), labels_df, max_per_language
        )
        if not label_counts:
            return LanguageModel(
                [UNDETERMINED], np.zeros((2**FEATURE_BITS, 1), np.float32)
            )
        spectra = _landmark_spectra(sample_df, landmarks)
        gram, moments = _normal_equations(sample_df, spectra, list(label_counts))
    penalty = ridge * sum(label_counts.values()) * (spectra.T @ spectra)
    # Duplicate landmarks make the system singular; the least-squares solution splits the weight between them.
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]
    return LanguageModel(list(label_counts), spectra @ coefficients.astype(np.float32))


def _landmark_spectra(sample_df: DataFrame, count: int) -> np.ndarray:
    """Return one spectrum column per landmark. Only packed presence bits are collected to the driver, not texts."""

    def pack_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for presence in _presence_matrices(texts)
                for row in np.packbits(presence, axis=1)
            ]
        )

    key_cols = ["draw", "label"]
    landmarks_df = sample_df.join(
        F.broadcast(sample_df.select(*key_cols).orderBy(*key_cols).limit(count)),
        key_cols,
    )
    packed = landmarks_df.select(
        *key_cols, map_text_slices(pack_bits, "binary", _SLICE_BYTES).alias("bits")
    ).toArrow()
    sorted_bits = packed.sort_by([(name, "ascending") for name in key_cols])[
        "bits"
    ].combine_chunks()
    presence = (
        np.unpackbits(flatten_bytes(sorted_bits)[0])
        .reshape(len(sorted_bits), -1)
        .astype(np.float32)
    )
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence.T


def _normal_equations(
    sample_df: DataFrame, spectra: np.ndarray, languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    n_landmarks = spectra.shape[1]
    broadcast_spectra = broadcast_model(
        sample_df.sparkSession, (np.packbits(spectra > 0, axis=0), spectra.max(axis=0))
    )
    spectra_cache = []

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        if not spectra_cache:
            bits, scales = broadcast_spectra.value
            spectra_cache.append(np.unpackbits(bits, axis=0) * scales)
        kernel = np.concatenate(
            [
                _project_spectra(presence, spectra_cache[0])
                for presence in _presence_matrices(batch["text"])
            ],
            dtype=float,
        )
        targets = np.eye(len(languages))[
            pc.index_in(batch["label"], pa.array(languages)).to_numpy()
        ]
        sums += kernel.T @ np.hstack([kernel, targets])

    return np.hsplit(
        sum_over_sample(
            sample_df,
            (n_landmarks, n_landmarks + len(languages)),
            accumulate,
            _SLICE_BYTES,
        ),
        [n_landmarks],
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the highest-scoring language for the full `text`, and `lang_score`, from 0 to 1.

    Null texts and texts with no letters get `und` with a score of 0. Ties go to the language name that sorts first.
    Rows are classified independently by their text, regardless of other columns or duplicates.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    prediction = map_text_slices(
        lambda texts: broadcast.value.predict(texts),
        "language string, score double",
        _SLICE_BYTES,
    )
    return docs.withColumn("lang_pred", when(_has_letter(), prediction)).withColumns(
        {
            "lang_pred": coalesce("lang_pred.language", lit(UNDETERMINED)),
            "lang_score": coalesce("lang_pred.score", lit(0.0)),
        }
    )
