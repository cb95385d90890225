"""Shared classifier training utilities: bounded stratified sampling of labelled texts, and sample aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    crc32,
    lit,
    pmod,
    reduce,
    row_number,
    size,
    xxhash64,
    zip_with,
)

from wickwire.llm.batches import text_slices, sanitize_text
from wickwire.scratch import materialize

MAX_LABELS = 1_000

_MAX_TASKS = 64
_SUMS_PER_ROW = 2**14
_SAMPLING_BUCKETS = 2**40


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def sample_per_label(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> tuple[DataFrame, dict]:
    """Sample up to `per_label` documents per label by id hash, and return the sample and its count per label.

    `labels` has `doc_id` and `label`. The sample has `label`, `text` and `draw`, a document's rank within its label.
    Rows with a null id, label or text are dropped, duplicates count once, and an id with two labels counts for both.
    """
    labelled = (
        labels.dropna()
        .distinct()
        .withColumn("draw", pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS)))
    )
    label_counts = materialize(labelled.groupBy("label").count())
    if label_counts.count() > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    # Prefilter so that each window partition gets about twice the rows it needs, regardless of label skew.
    is_candidate = col("draw") / _SAMPLING_BUCKETS * col("count") < 2 * per_label + 50
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    candidates = labelled.join(broadcast(label_counts), "label").filter(is_candidate)
    sampled_ids = candidates.select("doc_id", "label", rank.alias("draw")).filter(
        col("draw") <= per_label
    )
    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_ids), "doc_id")
    )
    deduplicated = texts.groupBy("label", "draw").agg(
        F.min(sanitize_text()).alias("text")
    )
    sample = materialize(deduplicated.repartition(_task_count(docs)))
    return sample, dict(sorted(sample.groupBy("label").count().collect()))


def _task_count(df: DataFrame) -> int:
    return min(df.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS)


def sum_over_sample(
    sample: DataFrame,
    shape: tuple,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    slice_bytes: int,
):
    """Aggregate a non-empty sample into an array of sums. `accumulate` adds each slice to a task's array in place."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                accumulate(sums, batch[rows])
        starts = np.arange(0, sums.size, _SUMS_PER_ROW)
        yield pa.record_batch(
            {
                "start": starts,
                "sums": pa.ListArray.from_arrays([*starts, sums.size], sums.ravel()),
            }
        )

    partials = sample.coalesce(_task_count(sample)).mapInArrow(
        sum_partition, "start long, sums array<double>"
    )
    zeros = array_repeat(lit(0.0), F.max(size("sums")))
    total = reduce(
        collect_list("sums"),
        zeros,
        lambda acc, partial: zip_with(acc, partial, lambda a, b: a + b),
    )
    totals = (
        partials.groupBy("start").agg(total.alias("sums")).toArrow().sort_by("start")
    )
    return totals["sums"].combine_chunks().flatten().to_numpy().reshape(shape)
