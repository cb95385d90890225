"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005), storing each tree as a sort order.

Each tree sorts documents by a label of eight MinHash digits. Documents sharing the first four (the root) form a bucket.
In a bucket of at most `leaf_size` documents, every pair is a candidate. In an oversized bucket, the prefix is extended
until the documents sharing it fit in a leaf, and only adjacent documents in that leaf are paired. This can miss a
similar pair, so documents in oversized buckets are also returned for an exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode

from wickwire.llm.batches import coalesce_batches, run_start_mask
from wickwire.llm.shingles import DIGIT_BITS, DIGITS_PER_LONG
from wickwire.scratch import materialize

LONGS_PER_TREE = 2

_ROWS_PER_SCAN = 2**19


def tree_count(percent: int, miss_rate: float) -> int:
    """Return the number of trees for which two sets this similar share no root with probability at most `miss_rate`."""
    return (
        1
        if percent == 100
        else ceil(log(miss_rate) / log(1 - (percent / 100) ** DIGITS_PER_LONG))
    )


def search_forest(
    sketches: DataFrame, num_trees: int, percent: int, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs (`low < high`) and the `doc_id` of each document in an oversized bucket.

    `sketches` must have the columns `doc_id`, `size` and `signature`.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan_candidate_pairs(chunk, percent, leaf_size)
            for chunk in coalesce_batches(batches, _ROWS_PER_SCAN)
        )

    roots = F.slice("signature", 1, num_trees)
    suffixes = F.slice("signature", num_trees + 1, num_trees)
    labels = arrays_zip(roots.alias("root"), suffixes.alias("rest"))
    entries = sketches.select(
        "doc_id", "size", posexplode(labels).alias("tree", "label")
    )
    ordered = entries.select("tree", "label.*", "doc_id", "size").orderBy(
        "tree", "root", "rest", "doc_id"
    )
    pairs = materialize(
        ordered.mapInArrow(scan_partition, "low long, high long").distinct()
    )
    return pairs.filter("low < high"), pairs.filter("low = high").select(
        col("low").alias("doc_id")
    )


def _scan_candidate_pairs(
    chunk: pa.Table, percent: int, leaf_size: int
) -> pa.RecordBatch:
    """Find candidate pairs in a chunk of the sorted trees. A self-pair flags a document in an oversized bucket."""
    tree, root, suffix, doc_id, size = (
        chunk[name].to_numpy() for name in ("tree", "root", "rest", "doc_id", "size")
    )
    is_start = run_start_mask(tree, root)
    bucket = np.cumsum(is_start)
    # The first and last buckets may extend beyond this chunk, so treat them as oversized.
    is_oversized = (
        (np.bincount(bucket)[bucket] > leaf_size)
        | (bucket == 1)
        | (bucket == bucket[-1])
    )

    pairs = []
    for offset in range(1, leaf_size):
        left_rows = np.flatnonzero(
            (bucket[offset:] == bucket[:-offset]) & ~is_oversized[offset:]
        )
        pairs.append((left_rows, left_rows + offset))
    needs_split = is_oversized
    for depth in range(1, DIGITS_PER_LONG + 1):
        is_start = is_start | (
            needs_split & run_start_mask(suffix >> (64 - depth * DIGIT_BITS))
        )
        leaf = np.cumsum(is_start)
        needs_split = np.bincount(leaf)[leaf] > leaf_size
    right_rows = np.flatnonzero(is_oversized & ~is_start)
    left, right = np.concatenate(
        [*pairs, (right_rows - 1, right_rows), (np.flatnonzero(is_oversized),) * 2],
        axis=1,
    )

    close_in_size = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(
        size[left], size[right]
    )
    ids = np.sort([doc_id[left[close_in_size]], doc_id[right[close_in_size]]], axis=0)
    return pa.record_batch({"low": ids[0], "high": ids[1]})
