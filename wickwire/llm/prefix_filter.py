"""Exact similarity search among documents in oversized LSH forest buckets.

Implements the positional prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). With shingles ordered from rare to common, the overlap of two sets is bounded by the number of shingles either
has remaining from their first shared shingle onward. Documents already known to be connected are grouped, which avoids
a self-join within a large group of near-duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    row_number,
    size,
    struct,
)

from wickwire.scratch import materialize


def prefix_entries(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Given `doc_id` and `shingles`, return the shingles that could be the first one shared with a similar document.

    Each row has `shingle`, `doc_id`, the set's `size`, and `reach`: the maximum set size of such a similar document.
    """
    with_size = shingle_sets.withColumn("size", size("shingles").cast("long"))
    exploded = with_size.select("doc_id", "size", explode("shingles").alias("shingle"))
    shared = exploded.join(
        materialize(exploded.groupBy("shingle").count().filter("count > 1")), "shingle"
    )
    remaining = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    prefixes = shared.withColumn("left", remaining).filter(
        100 * col("left") >= percent * col("size")
    )
    max_match_size = floor(col("left") * (100 + percent) / percent) - col("size")
    return materialize(
        prefixes.select("shingle", "doc_id", "size", max_match_size.alias("reach"))
    )


def _passes_size_filter(other_col: str) -> Column:
    return (col("size") <= col(f"{other_col}.reach")) & (
        col(f"{other_col}.size") <= col("reach")
    )


def _join_candidate_pairs(entries: DataFrame, other_col: str) -> DataFrame:
    id_cols = ("doc_id", f"{other_col}.doc_id")
    pairs = entries.filter(_passes_size_filter(other_col)).select(
        least(*id_cols).alias("low"), greatest(*id_cols).alias("high")
    )
    return pairs.filter("low < high")


def hub_candidates(entries: DataFrame) -> DataFrame:
    """Pair each entry's document with its shingle's most representative document, which connects most of a group."""
    hub = F.max(
        struct((col("reach") / col("size")).alias("room"), "doc_id", "size", "reach")
    )
    hubs = entries.filter("reach >= size").groupBy("shingle").agg(hub.alias("hub"))
    return _join_candidate_pairs(entries.join(hubs.hint("rebalance"), "shingle"), "hub")


def remaining_candidates(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all pairs that pass the prefix filter, excluding those already in the same component."""
    with_roots = entries.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "doc_id")))
    # The smaller set of a matching pair always satisfies reach >= size.
    smaller = with_roots.filter("reach >= size").withColumnRenamed("root", "other_root")
    bounds = struct(F.min("size").alias("size"), F.max("reach").alias("reach"))
    groups = (
        smaller.groupBy("shingle", "other_root")
        .agg(bounds.alias("group"))
        .hint("rebalance")
    )
    probes = with_roots.join(groups, "shingle").filter(
        (col("root") != col("other_root")) & _passes_size_filter("group")
    )
    partners = smaller.select(
        "shingle", "other_root", struct("doc_id", "size", "reach").alias("partner")
    )
    return _join_candidate_pairs(
        probes.join(partners, ["shingle", "other_root"]), "partner"
    ).distinct()
