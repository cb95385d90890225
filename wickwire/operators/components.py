"""Connected components using alternating large-star and small-star contractions.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the component size, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from wickwire.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given distinct edges with `low < high`.

    Root nodes have no output row of their own. `edges` is read multiple times.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Rebalancing the small side adds a shuffle that lets Spark split a hub node's skewed partition in the next join.
    return (
        edges.groupBy(col("high").alias(join_key))
        .agg(F.min("low").alias("lowest"))
        .hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select(coalesce("lowest", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(col("lowest").alias("low"), new_high.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["low", "high"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max(col("end") == "high").alias("hangs")
    )
    return degrees.filter(col("hangs") & (col("degree") > 1)).isEmpty()
