"""Group near-duplicate documents using MinHash and an LSH forest, verifying every pair on its full shingle sets.

Documents with identical sets are deduplicated before the search, so each duplicate costs only one row. Full sets are
built only for documents that have a candidate match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    size,
    struct,
    xxhash64,
)

from wickwire.llm.batches import coalesce_batches
from wickwire.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    run_staged,
    unique_column_name,
)
from wickwire.llm.lsh_forest import LONGS_PER_TREE, search_forest, tree_count
from wickwire.llm.prefix_filter import (
    hub_candidates,
    prefix_entries,
    remaining_candidates,
)
from wickwire.llm.shingles import shingle_set, shingle_sketch
from wickwire.operators.components import connected_components
from wickwire.scratch import materialize

_LINKS_PER_TASK = 2**20


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    leaf_size: int = 8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `n_shingles` and `component_id` (the lowest id in its component).

    Two documents are linked when their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent` / 100. There are no false positives. A pair exactly at the threshold is missed with probability
    `miss_rate`, and more similar pairs less often; `leaf_size` affects only performance.

    Null texts and texts with no words have empty sets and never match. Rows with a null id are dropped. Rows that
    share an id count as one document, using the text with the lowest hash. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    num_trees = tree_count(percent, miss_rate)

    def compute_groups() -> DataFrame:
        sketch = shingle_sketch(width, num_trees * LONGS_PER_TREE).alias("sketch")
        sketches = materialize(
            select_keyed_documents(docs)
            .select(*DOCUMENT_KEY, sketch)
            .select(*DOCUMENT_KEY, "sketch.*")
        )
        canonical_row = F.min(struct("text_hash", "size", "set_key")).alias("own")
        unique_docs = materialize(
            sketches.groupBy("doc_id").agg(canonical_row).select("doc_id", "own.*")
        )
        first_doc = F.min(struct(*DOCUMENT_KEY)).alias("first")
        first_docs = materialize(
            unique_docs.filter("size > 0")
            .groupBy("set_key")
            .agg(first_doc)
            .select("set_key", "first.*")
        )

        distinct_sketches = sketches.join(first_docs, DOCUMENT_KEY, "left_semi")
        candidates, exact_search_ids = search_forest(
            distinct_sketches, num_trees, percent, leaf_size
        )
        candidate_ids = (
            candidates.select(explode(array("low", "high")).alias("doc_id"))
            .union(exact_search_ids)
            .distinct()
        )
        texts = (
            select_keyed_documents(docs)
            .join(first_docs.join(candidate_ids, "doc_id"), DOCUMENT_KEY, "left_semi")
            .dropDuplicates(DOCUMENT_KEY)
        )
        shingle_sets = materialize(
            texts.select("doc_id", shingle_set(width).alias("shingles"))
        )

        roots = _find_group_roots(candidates, exact_search_ids, shingle_sets, percent)
        set_roots = first_docs.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        doc_roots = unique_docs.join(
            set_roots.select("set_key", coalesce("root", "doc_id").alias("root")),
            "set_key",
            "left",
        )
        component_id = coalesce("root", "doc_id").alias("component_id")
        return doc_roots.select(
            *DOCUMENT_KEY, col("size").alias("n_shingles"), component_id
        )

    return run_staged(docs.sparkSession, compute_groups)


def remove_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the row with the lowest id in each group from `near_duplicate_groups`, preserving all columns.

    All rows with a null id are kept. At most one row is kept per non-null id.
    """
    join_keys = ["doc_id", unique_column_name(docs, "text_hash")]
    root_keys = (
        near_duplicate_groups(docs, percent, width)
        .filter("doc_id = component_id")
        .select(*DOCUMENT_KEY)
        .toDF(*join_keys)
    )
    deduped = (
        docs.withColumn(join_keys[1], xxhash64("text"))
        .join(root_keys, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduped.drop(join_keys[1]))


def _find_group_roots(
    candidates: DataFrame,
    exact_search_ids: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
) -> DataFrame:
    """Return `node` and `root` for each linked document, except the one with the lowest id in each group."""
    entries = prefix_entries(
        shingle_sets.join(exact_search_ids, "doc_id", "left_semi"), percent
    )
    roots = _find_components(
        _verify_pairs(
            candidates.union(hub_candidates(entries)).distinct(), shingle_sets, percent
        )
    )
    missed_links = _verify_pairs(
        remaining_candidates(entries, roots), shingle_sets, percent
    )
    return (
        roots
        if missed_links.isEmpty()
        else _find_components(missed_links.union(roots.select("root", "node")))
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    with_sets = pairs.join(shingle_sets.toDF("low", "low_set"), "low").join(
        shingle_sets.toDF("high", "high_set"), "high"
    )
    overlap = size(array_intersect("low_set", "high_set")).cast("long")
    total_size = size("low_set").cast("long") + size("high_set")
    return materialize(
        with_sets.filter((100 + percent) * overlap >= percent * total_size).select(
            "low", "high"
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components, first contracting each partition's links into stars to reduce iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, coalesce_batches(batches, _LINKS_PER_TASK))

    coalesced = links.coalesce(links.count() // _LINKS_PER_TASK + 1)
    return connected_components(
        materialize(
            coalesced.mapInArrow(contract_partition, "low long, high long").distinct()
        )
    )


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Link every node directly to the lowest node reachable through `links`."""
    nodes, edges = np.unique(
        [links["low"].to_numpy(), links["high"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (edges := parent[edges[:, parent[edges[0]] != parent[edges[1]]]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    non_roots = np.flatnonzero(nodes[parent] != nodes)
    return pa.record_batch({"low": nodes[parent[non_roots]], "high": nodes[non_roots]})
