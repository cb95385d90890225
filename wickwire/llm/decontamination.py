"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. Documents are never shuffled, and matching is exact rather than hash-based.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
The benchmark must have the columns `item_id` and `text`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from wickwire.llm.batches import (
    map_text_slices,
    concat_ranges,
    run_start_mask,
    broadcast_model,
    text_slices,
    sanitize_text,
)
from wickwire.llm.corpus import select_keyed_documents, unique_column_name
from wickwire.llm.shard_search import Shard, sequence_starts
from wickwire.llm.words import ALPHANUMERIC, split_words
from wickwire.scratch import materialize

BLOCK_BYTES = 2**23

_MATCH_RESULT_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, length long, item_start long, doc_id long, start long"
)


class _BenchmarkBlock:
    """A block of benchmark items, preprocessed for matching against any shard."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        self.words = split_words(
            pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC
        )
        self.starts = sequence_starts(self.words)
        word_counts = np.diff(self.words.offsets)
        self.items = np.repeat(np.arange(len(items)), word_counts + 1)
        widths = np.minimum(word_counts, window)[self.items]
        self.windows = widths * (
            np.arange(len(widths)) + widths < self.starts[self.items + 1]
        )

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and matches, merging windows that are consecutive in both text and item."""
        shard = Shard(split_words(texts, ALPHANUMERIC))
        low, high = shard.search(self.words, self.windows).window.T
        query_pos = np.flatnonzero(low < high)
        query_pos = query_pos[
            np.unique(self.items[query_pos] << 32 | low[query_pos], return_index=True)[
                1
            ]
        ]
        counts = high[query_pos] - low[query_pos]
        shard_pos = shard.order[concat_ranges(low[query_pos], counts)]
        query_pos = np.repeat(query_pos, counts)

        diagonal_order = np.lexsort((shard_pos, shard_pos - query_pos))
        shard_pos, query_pos, indices = (
            shard_pos[diagonal_order],
            query_pos[diagonal_order],
            np.arange(len(shard_pos)),
        )
        run_starts = np.flatnonzero(
            run_start_mask(shard_pos - indices, query_pos - indices)
        )
        lengths = (
            np.diff(run_starts, append=len(shard_pos))
            + self.windows[query_pos[run_starts]]
            - 1
        )

        pos_order = np.argsort(shard_pos[run_starts])
        (rows, starts), query_pos = (
            shard.locate(shard_pos[run_starts][pos_order]),
            query_pos[run_starts][pos_order],
        )
        fields = [
            starts,
            lengths[pos_order],
            self.item_ids.take(self.items[query_pos]),
            self._in_item(query_pos),
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "length", "item_id", "item_start"]
        )
        matches_per_text = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), matches
        )
        return pa.StructArray.from_arrays(
            [np.diff(shard.starts) - 1, matches_per_text], ["n_words", "matches"]
        )

    def longest(self, docs: pa.RecordBatch) -> Iterator[dict]:
        """Yield the longest match for each item that shares at least one word with the documents."""
        shard = Shard(split_words(docs["text"], ALPHANUMERIC))
        doc_ids = docs["doc_id"].to_numpy()
        result = shard.search(self.words, self.windows)
        best_positions = np.lexsort((-result.length, self.items))[self.starts[:-1]]
        for query_pos in best_positions[result.length[best_positions] > 0]:
            rows, starts = shard.locate(
                shard.order[slice(*result.longest[query_pos])] - result.lead[query_pos]
            )
            doc_id = doc_ids[rows].min()
            yield {
                "item_id": self.item_ids[self.items[query_pos]].as_py(),
                "length": result.length[query_pos],
                "item_start": self._in_item(query_pos),
                "doc_id": doc_id,
                "start": starts[doc_ids[rows] == doc_id].min(),
            }

    def _in_item(self, query_pos: np.ndarray) -> np.ndarray:
        return query_pos - self.starts[self.items[query_pos]]


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark in one or more blocks of at most `block_bytes` of text, unless one item is larger."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items, total_bytes = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), sanitize_text()
    ).toLocalIterator():
        item_bytes = len(f"{item_id} {text}".encode())
        if items and total_bytes + item_bytes > block_bytes:
            yield broadcast_model(
                benchmark.sparkSession, _BenchmarkBlock(items, window)
            )
            items, total_bytes = [], 0
        items.append((item_id, text))
        total_bytes += item_bytes
    yield broadcast_model(benchmark.sparkSession, _BenchmarkBlock(items, window))


def _with_match_results(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, name: str
) -> DataFrame:
    """Add a `_MATCH_RESULT_SCHEMA` struct column. Each benchmark block requires one pass over the documents."""

    def find_matches(block: Broadcast) -> Column:
        return map_text_slices(
            lambda texts: block.value.findings(texts), _MATCH_RESULT_SCHEMA
        )

    blocks = _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    docs = docs.withColumn(name, find_matches(next(blocks)))
    for block in blocks:
        matches = concat(col(name).matches, find_matches(block).matches)
        docs = materialize(docs).withColumn(
            name, col(name).withField("matches", matches)
        )
    return docs


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `matches` and `n_hit`, the number of words covered by at least one match.

    A match is a verbatim span of at least `window` words from an item, or an entire item if it is shorter. Each match
    is a struct of `start`, `length`, `item_id` (as a string) and `item_start`, and matches are sorted by those fields.
    Matches are maximal, except that they are split where an item repeats one of its own windows.

    Null and empty texts in either table have no words and never match. Rows of `docs` are evaluated independently,
    regardless of other columns. Duplicate items match once, and items without an ID match with a null `item_id`.
    """
    result_df = _with_match_results(docs, benchmark, window, block_bytes, "matches")
    matches = sort_array(array_distinct("matches.matches"))
    return result_df.withColumns(
        {"n_words": col("matches.n_words"), "matches": matches}
    ).withColumn("n_hit", _count_matched_words())


def _count_matched_words() -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        stop = greatest(acc.stop, match.start + match.length)
        return struct(
            (acc.words + stop - greatest(acc.stop, match.start)).alias("words"),
            stop.alias("stop"),
        )

    zero = lit(0).cast("long")
    return F.reduce(
        "matches", struct(zero.alias("words"), zero.alias("stop")), merge_match
    ).words


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no benchmark match (see `with_contamination`), with all columns unchanged."""
    result_col = unique_column_name(docs, "finding")
    result_df = _with_match_results(docs, benchmark, window, block_bytes, result_col)
    return result_df.filter(size(col(result_col).matches) == 0).drop(result_col)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the corpus-wide longest verbatim match per `item_id`: `length`, `item_start`, `doc_id` and `start`.

    Ties are broken by the lowest `item_start`, then `doc_id`, then `start`. Items that share no word with any document
    produce no row. Documents and items with a null ID are ignored.
    """

    def longest_per_shard(block: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch[rows] for batch in batches for rows in text_slices(batch["text"])
            ):
                if matches := list(block.value.longest(shard)):
                    yield pa.RecordBatch.from_pylist(matches)

        return (
            select_keyed_documents(docs)
            .select("doc_id", "text")
            .mapInArrow(search, _LONGEST_MATCH_SCHEMA)
        )

    blocks = _broadcast_benchmark_blocks(
        benchmark.filter(col("item_id").isNotNull()), 1, block_bytes
    )
    position_cols = ["item_start", "doc_id", "start"]
    best = min_by(
        struct("length", *position_cols), struct(-col("length"), *position_cols)
    ).alias("best")
    return (
        reduce(DataFrame.union, map(longest_per_shard, blocks))
        .groupBy("item_id")
        .agg(best)
        .select("item_id", "best.*")
    )
