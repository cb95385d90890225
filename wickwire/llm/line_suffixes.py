"""A distributed suffix array over sequences of line ids, used to detect repeated runs.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993), with two doublings per sort as recommended by Dementiev
et al. in "Better External Memory Suffix Array Construction" (2008). The longest common prefix (LCP) of adjacent
suffixes is computed by decomposing the lexicographic names from each round (Karp, Miller and Rosenberg, 1972). The LCPs
then give each suffix's longest previous factor (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time
and Applications", 2008).

Offsets and lengths are in bytes of text. Equal suffixes share a rank and are deduplicated before every sort, so even a
line that appears in a third of all documents causes no task skew.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

from wickwire.operators.numbering import number_rows
from wickwire.scratch import materialize

POSITION_KEY = ["sequence", "start"]
BLOCK_BITS = 11
DOUBLINGS_PER_SORT = 2

_PARTS = [f"part_{i}" for i in range(2**DOUBLINGS_PER_SORT)]
_SIZES = [f"size_{i}" for i in range(2**DOUBLINGS_PER_SORT)]


class SuffixArray(NamedTuple):
    """`suffixes` holds the `POSITION_KEY` columns, `stop`, first `line_id` and 1-based dense `rank` of every suffix.

    `names` holds one table per sort round, mapping each `rank` in that round to the ranks and sizes of the parts that
    make up its prefix. A part past the end of a sequence has rank 0.
    """

    suffixes: DataFrame
    names: list[DataFrame]


def sort_suffixes(lines: DataFrame) -> SuffixArray:
    """Build a suffix array from rows with `POSITION_KEY`, `size`, the sequence's `stop` and a positive `line_id`."""
    window = Window.partitionBy("sequence").orderBy("start")
    base_cols = [*POSITION_KEY, "stop", "line_id"]
    max_lines = lines.groupBy("sequence").count().agg(F.max("count")).first()[0] or 0
    suffixes, rank_tables, prev_rank_count, prefix_length = (
        lines.withColumn("rank", col("line_id")),
        [],
        0,
        1,
    )
    while True:
        lead_cols = [
            lead(column, i * prefix_length, 0).over(window).alias(name)
            for column, part_cols in (("rank", _PARTS), ("size", _SIZES))
            for i, name in enumerate(part_cols)
        ]
        extended = materialize(suffixes.select(*base_cols, *lead_cols))
        rank_table, rank_count = number_rows(
            extended.select(*_PARTS, *_SIZES).distinct().orderBy(*_PARTS), "rank"
        )
        size = sum(map(col, _SIZES)).alias("size")
        suffixes = extended.join(rank_table.drop(*_SIZES), _PARTS).select(
            *base_cols, "rank", size
        )
        rank_tables, prefix_length = [*rank_tables, rank_table], prefix_length * len(
            _PARTS
        )
        # If a round breaks no ties, the suffixes that are still tied are identical.
        if prefix_length >= max_lines or rank_count == prev_rank_count:
            return SuffixArray(materialize(suffixes.drop("size")), rank_tables)
        prev_rank_count = rank_count


def common_prefix_lengths(ranks: DataFrame, rank_tables: list[DataFrame]) -> DataFrame:
    """Return each given `rank` with `shared`, the length of its longest common prefix with the previous rank.

    Each round splits both prefixes into parts, sums the matching leading parts, and descends into the first mismatch.
    """
    pairs = ranks.select(
        "rank",
        (col("rank") - 1).alias("a"),
        col("rank").alias("b"),
        lit(0).alias("shared"),
    )
    a, b = col("a_name"), col("b_name")
    mismatch = coalesce(
        *(when(a["parts"][i] != b["parts"][i], i) for i in range(len(_PARTS)))
    )
    offsets = array(*accumulate(map(col, _SIZES[:-1]), initial=lit(0)))
    for rank_table in reversed(rank_tables):
        lookup = rank_table.select(
            "rank", struct(array(*_PARTS).alias("parts"), offsets.alias("offsets"))
        )
        joined = pairs.join(lookup.toDF("a", "a_name"), "a", "left").join(
            lookup.toDF("b", "b_name"), "b", "left"
        )
        lcp = col("shared") + coalesce(a["offsets"][mismatch], lit(0))
        pairs = joined.select(
            "rank", a["parts"][mismatch], b["parts"][mismatch], lcp
        ).toDF(*pairs.columns)
    return pairs.select("rank", "shared")


def find_earlier_copies(
    suffix_array: SuffixArray, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return `POSITION_KEY` and `stop` for the longest run of lines at each position that also starts earlier."""
    earliest = F.min(struct(*POSITION_KEY)).alias("earliest")
    ranks = materialize(suffix_array.suffixes.groupBy("rank", "line_id").agg(earliest))
    with_same_first_line = ranks.join(
        ranks.withColumn("rank", col("rank") + 1), ["rank", "line_id"], "left_semi"
    )
    lengths = _earlier_copy_lengths(
        ranks,
        materialize(common_prefix_lengths(with_same_first_line, suffix_array.names)),
        block_bits,
    )
    joined = suffix_array.suffixes.join(
        materialize(ranks.drop("line_id").join(lengths, "rank", "left")), "rank"
    )
    stop = when(struct(*POSITION_KEY) > col("earliest"), col("stop")).otherwise(
        col("start") + col("copied")
    )
    return joined.select(*POSITION_KEY, stop.alias("stop")).filter(
        col("stop") > col("start")
    )


def _earlier_copy_lengths(
    ranks: DataFrame, lcps: DataFrame, block_bits: int
) -> DataFrame:
    """Compute `copied` per `rank`: the depth of the deepest LCP interval in which its suffix is not the earliest.

    Blocks of ranks are scanned independently. Only the earliest suffix of each interval that crosses a block boundary
    is carried into the next scan over wider blocks, so an arbitrarily wide interval is never collected in one task.
    """
    sides = lcps.select("rank", col("shared").alias("before"), lit(0).alias("after"))
    sides = sides.union(lcps.select(col("rank") - 1, lit(0), "shared"))
    adjacent_lcps = sides.groupBy("rank").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    pending = adjacent_lcps.join(ranks.select("rank", "earliest.*"), "rank")
    scan_schema = ", ".join(f"{name} long" for name in [*pending.columns, "copied"])
    scans = []
    while not scans or not pending.isEmpty():
        block_id = shiftright("rank", min(63, block_bits * (len(scans) + 1)))
        scans.append(
            materialize(
                pending.groupBy(block_id).applyInArrow(_scan_block, scan_schema)
            )
        )
        pending = scans[-1].filter(col("before").isNotNull()).drop("copied")
    return (
        reduce(DataFrame.union, scans)
        .groupBy("rank")
        .agg(F.max("copied").alias("copied"))
    )


def _scan_block(block: pa.Table) -> pa.Table:
    """Add the block-local `copied`. Set `before` and `after` to the LCPs between rows carried forward, else null."""
    block = block.sort_by("rank")
    positions = list(zip(*(block[name].to_pylist() for name in POSITION_KEY)))
    before = block["before"].to_numpy()
    after = block["after"].to_numpy()
    lcps = np.minimum(np.append(before, after[-1]), np.append(before[0], after))
    left_lcps = _lcp_with_earlier_suffix(positions, lcps[:-1].tolist())
    copy_lengths = np.maximum(
        left_lcps, _lcp_with_earlier_suffix(positions[::-1], lcps[:0:-1].tolist())[::-1]
    )

    boundary_lcps = np.maximum(
        np.minimum.accumulate(lcps[:-1]), np.minimum.accumulate(lcps[:0:-1])[::-1]
    )
    is_pending = boundary_lcps > copy_lengths
    pending_lcps = pa.array(
        np.minimum.reduceat(lcps, np.flatnonzero(np.append(True, is_pending)))
    )
    indices = np.cumsum(is_pending)
    lcp_cols = {
        name: pending_lcps.take(pa.array(indices + offset, mask=~is_pending))
        for name, offset in (("before", -1), ("after", 0))
    }
    return pa.table(
        {name: block[name] for name in block.column_names}
        | lcp_cols
        | {"copied": copy_lengths}
    )


def _lcp_with_earlier_suffix(positions: list[tuple], lcps: list[int]) -> list[int]:
    """Return each suffix's LCP with the nearest preceding suffix in the list that has an earlier position."""
    result, stack = [], []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp if stack else 0)
        stack.append((position, lcp))
    return result
