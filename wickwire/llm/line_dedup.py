"""Remove later occurrences of repeated runs of lines, both within and across documents.

Lines are split on line feeds and compared exactly, using a 128-bit hash. A unique line cannot be part of a repeat, so
unique lines split each text into spans of duplicate lines. The suffix array is built over the first occurrence of each
distinct span; later occurrences are full duplicates. Occurrences are ordered by `doc_id`, then by offset in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lag,
    left,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from wickwire.functions.columns import let
from wickwire.llm.batches import lengths_to_offsets, text_slices, sanitize_text
from wickwire.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    run_staged,
    join_document_result,
)
from wickwire.llm.line_suffixes import (
    BLOCK_BITS,
    POSITION_KEY,
    find_earlier_copies,
    sort_suffixes,
)
from wickwire.operators.numbering import number_rows
from wickwire.scratch import materialize

_RUN_COLUMNS = [*DOCUMENT_KEY, "start", "stop"]


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts into one hashed row per line. `size` includes one byte for the line feed, even on the last line.

    `blank` is the distance in bytes from the start of the line to the first non-blank line, or to the end of the text.
    """
    for docs in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        lines = pc.split_pattern(docs["text"].cast(pa.binary()), "\n")
        doc_indices = lines.value_parent_indices().to_numpy()
        offsets = lengths_to_offsets(pc.binary_length(lines.values).to_numpy() + 1)
        is_blank = (np.diff(offsets) == 1) | pc.utf8_is_space(
            lines.values.view(pa.string())
        ).to_numpy(False)
        non_blank_starts = np.where(
            is_blank, offsets[lines.offsets.to_numpy()[doc_indices + 1]], offsets[:-1]
        )
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in DOCUMENT_KEY},
                "start": offsets[:-1] - offsets[lines.offsets.to_numpy()[doc_indices]],
                "size": np.diff(offsets),
                "blank": np.minimum.accumulate(non_blank_starts[::-1])[::-1]
                - offsets[:-1],
                "line": pa.array(
                    map(xxh3_128_digest, lines.values.to_numpy(zero_copy_only=False)),
                    pa.binary(),
                ),
            }
        )


def _find_duplicate_line_spans(docs: DataFrame) -> DataFrame:
    """Return each contiguous span of non-unique lines: its position, and its `lines` with span-relative offsets."""
    line_schema = (
        "doc_id long, text_hash long, start long, size long, blank long, line binary"
    )
    lines = materialize(
        select_keyed_documents(docs).mapInArrow(_hash_lines, line_schema)
    )
    line_ids, _ = number_rows(
        lines.groupBy("line").count().filter("count > 1").drop("count"), "line_id"
    )
    duplicates = lines.join(line_ids, "line").drop("line").distinct()

    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    line_end = col("start") + col("size")
    span_start = when(
        ~lag(line_end).over(window).eqNullSafe(col("start")), col("start")
    )
    line_struct = struct(
        (col("start") - col("base")).alias("start"), "size", "blank", "line_id"
    )
    span_lines = sort_array(collect_list(line_struct))
    with_stop = transform(
        span_lines, lambda line: line.withField("stop", F.sum("size"))
    )
    grouped = duplicates.withColumn("base", F.max(span_start).over(window)).groupBy(
        *DOCUMENT_KEY, "base"
    )
    return grouped.agg(
        F.max(line_end).alias("stop"), with_stop.alias("lines")
    ).withColumnRenamed("base", "start")


def find_repeated_runs(
    docs: DataFrame, min_bytes: int = 0, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Find the maximal runs of whole lines that also occur earlier, of any length unless `min_bytes` is set.

    Returns `doc_id`, `text_hash` and the byte offsets `start` and `stop`. `stop` is just past the run's last line feed,
    or one past the end of the text. Runs that duplicate different sources may overlap. Rows with a null id are ignored.
    Blank lines (empty or whitespace-only) are treated as formatting and only count in a run with non-blank lines.
    """
    is_long_enough = col("stop") - col("start") > min_bytes
    has_content = col("stop") - col("start") > coalesce("blank", lit(0))

    def compute_runs() -> DataFrame:
        all_spans = _find_duplicate_line_spans(docs).withColumn(
            "blank", col("lines")[0]["blank"]
        )
        spans = materialize(
            all_spans.filter(is_long_enough & has_content).drop("blank")
        )
        first_spans = (
            spans.groupBy("lines")
            .agg(F.min(struct(*_RUN_COLUMNS)).alias("first"))
            .select("lines", "first.*")
        )
        sequences, _ = number_rows(first_spans.orderBy(*_RUN_COLUMNS), "sequence")
        lines = sequences.select("sequence", inline("lines"))
        repeats = find_earlier_copies(sort_suffixes(lines), block_bits)
        maximal = (
            repeats.filter(is_long_enough)
            .groupBy("sequence", "stop")
            .agg(F.min("start").alias("start"))
        )
        non_blank = maximal.join(
            lines.filter("blank > 0").select(*POSITION_KEY, "blank"),
            POSITION_KEY,
            "left",
        ).filter(has_content)
        with_base = non_blank.join(
            sequences.select("sequence", *DOCUMENT_KEY, col("start").alias("base")),
            "sequence",
        )
        partial_repeats = with_base.select(
            *DOCUMENT_KEY, col("base") + col("start"), col("base") + col("stop")
        )
        return (
            spans.join(sequences, _RUN_COLUMNS, "left_anti")
            .select(*_RUN_COLUMNS)
            .union(partial_repeats)
        )

    return run_staged(docs.sparkSession, compute_runs)


def remove_repeated_runs(
    docs: DataFrame, min_bytes: int = 0, output_col: str = "removed_runs"
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`, and list their `start` and `stop` in `output_col`.

    Every row and the first occurrence of every line are kept, so a later duplicate of a whole text becomes empty. Texts
    with no repeated run are unchanged, including null or blank texts and rows with a null id. Rows with the same id and
    text count as one document and get the same result; other rows that share an id are ordered by text hash.
    All other columns are preserved, except that an existing `output_col` is overwritten.
    """
    sorted_runs = sort_array(collect_list(struct("start", "stop"))).alias(output_col)
    with_runs = join_document_result(
        docs,
        find_repeated_runs(docs, min_bytes).groupBy(*DOCUMENT_KEY).agg(sorted_runs),
        output_col,
    )
    runs = col(output_col)
    text = when(runs.isNull(), col("text")).otherwise(_text_without_runs(runs))
    return with_runs.withColumns({"text": text, output_col: coalesce(runs, array())})


def _text_without_runs(runs: Column) -> Column:
    def concat_gaps(text_bytes: Column) -> Column:
        starts = array_prepend(runs.stop, 0)
        stops = concat(runs.start, array(length(text_bytes)))
        gaps = zip_with(
            starts,
            stops,
            lambda start, stop: substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )
        return array_join(gaps, "")

    remaining_text = let(concat(sanitize_text(), lit("\n")).cast("binary"), concat_gaps)
    return let(remaining_text, lambda text: left(text, length(text) - 1))
