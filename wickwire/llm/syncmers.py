"""Document fingerprints based on closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer (a sequence of k symbols) is a closed syncmer if its first or last s-mer has the smallest hash of all its
s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors at any position, and an edit
changes only the anchors it overlaps. About 2 in k - s + 1 k-mers are selected, and any window of 2k - s - 1 symbols
contains at least one.

Short texts can overlap by half without sharing a window that long, so their fingerprints also include character-level
syncmers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wickwire.functions.columns import let
from wickwire.llm.batches import sanitize_text
from wickwire.llm.corpus import select_keyed_documents
from wickwire.scratch import materialize

# Each Kana or Han character counts as a word, since these scripts do not separate words with spaces.
WORD_PATTERN = r"[^\s\x{3040}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."
SHORT_TEXT_K, SHORT_TEXT_S = 5, 2


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer scheme with k-mer length `k` and s-mer length `s`. The `symbols` regex tokenizes the text."""

    k: int = 8
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be from 1 to k - 1")

    def anchors(self, text: Column) -> Column:
        """Return the text's syncmers in order, as structs of `position` (0-based symbol index) and a 64-bit `hash`.

        An s-mer tied for the smallest hash counts as the minimum. A text too short to contain a syncmer gets a single
        anchor covering all its symbols. Null texts and texts without symbols have no anchors.
        """
        return let(_hash_symbols(self._symbols(text)), self._anchors)

    def fingerprint(self, text: Column) -> Column:
        """Return the distinct anchors as sorted, space-separated 32-bit hex hashes, or "" if there are none.

        With the default scheme, two texts are guaranteed to share an anchor if they share 13 consecutive words, or if
        both have at most 26 words and share 7 consecutive characters, counting one space between words.
        """

        def anchor_hashes(symbols: Column) -> Column:
            hashes = _truncate_anchor_hashes(let(_hash_symbols(symbols), self._anchors))
            return (
                concat(hashes, self._character_numbers(symbols))
                if self.symbols == WORD_PATTERN
                else hashes
            )

        return array_join(
            transform(
                sort_array(array_distinct(let(self._symbols(text), anchor_hashes))),
                F.hex,
            ),
            " ",
        )

    def _symbols(self, text: Column) -> Column:
        return regexp_extract_all(sanitize_text(text), lit(self.symbols), 0)

    def _character_numbers(self, words: Column) -> Column:
        """Return the character-level syncmer hashes of a short text.

        All are kept up to the length at which half the words are guaranteed to contain a word syncmer. From there to
        twice that length, a decreasing fraction is sampled by hash. With a hard cutoff, adding a single word could
        drastically change the fingerprint.
        """
        short_text_words = 2 * (2 * self.k - self.s - 1)
        threshold = F.pow(2 - size(words) / short_text_words, 2) * 2**32
        anchors = Syncmers(SHORT_TEXT_K, SHORT_TEXT_S, CHARACTER_PATTERN).anchors(
            array_join(words, " ")
        )
        sampled = F.filter(
            _truncate_anchor_hashes(anchors), lambda hash_value: hash_value < threshold
        )
        return when(size(words) < 2 * short_text_words, sampled).otherwise(array())

    def _anchors(self, hashes: Column) -> Column:
        def hash_window(position: Column, length: int) -> Column:
            return xxhash64(
                *(get(hashes, position + offset) for offset in range(length))
            )

        def window_starts(length: int) -> Column:
            return sequence(lit(0), size(hashes) - length)

        def find_syncmer_positions(smer_hashes: Column) -> Column:
            def is_closed_syncmer(position: Column) -> Column:
                smers = [
                    get(smer_hashes, position + offset)
                    for offset in range(self.k - self.s + 1)
                ]
                return least(smers[0], smers[-1]) == least(*smers)

            return F.filter(window_starts(self.k), is_closed_syncmer)

        def make_anchor(position: Column, hash_value: Column) -> Column:
            return struct(position.alias("position"), hash_value.alias("hash"))

        def build_anchors(positions: Column) -> Column:
            syncmers = transform(
                positions,
                lambda position: make_anchor(position, hash_window(position, self.k)),
            )
            fallback = array(make_anchor(lit(0), xxhash64(hashes)))
            return (
                when(size(positions) > 0, syncmers)
                .when(size(hashes) > 0, fallback)
                .otherwise(array())
            )

        all_smer_hashes = transform(
            window_starts(self.s), lambda position: hash_window(position, self.s)
        )
        return let(
            when(size(hashes) >= self.k, let(all_smer_hashes, find_syncmer_positions)),
            build_anchors,
        )


def _hash_symbols(symbols: Column) -> Column:
    return transform(symbols, lambda symbol: xxhash64(symbol))


def _truncate_anchor_hashes(anchors: Column) -> Column:
    return transform(anchors, lambda anchor: shiftrightunsigned(anchor["hash"], 32))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchors. Two empty fingerprints have similarity 1."""

    def jaccard(anchors: Column) -> Column:
        intersection_size = size(array_intersect(anchors[0], anchors[1]))
        return let(
            intersection_size,
            lambda count: count / (size(anchors[0]) + size(anchors[1]) - count),
        )

    return let(array(split(left, " "), split(right, " ")), jaccard)


def with_fingerprints(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Add a `fingerprint` column by applying `Syncmers.fingerprint` to the full `text`.

    Null and empty texts get an empty fingerprint. Rows are processed independently, regardless of other columns or
    duplicates.
    """
    return docs.withColumn("fingerprint", scheme.fingerprint(col("text")))


def find_shared_passages(
    docs: DataFrame, scheme: Syncmers = Syncmers(), min_anchors: int = 2
) -> DataFrame:
    """Find passages duplicated from earlier documents.

    Returns `doc_id`, `start`, `stop`, `source_id`, `source_start` and `n_anchors`. Each anchor is matched only to its
    first occurrence in the corpus, so a passage in n documents yields n - 1 rows. Anchors at the same offset from their
    sources form one passage. Rows with a null id are dropped, and duplicate rows count once.
    """
    anchors = materialize(
        select_keyed_documents(docs).select(
            "doc_id", inline(scheme.anchors(col("text")))
        )
    )
    first_occurrence = F.min(struct("doc_id", "position"))
    sources = anchors.groupBy("hash").agg(
        first_occurrence.alias("source"), F.count("*").alias("n")
    )
    matched = (
        anchors.join(materialize(sources.filter("n > 1")), "hash")
        .filter("doc_id != source.doc_id")
        .distinct()
    )
    shift = (col("source.position") - col("position")).alias("shift")
    passages = matched.groupBy(
        "doc_id", col("source.doc_id").alias("source_id"), shift
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + scheme.k).alias("stop"),
        F.min("source.position").alias("source_start"),
        F.count("*").alias("n_anchors"),
    )
    filtered = passages.filter(col("n_anchors") >= min_anchors)
    return filtered.select(
        "doc_id", "start", "stop", "source_id", "source_start", "n_anchors"
    )
