"""A word-level suffix array over one shard of documents, with vectorized binary search for query suffixes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from wickwire.llm.batches import run_start_mask
from wickwire.llm.words import TokenizedTexts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    rank = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_start)
        tied = tied[~(is_start & np.append(is_start[1:], True))]
        prefix_length *= 2
    return order


def sequence_starts(words: TokenizedTexts) -> np.ndarray:
    """Return each text's start offset and the final end offset, allowing for a separator after every text."""
    return words.offsets + np.arange(len(words.offsets))


class ShardMatches(NamedTuple):
    """A shard's matches for each query suffix. Each range is a row of two suffix array indices.

    `window` is the range matching the suffix's leading words. The longest match has `length` words and starts `lead`
    words before each suffix in the range `longest`.
    """

    window: np.ndarray
    length: np.ndarray
    longest: np.ndarray
    lead: np.ndarray


class Shard:
    """Concatenated tokenized documents, each followed by a unique separator, and their suffix array."""

    def __init__(self, words: TokenizedTexts):
        separators = len(words.vocabulary) + np.arange(len(words.offsets) - 1)
        self.vocabulary = words.vocabulary
        self.starts = sequence_starts(words)
        self.symbols = np.insert(words.ids, words.offsets[1:], separators)
        self.order = suffix_array(self.symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its document index and its word offset within that document."""
        doc_indices = np.searchsorted(self.starts, positions, "right") - 1
        return doc_indices, positions - self.starts[doc_indices]

    def search(self, queries: TokenizedTexts, window_sizes: np.ndarray) -> ShardMatches:
        """Narrow the range of each suffix of `queries` word by word, recording it after its `window_sizes` words.

        Once a suffix occurs wherever the next suffix does, its longest match is the next suffix's plus one word, so
        its search stops early. A long item contained entirely in a document therefore takes few steps.
        """
        shard_word_ids = (
            pc.index_in(queries.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        query = np.insert(shard_word_ids[queries.ids], queries.offsets[1:], -1)
        window, longest = np.zeros((2, len(query), 2), np.int64)
        length, occurrences = np.zeros((2, len(query)), np.int64)
        anchor = np.arange(len(query))

        active = np.flatnonzero(query >= 0)
        low = np.zeros(len(active), np.int64)
        high = np.full(len(active), len(self.order))
        depth = 0
        while len(active):
            low = self._first_from(query[active + depth], low, high, depth)
            high = self._first_from(query[active + depth] + 1, low, high, depth)
            active, low, high, depth = (
                active[low < high],
                low[low < high],
                high[low < high],
                depth + 1,
            )
            extends_next = (length[active + 1] == depth - 1) & (
                occurrences[active + 1] == high - low
            )
            length[active], occurrences[active], longest[active] = (
                depth,
                high - low,
                np.column_stack([low, high]),
            )
            window_matched = active[window_sizes[active] == depth]
            window[window_matched] = longest[window_matched]
            is_resolved = extends_next & (window_sizes[active] <= depth)
            anchor[active[is_resolved]] = len(query)
            active = active[~is_resolved]
            low = low[~is_resolved]
            high = high[~is_resolved]

        anchor = np.minimum.accumulate(anchor[::-1])[::-1]
        anchor_offset = anchor - np.arange(len(query))
        return ShardMatches(
            window, length[anchor] + anchor_offset, longest[anchor], anchor_offset
        )

    def _first_from(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose word at offset `depth` is >= the given word."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + depth] < words[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low
