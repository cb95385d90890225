"""Token counts for a unigram tokenizer (Kudo, "Subword Regularization", 2018), without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi pass over these matches stores only the
best score and its token count at each position, so no backtracking is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from wickwire.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    map_text_slices,
    broadcast_model,
)
from wickwire.llm.chunks import ChunkCache, read_vocabulary

WORD_START = "▁"
# Unigram tokenizers score an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Token counter that matches the unigram model in the tokenizers library.

    Scores are summed in double precision. Ties go to the path with the longest final piece. With `byte_fallback`, an
    out-of-vocabulary character counts as one token per byte; without it, a run of such characters counts as one token.
    `normalize` preprocesses a text, which includes replacing spaces with `WORD_START`.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        normalize: Callable[[str], str],
        byte_fallback: bool,
    ):
        self.normalize = normalize
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.spans_words = any(
            re.search(f"[^{WORD_START}]{WORD_START}", piece) for piece in scores
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.memo = ChunkCache(pa.int64())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UnigramCounter:
        """Load the pieces, scores and normalizer of a SentencePiece model, regardless of its training algorithm."""
        model = SentencePieceProcessor(model_proto=read_vocabulary(spark, path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(
            scores, lambda text: model.normalize(text), any(map(model.is_byte, ids))
        )

    def count(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(
            pa.array(map(self.normalize, texts.to_pylist()), pa.large_string())
        )
        boundaries = self._cuts(data, text_offsets)
        counts = self.memo.values(
            data,
            boundaries,
            lambda words: [self._count_word(word.decode()) for word in words],
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts.to_numpy())[
                    np.searchsorted(boundaries, text_offsets)
                ]
            )
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets where every segmentation splits: text boundaries, plus word starts if no token spans them."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if WORD_START in self.characters and not self.spans_words:
            first, second, third = WORD_START.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _count_word(self, word: str) -> int:
        matches = (
            self.automaton.iter(word)
            if self.characters.issuperset(word)
            else self._with_unknowns(word)
        )
        best_scores = [0.0] + [-inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        unknown_end = -1
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if n_tokens is None:
                    n_tokens = int(start != unknown_end)
                    unknown_end = end
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[start] + n_tokens,
                )
        return token_counts[-1]

    def _with_unknowns(self, word: str) -> list[tuple]:
        """Return vocabulary matches plus one per unknown character, in automaton order (by end, longest first)."""
        unknowns = [
            (
                index,
                (
                    1,
                    self.unknown_score,
                    len(character.encode()) if self.byte_fallback else None,
                ),
            )
            for index, character in enumerate(word)
            if character not in self.characters
        ]
        return sorted(
            [*self.automaton.iter(word), *unknowns], key=lambda match: match[0]
        )


def with_token_counts(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the best segmentation of the full `text`.

    Null and empty texts have a count of 0. Rows are processed independently, regardless of other columns or
    duplicates.
    """
    broadcast = broadcast_model(docs.sparkSession, counter)
    return docs.withColumn(
        "n_tokens", map_text_slices(lambda texts: broadcast.value.count(texts), "long")
    )
