"""Hashed character n-gram features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickwire.llm.batches import flatten_bytes, lengths_to_offsets

# An odd number near 2**32 divided by the golden ratio: multiplying by it spreads close values over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hashed_ngrams(
    texts: pa.Array, lengths: range, hash_bits: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each character's row index and, for each length, the feature index of the n-gram starting there.

    Texts are lowercased and padded with a space at both ends, and control characters are treated as spaces. Features
    range from 0 to `2**hash_bits - 1`; the sentinel `2**hash_bits` marks n-grams that run past the end of their text.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    sizes = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    row_indices = np.repeat(np.arange(len(texts)), sizes)
    return row_indices, _iter_features(
        np.maximum(code_points, ord(" ")), lengths_to_offsets(sizes), lengths, hash_bits
    )


def _iter_features(
    code_points: np.ndarray, offsets: np.ndarray, lengths: range, hash_bits: int
) -> Iterator[np.ndarray]:
    hashes = np.ones_like(code_points)
    truncated_positions = []
    for length in range(1, lengths.stop):
        next_chars = code_points[length - 1 :]
        hashes ^= hashes >> 15
        hashes[: len(next_chars)] += next_chars
        hashes *= _HASH_MULTIPLIER
        if length in lengths:
            features = hashes >> (32 - hash_bits)
            for positions in truncated_positions:
                features[positions] = 2**hash_bits
            yield features
        truncated_positions.append(np.maximum(offsets[1:] - length, offsets[:-1]))
