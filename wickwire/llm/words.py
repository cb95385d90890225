"""Vectorized tokenization of a batch of texts that avoids creating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wickwire.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets


def build_byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the byte values that match `pattern`."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def byte_class_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(byte_class), bool)


NOT_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9a-z\x80-\xFF]")


class TokenizedTexts(NamedTuple):
    """Flattened word IDs for a batch of texts. The IDs of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and dictionary-encode each contiguous run of bytes in the class `word_bytes`."""
    data, text_offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    in_word = byte_class_mask(lowercased, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = to_binary_array(
        np.frombuffer(lowercased, np.uint8)[in_word],
        lengths_to_offsets(ends - starts + 1),
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        words.dictionary,
    )
