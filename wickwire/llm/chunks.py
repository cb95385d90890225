"""Shared tokenizer utilities: split texts at guaranteed token boundaries and process each distinct chunk once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wickwire.llm.batches import to_binary_array, flatten_bytes
from wickwire.llm.words import build_byte_class, byte_class_mask
from wickwire.sources.files import read_bytes

MAX_VOCABULARY_BYTES = 2**26

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_CHUNK_LENGTH = 48

_SPACE = build_byte_class(rb"[\x20\x09-\x0D]")
_LETTER = build_byte_class(rb"[A-Za-z]")
_PUNCTUATION = build_byte_class(rb"[!-/:-@\[-`{-~]")
# UTF-8 lead bytes of all non-ASCII whitespace: U+0085 and U+00A0 take two bytes, the rest take three.
_TWO_BYTE_SPACE_LEAD = build_byte_class(rb"\xC2")
_THREE_BYTE_SPACE_LEAD = build_byte_class(rb"[\xE1-\xE3]")


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file given a URI, a local path, or a file name in the TOKENIZER_DIR directory."""
    location = path if "/" in path else f"{os.environ['TOKENIZER_DIR']}/{path}"
    uri = location if ":/" in location else f"file://{os.path.abspath(location)}"
    return read_bytes(spark, uri, MAX_VOCABULARY_BYTES)


class TokenIds(NamedTuple):
    """Concatenated token IDs for a batch of texts. The IDs of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    def to_arrow(self, packed: bool) -> pa.Array:
        if packed:
            return to_binary_array(
                self.ids.astype("<u4", copy=False), self.offsets
            ).cast(pa.binary())
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.ids.astype(np.int32)
        )


def ids_type(packed: bool) -> str:
    """Return the Spark type for token IDs: binary (little-endian uint32 values) if packed, otherwise an array."""
    return "binary" if packed else "array<int>"


class ChunkCache:
    """Bounded cache of computed values for short chunks."""

    def __init__(self, value_type: pa.DataType):
        self.value_type = value_type
        self.known: dict[bytes, object] = {}

    def values(
        self,
        data: np.ndarray,
        split_offsets: np.ndarray,
        compute: Callable[[list[bytes]], list],
    ) -> pa.Array:
        """Return a value per chunk between consecutive offsets, calling `compute` on the distinct cache misses."""
        chunks = to_binary_array(data, split_offsets).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self.known.get, distinct_chunks))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            miss_indices,
            compute([distinct_chunks[i] for i in miss_indices]),
            strict=True,
        ):
            values[i] = value
            if len(distinct_chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self.known[distinct_chunks[i]] = value
        if len(self.known) > _MAX_CACHE_ENTRIES:
            # Frequent words tend to be cached first, so keep the oldest entries and evict the rest.
            self.known = dict(islice(self.known.items(), _MAX_CACHE_ENTRIES // 2))
        return pa.array(values, self.value_type).take(chunks.indices)


def byte_level_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level BPE pre-tokenizer always splits, regardless of the wider context.

    These are text boundaries, the starts of whitespace runs, and positions where punctuation follows a letter.
    """
    raw = data.tobytes()
    is_space = byte_class_mask(raw, _SPACE)
    may_end_space = is_space.copy()
    may_end_space[1:] |= byte_class_mask(raw, _TWO_BYTE_SPACE_LEAD)[:-1]
    may_end_space[2:] |= byte_class_mask(raw, _THREE_BYTE_SPACE_LEAD)[:-2]
    is_split = np.zeros(len(raw) + 1, bool)
    is_split[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        byte_class_mask(raw, _PUNCTUATION)[1:] & byte_class_mask(raw, _LETTER)[:-1]
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def encode_by_chunk(
    texts: pa.Array, cache: ChunkCache, encode: Callable[[list[bytes]], list[bytes]]
) -> TokenIds:
    """Encode texts chunk by chunk with byte-level BPE. `encode` returns each chunk's IDs as packed uint32 values."""
    data, text_offsets = flatten_bytes(texts)
    split_offsets = byte_level_split_offsets(data, text_offsets)
    packed, chunk_offsets = flatten_bytes(cache.values(data, split_offsets, encode))
    return TokenIds(
        packed.view(np.uint32),
        chunk_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
    )
