"""Sets of word shingles and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wickwire.llm.batches import lengths_to_offsets, map_text_slices, run_start_mask
from wickwire.llm.words import NOT_SPACE, split_words

DIGIT_BITS = 16
DIGITS_PER_LONG = 64 // DIGIT_BITS

# An odd number near 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 1024


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, NOT_SPACE)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )[words.ids]
    for start, stop in pairwise(words.offsets.tolist()):
        effective_width = max(1, min(width, stop - start))
        shingles = hashes[start : stop - effective_width + 1].copy()
        for offset in range(1, effective_width):
            shingles ^= shingles >> 29
            shingles *= _HASH_MULTIPLIER
            shingles += hashes[start + offset : start + offset + len(shingles)]
        shingles.sort()
        yield shingles[run_start_mask(shingles)]


def shingle_set(width: int) -> Column:
    """Return the hashes of the distinct `width`-word shingles in `text`. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """

    def compute_sets(texts: pa.Array) -> pa.Array:
        sets = list(_iter_shingle_sets(texts, width))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )

    return map_text_slices(compute_sets, "array<long>")


def shingle_sketch(width: int, num_longs: int) -> Column:
    """Return a struct of the `shingle_set`'s `size`, 128-bit `set_key` and MinHash `signature` of `num_longs` longs.

    Each long packs `DIGITS_PER_LONG` digits, each taken from the bits of the set's minimum under one hash function.
    """
    seeds = [
        xxh3_64_intdigest(b"", seed) >> 32 | 1
        for seed in range(num_longs * DIGITS_PER_LONG)
    ]
    multipliers = np.array(seeds, np.uint32)[:, None]

    def compute_sketches(texts: pa.Array) -> pa.Array:
        min_hashes = np.full((len(texts), len(multipliers)), 2**32 - 1, np.uint32)
        sizes, set_keys = [], []
        for row, shingles in zip(min_hashes, _iter_shingle_sets(texts, width)):
            odd_hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    (multipliers * odd_hashes[start : start + _SHINGLES_PER_STEP]).min(
                        axis=1
                    ),
                    out=row,
                )
            sizes.append(len(shingles))
            set_keys.append(xxh3_128_digest(shingles.tobytes()))
        packed = (min_hashes >> 1).astype(np.uint16).view(np.int64)
        signatures = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_longs, packed.ravel()
        )
        return pa.StructArray.from_arrays(
            [sizes, set_keys, signatures], ["size", "set_key", "signature"]
        )

    return map_text_slices(
        compute_sketches, "size long, set_key binary, signature array<long>"
    )
