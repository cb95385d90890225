"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is a valid BPE encoding of its bytes if and only if every adjacent token pair is itself a valid
encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Instead of applying merges to the text,
the encoder picks the longest token compatible with the previous one and backtracks if there is none. Each prefix has
a unique encoding, so dead-end positions are never revisited.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Mapping

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from wickwire.llm.batches import map_text_slices, broadcast_model
from wickwire.llm.chunks import (
    ChunkCache,
    TokenIds,
    encode_by_chunk,
    ids_type,
    read_vocabulary,
)

# Pre-tokenization pattern: byte-level BPE encodes each matched piece independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PAIRS = 500_000


class BytePairCodec:
    """BPE codec backed by a rank table. Bytes are stored as Latin-1 strings for the Aho-Corasick automaton."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "the ranks must count from 0 without gaps, and every single byte must have one"
            )
        tokens = sorted(ranks, key=ranks.get)
        self.spellings = pa.array(tokens, pa.binary())
        self.tokens = [token.decode("latin-1") for token in tokens]
        self.lengths = [len(token) for token in tokens]
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.shorter = [self._longest_prefix(token) for token in self.tokens]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.splitter = regex.compile(SPLIT_PATTERN)
        self.pairs: dict[int, bool] = {}
        self.memo = ChunkCache(pa.large_binary())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Load a codec from a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.rpartition(b" ")
            for line in read_vocabulary(spark, path).splitlines()
            if line
        )
        return cls({b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, texts: pa.Array) -> TokenIds:
        return encode_by_chunk(
            texts, self.memo, lambda chunks: list(map(self._encode_chunk, chunks))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if the list is null or contains a null or unknown ID."""
        in_vocab = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self.tokens))
        )
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.spellings.take(pc.if_else(in_vocab, ids.values, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_bytes, b""), None)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("I")
        for piece in self.splitter.findall(chunk.decode()):
            ids.extend(self._encode_piece(piece.encode().decode("latin-1")))
        return ids.tobytes()

    def _encode_piece(self, piece: str) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        lengths = self.lengths
        longest_prefix = self.shorter
        size = len(piece)
        longest_match = [-1] * (size + 1)
        for end_index, token in self.automaton.iter(piece):
            longest_match[end_index + 1 - lengths[token]] = token
        dead_ends = bytearray(size + 1)
        ids, pos, token = [], 0, longest_match[0]
        while pos < size:
            if token < 0:
                # The first token skips the compatibility check, so another path to its end may still be valid.
                dead_ends[pos] = len(ids) > 1
                pos -= lengths[ids[-1]]
                token = longest_prefix[ids.pop()]
            elif dead_ends[pos + lengths[token]] or (
                ids and not self._compatible(ids[-1], token)
            ):
                token = longest_prefix[token]
            else:
                ids.append(token)
                pos += lengths[token]
                token = longest_match[pos]
        return ids

    def _compatible(self, left: int, right: int) -> bool:
        pair_key = left << 32 | right
        if (is_compatible := self.pairs.get(pair_key)) is None:
            if len(self.pairs) >= _MAX_CACHED_PAIRS:
                self.pairs.clear()
            is_compatible = self.pairs[pair_key] = self._stay_apart(
                self.tokens[left], self.tokens[right]
            )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges (lowest rank, then leftmost) to two tokens' bytes reproduces the pair."""
        get_rank = self.ranks.get
        no_merge = len(self.ranks)
        parts = list(left + right)
        boundary = len(left) - 1
        while True:
            pair_ranks = [
                get_rank(first + second, no_merge)
                for first, second in zip(parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == no_merge:
                return len(parts) == 2
            if (pos := pair_ranks.index(min_rank)) == boundary:
                return False
            parts[pos : pos + 2] = [self.tokens[min_rank]]
            boundary -= pos < boundary

    def _longest_prefix(self, token: str) -> int:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self.ranks[prefix] for prefix in prefixes if prefix in self.ranks), -1
        )


def with_token_ids(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Add `token_ids`, the encoding of the full `text`, as an array or packed binary (see `chunks.ids_type`).

    Null and empty texts produce no IDs, and special tokens are encoded as ordinary text. Rows are encoded
    independently, regardless of other columns or duplicates.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)
    ids = map_text_slices(
        lambda texts: broadcast_codec.value.encode(texts).to_arrow(packed),
        ids_type(packed),
    )
    return docs.withColumn("token_ids", ids)


def with_decoded(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `decoded`, the `token_ids` array decoded to bytes; null if the array is null or has a null or unknown ID."""
    broadcast_codec = broadcast_model(df.sparkSession, codec)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return df.withColumn("decoded", decode("token_ids"))


def with_round_trip(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Add `token_ids` and `decoded` in a single pass. See `with_token_ids` and `with_decoded`."""
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        decoded = broadcast_codec.value.decode(ids.to_arrow(packed=False))
        return pa.StructArray.from_arrays(
            [ids.to_arrow(packed), decoded], ["ids", "decoded"]
        )

    result_df = docs.withColumn(
        "token_ids",
        map_text_slices(round_trip, f"ids {ids_type(packed)}, decoded binary"),
    )
    return result_df.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
    )
