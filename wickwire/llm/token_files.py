"""Token ids as flat binary files that a training job can memory-map.

A dataset is a directory of shards in ascending `doc_id` order. All numbers are little-endian.

    shard-00000.bin   concatenated token ids of the shard's documents: uint16 if they fit, otherwise uint32
    shard-00000.idx   uint64 token offsets: the start of each document, followed by the end of the last one
    shard-00000.ids   the non-null `doc_id` values as int64
    manifest/         Parquet, one row per shard. `base` is the total token count of all preceding shards.

Spark commits the manifest last, so its presence means the dataset is complete.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from wickwire.llm.batches import (
    lengths_to_offsets,
    broadcast_model,
    text_slices,
    sanitize_text,
)
from wickwire.llm.chunks import (
    ChunkCache,
    TokenIds,
    encode_by_chunk,
    ids_type,
    read_vocabulary,
)
from wickwire.llm.task_files import (
    create_output_dir,
    finished_file,
    load_array,
    qualify_path,
)
from wickwire.operators.balance import task_count
from wickwire.scratch import materialize

_SHARD_SCHEMA = "shard int, dtype string, n_documents long, n_tokens long"
_IDS_PER_BATCH = 2**20

# Byte-level vocabularies map non-printable Latin-1 bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class TextEncoder:
    """Wrapper for `tokenizers.Tokenizer` that adds no special tokens and encodes any in the input as plain text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.highest_id = max(self.tokenizer.get_vocab().values())
        self.memo = (
            ChunkCache(pa.large_binary())
            if _is_plain_byte_level(json.loads(tokenizer_json))
            else None
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextEncoder:
        return cls(read_vocabulary(spark, path).decode())

    def encode(self, texts: pa.Array) -> TokenIds:
        if self.memo:
            return encode_by_chunk(texts, self.memo, self._packed_chunks)
        packed = list(map(self._packed, texts.to_pylist()))
        return TokenIds(
            np.frombuffer(b"".join(packed), np.uint32),
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def _packed_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks as packed ids. Words with at most one leading space skip pre-tokenization, as they need none."""
        tokenize = self.tokenizer.model.tokenize
        return [
            (
                array(
                    "I",
                    [
                        token.id
                        for token in tokenize(
                            chunk.decode("latin-1").translate(_BYTE_LEVEL_ALPHABET)
                        )
                    ],
                ).tobytes()
                if (text := chunk.decode()).removeprefix(" ").isalpha()
                else self._packed(text)
            )
            for chunk in chunks
        ]

    def _packed(self, text: str) -> bytes:
        # Pickling a tokenizer loses this setting.
        self.tokenizer.encode_special_tokens = True
        return array(
            "I", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer splits only on the byte-level regex, making a word's ids independent of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def write_token_files(
    docs: DataFrame, folder: str, encoder: TextEncoder, end_id: int, shards: int = 0
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the dataset to a new or empty directory.

    A null or empty text is encoded as just `end_id`. Every row is written: null `doc_id` values sort first, and ties
    are broken by text hash. Other columns are ignored, and empty input produces no shards. At most `shards` shards
    are written, by default one per shuffle partition.
    """
    spark = docs.sparkSession
    folder, broadcast = create_output_dir(spark, folder), broadcast_model(
        spark, encoder
    )
    dtype = "<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (batch["doc_id"][rows], broadcast.value.encode(batch["text"][rows]))
            for batch in batches
            for rows in text_slices(batch["text"])
        )
        if first := next(encoded, None):
            shard = TaskContext.get().partitionId()
            n_documents, n_tokens = _write_shard(
                folder, shard, chain([first], encoded), end_id, dtype
            )
            metadata = {
                "dtype": [dtype],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
            yield pa.record_batch({"shard": pa.array([shard], pa.int32()), **metadata})

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_texts = texts.repartitionByRange(
        shards or task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = materialize(sorted_texts.mapInArrow(write_shard, _SHARD_SCHEMA))
    # The running total processes only one row per shard.
    window = Window.partitionBy("dtype").orderBy("shard")
    manifest.withColumn(
        "base", F.sum("n_tokens").over(window) - col("n_tokens")
    ).write.parquet(f"{folder}/manifest")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:05d}"


def _write_shard(
    folder: str,
    shard: int,
    encoded: Iterable[tuple[pa.Array, TokenIds]],
    end_id: int,
    dtype: str,
) -> tuple[int, int]:
    """Stream documents to a shard's three files and return the document and token counts."""
    name = _shard_name(shard)
    n_documents = 0
    n_tokens = 0
    with (
        finished_file(folder, f"{name}.bin") as token_file,
        finished_file(folder, f"{name}.idx") as offset_file,
        finished_file(folder, f"{name}.ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, (ids, offsets) in encoded:
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            token_file.write(terminated_ids)
            offset_file.write(
                (n_tokens + offsets[1:] + np.arange(1, len(offsets))).astype("<u8")
            )
            doc_id_file.write(doc_ids.drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(
                terminated_ids
            )
    return n_documents, n_tokens


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a dataset as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{folder}/{_shard_name(shard['shard'])}",
                shard["dtype"],
                shard["base"],
                packed,
            )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type(packed)}"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, schema
    )


def _read_shard(
    stem: str, dtype: str, base: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    ids = load_array(f"{stem}.bin", dtype)
    offsets = load_array(f"{stem}.idx", "<u8").astype(np.int64)
    non_null_doc_ids = pa.array(load_array(f"{stem}.ids", "<i8"))
    doc_ids = pa.concat_arrays(
        [
            pa.nulls(len(offsets) - 1 - len(non_null_doc_ids), pa.int64()),
            non_null_doc_ids,
        ]
    )
    batch_starts = np.unique(offsets[:-1] // _IDS_PER_BATCH, return_index=True)[
        1
    ].tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
        bounds = offsets[start : stop + 1]
        token_ids = TokenIds(ids[bounds[0] : bounds[-1]], bounds - bounds[0]).to_arrow(
            packed
        )
        spans = {"start": base + bounds[:-1], "n_tokens": np.diff(bounds)}
        yield pa.record_batch(
            {"doc_id": doc_ids[start:stop], **spans, "token_ids": token_ids}
        )
