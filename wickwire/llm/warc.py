"""Reading, building and writing WARC records (ISO 28500).

Each record is a row with `header` (the version line and fields as text) and `block` (the content as bytes). Python
tasks handle only framing and compression; fields and digests are computed with Spark expressions.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import cache

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    instr,
    left,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substr,
    substring,
    transform,
    translate,
    trim,
)

from wickwire.functions.columns import let
from wickwire.llm.batches import SLICE_BYTES
from wickwire.llm.task_files import create_output_dir, finished_file, open_stream
from wickwire.sources.files import write_bytes

CRLF = "\r\n"
SUFFIXES = {"gzip": "gz", "zstd": "zst"}

# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_MAX_HEADER_BYTES = 2**20
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)


def field(header: Column, name: str) -> Column:
    """Extract the first value of a WARC or HTTP header field (case-insensitive), or null if it is missing or empty."""
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def fields(header: Column) -> Column:
    """Parse a WARC or HTTP header into structs of `name` and `value`, preserving field order and duplicates."""

    def parse_field(line: Column) -> Column:
        colon = instr(line, ":")
        return struct(
            left(line, colon - 1).alias("name"),
            trim(substr(line, colon + 1)).alias("value"),
        )

    return transform(
        regexp_extract_all(header, lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_field
    )


def digest(content: Column) -> Column:
    """Compute the SHA-1 digest of `content` in WARC's base32 format."""

    def to_base32(hex_digest: Column) -> Column:
        parts = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*parts), _SPARK_BASE32, _RFC_BASE32)

    return concat(lit("sha1:"), let(sha1(content), to_base32))


def record_id(*key_cols: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across job reruns."""
    hashed = md5(concat_ws("\n", *key_cols))
    return regexp_replace(
        hashed, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_header(values: Mapping[str, Column], block: Column) -> Column:
    """Build a header from the non-null fields plus the block's digest and length. Newlines in values become spaces."""
    all_fields = {
        **values,
        "WARC-Block-Digest": digest(block),
        "Content-Length": length(block).cast("string"),
    }
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]", " "))
        for name, value in all_fields.items()
    )
    return concat_ws(CRLF, lit("WARC/1.1"), *lines)


def unfold_header(header: str) -> str:
    """Join continuation lines so that each header field is on one line."""
    return (
        re.sub(r"\r?\n[ \t]+", " ", header)
        if "\n " in header or "\n\t" in header
        else header
    )


def write_warc(
    records: DataFrame, folder: str, kind: Column | None = None, codec: str = "gzip"
) -> None:
    """Write individually compressed records to a new or empty directory, followed by a `_SUCCESS` marker.

    Each task writes a file `part-N.KIND.gz` (or `.zst`) for each value of `kind`, which defaults to `warc`. Rows with
    a null header or block are skipped.
    """
    spark = records.sparkSession
    suffix = SUFFIXES[codec]
    folder = create_output_dir(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = pa.Codec(codec, compression_level=1)
        prefix = f"part-{TaskContext.get().partitionId():05d}"
        with ExitStack() as stack:
            get_file = cache(
                lambda name: stack.enter_context(
                    finished_file(folder, f"{prefix}.{name}.{suffix}")
                )
            )
            for batch in batches:
                for name, record in zip(batch["kind"].to_pylist(), batch["record"]):
                    get_file(name).write(compressor.compress(record.as_buffer()))
        yield from ()

    separator = lit((CRLF * 2).encode())
    framed = records.dropna(subset=["header", "block"]).select(
        (lit("warc") if kind is None else kind).alias("kind"),
        concat(col("header").cast("binary"), separator, "block", separator).alias(
            "record"
        ),
    )
    framed.mapInArrow(write_partition, "kind string").write.format("noop").mode(
        "append"
    ).save()
    write_bytes(spark, f"{folder}/_SUCCESS", b"")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from uncompressed, `.gz` and `.zst` files into rows of `file`, `header`, `block` and `error`.

    Bytes between records are skipped. A malformed record yields a row with only `file` and `error`, and reading
    resumes at the next record if possible.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            for record in _iter_records(file):
                rows.append({"file": file, **record})
                if (
                    buffered_size := buffered_size + sum(map(len, record.values()))
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(
        read_partition, "file string, header string, block binary, error string"
    )


def _iter_records(path: str) -> Iterator[dict]:
    with open_stream(path) as raw_stream:
        stream = _decompress_stream(raw_stream, path)
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield _read_record(stream, line)
        except (EOFError, gzip.BadGzipFile, zlib.error, zstandard.ZstdError):
            yield {"error": "damaged_compression"}


def _decompress_stream(raw_stream: pa.NativeFile, path: str) -> io.BufferedIOBase:
    if path.endswith(".gz"):
        return gzip.GzipFile(fileobj=raw_stream)
    if path.endswith(".zst"):
        return io.BufferedReader(
            zstandard.ZstdDecompressor().stream_reader(
                raw_stream, read_across_frames=True
            )
        )
    return io.BufferedReader(raw_stream)


def _read_record(stream: io.BufferedReader, version_line: bytes) -> dict:
    header = bytearray(version_line)
    while len(header) < _MAX_HEADER_BYTES and (
        line := stream.readline(_MAX_HEADER_BYTES)
    ).rstrip(b"\r\n"):
        header += line
    if len(header) >= _MAX_HEADER_BYTES or not (
        length_match := _CONTENT_LENGTH.search(header)
    ):
        return {"error": "bad_header"}
    chunks, remaining = [], int(length_match[1])
    while remaining and (chunk := stream.read(min(remaining, SLICE_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        return {"error": "cut_off"}
    return {
        "header": unfold_header(header.decode(errors="replace").rstrip(CRLF)),
        "block": b"".join(chunks),
    }
