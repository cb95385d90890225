"""Metadata (WAT) and plain-text (WET) records derived from the responses of a web archive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    stack,
    struct,
    substr,
    to_json,
    trim,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wickwire.llm.batches import text_slices
from wickwire.llm.warc import (
    build_header,
    digest,
    field,
    fields,
    read_warc,
    record_id,
    write_warc,
)
from wickwire.llm.web_pages import parse_http_response

_PAGE_SCHEMA = """
    http_header string, payload_start int, problem string, title string, text string,
    links array<struct<tag: string, url: string, text: string>>
"""


def _parse_page(block: Column) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_PAGE_SCHEMA))

    @arrow_udf(_PAGE_SCHEMA)
    def parse_responses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blocks in (batch[rows] for batch in batches for rows in text_slices(batch)):
            yield pa.array(
                [parse_http_response(block or b"") for block in blocks.to_pylist()],
                arrow_type,
            )

    return parse_responses(block)


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a JSON `metadata` record and a plain-text `conversion` record from each WARC response.

    Both reference the response's ID in `WARC-Refers-To` and inherit its target URI and date. The metadata contains
    all WARC and HTTP header fields, the digests, whether the block matches its digest, and the page title and links.
    Record IDs are derived deterministically from the response ID, so duplicate responses produce identical records.

    A non-text response, or one with a null or unparseable block, produces only a metadata record that reports the
    problem. An empty page produces an empty conversion record. Missing digests are computed, a missing ID is derived
    from the content, and other missing fields are omitted. Non-response records, rows without a header and extra
    columns are ignored.
    """
    header = col("header")
    block = coalesce("block", lit(b""))
    responses_df = records.where(lower(trim(field(header, "WARC-Type"))) == "response")
    parsed_df = responses_df.select(
        "header",
        "block",
        _parse_page(block).alias("page"),
        digest(block).alias("found_digest"),
    )
    payload = substr(block, col("page.payload_start") + 1)
    sources_df = parsed_df.select(
        "header",
        "page",
        "found_digest",
        coalesce(
            field(header, "WARC-Record-ID"), record_id(header, col("found_digest"))
        ).alias("source_id"),
        field(header, "WARC-Target-URI").alias("uri"),
        field(header, "WARC-Date").alias("date"),
        field(header, "WARC-Block-Digest").alias("block_digest"),
        coalesce(field(header, "WARC-Payload-Digest"), digest(payload)).alias(
            "payload_digest"
        ),
    )
    contents_df = sources_df.select(
        "source_id", "uri", "date", _metadata().alias("metadata"), "page.text"
    )
    stacked_records = stack(
        lit(2),
        *(lit("metadata"), lit("application/json"), col("metadata").cast("binary")),
        *(
            lit("conversion"),
            lit("text/plain; charset=utf-8"),
            col("text").cast("binary"),
        ),
    )
    derived_df = contents_df.select(
        "source_id",
        "uri",
        "date",
        stacked_records.alias("kind", "content_type", "block"),
    )
    return derived_df.dropna(subset="block").select(
        _derived_header().alias("header"), "block"
    )


def _metadata() -> Column:
    declared_digest = col("block_digest")
    http_header = col("page.http_header")
    is_base32_sha1 = declared_digest.rlike("(?i)^sha1:[A-Z2-7]{32}$")
    source = struct(
        fields(col("header")).alias("fields"),
        coalesce(declared_digest, "found_digest").alias("block_digest"),
        when(is_base32_sha1, upper(declared_digest) == upper("found_digest")).alias(
            "block_is_intact"
        ),
        "payload_digest",
    )
    status = regexp_extract(http_header, r"^\S+ +(\d{3})", 1).try_cast("int")
    response = when(
        http_header.isNotNull(),
        struct(status.alias("status"), fields(http_header).alias("fields")),
    )
    content = struct(
        source.alias("warc"),
        response.alias("http"),
        "page.problem",
        "page.title",
        "page.links",
    )
    return to_json(content, {"ignoreNullFields": "true"})


def _derived_header() -> Column:
    record_type = col("kind")
    source_id = col("source_id")
    header_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id(record_type, source_id),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("uri"),
        "WARC-Refers-To": source_id,
        "WARC-Concurrent-To": when(record_type == "metadata", source_id),
        "Content-Type": col("content_type"),
    }
    return build_header(header_fields, col("block"))


def build_derivatives(
    spark: SparkSession, archive: str, output_dir: str, codec: str = "gzip"
) -> None:
    """Apply `derive_records` to WARC files in one pass, writing `.wat` and `.wet` files to a new or empty directory."""
    extension = when(
        field(col("header"), "WARC-Type") == "metadata", "warc.wat"
    ).otherwise("warc.wet")
    write_warc(derive_records(read_warc(spark, archive)), output_dir, extension, codec)
