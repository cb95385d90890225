"""Tests for WARC processing. All archives and pages, including the corrupt ones, are synthetic."""

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard

from tests.llm.corpora import random_text, with_conflicting_columns
from wickwire.llm.derivatives import build_derivatives, derive_records
from wickwire.llm.warc import read_warc, write_warc
from wickwire.llm.web_pages import parse_html, parse_http_response

PAGE = b"""<!DOCTYPE html><title>A &amp; B</title><script>var t="</p>";</script><!-- <p>no -->
<p>One <b>two</b>&nbsp;three<br>4 < 5 <A title="a>b" HREF='/x?a=1&copy=2&amp;b'>the <i>link</i></a><img src=i.png>"""


def sha1_digest(content):
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def http(body, *header_lines):
    return "\r\n".join(["HTTP/1.1 200 OK", *header_lines, "", ""]).encode() + body


def make_warc_header(block, name, record_type="response", more=()):
    lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:{name}>",
        "WARC-Date: 2025-03-01T00:00:00Z",
        *more,
    ]
    lines += [
        f"WARC-Target-URI: http://{name}.example/",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.0", *lines])


def record(block, name, record_type="response", more=()):
    return (
        f"{make_warc_header(block, name, record_type, more)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_header_fields(header):
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:])


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        header, _, rest = decompressor.decompress(data).partition(b"\r\n\r\n")
        assert rest.endswith(b"\r\n\r\n")
        yield parse_header_fields(header.decode()), rest[:-4]
        data = decompressor.unused_data


def test_parse_html_extracts_title_links_and_visible_text():
    links = [
        {"tag": "a", "url": "/x?a=1&copy=2&b", "text": "the link"},
        {"tag": "img", "url": "i.png", "text": ""},
    ]
    text = "A & B\nOne two three\n4 < 5 the link"
    assert parse_html(PAGE.decode()) == {"title": "A & B", "links": links, "text": text}


@pytest.mark.parametrize(
    "unclosed", ["<a ", '<a b="', "<!--", "<script>", "<", "<!", "<a href=x>"]
)
def test_parses_malformed_html_in_linear_time(unclosed):
    assert parse_html("<p>start</p>" + unclosed * 200_000)["text"].startswith("start")


@pytest.mark.parametrize(
    ("block", "text", "problem"),
    [
        (
            http(
                b"3\r\n<p>\r\n4;x=y\r\n cut\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "cut",
            None,
        ),
        (http(b"<p>joined", "Transfer-Encoding: chunked"), "joined", None),
        (http(gzip.compress(b"<p>packed"), "Content-Encoding: GZIP"), "packed", None),
        (
            http(zlib.compress(b"<p>packed"), "Content-Encoding: deflate"),
            "packed",
            None,
        ),
        (http(b"not packed", "Content-Encoding: gzip"), None, "not_unpacked"),
        (
            http(b"caf\xe9", "Content-Type: text/html;", " charset=latin-1"),
            "café",
            None,
        ),
        (http(b'<meta charset="koi8-r">\xc4\xc1'), "да", None),
        (http(b"caf\xe9", "Content-Type: text/html; charset=unheard-of"), "caf�", None),
        (http(b"a  <b>", "Content-Type: text/plain"), "a  <b>", None),
        (http(b"\x89PNG", "Content-Type: image/png"), None, "not_text"),
        (b"HTTP/1.1 204 No Content", "", None),
        (b"", None, "not_http"),
    ],
)
def test_decodes_http_body_according_to_headers(block, text, problem):
    page = parse_http_response(block)
    assert (page.get("text"), page.get("problem")) == (text, problem)


def test_derivatives_reference_source_records_and_preserve_fields_and_digests(
    spark, tmp_path
):
    page = http(PAGE, "Set-Cookie: a", "Set-Cookie: b")
    long_text = random_text(1, 800_000)
    records = [
        record(b"software: test", "info", "warcinfo"),
        record(
            page,
            "page",
            more=[f"WARC-Block-Digest: {sha1_digest(page)}", "X-Folded: a", "\tb"],
        ),
        record(
            http(b"\x89PNG", "Content-Type: image/png"),
            "image",
            more=[f"warc-block-digest: {sha1_digest(b'')}"],
        ),
        record(
            http(long_text.encode()), "long", more=["WARC-Payload-Digest: sha256:kept"]
        ),
    ]
    (tmp_path / "a crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    build_derivatives(spark, str(tmp_path / "a crawl.warc.gz"), str(tmp_path / "out"))

    derived = {}
    for suffix, record_type in (("wat", "metadata"), ("wet", "conversion")):
        (path,) = (tmp_path / "out").glob(f"*.warc.{suffix}.gz")
        for fields, block in gzip_members(path.read_bytes()):
            name = fields["WARC-Refers-To"].removeprefix("<urn:")[:-1]
            assert (fields["WARC-Type"], fields["WARC-Target-URI"]) == (
                record_type,
                f"http://{name}.example/",
            )
            assert (fields["WARC-Block-Digest"], int(fields["Content-Length"])) == (
                sha1_digest(block),
                len(block),
            )
            derived[name, suffix] = (
                json.loads(block) if suffix == "wat" else block.decode()
            )

    assert derived.keys() == {
        ("page", "wat"),
        ("page", "wet"),
        ("image", "wat"),
        ("long", "wat"),
        ("long", "wet"),
    }
    assert (
        derived["page", "wet"].startswith("A & B\nOne")
        and derived["long", "wet"] == long_text
    )
    metadata = derived["page", "wat"]
    assert metadata["http"] == {
        "status": 200,
        "fields": [{"name": "Set-Cookie", "value": value} for value in "ab"],
    }
    assert {"name": "X-Folded", "value": "a b"} in metadata["warc"]["fields"] and len(
        metadata["warc"]["fields"]
    ) == 7
    assert (
        metadata["warc"]["block_is_intact"],
        metadata["warc"]["payload_digest"],
    ) == (True, sha1_digest(PAGE))
    image_metadata = derived["image", "wat"]
    assert (image_metadata["warc"]["block_is_intact"], image_metadata["problem"]) == (
        False,
        "not_text",
    )
    assert derived["long", "wat"]["warc"]["payload_digest"] == "sha256:kept"


def test_corrupt_files_yield_readable_records_and_report_errors(spark, tmp_path):
    valid = record(b"good", "a")
    nested = record(record(b"inner", "c"), "b")
    (tmp_path / "plain.warc").write_bytes(
        b"junk\n" + valid + b"WARC/1.0\r\nNo: length\r\n\r\n" + nested + valid[:-6]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(valid)[:40]
    )
    (tmp_path / "false.warc.zst").write_bytes(b"not compressed at all")
    (tmp_path / "frames.warc.zst").write_bytes(zstandard.compress(valid) * 2)
    actual = {}
    for row in read_warc(spark, str(tmp_path)).collect():
        actual.setdefault(row.file.rpartition("/")[2].partition(".")[0], []).append(
            row.error or row.block
        )
    assert actual == {
        "plain": [b"good", "bad_header", record(b"inner", "c"), "cut_off"],
        "cut": [b"good", "damaged_compression"],
        "false": ["damaged_compression"],
        "frames": [b"good", b"good"],
    }


def test_round_trip_handles_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    duplicate_row = (make_warc_header(http(b""), "empty"), http(b""))
    rows = [
        duplicate_row,
        duplicate_row,
        ("WARC/1.1\r\nWARC-Type: response", None),
        (None, http(PAGE)),
    ]
    records_df = with_conflicting_columns(
        spark.createDataFrame(rows, "header string, block binary"), "page", "kind"
    )
    derived_df = derive_records(records_df.coalesce(2))
    write_warc(
        with_conflicting_columns(derived_df, "kind", "record"),
        str(tmp_path),
        codec="zstd",
    )
    actual = sorted(read_warc(spark, str(tmp_path)).select("header", "block").collect())
    assert actual == sorted(derived_df.collect())
    assert (
        len(actual) == 5
        and len({parse_header_fields(row.header)["WARC-Record-ID"] for row in actual})
        == 3
    )
    assert [row.block for row in actual if "conversion" in row.header] == [b"", b""]


def test_empty_archive_produces_empty_derivatives(spark, tmp_path):
    write_warc(
        spark.createDataFrame([], "header string, block binary"),
        str(tmp_path / "archive"),
    )
    build_derivatives(spark, str(tmp_path / "archive"), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []
