"""Compare feed and page parsing with Python's XML and HTML parsers. The malformed markup is synthetic test data."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from html.parser import HTMLParser
from statistics import fmean
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import explode, length, lit, sequence

from tests.building import read_exported_rows, feed, create_df, item, link, snapshot
from tests.comparing import assert_same_rows, collect_rows
from wickwire.functions import markup
from wickwire.functions.markup import parse_items, parse_paragraphs
from wickwire.ingest.feeds import (
    decode_feeds,
    feed_item_parse,
    feed_item_screening,
    validate_items,
)
from wickwire.ingest.pages import article_text_extract, with_page_text
from wickwire.reports.flow_audits import feed_health_daily
from wickwire.sources.schemas import FEED_SNAPSHOTS


class ReferenceParagraphParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.paragraphs, self.is_inside = [], False
        self.feed(page or "")
        self.close()

    def handle_starttag(self, tag, attributes):
        if tag == "p":
            self.paragraphs.append("")
            self.is_inside = True

    def handle_endtag(self, tag):
        self.is_inside &= tag != "p"

    def handle_data(self, data):
        if self.is_inside and self.cdata_elem not in ("script", "style"):
            self.paragraphs[-1] += data


def _field_text(element, name):
    child = element.find(name)
    return None if child is None else "".join(child.itertext()).strip()


def _parse_utc_date(text):
    try:
        return (
            datetime.strptime(text or "", "%a, %d %b %Y %H:%M:%S %z")
            .astimezone(UTC)
            .replace(tzinfo=None)
        )
    except ValueError:
        return None


def _parse_items(document):
    try:
        return list(ElementTree.fromstring(document or "").iter("item"))
    except ElementTree.ParseError:
        return []


@pytest.fixture(scope="module")
def items(small):
    """Return every feed item with its snapshot columns and validation verdict, computed sequentially in Python."""
    rows, seen_urls = [], set()
    for snapshot_row in read_exported_rows(small, "feed_snapshots"):
        for item_no, element in enumerate(_parse_items(snapshot_row["feed_xml"])):
            url = _field_text(element, "link")
            title = _field_text(element, "title")
            created_date = _parse_utc_date(_field_text(element, "pubDate"))
            tag = _field_text(
                element,
                "{*}creator" if element.find("category") is None else "category",
            )
            if not re.match(
                f"https://{re.escape(snapshot_row['feed_host'])}/[a-z0-9-]", url or ""
            ):
                verdict = "bad_link"
            elif title is None or created_date is None:
                verdict = "incomplete"
            else:
                verdict = "seen" if url in seen_urls else "accepted"
                seen_urls.add(url)
            fields = {
                "url": url,
                "title": title,
                "created_date": created_date,
                "tag": tag,
            }
            rows.append(
                snapshot_row | fields | {"item_no": item_no, "verdict": verdict}
            )
    return rows


@pytest.mark.parametrize("query", [feed_item_parse, feed_item_screening])
def test_feed_items_match_python_reference(spark, small, items, query):
    actual_df = query(spark, small)
    assert_same_rows(
        collect_rows(actual_df),
        [{column: row[column] for column in actual_df.columns} for row in items],
    )


def test_feed_health_matches_python_reference(spark, small, items):
    first_html_by_url = {
        page["url"]: page["html"]
        for page in reversed(read_exported_rows(small, "article_pages"))
    }
    snapshot_counts = Counter(
        (row["feed_host"], row["fetched_at"].date())
        for row in read_exported_rows(small, "feed_snapshots")
    )
    items_by_host_day = defaultdict(list)
    for row in items:
        items_by_host_day[row["feed_host"], row["fetched_at"].date()].append(row)
    expected = []
    for (host, day), snapshot_count in snapshot_counts.items():
        verdict_counts = Counter(row["verdict"] for row in items_by_host_day[host, day])
        accepted = [
            row for row in items_by_host_day[host, day] if row["verdict"] == "accepted"
        ]
        delays = [
            (row["fetched_at"] - row["created_date"]).total_seconds()
            for row in accepted
        ]
        expected.append(
            {
                "feed_host": host,
                "fetch_date": day,
                "snapshots": snapshot_count,
                "empty_snapshots": snapshot_count
                - len({row["snapshot_id"] for row in items_by_host_day[host, day]}),
                "accepted": len(accepted),
                "seen": verdict_counts["seen"],
                "rejected": verdict_counts["bad_link"] + verdict_counts["incomplete"],
                "pages_missing": sum(
                    first_html_by_url.get(row["url"]) is None for row in accepted
                ),
                "mean_delay_seconds": fmean(delays) if delays else None,
            }
        )
    assert_same_rows(collect_rows(feed_health_daily(spark, small)), expected)


def test_page_text_matches_python_reference(spark, small):
    expected = []
    for page in read_exported_rows(small, "article_pages"):
        paragraphs = [
            paragraph.strip()
            for paragraph in ReferenceParagraphParser(page["html"]).paragraphs
        ]
        text_fields = {
            "paragraph_count": len(paragraphs),
            "content": " ".join(paragraphs),
        }
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "fetch_ok": page["html"] is not None,
                **text_fields,
            }
        )
    assert_same_rows(collect_rows(article_text_extract(spark, small)), expected)


@pytest.mark.parametrize(
    ("page", "paragraphs"),
    [
        (None, []),
        ("<pre>a</pre><param>b", []),
        ('<script>var t="<p>x</p>"</script><p>a<P class="x>y">b', ["a", "b"]),
        ("<p>a<!-- </p><p> -->b<style>p{}</style>c</p>outside<p></p>", ["abc", ""]),
        ("<p>\xa0 a <b>b</b>c &amp;lt; 1 < 2&nbsp;</p>", ["a bc &lt; 1 < 2"]),
        ("<p>a<script>never closed <p>b", ["a"]),
        pytest.param("<p>&#" + "9" * 5_000 + ";", ["\ufffd"], id="endless reference"),
    ],
)
def test_parse_paragraphs(page, paragraphs):
    assert parse_paragraphs(page) == paragraphs


@pytest.mark.parametrize(
    "document", [None, "", "not xml", feed(item("a"))[:-3], feed(item("a&b"))]
)
def test_parse_items_returns_none_for_malformed_feeds(document):
    assert parse_items(document) is None


def test_tag_falls_back_to_creator_only_when_category_is_missing(spark):
    creator = "<dc:creator>Desk</dc:creator>"
    categories = "<category><![CDATA[ A&B ]]></category><category>C</category>"
    children = [categories + creator, creator, f"<category/>{creator}", ""]
    snapshots_df = create_df(
        spark,
        FEED_SNAPSHOTS,
        [snapshot(1, feed(*(item("a", more=child_xml) for child_xml in children)))],
    )
    assert [
        row["tag"] for row in decode_feeds(snapshots_df).orderBy("item_no").collect()
    ] == ["A&B", "Desk", "", None]


def test_pub_date_parses_to_utc_or_null(spark):
    expected_dates = {
        "Mon, 9 Mar 2025 09:30:00 +0700": datetime(2025, 3, 9, 2, 30),
        "Sun, 09 Mar 2025 23:00:00 -0330": datetime(2025, 3, 10, 2, 30),
        "Sun, 09 Mar 2025 09:30:00 GMT": None,
        "Sun, 30 Feb 2025 09:30:00 +0000": None,
        "2025-03-09T09:30:00+00:00": None,
    }
    snapshots_df = create_df(
        spark,
        FEED_SNAPSHOTS,
        [snapshot(1, feed(*(item("a", date=date) for date in expected_dates)))],
    )
    assert {
        row["pub_date"]: row["created_date"]
        for row in collect_rows(decode_feeds(snapshots_df))
    } == expected_dates


def test_validate_items_flags_invalid_and_duplicate_items(spark):
    other_host_item = item("a").replace("daily.example", "dailyxexample")
    first_feed = feed(
        item("a", date="soon"),
        item("b", title=""),
        item("B"),
        item(""),
        other_host_item,
        item("b"),
    )
    second_feed = feed(item("a"), item("b?x=1"), item("b"))
    snapshots_df = create_df(
        spark, FEED_SNAPSHOTS, [snapshot(2, second_feed), snapshot(1, first_feed)]
    )
    validated_rows = (
        validate_items(snapshots_df).orderBy("snapshot_id", "item_no").collect()
    )
    assert [row["verdict"] for row in validated_rows[:6]] == [
        "incomplete",
        "accepted",
        *["bad_link"] * 3,
        "seen",
    ]
    assert [
        row["url"] for row in validated_rows[6:] if row["verdict"] == "accepted"
    ] == [link("a"), link("b?x=1")]


def _enforce_batch_limit(monkeypatch, parser_name, max_bytes):
    parse = getattr(markup, parser_name)

    def parse_with_size_check(documents):
        if documents.nbytes > max_bytes:
            raise ValueError(f"a batch of {documents.nbytes} bytes")
        return parse(documents)

    monkeypatch.setattr(markup, parser_name, parse_with_size_check)


def _long_pages(session, num_pages, text_length):
    return session.range(num_pages, numPartitions=1).withColumn(
        "html", lit("<p>" + "a" * text_length)
    )


def test_large_feeds_are_parsed_in_bounded_arrow_batches(spark, monkeypatch):
    _enforce_batch_limit(monkeypatch, "_items_of_batch", 5_000_000)
    num_snapshots = 100 * spark.sparkContext.defaultParallelism
    document = feed(item("a", more=f"<x>{'a' * 100_000}</x>"))
    template_df = create_df(spark.newSession(), FEED_SNAPSHOTS, [snapshot(1, document)])
    snapshots_df = template_df.withColumn(
        "snapshot_id", explode(sequence(lit(1), lit(num_snapshots)))
    )
    assert decode_feeds(snapshots_df).groupBy("url").count().collect() == [
        (link("a"), num_snapshots)
    ]


def test_large_pages_are_parsed_in_bounded_arrow_batches(spark, monkeypatch):
    _enforce_batch_limit(monkeypatch, "_paragraphs_of_batch", 5_000_000)
    texts_df = with_page_text(_long_pages(spark.newSession(), 200, 100_000))
    assert texts_df.groupBy(length("content")).count().collect() == [(100_000, 200)]


def test_configured_batch_limit_is_respected_without_truncating_pages(
    spark, monkeypatch
):
    _enforce_batch_limit(monkeypatch, "_paragraphs_of_batch", 150_000)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    texts_df = with_page_text(_long_pages(session, 5, 100_000))
    assert texts_df.groupBy(length("content")).count().collect() == [(100_000, 5)]
