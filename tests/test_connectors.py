"""Tests for the database, Kafka and HTTP connectors. No server is used; all addresses and credentials are fake."""

import json
from dataclasses import replace
from email.message import Message
from io import BytesIO
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from tests.building import at, bars, element, feed, create_df_from_columns, item, link
from tests.comparing import collect_rows
from wickwire.plans.mirror import mirror_tables
from wickwire.plans.polling import poll_news, poll_prices
from wickwire.sources import web
from wickwire.sources.schemas import (
    ARTICLE_PAGES,
    FEED_SNAPSHOTS,
    KLINE_RESPONSES,
)
from wickwire.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    read_landing_files,
    to_kafka_records,
)


def test_open_topic_parses_paths_and_kafka_uris():
    assert open_topic("/topics/prices") == FolderTopic("/topics/prices")
    assert open_topic("kafka://a:9092,b:9092/news").read_options(100) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "news",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
    }
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic("kafka://a:9092")


def test_kafka_record_round_trip_preserves_messages_and_order(spark):
    rows = [(2, "É-1h", "zwei €"), (1, "É-1h", "eins")]
    sent_df = create_df_from_columns(
        spark, rows, place="int", msg_key="string", payload="string"
    )
    kafka_metadata = {
        "offset": monotonically_increasing_id(),
        "partition": lit(3),
        "timestamp": current_timestamp(),
    }
    received_df = from_kafka_records(
        to_kafka_records(sent_df, ["place"]).withColumns(kafka_metadata)
    )
    assert received_df.orderBy("msg_id").select("msg_key", "payload").collect() == [
        ("É-1h", "eins"),
        ("É-1h", "zwei €"),
    ]


def test_poll_prices_requests_every_series_and_assigns_increasing_ids(spark, tmp_path):
    endpoint = "https://exchange.example/bars"
    responses = {
        f"{endpoint}?symbol=A%26B&interval=1h&limit=1000": (
            200,
            json.dumps([element(0)]),
        )
    }
    for symbol in ("A&B", "C"):
        symbols_df = create_df_from_columns(spark, [(symbol,)], symbol_name="string")
        poll_prices(
            endpoint,
            symbols_df,
            str(tmp_path),
            get=lambda url: responses.get(url, (400, "")),
        )
    rows = collect_rows(
        read_landing_files(spark, str(tmp_path), KLINE_RESPONSES).orderBy("response_id")
    )
    assert [row["symbol_name"] for row in rows] == ["A&B", "A&B", "C", "C"]
    assert {(row["interval_name"], row["http_status"]) for row in rows[:2]} == {
        ("1h", 200),
        ("1d", 400),
    }


def test_poll_news_fetches_only_new_pages_on_feed_host(spark, tmp_path):
    feeds_dir = str(tmp_path / "feeds")
    pages_dir = str(tmp_path / "pages")
    feed_urls_df = create_df_from_columns(spark, [(link("rss"),)], url="string")
    external_item = item("a").replace("daily", "other")
    for feed_xml in (
        feed(item("a"), item("a"), external_item),
        feed(item("b"), item("a")),
    ):
        responses = {link("rss"): (200, feed_xml), link("a"): (200, "<p>a</p>")}
        poll_news(
            feed_urls_df,
            feeds_dir,
            pages_dir,
            lambda url: responses.get(url, (None, None)),
        )
    pages_df = (
        read_landing_files(spark, pages_dir, ARTICLE_PAGES)
        .orderBy("page_id")
        .select("url", "html")
    )
    assert pages_df.collect() == [(link("a"), "<p>a</p>"), (link("b"), None)]
    assert sorted(
        row["snapshot_id"]
        for row in read_landing_files(spark, feeds_dir, FEED_SNAPSHOTS).collect()
    ) == [1, 2]


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            HTTPError(link("a"), 429, "busy", Message(), BytesIO("später".encode())),
            (429, "später"),
        ),
        (URLError("no such host"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_result_instead_of_raising_on_failure(
    monkeypatch, failure, answer
):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(web, "urlopen", failing_urlopen)
    assert web.http_get(link("a")) == answer
