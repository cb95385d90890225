"""Test that each streaming job matches its reference SQL across micro-batches, redeliveries and failure recovery."""

from pathlib import Path

import pytest

from tests.building import (
    FailingWarehouse,
    at,
    create_df,
    write_landing_file,
    write_landing_batch,
    messages,
    news_payload,
    price_payload,
    raises_injected_failure,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from wickwire.sources import files
from wickwire.sources.schemas import MESSAGES, NEWS_MESSAGES, PRICE_MESSAGES
from wickwire.sources.topics import FolderTopic
from wickwire.sources.warehouse import Warehouse
from wickwire.streaming import expected_sql, indicators, monitor, news, pairing, prices

PRICES = [PRICE_MESSAGES]
NEWS = [NEWS_MESSAGES]
BOTH = [PRICE_MESSAGES, NEWS_MESSAGES]

JOBS = {
    "STREAM_INDICATORS": (
        indicators.follow_indicators,
        PRICES,
        indicators.LIVE_INDICATORS,
    ),
    "STREAM_LATEST_QUOTES": (prices.follow_quotes, PRICES, prices.LIVE_QUOTES),
    "STREAM_BAR_ROLLUP": (prices.follow_candles, PRICES, prices.LIVE_CANDLES),
    "STREAM_PRICE_ALERTS": (prices.follow_alerts, PRICES, prices.PRICE_ALERTS),
    "STREAM_TAG_SENTIMENT_WINDOWS": (news.follow_tag_windows, NEWS, news.TAG_WINDOWS),
    "STREAM_NEWS_BURSTS": (news.follow_bursts, NEWS, news.TAG_SESSIONS),
    "STREAM_URL_DEDUP_EXPIRING": (
        news.follow_fresh_versions,
        NEWS,
        news.DEDUPLICATED_NEWS,
    ),
    "STREAM_PRICE_NEWS_JOIN": (pairing.follow_pairs, BOTH, pairing.PAIRS),
    "STREAM_INGEST_MONITOR": (monitor.follow_ingest, BOTH, monitor.INGEST_COUNTS),
}


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_file_order_and_restarts(
    spark, small, tmp_path, in_parallel, name
):
    def check(name):
        start_job, input_specs, output_spec = JOBS[name]
        topics_dir = tmp_path / name
        warehouse = Warehouse.temporary(spark)
        sources = [
            FolderTopic(f"{topics_dir}/{spec.name}.parquet") for spec in input_specs
        ]
        for batch_id in range(3):
            for spec in BOTH:
                write_landing_batch(
                    small, spec, topics_dir / f"{spec.name}.parquet", batch_id, parts=3
                )
            if batch_id == 1:
                with raises_injected_failure():
                    start_job(*sources, FailingWarehouse(warehouse, output_spec.name))
            assert start_job(*sources, warehouse).lastProgress["batchId"] == batch_id

        actual_df = (
            news.read_bursts(warehouse)
            if output_spec is news.TAG_SESSIONS
            else warehouse.read(output_spec)
        )
        expected = run_sql(topics_dir, getattr(expected_sql, name))
        assert_same_rows(
            collect_rows(actual_df.select(*expected.column_names)), expected.to_pylist()
        )

    in_parallel(check)


def test_late_article_merges_two_sessions_into_one_burst(warehouse, tmp_path):
    def process_batch(hours, first_id):
        payloads = [
            news_payload(hour, created_date=f"{at(hour)}+00:00") for hour in hours
        ]
        news.follow_bursts(
            FolderTopic(
                write_landing_file(
                    tmp_path / "topic", MESSAGES, messages(payloads, first_id)
                )
            ),
            warehouse,
        )
        bursts = collect_rows(news.read_bursts(warehouse))
        return [
            (row["burst_start"], row["burst_end"], row["article_count"])
            for row in bursts
        ]

    assert process_batch([0, 1, 3], first_id=1) == []
    assert process_batch([2], first_id=4) == [(at(0), at(3), 4)]
    assert warehouse.read(news.TAG_SESSIONS).count() == 1


def _total_message_count(topic, warehouse):
    prices.follow_quotes(topic, warehouse)
    return sum(
        row["message_count"] for row in warehouse.read(prices.LIVE_QUOTES).collect()
    )


def test_out_of_order_message_is_counted_exactly_once(warehouse, tmp_path):
    first_message, second_message = messages([price_payload(0), price_payload(1)])
    assert (
        _total_message_count(
            FolderTopic(
                write_landing_file(tmp_path / "topic", MESSAGES, [second_message])
            ),
            warehouse,
        )
        == 1
    )
    assert (
        _total_message_count(
            FolderTopic(
                write_landing_file(
                    tmp_path / "topic", MESSAGES, [first_message, second_message]
                )
            ),
            warehouse,
        )
        == 2
    )


def test_uncommitted_publishes_are_never_consumed(
    spark, warehouse, tmp_path, monkeypatch
):
    def failing_rename(*_):
        raise RuntimeError("stopped by the test")

    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = create_df(spark, MESSAGES, messages([price_payload(0)]))
    topic.publish(messages_df.union(messages_df), ["msg_id"], "b0")
    next(Path(topic.path).glob("*/_SUCCESS")).unlink()
    with monkeypatch.context() as patched, raises_injected_failure():
        patched.setattr(files, "rename", failing_rename)
        topic.publish(messages_df.union(messages_df), ["msg_id"], "b0")
    assert _total_message_count(topic, warehouse) == 0
    topic.publish(messages_df, ["msg_id"], "b0")
    assert _total_message_count(topic, warehouse) == 1
