import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.building import (
    FailingWarehouse,
    at,
    bars,
    element,
    write_input_tables,
    create_df,
    write_landing_file,
    messages,
    to_epoch_millis,
    price_payload,
    response,
    raises_injected_failure,
)
from tests.comparing import collect_rows
from wickwire.plans import quarantine
from wickwire.plans.dump import (
    control_totals,
    dump_topic,
    price_dump_rebuild,
    rebuild_history,
)
from wickwire.plans.flows import refresh_prices
from wickwire.plans.price_load import load_prices
from wickwire.plans.price_publish import (
    PUBLISH_WATERMARKS,
    price_publish_job,
    publish_prices,
)
from wickwire.plans.revisions import merge_revisions
from wickwire.sources.schemas import (
    INDICATOR_FACT,
    KLINE_FACT,
    KLINE_RESPONSES,
    MESSAGES,
    SYMBOL_DIM,
)
from wickwire.sources.topics import FolderTopic
from wickwire.sources.warehouse import Warehouse


@pytest.fixture
def stocked(spark, tmp_path):
    """Return a warehouse seeded with two bars: one with a symbol dimension row and one without."""
    existing_bars = bars([5]) + bars([6], symbol_id=8, first_id=40)
    exports = write_input_tables(
        tmp_path / "exports",
        kline_fact=existing_bars,
        symbol_dim=[(1, "AAAUSD")],
        interval_dim=[(1, "1h")],
    )
    return Warehouse.on_top_of(spark, exports, str(tmp_path / "stocked"))


def _read_close_prices(warehouse):
    rows = collect_rows(warehouse.read(KLINE_FACT))
    assert len({row["kline_id"] for row in rows}) == len(rows)
    return sorted(
        (row["symbol_id"], row["open_time"], row["close_price"]) for row in rows
    )


def test_first_seen_bars_are_published_exactly_once_across_batches_and_restart(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "responses"
    topic = FolderTopic(str(tmp_path / "topic"))
    write_landing_file(
        landing_dir,
        KLINE_RESPONSES,
        [
            response(1, [element(0), ["x"], element(2, "1.50")]),
            response(2, None, status=500),
        ],
    )

    with raises_injected_failure():
        publish_prices(
            str(landing_dir),
            topic,
            FailingWarehouse(warehouse, PUBLISH_WATERMARKS.name),
            None,
        )
    write_landing_file(landing_dir, KLINE_RESPONSES, [response(4, [element(0)], "É")])
    write_landing_file(
        landing_dir,
        KLINE_RESPONSES,
        [response(3, [element(1), element(2), element(3)])],
    )
    publish_prices(str(landing_dir), topic, warehouse, None)

    published = [
        (row["msg_key"], json.loads(row["payload"]))
        for row in topic.read(spark).orderBy("msg_id").collect()
    ]
    expected_bars = [("AAAUSD-1h", 0), ("AAAUSD-1h", 2), ("AAAUSD-1h", 3), ("É-1h", 0)]
    assert [(key, message["open_time"]) for key, message in published] == [
        (key, to_epoch_millis(at(hour))) for key, hour in expected_bars
    ]
    assert published[1][1] == json.loads(
        price_payload(2, close="1.50", fetched_at="2025-03-09T00:00:00")
    )
    quarantined_df = warehouse.read(quarantine.BAD_RESPONSES).select(
        "response_id", "reason"
    )
    assert sorted(quarantined_df.collect()) == [(1, "bad_element"), (2, "bad_status")]


def test_symbols_and_prices_are_published_even_if_load_would_reject_them(
    spark, tmp_path
):
    symbol_names = ["", '["A\\B"]', "X" * 30]
    responses = [
        response(response_id, [element(0, close=5e-11)], name)
        for response_id, name in enumerate(symbol_names)
    ]
    published_df = price_publish_job(
        spark, write_input_tables(tmp_path, kline_responses=responses)
    )
    assert dict(
        published_df.select("symbol_name", "close_price").collect()
    ) == dict.fromkeys(symbol_names, Decimal("1e-10"))


def test_streaming_publisher_picks_up_closed_bars_from_new_files(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "responses"
    topic = FolderTopic(str(tmp_path / "topic"))
    landing_dir.mkdir()
    query = publish_prices(
        str(landing_dir), topic, warehouse, period=0.1, closed_only=True
    )
    try:
        create_df(
            spark, KLINE_RESPONSES, [response(1, [element(-1), element(0)])]
        ).write.parquet(str(landing_dir / "later"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert topic.read(spark).count() == 1


def test_first_message_per_new_bar_is_loaded_exactly_once_across_restart(
    stocked, tmp_path
):
    first_batch = [
        price_payload(0),
        price_payload(1, close="7"),
        price_payload(0, symbol="ZZZUSD"),
        "{cut off",
    ]
    first_batch += [price_payload(0, symbol="BBBUSD", without=["interval"])]
    second_batch = [
        price_payload(1, close="8", open_time=to_epoch_millis(at(1)) - 500),
        price_payload(-3, symbol="aaausd"),
    ]
    topic = FolderTopic(
        write_landing_file(tmp_path / "topic", MESSAGES, messages(first_batch))
    )

    with raises_injected_failure():
        load_prices(topic, FailingWarehouse(stocked, KLINE_FACT.name))
    write_landing_file(
        tmp_path / "topic", MESSAGES, messages(first_batch + second_batch)
    )
    load_prices(topic, stocked)

    assert sorted(stocked.read(SYMBOL_DIM).collect()) == [
        (1, "AAAUSD"),
        (9, "ZZZUSD"),
        (10, "BBBUSD"),
        (11, "aaausd"),
    ]
    new_symbol_bars = [(9, at(0), 11), (10, at(0), 11), (11, at(-3), 11)]
    assert _read_close_prices(stocked) == [
        (1, at(0), 5),
        (1, at(1), 7),
        (8, at(0), 6),
        *new_symbol_bars,
    ]
    quarantined_df = stocked.read(quarantine.BAD_PRICE_MESSAGES).select(
        "reason", "payload"
    )
    assert quarantined_df.collect() == [("bad_json", "{cut off")]


def test_batch_without_new_bars_writes_nothing(stocked, tmp_path):
    for msg_id in (1, 2):
        load_prices(
            FolderTopic(
                write_landing_file(
                    tmp_path / "topic", MESSAGES, messages([price_payload(1)], msg_id)
                )
            ),
            stocked,
        )
    assert stocked.table(KLINE_FACT).version() == 1


def test_indicators_are_written_only_after_successful_load(stocked, tmp_path):
    topic = FolderTopic(
        write_landing_file(tmp_path / "topic", MESSAGES, messages([price_payload(1)]))
    )
    with raises_injected_failure():
        refresh_prices(topic, FailingWarehouse(stocked, KLINE_FACT.name))
    assert not stocked.table(INDICATOR_FACT).is_written()

    assert (
        refresh_prices(topic, stocked).count()
        == stocked.read(INDICATOR_FACT).count()
        == 5
    )
    assert refresh_prices(topic, stocked).isEmpty()


def test_merge_revisions_preserves_ids_and_is_idempotent(spark, stocked):
    payloads = [
        price_payload(0, close="6"),
        price_payload(0, close="7"),
        price_payload(1),
    ]
    messages_df = create_df(spark, MESSAGES, messages(payloads))
    with raises_injected_failure():
        merge_revisions(FailingWarehouse(stocked, KLINE_FACT.name), messages_df)
    assert merge_revisions(stocked, messages_df).select(
        "action", "old_close_price"
    ).collect() == [("update", 5)]
    assert merge_revisions(stocked, messages_df).isEmpty()
    assert _read_close_prices(stocked) == [(1, at(0), 7), (1, at(1), 11), (8, at(0), 6)]
    assert stocked.read(KLINE_FACT).filter("close_price = 7").first()["kline_id"] == 1


def test_rebuild_overwrites_only_affected_partitions(spark, warehouse, tmp_path):
    dumps = {
        "old": [price_payload(0), price_payload(1), price_payload(24)],
        "new": [price_payload(2, close="2.5")],
    }
    for name, payloads in dumps.items():
        dump_topic(create_df(spark, MESSAGES, messages(payloads)), str(tmp_path / name))
        Path(tmp_path / name / "torn.json").write_text('{"msg_id": 9, "payl\n')
        rebuild_history(str(tmp_path / name), warehouse)

    totals_df = (
        control_totals(warehouse).orderBy("bar_date").select("bar_count", "close_total")
    )
    assert totals_df.collect() == [(1, Decimal("2.5")), (1, 11)]
    assert warehouse.read(quarantine.BAD_DUMP_LINES).select("reason").collect() == [
        ("bad_line",)
    ]


def test_arbitrary_interval_names_map_to_distinct_partitions(spark, tmp_path):
    interval_names = ["1h", " 1h", "01", "a/b", "%41", "a\0", "😀" * 10]
    exports = write_input_tables(
        tmp_path,
        price_messages=messages(
            [price_payload(interval=name) for name in interval_names]
        ),
    )
    assert sorted(
        row["interval_name"] for row in price_dump_rebuild(spark, exports).collect()
    ) == sorted(interval_names)
