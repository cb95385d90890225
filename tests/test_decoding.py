"""Compare the JSON decoders with Python's built-in parser. The malformed payloads are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.building import (
    EPOCH,
    element,
    create_df,
    messages,
    news_payload,
    price_payload,
    response,
)
from tests.comparing import collect_rows
from wickwire.ingest.news_messages import decode_news_messages, extract_message_texts
from wickwire.ingest.price_messages import (
    BAR_COLUMNS,
    MESSAGE_FIELDS,
    decode_price_messages,
)
from wickwire.ingest.responses import (
    KLINE_FIELD_ORDER,
    decode_responses,
    extract_response_bars,
)
from wickwire.sources.schemas import KLINE_RESPONSES, MESSAGES

EDGE_CASE_VALUES = [
    *(
        "0",
        "-0",
        "7",
        "007",
        "-1",
        "1.5",
        "1.",
        ".5",
        "1e3",
        "1E-3",
        "0e99",
        "1e99",
        "1e-99999",
        "1e99999",
        "NaN",
    ),
    *(
        "253402300799999",
        "253402300800000",
        "99999999999999999999999",
        "0.12345678901234567890123456789012345678951",
    ),
    *(
        "9999999999.99999999994",
        "9999999999.99999999995",
        "0.00000000005",
        "-0.00000000005",
    ),
    *(
        '""',
        '"7"',
        '"007"',
        '"-0.00000000005"',
        '"1e3"',
        '" 1"',
        '"+1"',
        '"1|"',
        '"|1"',
        '"1\\n"',
        '"\\u0031.5"',
    ),
    *(
        '"a,b"',
        '"\\"],["',
        '"' + "é" * 20 + '"',
        '"' + "\\ud83d\\ude00" * 10 + '"',
        '"' + "x" * 21 + '"',
        "'1'",
    ),
    *("null", "true", "[]", "[1]", '{"close":"1"}'),
]


def _parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return None


def _parse_time(value):
    return (
        EPOCH + timedelta(milliseconds=value)
        if type(value) is int and 0 <= value < 253402300800000
        else None
    )


def _parse_amount(value, digits=20, decimals=10):
    is_decimal_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    if not is_decimal_string and type(value) not in (int, Decimal):
        return None
    rounded = Context(digits, ROUND_HALF_UP, traps=[]).quantize(
        Decimal(value), Decimal(10) ** -decimals
    )
    return None if rounded.is_nan() else rounded


def _parse_bar_fields(values):
    parsers = {
        "open_time": _parse_time,
        "close_time": _parse_time,
        "volume": lambda value: _parse_amount(value, 38, 18),
    }
    return {
        name: parsers.get(name, _parse_amount)(values.get(name))
        for name in KLINE_FIELD_ORDER
    }


def _validate_bar(payload):
    message = _parse_json(payload)
    if not isinstance(message, dict):
        return "bad_json", None
    bar = _parse_bar_fields(
        {column: message.get(field) for column, field in MESSAGE_FIELDS.items()}
    )
    symbol = message.get("symbol")
    interval = "1h" if message.get("interval") is None else message["interval"]
    error_checks = {
        "bad_symbol": not (isinstance(symbol, str) and 1 <= len(symbol) <= 20),
        "bad_interval": not (isinstance(interval, str) and 1 <= len(interval) <= 10),
        "bad_time": None in (bar["open_time"], bar["close_time"]),
        "bad_number": None in bar.values(),
    }
    error = next((name for name, failed in error_checks.items() if failed), None)
    return (
        (error, None)
        if error
        else ("ok", bar | {"symbol_name": symbol, "interval_name": interval})
    )


def _mutate_text(text, num_variants):
    """Yield variants of the text with up to one character randomly deleted, inserted or replaced."""
    rng = random.Random(1)
    for _ in range(num_variants):
        index = rng.randrange(len(text) + 1)
        yield text[:index] + rng.choice(["", *'"\\,:[]{}|-.e0 \t']) + text[
            index + rng.randrange(2) :
        ]


def test_decoded_price_messages_match_reference_parser(spark):
    valid = price_payload(fetched_at="2025-03-09T01:00:00")
    payloads = [
        None,
        "",
        "null",
        "[]",
        "7",
        f"[{valid}]",
        f"{valid} x",
        f"{valid},{valid}",
        f'{valid},{{"end":true}}]',
    ]
    payloads += [
        f" {valid}\n",
        valid.replace("{", '{"close": 5, '),
        valid.replace("}", ', "close": 5}'),
    ]
    for field in MESSAGE_FIELDS.values():
        payloads.append(price_payload(without=[field]))
        payloads += [
            price_payload(**{field: "VALUE"}).replace('"VALUE"', value)
            for value in EDGE_CASE_VALUES
        ]
    payloads += _mutate_text(valid, 1_500)

    rows = collect_rows(
        decode_price_messages(
            create_df(spark, MESSAGES, messages(payloads, first_id=0))
        )
    )

    assert len(rows) == len(payloads)
    assert len({row["verdict"] for row in rows}) == 6
    for row in rows:
        verdict, bar = _validate_bar(payloads[row["msg_id"]])
        actual = row["verdict"], {column: row[column] for column in BAR_COLUMNS}
        assert actual == (verdict, bar or dict.fromkeys(BAR_COLUMNS)), payloads[
            row["msg_id"]
        ]


def test_decoded_responses_match_reference_parser(spark):
    valid = json.dumps([element(0), element(1)], separators=(",", ":"))
    bodies = [
        None,
        "",
        "[]",
        "{}",
        '{"code":-1}',
        f"{valid}]",
        f'{valid},["end"]',
        json.dumps([element(0)], indent=1),
    ]
    bodies += [
        json.dumps(
            [
                None,
                5,
                json.dumps(element(0)),
                element(1)[:6],
                [],
                {"a": 1},
                element(2)[:7],
            ]
        )
    ]
    for index in range(8):
        template = json.dumps(
            [[*element(0)[:index], "VALUE", *element(0)[index + 1 :]], element(1)]
        ).replace(" ", "")
        bodies += [template.replace('"VALUE"', value) for value in EDGE_CASE_VALUES]
    bodies += _mutate_text(valid, 1_000)
    expected = {}
    for response_id, elements in enumerate(map(_parse_json, bodies)):
        for element_no, entries in enumerate(
            elements if isinstance(elements, list) else []
        ):
            bar = _parse_bar_fields(
                dict(zip(KLINE_FIELD_ORDER, entries))
                if isinstance(entries, list)
                else {}
            )
            if None not in bar.values():
                expected[response_id, element_no] = bar

    rows = collect_rows(
        extract_response_bars(
            create_df(
                spark, KLINE_RESPONSES, [response(*args) for args in enumerate(bodies)]
            )
        )
    )

    actual = {
        (row["response_id"], row["element_no"]): {
            name: row[name] for name in KLINE_FIELD_ORDER
        }
        for row in rows
    }
    assert actual == expected


def test_parses_in_range_amounts_with_large_exponents(spark):
    numbers = [f"15{'0' * 1_000}e-1001", f"0.{'0' * 1_000}15e1001"]
    payloads = [price_payload(close="?").replace('"?"', number) for number in numbers]
    responses = [
        response(1, json.dumps([element(0, "?")]).replace('"?"', number))
        for number in numbers
    ]
    messages_df = decode_price_messages(create_df(spark, MESSAGES, messages(payloads)))
    responses_df = decode_responses(create_df(spark, KLINE_RESPONSES, responses))
    assert [
        row["close_price"] for row in [*messages_df.collect(), *responses_df.collect()]
    ] == [Decimal("1.5")] * 4


def test_rejected_responses_preserve_raw_payload(spark):
    responses = [response(1, "[]", status=None), response(2, "busy", status=429)]
    responses += [response(3, "[[1,"), response(4, [["x"]])]
    decoded_df = decode_responses(create_df(spark, KLINE_RESPONSES, responses)).orderBy(
        "response_id"
    )
    assert decoded_df.select("verdict", "received").collect() == [
        ("bad_status", "[]"),
        ("bad_status", "busy"),
        ("bad_body", "[[1,"),
        ("bad_element", '["x"]'),
    ]


def test_news_messages_report_first_validation_error(spark):
    cases = {
        "bad_json": [
            None,
            "[]",
            news_payload()[:-1],
            news_payload() + "}",
            news_payload(sentiment_score=float("nan")),
        ],
        "bad_url": [
            news_payload(url=url, title=None) for url in (None, "", 5, "u" * 501)
        ],
        "bad_title": [
            news_payload(title=title) for title in (None, 5, ["a"], "t" * 501)
        ],
        "bad_date": [
            news_payload(created_date=date)
            for date in (
                None,
                "2025-02-30 09:30:00+07:00",
                "2025-03-04T09:30:00+07:00",
                "2025-03-04 24:00:00+00:00",
            )
        ],
        "bad_score": [
            news_payload(sentiment_score=score)
            for score in (None, "0.5", True, 1.0001, -2)
        ],
        "bad_tag": [news_payload(tag=tag) for tag in (5, False, {}, "t" * 256)],
        "ok": [
            news_payload(title="😀" * 500, content=7),
            news_payload(title="", sentiment_score=-1, tag=None),
        ],
    }
    expected = [verdict for verdict, payloads in cases.items() for _ in payloads]
    decoded_df = decode_news_messages(
        create_df(spark, MESSAGES, messages(sum(cases.values(), [])))
    )
    assert [
        row["verdict"] for row in decoded_df.orderBy("msg_id").collect()
    ] == expected


def test_normalizes_article_timestamps_to_utc_and_empty_tags_to_null(spark):
    decoded_df = decode_news_messages(
        create_df(
            spark, MESSAGES, messages([news_payload(tag=""), news_payload(tag=" a ")])
        )
    )
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    actual = [
        (row["created_date"], row["tag_name"])
        for row in collect_rows(decoded_df.orderBy("msg_id"))
    ]
    assert actual == [(dst_gap_time, None), (dst_gap_time, " a ")]


def test_extracts_one_text_per_deduplicated_json_object(spark):
    message_rows = messages(['{"content": "good"}', '{"content": 5}', "{}", "[]", None])
    texts_df = extract_message_texts(create_df(spark, MESSAGES, message_rows * 2))
    assert sorted(texts_df.collect()) == [(1, "good"), (2, ""), (3, "")]
