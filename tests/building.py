"""Builders for small test inputs. All names, URLs and texts are synthetic."""

import json
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wickwire.sources import schemas
from wickwire.sources.warehouse import Warehouse

EPOCH = datetime(1970, 1, 1)
START = datetime(2025, 3, 9)
HOST = "www.daily.example"

LEXICON_ROWS = [
    {"word": "good", "word_kind": "term", "valence": Decimal("2.0")},
    {"word": "bad", "word_kind": "term", "valence": Decimal("-2.5")},
    {"word": "kind", "word_kind": "term", "valence": Decimal("2.4")},
    {"word": "vague", "word_kind": "term", "valence": None},
    {"word": "not", "word_kind": "negator"},
    {"word": "never", "word_kind": "negator"},
    {"word": "very", "word_kind": "booster"},
    {"word": "slightly", "word_kind": "damper"},
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _arrow_type(sql_type):
    if sql_type.startswith("decimal"):
        return pa.decimal128(
            *map(int, sql_type.removeprefix("decimal").strip("()").split(","))
        )
    return _ARROW_TYPES.get(sql_type) or pa.type_for_alias(sql_type)


def arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _arrow_type(sql_type)) for name, sql_type in columns.items()]
        ),
    )


def create_df(spark, spec, rows):
    return spark.createDataFrame(arrow_table(spec.columns, rows), spec.ddl)


def create_df_from_columns(spark, rows, **columns):
    return create_df(spark, schemas.TableSpec("rows", columns), rows)


def write_input_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Tables not passed in `tables` are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for spec in (*schemas.LANDING_TABLES, *schemas.EXPORT_SPECS_BY_TABLE.values()):
        pq.write_table(
            arrow_table(spec.columns, tables.get(spec.name, [])),
            f"{folder}/{spec.name}.parquet",
        )
    return str(folder)


def write_landing_file(folder, spec, rows):
    """Add a file to a landing folder, backdated before all others since modification time must not affect results."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(folder))
    path = Path(folder) / f"{file_index}.parquet"
    pq.write_table(arrow_table(spec.columns, rows), path)
    os.utime(path, (START.timestamp() - file_index,) * 2)
    return str(folder)


def read_exported_rows(data_dir, name):
    """Return the rows of an exported table, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def write_landing_batch(data_dir, spec, folder, batch_index, parts):
    """Write one batch of an exported topic as two files with interleaved ids. Batches overlap to mimic redelivery."""
    rows = read_exported_rows(data_dir, spec.name)
    size = len(rows) // parts + 1
    for offset in (0, 1):
        write_landing_file(
            folder,
            spec,
            rows[batch_index * size + offset : (batch_index + 1) * size + 1 : 2],
        )


def at(hours):
    return START + timedelta(hours=hours)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def bars(closes, symbol_id=1, interval_id=1, first_id=1, first_hour=0):
    """Build flat hourly bars from the given close prices."""
    return [
        {
            "kline_id": first_id + index,
            "symbol_id": symbol_id,
            "interval_id": interval_id,
            **dict.fromkeys(schemas.AMOUNTS, Decimal(str(close))),
            "open_time": at(first_hour + index),
            "close_time": at(first_hour + index + 1),
        }
        for index, close in enumerate(closes)
    ]


def price_payload(hour=0, without=(), **fields):
    prices = {
        "open": "10.0",
        "high": "12.0",
        "low": "9.0",
        "close": "11.0",
        "volume": "3.5",
    }
    open_field = {"open_time": to_epoch_millis(at(hour))}
    close_field = {"close_time": to_epoch_millis(at(hour + 1)) - 1}
    message = {
        "symbol": "AAAUSD",
        "interval": "1h",
        **open_field,
        **prices,
        **close_field,
        **fields,
    }
    return json.dumps(
        {name: value for name, value in message.items() if name not in without}
    )


def news_payload(path="a", **fields):
    article = {
        "title": "Title",
        "url": link(path),
        "created_date": "2025-03-09 09:30:00+07:00",
    }
    return json.dumps(
        {**article, "tag": "AAA", "content": "good", "sentiment_score": 0.5, **fields}
    )


def messages(payloads, first_id=1):
    return [
        {"msg_id": msg_id, "sent_at": START, "payload": text}
        for msg_id, text in enumerate(payloads, first_id)
    ]


def element(hour, close="11.0"):
    return [
        to_epoch_millis(at(hour)),
        "10.0",
        "12.0",
        "9.0",
        close,
        "3.5",
        to_epoch_millis(at(hour + 1)) - 1,
        "0",
        7,
    ]


def response(response_id, body, symbol="AAAUSD", status=200):
    text = json.dumps(body, separators=(",", ":")) if isinstance(body, list) else body
    return (response_id, symbol, "1h", START, status, text)


def link(path):
    return f"https://{HOST}/{path}"


def item(path, title="Title", date="Sun, 09 Mar 2025 09:30:00 +0700", more=""):
    return f"<item><title>{title}</title><link>{link(path)}</link><pubDate>{date}</pubDate>{more}</item>"


def feed(*items):
    return f"<rss xmlns:dc='http://purl.org/dc/elements/1.1/'><channel>{''.join(items)}</channel></rss>"


def snapshot(snapshot_id, document):
    return (snapshot_id, HOST, START, 200, document)


def page(page_id, path, html, status=200):
    return (page_id, link(path), START, status, html)


class FailingWarehouse(Warehouse):
    """A warehouse that raises right after the `nth` write to table `name`, or to any table if `name` is None."""

    def __init__(self, warehouse, name=None, nth=1):
        super().__init__(warehouse.spark, warehouse.location)
        self.name = name
        self.nth = nth
        self.writes = count(1)

    def table(self, spec):
        table = super().table(spec)
        if self.name in (None, spec.name):
            table.append, table.upsert, table.replace = map(
                self._stopping, (table.append, table.upsert, table.replace)
            )
        return table

    def _stopping(self, write):
        def write_then_fail(*args):
            write(*args)
            if next(self.writes) == self.nth:
                raise RuntimeError("stopped by the test")

        return write_then_fail


@contextmanager
def damaged(warehouse, pattern):
    """Temporarily corrupt the files matching `pattern`, so that any job that reads one fails."""
    original_contents = {
        path: path.read_bytes() for path in Path(warehouse.location).glob(pattern)
    }
    assert original_contents
    for path in original_contents:
        path.write_text("damaged on purpose")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def raises_injected_failure():
    return pytest.raises(Exception, match="stopped by the test")
