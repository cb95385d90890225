"""Schema definitions for the landing tables and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

PRICE = "decimal(20,10)"
VOLUME = "decimal(38,18)"
INDICATOR_VALUE = "decimal(18,8)"
TIME = "timestamp_ntz"

AMOUNTS = {
    "open_price": PRICE,
    "high_price": PRICE,
    "low_price": PRICE,
    "close_price": PRICE,
    "volume": VOLUME,
}

# Maximum string lengths accepted by the warehouse, in code points.
MAX_LENGTH = {
    "symbol_name": 20,
    "interval_name": 10,
    "tag_name": 255,
    "title": 500,
    "url": 500,
}

# Static rows of the indicator type dimension.
INDICATOR_TYPES = {1: "SMA", 2: "RSI", 3: "BB_UP", 4: "BB_DOWN"}


@dataclass(frozen=True)
class TableSpec:
    """A table's name and column types.

    `key` identifies a row in upserts. `time` is the timestamp column used to partition files by month; an
    update must not change it. `streamed` marks tables whose directory is read as a streaming file source.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    time: str | None = None
    streamed: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))


KLINE_RESPONSES = TableSpec(
    "kline_responses",
    {
        "response_id": "bigint",
        "symbol_name": "string",
        "interval_name": "string",
        "fetched_at": TIME,
        "http_status": "int",
        "response_body": "string",
    },
    streamed=True,
)
FEED_SNAPSHOTS = TableSpec(
    "feed_snapshots",
    {
        "snapshot_id": "bigint",
        "feed_host": "string",
        "fetched_at": TIME,
        "http_status": "int",
        "feed_xml": "string",
    },
    streamed=True,
)
ARTICLE_PAGES = TableSpec(
    "article_pages",
    {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": TIME,
        "http_status": "int",
        "html": "string",
    },
    streamed=True,
)
OPINION_PAGES = TableSpec("opinion_pages", ARTICLE_PAGES.columns, streamed=True)
SENTIMENT_LEXICON = TableSpec(
    "sentiment_lexicon",
    {"word": "string", "word_kind": "string", "valence": "decimal(3,1)"},
)
FULL_LEXICON = TableSpec("full_lexicon", SENTIMENT_LEXICON.columns)

MESSAGES = TableSpec(
    "messages",
    {"msg_id": "bigint", "sent_at": TIME, "msg_key": "string", "payload": "string"},
    streamed=True,
)
PRICE_MESSAGES = TableSpec("price_messages", MESSAGES.columns)
NEWS_MESSAGES = TableSpec(
    "news_messages", {"msg_id": "bigint", "sent_at": TIME, "payload": "string"}
)

SYMBOL_DIM = TableSpec(
    "symbol_dim", {"symbol_id": "bigint", "symbol_name": "string"}, key=("symbol_name",)
)
INTERVAL_DIM = TableSpec(
    "interval_dim",
    {"interval_id": "bigint", "interval_name": "string"},
    key=("interval_name",),
)
TAG_DIM = TableSpec(
    "tag_dim", {"tag_id": "bigint", "tag_name": "string"}, key=("tag_name",)
)
INDICATOR_TYPE_DIM = TableSpec(
    "indicator_type_dim", {"type_id": "int", "type_name": "string"}, key=("type_name",)
)

KLINE_FACT = TableSpec(
    "kline_fact",
    {
        "kline_id": "bigint",
        "symbol_id": "bigint",
        "interval_id": "bigint",
        **AMOUNTS,
        "open_time": TIME,
        "close_time": TIME,
    },
    key=("kline_id",),
    time="open_time",
)
INDICATOR_KEY = {
    "symbol_id": "bigint",
    "interval_id": "bigint",
    "type_id": "int",
    "bar_time": TIME,
}
INDICATOR_KEYS = TableSpec(
    "indicator_keys", {"indicator_id": "bigint", **INDICATOR_KEY}
)
INDICATOR_FACT = TableSpec(
    "indicator_fact",
    {**INDICATOR_KEYS.columns, "indicator_value": INDICATOR_VALUE},
    key=("indicator_id",),
    time="bar_time",
)
NEWS_FACT = TableSpec(
    "news_fact",
    {
        "news_id": "bigint",
        "title": "string",
        "url": "string",
        "sentiment_score": "float",
        "created_date": TIME,
        "view_number": "int",
        "tag_id": "bigint",
    },
    key=("news_id",),
    time="created_date",
)

STAR_SCHEMA = (
    SYMBOL_DIM,
    INTERVAL_DIM,
    TAG_DIM,
    INDICATOR_TYPE_DIM,
    KLINE_FACT,
    INDICATOR_FACT,
    NEWS_FACT,
)

# Maps each warehouse table to the spec of its historical export. Indicators are exported without their values.
EXPORT_SPECS_BY_TABLE = {
    "symbol_dim": SYMBOL_DIM,
    "interval_dim": INTERVAL_DIM,
    "tag_dim": TAG_DIM,
    "kline_fact": KLINE_FACT,
    "indicator_fact": INDICATOR_KEYS,
    "news_fact": NEWS_FACT,
}

LANDING_TABLES = (
    KLINE_RESPONSES,
    FEED_SNAPSHOTS,
    ARTICLE_PAGES,
    OPINION_PAGES,
    SENTIMENT_LEXICON,
    FULL_LEXICON,
    PRICE_MESSAGES,
    NEWS_MESSAGES,
)
