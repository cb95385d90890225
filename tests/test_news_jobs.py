import json
import unicodedata
from collections import Counter

import pytest

from tests.building import (
    HOST,
    LEXICON_ROWS,
    START,
    FailingWarehouse,
    at,
    element,
    write_input_tables,
    feed,
    create_df,
    item,
    write_landing_file,
    link,
    messages,
    news_payload,
    page,
    price_payload,
    response,
    snapshot,
    raises_injected_failure,
)
from tests.comparing import collect_rows
from wickwire.plans import quarantine
from wickwire.plans.dimensions import dimension_upsert
from wickwire.plans.flows import news_end_to_end_job, news_full_rules_job
from wickwire.plans.news_load import read_added_articles, load_news
from wickwire.plans.news_publish import (
    PUBLISHED_URLS,
    NewsSources,
    news_publish_job,
    publish_news,
)
from wickwire.plans.revisions import news_rescore_merge, rescore_articles
from wickwire.reports.flow_audits import rejection_reasons_daily
from wickwire.reports.news import tag_variant_merge
from wickwire.reports.sentiment import article_sentiment_full_rules
from wickwire.sources.schemas import (
    ARTICLE_PAGES,
    FEED_SNAPSHOTS,
    MESSAGES,
    NEWS_FACT,
    SENTIMENT_LEXICON,
    TAG_DIM,
)
from wickwire.sources.topics import FolderTopic
from wickwire.sources.warehouse import Warehouse

GOOD, BAD = 0.4588, -0.5423
PAGES = [
    page(1, "a", "<p>Café</p><p>not good</p>", status=404),
    page(2, "a", "<p>bad</p>"),
    page(3, "old", "<p>good</p>"),
    page(4, "old", "<p>bad</p>"),
    page(5, "old", "<p>good</p>", status=500),
    page(6, "old", None),
]
ITEMS = [
    item("a", more="<category>New</category>"),
    item("b", more="<category>AAA</category>"),
    item("old"),
    item("long", title="t" * 501),
    item("long"),
]


@pytest.fixture
def exports(tmp_path):
    existing_articles = [
        (7, "Old", link("old"), 0.25, START, None, 1),
        (8, "Other", link("other"), 0.5, START, None, 5),
    ]
    return write_input_tables(
        tmp_path / "exports",
        news_fact=existing_articles,
        tag_dim=[(1, "AAA"), (2, None)],
        symbol_dim=[(3, "AAAUSD")],
        feed_snapshots=[snapshot(1, feed(*ITEMS)), snapshot(2, "<rss>")],
        article_pages=PAGES,
        sentiment_lexicon=LEXICON_ROWS,
        kline_responses=[response(1, [element(0), element(1), element(2), []])],
        price_messages=messages(
            [price_payload(symbol=name) for name in ("Z", "AAAUSD", "B", "Z", "")]
        ),
        news_messages=messages(
            [
                news_payload("old", tag="Skipped"),
                news_payload(tag="New"),
                news_payload(tag="Late"),
            ]
        ),
    )


@pytest.fixture
def stocked(spark, exports, tmp_path):
    return Warehouse.on_top_of(spark, exports, str(tmp_path / "stocked"))


def test_urls_are_published_exactly_once_across_batches_and_restart(
    spark, warehouse, exports, tmp_path
):
    first_batch = [
        snapshot(1, feed(item("a"), item("b", date="soon"))),
        snapshot(2, "<rss>"),
    ]
    feeds_dir = write_landing_file(tmp_path / "feeds", FEED_SNAPSHOTS, first_batch)
    sources = NewsSources(
        feeds_dir,
        f"{exports}/article_pages.parquet",
        f"{exports}/sentiment_lexicon.parquet",
        "all",
    )
    topic = FolderTopic(str(tmp_path / "topic"))

    with raises_injected_failure():
        publish_news(
            sources, topic, FailingWarehouse(warehouse, PUBLISHED_URLS.name), None
        )
    write_landing_file(
        feeds_dir,
        FEED_SNAPSHOTS,
        [snapshot(3, feed(item("b"), item("a", title="Edited")))],
    )
    publish_news(sources, topic, warehouse, None)

    published = [
        (row["msg_key"], json.loads(row["payload"]))
        for row in topic.read(spark).orderBy("msg_id").collect()
    ]
    assert published == [
        (
            None,
            json.loads(
                news_payload(
                    "a", tag=None, content="Café not good", sentiment_score=-0.357
                )
            ),
        ),
        (None, json.loads(news_payload("b", tag=None, content="", sentiment_score=0))),
    ]
    quarantined_df = warehouse.read(quarantine.BAD_FEED_ITEMS).select(
        "snapshot_id", "reason"
    )
    assert sorted(quarantined_df.collect()) == [(1, "incomplete"), (2, "bad_feed")]


def test_messages_use_sentiment_score_of_first_page(spark, exports):
    scores = {
        row["url"]: row["sentiment_score"]
        for row in news_publish_job(spark, exports).collect()
    }
    assert scores == {link("a"): GOOD, link("b"): 0, link("old"): GOOD, link("long"): 0}


def test_articles_are_loaded_exactly_once_in_bounded_batches_across_restart(
    stocked, tmp_path
):
    payloads = [
        news_payload("a", tag="New"),
        news_payload("old", tag="Skipped"),
        "not json",
    ]
    payloads += [
        news_payload("a", tag="Late"),
        news_payload("b", tag=""),
        news_payload("c"),
    ]
    topic = FolderTopic(
        write_landing_file(tmp_path / "topic", MESSAGES, messages(payloads))
    )

    with raises_injected_failure():
        load_news(
            topic, FailingWarehouse(stocked, NEWS_FACT.name), messages_per_batch=1
        )
    assert read_added_articles(stocked).count() == 1
    load_news(topic, stocked, messages_per_batch=1)

    inserted_rows = collect_rows(read_added_articles(stocked).orderBy("url"))
    assert [(row["url"], row["tag_id"]) for row in inserted_rows] == [
        (link("a"), 6),
        (link("b"), None),
        (link("c"), 1),
    ]
    assert len({row["news_id"] for row in inserted_rows if row["news_id"] > 8}) == 3
    assert dict(stocked.read(TAG_DIM).collect()) == {1: "AAA", 2: None, 6: "New"}
    quarantined_df = stocked.read(quarantine.BAD_NEWS_MESSAGES).select(
        "reason", "payload"
    )
    assert quarantined_df.collect() == [("bad_json", "not json")]


def test_end_to_end_job_skips_existing_and_overlong_articles(spark, exports):
    assert [
        tuple(row.values())
        for row in collect_rows(news_end_to_end_job(spark, exports).orderBy("url"))
    ] == [
        (link("a"), "Title", pytest.approx(GOOD), at(2.5), "New", True),
        (link("b"), "Title", 0, at(2.5), "AAA", False),
    ]


def test_rescoring_uses_latest_successfully_fetched_page(spark, exports):
    assert news_rescore_merge(spark, exports).collect() == [
        (7, 4, 0.25, pytest.approx(BAD))
    ]


def test_rescoring_updates_only_scores_and_is_idempotent(spark, stocked):
    target_row, unaffected_row = collect_rows(
        stocked.read(NEWS_FACT).orderBy("news_id")
    )
    for _ in range(2):
        rescore_articles(
            stocked,
            create_df(spark, ARTICLE_PAGES, PAGES),
            create_df(spark, SENTIMENT_LEXICON, LEXICON_ROWS),
        )
    assert collect_rows(stocked.read(NEWS_FACT).orderBy("news_id")) == [
        target_row | {"sentiment_score": pytest.approx(BAD)},
        unaffected_row,
    ]
    assert stocked.table(NEWS_FACT).version() == 1


def test_dimension_upsert_assigns_increasing_ids_above_max_in_use(spark, exports):
    assert sorted(dimension_upsert(spark, exports).collect()) == [
        ("interval", "1h", 1, None, 1),
        ("symbol", "AAAUSD", 3, 3, 2),
        ("symbol", "B", 5, None, 3),
        ("symbol", "Z", 4, None, 1),
        ("tag", "AAA", 1, 1, None),
        ("tag", "New", 6, None, 2),
    ]


def test_rejections_are_counted_by_source_unit_and_reason(spark, exports):
    assert sorted(
        rejection_reasons_daily(spark, exports).drop("arrival_date").collect()
    ) == [
        ("feeds", "fetch", "bad_feed", 1, 1 / 2),
        ("prices", "message", "bad_symbol", 1, 1 / 5),
        ("responses", "entry", "bad_element", 1, 1 / 4),
    ]


def test_rejection_count_deduplicates_redeliveries_and_matches_quarantine(
    spark, warehouse, tmp_path
):
    exports = write_input_tables(
        tmp_path / "twice",
        news_messages=messages(["not json", news_payload()]) + messages(["not json"]),
    )
    load_news(FolderTopic(f"{exports}/news_messages.parquet"), warehouse)
    (row,) = rejection_reasons_daily(spark, exports).collect()
    assert (row["records"], row["day_share"]) == (
        warehouse.read(quarantine.BAD_NEWS_MESSAGES).count(),
        0.5,
    )


def test_link_rules_apply_per_feed_and_opinion_pages_take_precedence(spark, tmp_path):
    def build_feed(*sites):
        return feed(*(item("a").replace(f"https://{HOST}", site) for site in sites))

    sites = [
        "https://wire.example.promo.test",
        "http://wire.example",
        "http://a-post.example",
        f"https://{HOST}",
    ]
    hosts = ["wire.example", "a-post.example", HOST]
    document = build_feed(*sites, f"http://{HOST}")
    exports = write_input_tables(
        tmp_path,
        feed_snapshots=[
            (snapshot_id, host, START, 200, document)
            for snapshot_id, host in enumerate(hosts)
        ],
        article_pages=[
            page(1, "a", "<p>good</p>"),
            (2, "http://a-post.example/a", START, 500, "<p>good</p>"),
        ],
        opinion_pages=[page(5, "a", "<p>bad</p>"), page(6, "a", "<p>good</p>")],
        full_lexicon=LEXICON_ROWS,
    )
    scores_by_url = dict(
        news_full_rules_job(spark, exports).select("url", "sentiment_score").collect()
    )
    assert scores_by_url == pytest.approx(
        {f"{sites[0]}/a": 0, "http://a-post.example/a": GOOD, link("a"): BAD}
    )
    page_scores = (
        article_sentiment_full_rules(spark, exports)
        .select("edition", "page_id", "score")
        .collect()
    )
    assert sorted(page_scores) == [
        ("article", 1, GOOD),
        ("article", 2, GOOD),
        ("opinion", 5, BAD),
        ("opinion", 6, GOOD),
    ]


def test_tags_differing_in_case_accents_or_unicode_form_are_merged(spark, tmp_path):
    tag_names = ["Café", unicodedata.normalize("NFD", "CAFÉ"), "cafe", "cafe ", None]
    news_rows = [
        (news_id, "", link(news_id), 0.0, START, None, tag_id)
        for news_id, tag_id in enumerate([2, 2, 3, 4, None, 9])
    ]
    variants_df = tag_variant_merge(
        spark,
        write_input_tables(
            tmp_path, tag_dim=list(enumerate(tag_names, 1)), news_fact=news_rows
        ),
    )
    actual = variants_df.select(
        "tag_id", "canonical_name", "article_count", "group_article_count"
    ).collect()
    assert Counter(actual) == Counter(
        [(1, "Café", 0, 3), (2, "Café", 2, 3), (3, "Café", 1, 3), (4, "cafe ", 1, 1)]
    )
