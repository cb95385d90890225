import json
from pathlib import Path

import pytest

from tests.building import (
    LEXICON_ROWS,
    feed,
    item,
    write_landing_file,
    link,
    page,
    snapshot,
)
from wickwire.plans import page_files
from wickwire.plans.news_publish import NewsSources, publish_news
from wickwire.plans.page_files import PAGE_FILES, read_candidate_pages
from wickwire.sources.schemas import ARTICLE_PAGES, FEED_SNAPSHOTS, SENTIMENT_LEXICON
from wickwire.sources.topics import FolderTopic


@pytest.mark.parametrize(("most_files", "page_ids"), [(2, [1, 2]), (1, [1, 2, 3])])
def test_candidates_include_all_pages_for_url_regardless_of_file_limit(
    spark, warehouse, tmp_path, monkeypatch, most_files, page_ids
):
    monkeypatch.setattr(page_files, "MOST_NAMED_FILES", most_files)
    for page_id, name in [(2, "a"), (1, "a"), (3, "b")]:
        pages_dir = write_landing_file(
            tmp_path / "pages", ARTICLE_PAGES, [page(page_id, name, "")]
        )
    urls_df = spark.sql("SELECT :url AS url", {"url": link("a")})
    assert (
        sorted(
            row.page_id
            for row in read_candidate_pages(
                warehouse, PAGE_FILES, pages_dir, urls_df
            ).collect()
        )
        == page_ids
    )


def test_later_publisher_batches_skip_unrelated_page_files(spark, warehouse, tmp_path):
    feeds_dir = tmp_path / "feeds"
    pages_dir = tmp_path / "landed pages"
    topic = FolderTopic(str(tmp_path / "topic"))
    sources = NewsSources(
        str(feeds_dir),
        str(pages_dir),
        write_landing_file(tmp_path / "lexicon", SENTIMENT_LEXICON, LEXICON_ROWS),
    )

    def publish_snapshot(snapshot_id, *names):
        write_landing_file(
            feeds_dir, FEED_SNAPSHOTS, [snapshot(snapshot_id, feed(*map(item, names)))]
        )
        publish_news(sources, topic, warehouse, None)

    for page_id, name in enumerate(["old", "waiting", "deleted"], 10):
        write_landing_file(
            pages_dir, ARTICLE_PAGES, [page(page_id, name, f"<p>{name}</p>")]
        )
    publish_snapshot(1, "old")
    publish_snapshot(2, "unfetched")
    write_landing_file(pages_dir, ARTICLE_PAGES, [page(1, "late", "<p>late</p>")])
    Path(pages_dir, "0.parquet").write_text("damaged on purpose for the test")
    Path(pages_dir, "2.parquet").unlink()
    publish_snapshot(3, "waiting", "late", "deleted")

    published = [json.loads(row.payload) for row in topic.read(spark).collect()]
    expected_contents = {
        "old": "old",
        "unfetched": "",
        "waiting": "waiting",
        "late": "late",
        "deleted": "",
    }
    assert sorted(
        (message["url"], message["content"]) for message in published
    ) == sorted((link(name), content) for name, content in expected_contents.items())
