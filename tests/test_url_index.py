import pytest
from pyspark.sql.functions import col, xxhash64

from tests.building import (
    FailingWarehouse,
    damaged,
    write_landing_file,
    link,
    messages,
    news_payload,
    raises_injected_failure,
)
from wickwire.plans.news_load import load_news
from wickwire.plans.news_publish import PUBLISHED_INDEX, PUBLISHED_URLS
from wickwire.plans.upkeep import compact_warehouse
from wickwire.sources import url_index
from wickwire.sources.schemas import MESSAGES, NEWS_FACT
from wickwire.sources.topics import FolderTopic
from wickwire.sources.url_index import MOST_PROBES, filter_by_hashes

# Parquet's default row count limit per page.
PAGE_ROWS = 20_000


def create_urls_df(spark, *range_args):
    return spark.range(*range_args, numPartitions=2).select(
        col("id").cast("string").alias("url")
    )


def find_indexed_ids(warehouse, lookup_df, before=None):
    return {
        int(url)
        for (url,) in PUBLISHED_INDEX.find(warehouse, lookup_df, before).collect()
    }


def test_hash_lookup_scans_at_most_one_page_per_url(spark, warehouse):
    warehouse.table(PUBLISHED_URLS).append(create_urls_df(spark, 30 * PAGE_ROWS))
    PUBLISHED_INDEX.catch_up(warehouse)
    hashes = [
        value for (value,) in create_urls_df(spark, 3).select(xxhash64("url")).collect()
    ]
    matched_df = filter_by_hashes(warehouse.read(PUBLISHED_INDEX.layout), hashes)
    assert sorted(row.url for row in matched_df.collect()) == ["0", "1", "2"]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 3 * PAGE_ROWS


@pytest.mark.parametrize("count", [0, MOST_PROBES, MOST_PROBES + 1])
def test_lookup_finds_indexed_urls_for_any_batch_size(spark, warehouse, count):
    warehouse.table(PUBLISHED_URLS).append(create_urls_df(spark, 0, 1_000, 2))
    assert find_indexed_ids(warehouse, create_urls_df(spark, count)) == set(
        range(0, count, 2)
    )


@pytest.mark.parametrize("slack", [0, 16])
def test_new_writes_are_visible_except_to_their_own_replayed_batch(
    spark, warehouse, monkeypatch, slack
):
    monkeypatch.setattr(url_index, "MOST_UNINDEXED_WRITES", slack)
    table = warehouse.table(PUBLISHED_URLS)
    lookup_df = create_urls_df(spark, 5)
    table.append(create_urls_df(spark, 1), "b0")
    with raises_injected_failure():
        find_indexed_ids(FailingWarehouse(warehouse), lookup_df)
    table.append(create_urls_df(spark, 1, 2), "b1")
    assert find_indexed_ids(warehouse, lookup_df, before="b1") == {0}
    assert find_indexed_ids(warehouse, lookup_df, before="b2") == {0, 1}
    table.append(create_urls_df(spark, 2, 3), "b2")
    compact_warehouse(warehouse)
    with damaged(warehouse, "published_urls/*/*.parquet"):
        assert find_indexed_ids(warehouse, lookup_df) == {0, 1, 2}


def test_load_news_deduplicates_old_url_without_scanning_its_partition(
    warehouse, tmp_path
):
    def load_batch(first_id, *payloads):
        load_news(
            FolderTopic(
                write_landing_file(
                    tmp_path / "topic", MESSAGES, messages(payloads, first_id)
                )
            ),
            warehouse,
        )

    load_batch(1, news_payload("old", created_date="2020-01-01 00:00:00+00:00"))
    load_batch(2, news_payload("recent"))
    with damaged(warehouse, "news_fact/*/month=202001/*.parquet"):
        load_batch(3, news_payload("old"), news_payload("recent"), news_payload("new"))
    assert sorted(row.url for row in warehouse.read(NEWS_FACT).collect()) == [
        *map(link, ["new", "old", "recent"])
    ]
