import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    LEXICON_ROWS,
    element,
    write_input_tables,
    feed,
    item,
    messages,
    page,
    price_payload,
    response,
    snapshot,
)
from wickwire import cli
from wickwire.catalog import discover_queries


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a temporary directory of small input tables."""
    write_input_tables(
        tmp_path,
        kline_responses=[response(1, [element(0, "10"), element(1, "12")])],
        feed_snapshots=[snapshot(1, feed(item("a", more="<category>AAA</category>")))],
        article_pages=[page(1, "a", "<p>good</p>")],
        sentiment_lexicon=LEXICON_ROWS,
        price_messages=messages([price_payload(0, close="20")]),
    )
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()]
    )


def test_price_pipeline_end_to_end(run, tmp_path, capsys):
    run("setup --warehouse @/w")
    run(
        "publish-prices --responses @/kline_responses.parquet --topic @/topic --warehouse @/w --once"
    )
    run("refresh-prices --topic @/topic --warehouse @/w")
    run("follow --job quotes --prices @/topic --warehouse @/w")
    run("compact --warehouse @/w")
    assert "kline_fact/write=" in capsys.readouterr().out

    run("query --name market_snapshot --data @/w --output @/snapshot")
    run("show --table live_quotes --warehouse @/w")

    assert pq.read_table(
        tmp_path / "snapshot", columns=["symbol_name", "sma"]
    ).to_pylist() == [{"symbol_name": "AAAUSD", "sma": 11}]
    assert "AAAUSD" in capsys.readouterr().out


def test_news_pipeline_end_to_end(run, tmp_path):
    source_args = "--feeds @/feed_snapshots.parquet --pages @/article_pages.parquet --lexicon @/sentiment_lexicon.parquet"
    run("setup --warehouse @/w --exports @ --in-place")
    run(f"publish-news {source_args} --topic @/topic --warehouse @/w --once")
    run("load-news --topic @/topic --warehouse @/w --messages-per-batch 100")
    run("query --name news_view --data @/w --output @/view --file-format csv")
    assert "Title,0.4588,AAA" in "".join(
        path.read_text() for path in tmp_path.glob("view/*.csv")
    )


def test_restates_indicators_after_bar_revision(run, tmp_path):
    run("price-flow --responses @/kline_responses.parquet --warehouse @/w")
    run("record-indicators --warehouse @/w")
    run("merge-revisions --messages @/price_messages.parquet --warehouse @/w")
    run("restate-indicators --warehouse @/w --output @/corrections")
    corrections = pq.read_table(tmp_path / "corrections").to_pylist()
    assert {
        (row["old_value"], row["new_value"])
        for row in corrections
        if row["type_id"] == 1
    } == {(10, 20), (11, 16)}


def test_rebuilds_partitioned_history_from_topic_dump(run, tmp_path):
    run("dump-topic --messages @/price_messages.parquet --folder @/dump")
    run("rebuild-history --folder @/dump --warehouse @/w")
    assert (tmp_path / "w/bar_history/interval_name=1h/bar_date=2025-03-09").is_dir()


def test_publishers_poll_every_10_and_30_seconds_by_default():
    target_args = "--topic t --warehouse w"
    lines = [
        f"publish-prices --responses r {target_args}",
        f"publish-news --feeds f --pages p --lexicon l {target_args}",
    ]
    assert [cli.build_parser().parse_args(line.split()).period for line in lines] == [
        10,
        30,
    ]


@pytest.mark.parametrize(
    "line",
    [
        "load-prices",
        "query --name nothing --data @",
        "follow --job pairs --warehouse @/w",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_every_option_is_used():
    param_names = {
        name
        for command in cli.COMMANDS
        for name in inspect.signature(command).parameters
    }
    assert param_names - {"spark"} == set(cli.OPTIONS)


def test_readme_lists_every_query_and_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    names = [
        *discover_queries(),
        *(command.__name__.replace("_", "-") for command in cli.COMMANDS),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []
