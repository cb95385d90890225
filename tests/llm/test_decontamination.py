import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wickwire.llm.decontamination import (
    longest_matches,
    remove_contaminated,
    with_contamination,
)
from wickwire.llm.shard_search import suffix_array


def create_benchmark_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def common_prefix_length(first, second):
    return next(
        (n for n, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


def all_matches(text, item):
    """Return `(length, item_start, start)` for every pair of word positions in the text and the benchmark item."""
    words = split_words(text)
    item_words = split_words(item)
    return [
        (common_prefix_length(words[i:], item_words[j:]), j, i)
        for i in range(len(words))
        for j in range(len(item_words))
    ]


def random_texts(rng, count, max_words):
    fragments = ["a ", "A,", "b\n", "é ", "b_"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    symbols = [*random.Random(alphabet).choices(range(alphabet), k=400), alphabet]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [300, 10_000])
def test_contamination_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    texts = [*random_texts(rng, 80, 40), *EDGE_CASE_TEXTS]
    items = [*random_texts(rng, 25, 14), "a a a a a a a a", None, "?!"]
    actual = with_contamination(
        documents(spark, texts), create_benchmark_df(spark, items), 5, block_bytes
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_hits = {
            (str(item_id), pos)
            for item_id, item in enumerate(items)
            for length, _, start in all_matches(row.text, item)
            if length >= min(5, len(split_words(item)))
            for pos in range(start, start + length)
        }
        assert (row.n_words, row.n_hit) == (
            len(split_words(row.text)),
            len({pos for _, pos in expected_hits}),
        )
        assert {
            (m.item_id, pos)
            for m in row.matches
            for pos in range(m.start, m.start + m.length)
        } == expected_hits
        for m in row.matches:
            item_suffix = split_words(items[int(m.item_id)])[m.item_start :]
            assert (
                common_prefix_length(split_words(row.text)[m.start :], item_suffix)
                >= m.length
            )


def test_longest_matches_agree_with_brute_force(spark):
    rng = random.Random(2)
    texts = random_texts(rng, 30, 30)
    items = [
        *random_texts(rng, 30, 14),
        texts[3],
        f"new {texts[5]} words",
        "unheard of",
        None,
    ]
    expected = set()
    for item_id, item in enumerate(items):
        matches = [
            (-n, j, doc_id, i)
            for doc_id, text in enumerate(texts)
            for n, j, i in all_matches(text, item)
            if n
        ]
        expected |= {
            (str(item_id), -n, *location) for n, *location in sorted(matches)[:1]
        }
    assert (
        set(
            longest_matches(
                documents(spark, texts), create_benchmark_df(spark, items), 400
            ).collect()
        )
        == expected
    )


def test_very_long_item_produces_single_match(spark):
    item = random_text(1, 200_000)
    (row,) = with_contamination(
        documents(spark, [f"Two words: {item} end"]), create_benchmark_df(spark, [item])
    ).collect()
    assert (row.n_words, row.n_hit, row.matches) == (
        200_003,
        200_000,
        [(2, 200_000, "0", 0)],
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    item = random_text(1, 12)
    nine_words = random_text(1, 9)
    clean_rows = [(2, nine_words), (2, nine_words), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, [(1, item.upper()), (None, item), *clean_rows]), "n_hit"
    )
    benchmark = with_conflicting_columns(
        create_benchmark_df(spark, [(None, item), (None, item)]), "doc_id"
    )
    decontaminated_df = remove_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in decontaminated_df.collect()] == clean_rows
    annotated_rows = with_contamination(docs, benchmark).collect()
    assert [(row.n_hit, row.matches) for row in annotated_rows] == [
        (12, [(0, 12, None, 0)])
    ] * 2 + [(0, [])] * 3


def test_empty_tables(spark):
    assert remove_contaminated(
        documents(spark, ["text"]), create_benchmark_df(spark, [])
    ).collect() == [(0, "text")]
    assert (
        with_contamination(
            documents(spark, []), create_benchmark_df(spark, ["text"])
        ).collect()
        == []
    )
    assert (
        longest_matches(
            documents(spark, [None]), create_benchmark_df(spark, [])
        ).collect()
        == []
    )
