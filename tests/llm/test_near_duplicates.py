import random
from itertools import combinations

import pyarrow as pa

from tests.llm.corpora import documents, random_text, with_conflicting_columns
from wickwire.llm import near_duplicates
from wickwire.llm.lsh_forest import _scan_candidate_pairs, tree_count
from wickwire.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from wickwire.llm.prefix_filter import prefix_entries, remaining_candidates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def links(sets, percent):
    pairs = combinations(range(len(sets)), 2)
    return {
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }


def brute_force_groups(texts, percent):
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in links(shingle_sets, percent):
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["red", "green", "blue"])
    return " ".join(words)


def test_groups_match_brute_force(cramped_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 200)
    rng = random.Random(1)
    texts = [
        apply_random_edits(random_text(0, 150), rng, rng.randint(1, 4))
        for _ in range(300)
    ]
    texts += [
        apply_random_edits(random_text(seed, 120), rng, rng.randint(0, 3))
        for seed in range(1, 60)
        for _ in range(3)
    ]
    chain_words = random_text(99, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [random_text(100, 30)] * 200 + [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(documents(cramped_spark, texts), percent=85).drop(
        "text_hash"
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts, 85)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_text(1, 24).split()
    long_text = random_text(2, 200_000)
    expected = [
        (1, " ".join(words)),
        (3, " ".join(words[5:])),
        (4, long_text),
        (6, None),
        (7, ""),
        (None, long_text),
        (None, long_text),
    ]
    row_at_threshold = (2, " ".join(words[:20]))
    duplicates = [
        row_at_threshold,
        (1, " ".join(words)),
        (5, f"{long_text} the end"),
        (6, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*duplicates, *expected, (8, "one text"), (8, "another")]),
        "component_id",
    )
    deduplicated_df = remove_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and {
        row.text_hash for row in rows
    } == {"mine"}
    assert sorted(
        ((row.doc_id, row.text) for row in rows if row.doc_id != 8), key=str
    ) == sorted(expected, key=str)
    assert sum(row.doc_id == 8 for row in rows) == 1


def test_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).collect() == []


def test_prefix_filter_keeps_all_similar_pairs_across_groups(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(150)]
    shingles_df = spark.createDataFrame(
        enumerate(map(sorted, shingle_sets)), "doc_id long, shingles array<long>"
    )
    roots_df = spark.range(1, 50).selectExpr("id as node", "0L as root")
    candidates = set(
        remaining_candidates(prefix_entries(shingles_df, 80), roots_df).collect()
    )
    assert {(a, b) for a, b in links(shingle_sets, 80) if b >= 50} <= candidates
    assert all(high >= 50 for _, high in candidates)


def test_oversized_bucket_is_split_and_its_documents_flagged():
    roots = [0, 1, 1, 1, 2, 2, 2, 2, 3]
    digits = [0, 1, 2, 3, 1, 1, 2, 2, 0]
    columns = {
        "tree": [0] * 9,
        "root": roots,
        "rest": [d << 48 for d in digits],
        "doc_id": range(9),
        "size": [5] * 9,
    }
    pairs = set(
        zip(
            *_scan_candidate_pairs(pa.table(columns), 80, leaf_size=3)
            .to_pydict()
            .values()
        )
    )
    assert {(a, b) for a, b in pairs if a < b} == {
        (1, 2),
        (1, 3),
        (2, 3),
        (4, 5),
        (6, 7),
    }
    assert {a for a, b in pairs if a == b} == {0, 4, 5, 6, 7, 8}


def test_lower_thresholds_require_more_trees():
    assert [tree_count(percent, 1e-6) for percent in (100, 85, 80)] == [1, 19, 27]
