import random
from itertools import accumulate

import pytest

from tests.llm.corpora import (
    documents,
    collect_ordered_by_id,
    random_text,
    with_conflicting_columns,
)
from wickwire.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from wickwire.llm.line_suffixes import common_prefix_lengths, sort_suffixes


def shared_lines(first, second):
    return next(
        (n for n, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


def brute_force_runs(texts, min_bytes):
    seen_suffixes, run_starts = [], {}
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        offsets = list(
            accumulate((len(line.encode()) + 1 for line in lines), initial=0)
        )
        for index in range(len(lines)):
            match_length = max(
                (shared_lines(lines[index:], suffix) for suffix in seen_suffixes),
                default=0,
            )
            if offsets[index + match_length] - offsets[index] > min_bytes:
                run_starts.setdefault(
                    (doc_id, offsets[index + match_length]), offsets[index]
                )
            seen_suffixes.append(lines[index:])
    return {(doc_id, start, stop) for (doc_id, stop), start in run_starts.items()}


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(1)
    lines = ["", "a", "größer", "a longer line"]
    texts = [
        "\n".join(
            rng.choice(lines) if rng.random() < 0.93 else str(rng.random())
            for _ in range(length)
        )
        for length in rng.choices(range(1, 25), k=60)
    ]
    runs_df = find_repeated_runs(
        documents(spark, texts), min_bytes=12, block_bits=3
    ).select("doc_id", "start", "stop")
    assert set(runs_df.collect()) == brute_force_runs(texts, 12)


def test_finds_all_non_blank_runs_by_default(spark):
    rng = random.Random(2)
    lines = ["", "", " \t", "\u3000", "a", "größer"]
    texts = [
        "\n".join(
            rng.choice(lines) if rng.random() < 0.8 else str(rng.random())
            for _ in range(length)
        )
        for length in rng.choices(range(1, 15), k=60)
    ]
    runs = brute_force_runs(texts, 0)
    expected = {
        (doc, start, stop)
        for doc, start, stop in runs
        if texts[doc].encode()[start:stop].decode().strip()
    }
    assert (
        set(
            find_repeated_runs(documents(spark, texts))
            .select("doc_id", "start", "stop")
            .collect()
        )
        == expected
    )


def test_short_boilerplate_line_is_kept_only_in_first_document(spark):
    texts = [
        f"top {number}\nAll rights reserved.\nmiddle {number}\n\nend {number}"
        for number in range(200)
    ]
    actual = collect_ordered_by_id(
        remove_repeated_runs(documents(spark, [*texts, "x", "x"])), "text"
    )
    assert actual == [
        texts[0],
        *(text.replace("All rights reserved.\n", "") for text in texts[1:]),
        "x",
        "",
    ]


def test_suffix_ranks_and_common_prefix_lengths_match_brute_force(spark):
    sequences = [(2, 1, 3, 1, 3, 1), (1, 3, 1, 2), (1, 3, 1), (3, 3)]
    rows = [
        (doc, pos, len(lines), 1, line)
        for doc, lines in enumerate(sequences)
        for pos, line in enumerate(lines)
    ]
    suffix_array = sort_suffixes(
        spark.createDataFrame(rows, ["sequence", "start", "stop", "size", "line_id"])
    )
    expected = sorted({lines[pos:] for lines in sequences for pos in range(len(lines))})
    assert all(
        expected[row.rank - 1] == sequences[row.sequence][row.start :]
        for row in suffix_array.suffixes.collect()
    )
    lcp_df = common_prefix_lengths(
        spark.range(2, len(expected) + 1).toDF("rank"), suffix_array.names
    )
    assert [row.shared for row in sorted(lcp_df.collect())] == list(
        map(shared_lines, expected, expected[1:])
    )


PASSAGE = f"{random_text(1, 12)}\né {random_text(2, 12)}"
LONG_TEXT = "\n".join(random_text(seed, 3) for seed in range(100, 20_100))
CASES = {
    "first copy": ((1, f"one\n{PASSAGE}\nend"), f"one\n{PASSAGE}\nend"),
    "first copy, row repeated": ((1, f"one\n{PASSAGE}\nend"), f"one\n{PASSAGE}\nend"),
    "middle": ((2, f"twö\n{PASSAGE}\nlast"), "twö\nlast"),
    "start and end": ((3, f"{PASSAGE}\nthree\n{PASSAGE}"), "three"),
    "whole text": ((4, PASSAGE), ""),
    "short repeat": ((5, "one\nfive\n"), "five\n"),
    "same id, other text": ((5, f"other\n{PASSAGE}\n"), "other\n"),
    "no id": ((None, PASSAGE), PASSAGE),
    "null": ((6, None), None),
    "empty": ((7, ""), ""),
    "one line over and over": ((8, "\n".join(["again"] * 40)), "again"),
    "long": ((9, LONG_TEXT), LONG_TEXT),
    "long copy": ((10, f"{LONG_TEXT}\nten"), "ten"),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    docs = with_conflicting_columns(
        documents(spark, [row for row, _ in CASES.values()]), "removed_runs", "stop"
    )
    return remove_repeated_runs(docs.selectExpr("*", "text as before")).collect()


@pytest.mark.parametrize("case", CASES)
def test_removes_duplicates_after_first_occurrence(cleaned, case):
    input_row, expected = CASES[case]
    actual = [row for row in cleaned if (row.doc_id, row.before) == input_row]
    assert len(actual) == [case_input for case_input, _ in CASES.values()].count(
        input_row
    )
    assert all(
        (row.text, row.start, row["a.b"]) == (expected, "mine", "mine")
        for row in actual
    )
    assert all(bool(row.removed_runs) == (expected != input_row[1]) for row in actual)


def test_empty_input(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
