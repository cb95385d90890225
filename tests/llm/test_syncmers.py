import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    random_text,
    with_conflicting_columns,
)
from wickwire.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    jaccard_similarity,
    find_shared_passages,
    with_fingerprints,
)


def spark_hash(*values):
    state = 42
    for value in values:
        content = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxh64_intdigest(content, state)
    return state - 2**64 * (state >> 63)


def reference_anchors(symbols, k, s):
    hashes = [spark_hash(symbol) for symbol in symbols]
    anchors = []
    for start in range(len(hashes) - k + 1):
        smer_hashes = [
            spark_hash(*hashes[pos : pos + s])
            for pos in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((start, spark_hash(*hashes[start : start + k])))
    return anchors or [(0, spark_hash(*hashes))] * bool(hashes)


@pytest.mark.parametrize(
    ("scheme", "split"),
    [(Syncmers(), str.split), (Syncmers(12, 5, CHARACTER_PATTERN), list)],
)
def test_anchors_match_reference_implementation(spark, scheme, split):
    texts = [
        None,
        "",
        "so " * 20,
        "naïve\tcafé\n😀",
        *(random_text(num_words, num_words) for num_words in [*range(1, 30), 1000]),
    ]
    anchors = collect_ordered_by_id(
        documents(spark, texts).withColumn("anchors", scheme.anchors(col("text"))),
        "anchors",
    )
    assert anchors == [
        reference_anchors(split(text or ""), scheme.k, scheme.s) for text in texts
    ]
    positions = [anchor.position for anchor in anchors[-1]]
    assert max(b - a for a, b in zip(positions, positions[1:])) <= scheme.k - scheme.s


def test_jaccard_similarity_reflects_text_overlap(spark):
    shared_text = random_text(1, 2000)
    long_text = random_text(2, 200_000)
    cases = [
        (long_text, long_text, 1.0),
        (
            f"{shared_text} {random_text(3, 2000)}",
            f"{random_text(4, 2000)} {shared_text}",
            pytest.approx(1 / 3, abs=0.03),
        ),
        (shared_text, random_text(5, 2000), 0.0),
        (None, "", 1.0),
        (None, "word", 0.0),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    actual = df.select(
        jaccard_similarity(Syncmers().fingerprint(df.a), Syncmers().fingerprint(df.b))
    ).collect()
    assert [row[0] for row in actual] == [case[2] for case in cases]


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    similarity_df = df.select(
        jaccard_similarity(Syncmers().fingerprint(df.a), Syncmers().fingerprint(df.b))
    )
    return [row[0] for row in similarity_df.collect()]


def test_short_texts_sharing_either_half_are_more_similar_than_unrelated_texts(spark):
    pairs = []
    for num_words in range(3, 70):
        text = random_text(num_words, num_words).ljust(14, "x")
        other = random_text(100 + num_words, num_words)
        half = len(text) // 2
        pairs += [
            (text, text[:-half] + other[:half]),
            (text, other[:half] + text[half:]),
            (text, other),
        ]
    scores = compute_similarities(spark, pairs)
    assert all(
        min(prefix, suffix) > unrelated
        for prefix, suffix, unrelated in zip(scores[::3], scores[1::3], scores[2::3])
    )


def test_appending_one_word_keeps_similarity_high_at_every_length(spark):
    assert (
        min(
            compute_similarities(
                spark,
                [
                    (random_text(1, num_words), random_text(1, num_words + 1))
                    for num_words in range(5, 70)
                ],
            )
        )
        > 0.6
    )


def test_edge_case_fingerprints_are_deterministic_and_use_no_python_udfs(spark):
    rows = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (1, 1, None)]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    fingerprinted_df = with_fingerprints(docs)
    actual = fingerprinted_df.collect()
    assert len(actual) == len(rows) and len(
        {(row.text, row.fingerprint) for row in actual}
    ) == len(EDGE_CASE_TEXTS)
    assert all(
        (row.fingerprint == "") == (not (row.text or "").strip()) for row in actual
    )
    assert (
        "Python" not in fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert with_fingerprints(docs.limit(0)).collect() == []


def test_shared_passage_is_attributed_to_first_document(spark):
    passage = random_text(1, 60)
    copy_row = (3, f"{random_text(3, 30)} {passage}")
    rows = [
        (1, f"{random_text(2, 100)} {passage} end"),
        (2, random_text(4, 100)),
        copy_row,
        copy_row,
        (None, passage),
        (4, None),
    ]
    (actual,) = find_shared_passages(
        with_conflicting_columns(documents(spark, rows), "hash")
    ).collect()
    assert (actual.doc_id, actual.source_id, actual.source_start - actual.start) == (
        3,
        1,
        70,
    )
    assert 30 <= actual.start < 36 and 84 < actual.stop <= 90
    assert find_shared_passages(documents(spark, [])).collect() == []
