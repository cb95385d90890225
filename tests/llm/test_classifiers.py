import random
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    random_text,
    with_conflicting_columns,
)
from wickwire.llm import languages
from wickwire.llm.languages import fit_languages, with_language
from wickwire.llm.ngrams import hashed_ngrams
from wickwire.llm.queries import language_id, read_table, toxicity
from wickwire.llm.toxicity import (
    _compute_ngram_weights,
    fit_toxicity,
    log_count_ratios,
    with_toxicity,
)
from wickwire.llm.training import sample_per_label

# Synthetic stand-in for a toxic word.
TOXIC_WORD = "zqwxyz"


def feature_sets(texts, lengths, bits):
    row_indices, hashes_by_length = hashed_ngrams(pa.array(texts), lengths, bits)
    features = np.array(list(hashes_by_length))
    return [
        set(features[:, row_indices == row].ravel().tolist()) - {2**bits}
        for row in range(len(texts))
    ]


def random_language_text(language, seed, num_words):
    rng = random.Random(seed)
    syllables = {
        "ka": ["ka", "mo", "ti", "ru"],
        "st": ["str", "ung", "ach", "ti"],
        "жу": ["жу", "да", "мо"],
    }[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)


def test_each_distinct_ngram_is_a_feature_and_none_spans_two_texts():
    texts = ["abab", "", "ABAB", "é😀\nx", "b"]
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts]
    ngrams = [
        {text[i : i + n] for n in range(2, 6) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    actual = feature_sets(texts, range(2, 6), 30)
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in ngrams] for b in ngrams
    ]


def test_sample_is_capped_per_label_and_keeps_all_rare_label_rows(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "string(id) as text", "if(id < 7, 'rare', 'hot') as label"
    )
    _, sizes = sample_per_label(
        docs.union(docs), docs.union(docs).select("doc_id", "label"), per_label=20
    )
    assert sizes == {"hot": 20, "rare": 7}


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    langs = ["ka", "st", "жу"]
    rows = [
        (seed, random_language_text(langs[seed % 3], seed, 6), langs[seed % 3])
        for seed in range(30)
    ]
    test_texts = [random_language_text(lang, 99, 5) for lang in langs]
    model = fit_languages(create_labelled_df(spark, rows), ridge=0.01)

    features = feature_sets(
        [text for _, text, _ in rows] + test_texts,
        languages.NGRAM_LENGTHS,
        languages.FEATURE_BITS,
    )
    kernel = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in features[:30]]
            for a in features
        ]
    )
    expected_scores = kernel[30:] @ np.linalg.solve(
        kernel[:30] + 0.3 * np.eye(30), np.eye(3)[np.arange(30) % 3]
    )
    predicted = model.predict(pa.array(test_texts))
    assert predicted.field("language").to_pylist() == langs
    assert predicted.field("score").to_pylist() == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-3
    )


def test_language_id_handles_edge_case_rows(spark):
    rows = [
        (seed, random_language_text(lang, seed, 30), lang)
        for seed, lang in enumerate(["ka", "st"] * 20)
    ]
    noise = [
        (None, "ka", "xx"),
        (50, None, "xx"),
        (51, "123", "xx"),
        (52, "ka", None),
        rows[0],
        (53, *rows[0][1:]),
    ]
    model = fit_languages(
        with_conflicting_columns(create_labelled_df(spark, rows + noise)), landmarks=10
    )
    assert model.languages == ["ka", "st"]
    test_rows = [
        (None, "kamo tiru"),
        (1, random_language_text("st", 1, 100_000)),
        (2, None),
        (2, None),
        (3, ""),
        (4, "12 ?! 😀"),
    ]
    docs = with_conflicting_columns(
        documents(spark, test_rows), "lang_pred", "lang_score"
    )
    actual = with_language(docs, model).collect()
    assert [row.lang_pred for row in actual] == ["ka", "st", "und", "und", "und", "und"]
    assert [0 < row.lang_score <= 1 for row in actual] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert with_language(docs.limit(0), model).collect() == []


def test_language_is_undetermined_without_training_examples(spark):
    predictions_df = with_language(
        documents(spark, ["text"]), fit_languages(create_labelled_df(spark, []))
    )
    assert predictions_df.select("lang_pred", "lang_score").collect() == [("und", 0.0)]


def test_language_id_accuracy_on_held_out_documents(spark, small):
    predictions_df = (
        language_id(spark, small)
        .filter("held_out")
        .join(read_table(spark, small, "documents"), "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


@pytest.mark.parametrize(
    ("doubt", "sure", "unsure"), [(0, log(9), log(2)), (2, log(9) - 0.021, 0)]
)
def test_log_count_ratios_shrink_with_their_uncertainty(spark, doubt, sure, unsure):
    counts = spark.createDataFrame(
        [(0, 10_000, 90_000), (1, 90_000, 10_000), (2, 0, 1)],
        ["hash", "clean", "toxic"],
    )
    ratios = [row.ratio for row in sorted(log_count_ratios(counts, doubt).collect())]
    assert ratios == pytest.approx([sure, -sure, unsure], abs=1e-3)


def test_ngram_weight_saturates_with_term_frequency():
    texts = ["abcd", "", "abc abc ABC ab", "no " * 5000]
    row_indices, _, weights = _compute_ngram_weights(pa.array(texts))
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        counts = Counter(
            text[i : i + n] for n in range(3, 8) for i in range(len(text) - n + 1)
        )
        expected = sorted(5 * count / (count + 4) for count in counts.values())
        assert sorted(weights[row_indices == row]) == pytest.approx(
            expected, abs=1 / 32
        )


def test_training_texts_without_ngrams_give_neutral_scores(spark):
    docs = documents(spark, ["", ""])
    model = fit_toxicity(
        docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    )
    assert collect_ordered_by_id(with_toxicity(docs, model), "toxicity") == [0.5, 0.5]


def test_detects_single_toxic_word_in_short_text_and_at_end_of_long_text(spark):
    texts = [
        f"{random_text(seed, 30)} {TOXIC_WORD if seed % 4 == 0 else 'so'} {random_text(seed + 500, 10)}"
        for seed in range(400)
    ]
    label_rows = [
        *((seed, int(seed % 4 == 0)) for seed in range(400)),
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (999, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, toxic int"), "text"
    )
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]), "toxic"),
        labels,
    )
    long_text = random_text(1000, 100_000)
    test_rows = [
        (None, f"You {TOXIC_WORD.upper()}!"),
        (1, f"{long_text} {TOXIC_WORD}"),
        (2, long_text),
        (3, None),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, test_rows), "toxicity")
    scores = [row.toxicity for row in with_toxicity(docs, model).collect()]
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[3:])) == 1
    assert with_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.0), ([(0, 1)], 1.0), ([(0, 1), (1, 0)], 0.5)]
)
def test_too_few_labels_give_a_constant_score(spark, marks, score):
    docs = documents(spark, ["one text", "another"])
    model = fit_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
    assert collect_ordered_by_id(with_toxicity(docs, model), "toxicity") == [
        score,
        score,
    ]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, medium):
    predictions_df = (
        toxicity(spark, medium)
        .filter("held_out")
        .join(read_table(spark, medium, "labels"), "doc_id")
    )
    flag_rate_by_label = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.01
