import math
from decimal import Decimal

import pytest

from tests.building import LEXICON_ROWS, create_df, create_df_from_columns
from wickwire.operators.sentiment import score_in_context, score_words
from wickwire.operators.sentiment_rules import score_with_all_rules
from wickwire.sources.schemas import SENTIMENT_LEXICON

# Text -> expected valence sum, computed by hand from the test lexicon.
WORD_LEVEL_SCORES = {
    None: 0,
    "": 0,
    "vague words": 0,
    "Good, GOOD; bad": 1.5,
    "not good": 2,
    "good2bad goodness": -0.5,
    "word " * 20_000 + "bad": -2.5,
}
CONTEXT_SCORES = {
    None: 0,
    "but": 0,
    "not good": 2 * -0.74,
    "not. One, two good": 2 * -0.74,
    "not one two three good": 2,
    "very bad": -2.5 - 0.293,
    "slightly more good": 2 - 0.293 * 0.95,
    "not very good": (2 + 0.293) * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "good but bad but good": 2 * 0.5 + (-2.5 + 2) * 1.5,
    "word " * 20_000 + "not bad": -2.5 * -0.74,
}
ALL_RULES_SCORES = CONTEXT_SCORES | {
    "it is GOOD": 2 + 0.733,
    "IT IS GOOD": 2,
    "VERY bad": -2.5 - 0.293 - 0.733,
    "good!!": 2 + 2 * 0.292,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "good?": 2,
    "good???": 2 + 3 * 0.18,
    "nothing!!!": 0,
    "it isn’t good": 2 * -0.74,
    "it isnt good": 2 * -0.74,
    "never so good": 2 * 1.5,
    "least good": 2 * -0.74,
    "at least good": 2,
    "kind": 2.4,
    "kind of good": 2 - 0.293,
    "a bad ass coin": 1.5,
    "a kiss of death": -1.5,
    "up :) see https://x": 2.0,
    "shant be good": 2 * -0.74,
    "oughtnt be good": 2 * -0.74,
    "well :-d and\N{NO-BREAK SPACE}=), then": 2.4 + 1.6,
    "a (sell-off).": -0.5,
    "crash helmet on": 3.5,
    "crash helmet off": -0.4,
    "not half good": 1.6 + 2,
    "just about good": 2 - 0.293,
    "x" + "-" * 50_000 + "x good": 2,
}
PHRASES_AND_EMOTICONS = [
    (":-d", "term", Decimal("2.4")),
    ("=)", "term", Decimal("1.6")),
    ("sell-off", "term", Decimal("-0.5")),
    ("crash helmet", "idiom", Decimal("3.5")),
    ("crash helmet off", "idiom", Decimal("-0.4")),
    ("not half", "idiom", Decimal("1.6")),
    ("just about", "damper", None),
]


@pytest.mark.parametrize(
    ("scorer", "sums"),
    [
        (score_words, WORD_LEVEL_SCORES),
        (score_in_context, CONTEXT_SCORES),
        (score_with_all_rules, ALL_RULES_SCORES),
    ],
)
def test_scores_match_normalized_valence_sums(spark, scorer, sums):
    texts_df = create_df_from_columns(
        spark, enumerate(sums), text_no="int", content="string"
    )
    lexicon_df = create_df(
        spark, SENTIMENT_LEXICON, LEXICON_ROWS + PHRASES_AND_EMOTICONS
    )
    scored_rows = scorer(texts_df, ["text_no"], lexicon_df).orderBy("text_no").collect()
    expected = {
        text: round(total / math.sqrt(total**2 + 15), 4) for text, total in sums.items()
    }
    assert dict(zip(sums, (row["score"] for row in scored_rows))) == pytest.approx(
        expected
    )


def test_sentiment_shares_sum_to_one(spark):
    texts_df = create_df_from_columns(
        spark, [(1, "one good and one bad day")], text_no="int", content="string"
    )
    row = score_with_all_rules(
        texts_df, ["text_no"], create_df(spark, SENTIMENT_LEXICON, LEXICON_ROWS)
    ).first()
    assert (row["token_count"], row["hits"]) == (6, 2)
    shares = row["positive_share"], row["negative_share"], row["neutral_share"]
    assert shares == pytest.approx((3 / 10.5, 3.5 / 10.5, 4 / 10.5), abs=1e-3)
