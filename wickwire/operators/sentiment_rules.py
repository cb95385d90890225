"""Sentiment scoring with the complete VADER rule set.

In addition to negation, boosting and contrast, this handles all-caps words, exclamation and question marks,
contractions, emoticons, hedging phrases and idioms. Every token is exploded together with its neighbours, so that
each rule is a plain column expression. A lexicon phrase is treated as a single token.
The constants and phrases follow Hutto and Gilbert (2014).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    signum,
    size,
    split,
    transform,
    try_divide,
    when,
)

from wickwire.functions.columns import count_if, evaluate_once, let, alias_columns
from wickwire.operators.sentiment import (
    CONTRAST_WORD,
    NEGATION_FACTOR,
    DISTANCE_WEIGHTS,
    booster_increment,
    contrast_weight,
    shift_array,
    normalize_score,
    with_neighbour_kinds,
)
from wickwire.scratch import materialize

ALL_CAPS_INCREMENT = 0.733
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_INCREMENT = 0.18
MAX_QUESTION_EMPHASIS = 0.96

# "Never so good" intensifies a term instead of negating it. Keyed by the distance from "never" to the term.
NEVER_SO_FACTORS = {2: 1.5, 3: 1.25}

# Phrases that weaken the term after them.
HEDGES = ["kind of", "sort of", "just enough"]

# Phrases whose valence replaces that of their words.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "yeah right": -2.0,
}

# Valences of common emoticons, for lexicons that lack them.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 1.3,
    ":d": 2.3,
    ";)": 0.9,
    "<3": 1.9,
    ":(": -1.9,
    ":-(": -1.5,
    ":'(": -2.2,
    ":/": -1.4,
}

# Negative contractions written without an apostrophe. Those with one are detected by their "n't" suffix.
BARE_CONTRACTIONS = (
    "aint arent cannot cant couldnt darent didnt doesnt dont hadnt hasnt havent isnt mightnt mustnt neednt oughtnt "
    "shant shouldnt wasnt werent wont wouldnt"
).split()

# Capped because a lexicon's phrases and emoticons are inlined into the query's expressions.
MAX_SPECIAL_ENTRIES = 50_000

_EDGE_PUNCTUATION = r"\A[^\p{L}\p{N}]++|(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++\z"
_SENTENCE_PUNCTUATION = r"\A[\"“]++|(?<![.,!?\"”])[.,!?\"”]++\z"


def score_with_all_rules(
    texts: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Score `content`, returning `token_count`, `hits`, the positive, negative and neutral shares, and `score`."""
    lexicon = _extend_lexicon(lexicon)
    valences = lexicon.filter(col("word_kind").isin("term", "idiom")).select(
        "word", col("valence").alias("value")
    )
    tokens = _explode_tokens(texts, keys, lexicon).join(valences, "word", "left")
    # Always keep the first token, so that a text with no hits still produces an output row.
    tokens = tokens.filter(col("value").isNotNull() | col("is_first"))
    boosts = {
        f"boost_{distance}": _booster_effect(distance) for distance in DISTANCE_WEIGHTS
    }
    valence = col("value")
    tokens = evaluate_once(with_neighbour_kinds(tokens, lexicon), **boosts)
    tokens = tokens.withColumn(
        "value", valence + signum(valence) * _all_caps_emphasis("written_0")
    )
    for distance, boost_col in zip(DISTANCE_WEIGHTS, boosts):
        tokens = tokens.withColumn(
            "value",
            (valence + signum(valence) * col(boost_col)) * _negation_factor(distance),
        )
    negated_by_least = (col("before_1") == "least") & ~col("before_2").isin(
        "at", "very"
    )
    tokens = tokens.withColumn(
        "value",
        valence
        * when(negated_by_least, NEGATION_FACTOR).otherwise(1.0)
        * col("weight"),
    )

    totals_df = tokens.groupBy(*keys, "emphasis", "token_count").agg(
        *alias_columns(
            hits=count_if(valence != 0),
            total=F.sum(valence),
            positive=F.sum(when(valence > 0, valence + 1).otherwise(0.0)),
            negative=F.sum(when(valence < 0, 1 - valence).otherwise(0.0)),
        )
    )
    return totals_df.select(*keys, *_score_columns())


def _extend_lexicon(lexicon: DataFrame) -> DataFrame:
    """Add any default idioms, emoticons, hedges and contractions missing from the lexicon."""
    default_entries = [
        *((phrase, "idiom", valence) for phrase, valence in IDIOMS.items()),
        *((emoticon, "term", valence) for emoticon, valence in EMOTICONS.items()),
        *((phrase, "damper", None) for phrase in HEDGES),
        *((word, "negator", None) for word in BARE_CONTRACTIONS),
    ]
    base_df = lexicon.select("word", "word_kind", col("valence").cast("double"))
    defaults_df = lexicon.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*default_entries))), base_df.columns)
    )
    return materialize(
        base_df.union(defaults_df.join(base_df, "word", "left_anti").coalesce(1))
    )


def _tokenize(content: Column, lexicon: DataFrame) -> Column:
    """Split on whitespace, strip punctuation except from lexicon emoticons, and merge lexicon phrases into one token.

    When phrases overlap, the leftmost match takes precedence, then the longest.
    """
    special_entries = lexicon.filter(col("word").rlike(f" |{_EDGE_PUNCTUATION}")).take(
        MAX_SPECIAL_ENTRIES + 1
    )
    if len(special_entries) > MAX_SPECIAL_ENTRIES:
        raise ValueError(
            f"the lexicon has more than {MAX_SPECIAL_ENTRIES} phrases and emoticons"
        )
    emoticons = [entry.word for entry in special_entries if " " not in entry.word]
    phrases = sorted(
        (entry.word for entry in special_entries if " " in entry.word),
        key=len,
        reverse=True,
    )

    def strip_punctuation(token: Column) -> Column:
        def match_emoticon(candidate: Column) -> Column:
            return when(lower(candidate).isin(emoticons), candidate)

        emoticon = coalesce(
            match_emoticon(token),
            let(regexp_replace(token, _SENTENCE_PUNCTUATION, ""), match_emoticon),
        )
        stripped = regexp_replace(token, _EDGE_PUNCTUATION, "")
        return let(stripped, lambda word: coalesce(when(word != token, emoticon), word))

    normalized_text = array_join(
        transform(split(content, r"(?U)\s+"), strip_punctuation), " "
    )
    phrase_pattern = "|".join(re.escape(phrase) for phrase in phrases)
    return regexp_extract_all(
        normalized_text, lit(f"(?iu:{phrase_pattern})(?![^ ])|[^ ]+"), 0
    )


def _explode_tokens(
    texts: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Return one row per token, with its preceding tokens and the text-level features the rules need."""
    content = replace(coalesce("content", lit("")), lit("’"), lit("'"))
    tokenized_df = evaluate_once(texts, written=_tokenize(content, lexicon))
    tokenized_df = evaluate_once(
        tokenized_df, words=transform("written", lambda token: lower(token))
    )
    tokenized_df = evaluate_once(
        tokenized_df,
        contrast_at=array_position("words", CONTRAST_WORD),
        has_lower_case=content.rlike(r"\p{Ll}"),
        emphasis=_punctuation_emphasis(content),
        token_count=size("words"),
    )
    context = arrays_zip(
        col("words").alias("word"),
        *(
            shift_array("words", distance).alias(f"before_{distance}")
            for distance in DISTANCE_WEIGHTS
        ),
        *(
            shift_array("written", distance).alias(f"written_{distance}")
            for distance in (0, *DISTANCE_WEIGHTS)
        ),
    )
    text_level_cols = [*keys, "has_lower_case", "emphasis", "token_count"]
    tokens = tokenized_df.select(
        *text_level_cols, "contrast_at", posexplode_outer(context)
    )
    pos = coalesce("pos", lit(0))
    return tokens.select(
        *text_level_cols,
        "col.*",
        *alias_columns(
            is_first=pos == 0, weight=contrast_weight(pos, col("contrast_at"))
        ),
    )


def _punctuation_emphasis(content: Column) -> Column:
    exclamations, questions = (
        regexp_count(content, lit(pattern)) for pattern in ("!", r"\?")
    )
    question_emphasis = (
        when(questions > 3, MAX_QUESTION_EMPHASIS)
        .when(questions > 1, questions * QUESTION_INCREMENT)
        .otherwise(0.0)
    )
    return (
        least(exclamations, lit(MAX_EXCLAMATIONS)) * EXCLAMATION_INCREMENT
        + question_emphasis
    )


def _all_caps_emphasis(token_col: str) -> Column:
    """Return the emphasis for an all-caps token, which applies only if the text also contains lowercase letters."""
    is_all_caps = col(token_col).rlike(r"\A(?=\P{Ll}*+\z)\P{Lu}*+\p{Lu}\P{Lu}*+\p{Lu}")
    return when(col("has_lower_case") & is_all_caps, ALL_CAPS_INCREMENT).otherwise(0.0)


def _booster_effect(distance: int) -> Column:
    boost = booster_increment(col(f"kind_{distance}"))
    effect = (
        boost + signum(boost) * _all_caps_emphasis(f"written_{distance}")
    ) * DISTANCE_WEIGHTS[distance]
    return when(boost != 0, effect).otherwise(0.0)


def _negation_factor(distance: int) -> Column:
    word = col(f"before_{distance}")
    factor = when(
        (col(f"kind_{distance}") == "negator") | word.endswith("n't"), NEGATION_FACTOR
    ).otherwise(1.0)
    if distance not in NEVER_SO_FACTORS:
        return factor
    is_never_so = (word == "never") & col(f"before_{distance - 1}").isin("so", "this")
    return when(is_never_so, NEVER_SO_FACTORS[distance]).otherwise(factor)


def _score_columns() -> list[Column]:
    """Build the output columns, adding punctuation emphasis to the dominant polarity."""
    emphasis = col("emphasis")
    total = F.round("total", 9)
    net_polarity = F.round(col("positive") - col("negative"), 9)
    positive = col("positive") + when(net_polarity > 0, emphasis).otherwise(0.0)
    negative = col("negative") + when(net_polarity < 0, emphasis).otherwise(0.0)
    neutral = col("token_count") - col("hits")

    def compute_share(component: Column) -> Column:
        return F.round(
            coalesce(try_divide(component, positive + negative + neutral), lit(0.0)), 3
        )

    return alias_columns(
        token_count=col("token_count").cast("int"),
        hits=col("hits").cast("int"),
        positive_share=compute_share(positive),
        negative_share=compute_share(negative),
        neutral_share=compute_share(neutral),
        score=normalize_score(total + signum(total) * emphasis),
    )
