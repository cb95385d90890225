"""Lexicon-based sentiment scoring using joins and aggregations.

Texts are exploded into words, the words are joined with the lexicon, and the hits are summed per text. All of
that happens before the shuffle, which carries one row per text. The constants are those of Hutto and Gilbert,
"VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text" (2014).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    lit,
    lower,
    posexplode_outer,
    signum,
    size,
    sqrt,
    when,
)

from wickwire.functions.columns import count_if, evaluate_once, alias_columns
from wickwire.functions.text import letter_tokens, words

NORMALIZATION_ALPHA = 15
BOOSTER_INCREMENT = 0.293
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
CONTRAST_WORD = "but"
NEUTRAL_THRESHOLD = 0.05

# Weight of a booster's effect, keyed by its distance from the term.
DISTANCE_WEIGHTS = {1: 1.0, 2: 0.95, 3: 0.9}


def normalize_score(total: Column) -> Column:
    """Normalize a sum of valences to [-1, 1], rounded to four decimals. A text with no hits scores 0."""
    total = coalesce(total.cast("double"), lit(0.0))
    return F.round(total / sqrt(total * total + NORMALIZATION_ALPHA), 4)


def get_sentiment_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter(
        (col("word_kind") == "term") & col("valence").isNotNull()
    ).select("word", "valence")


def score_words(texts: DataFrame, keys: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """Score `content` by the sum of its terms' valences. `keys` identify a text and are kept in the output."""
    tokens = texts.select(*keys, explode_outer(letter_tokens("content")).alias("run"))
    hits = tokens.withColumn("word", lower("run")).join(
        get_sentiment_terms(lexicon), "word", "left"
    )
    return hits.groupBy(*keys).agg(
        *alias_columns(
            word_count=count("run").cast("int"),
            positive_hits=count_if(col("valence") > 0).cast("int"),
            negative_hits=count_if(col("valence") < 0).cast("int"),
            score=normalize_score(F.sum("valence")),
        )
    )


def shift_array(array_col: str, distance: int) -> Column:
    """Shift an array right by `distance`, padding with empty strings. A negative distance shifts left without padding."""
    if distance < 0:
        return F.slice(array_col, 1 - distance, size(array_col))
    return F.slice(
        concat(array_repeat(lit(""), distance), array_col), 1, size(array_col)
    )


def with_neighbour_kinds(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `kind_1` to `kind_3` by looking up the words `before_1` to `before_3` among the lexicon's modifiers."""
    modifiers = lexicon.filter(col("word_kind") != "term").select("word", "word_kind")
    for distance in DISTANCE_WEIGHTS:
        tokens = tokens.join(
            modifiers.toDF(f"before_{distance}", f"kind_{distance}"),
            f"before_{distance}",
            "left",
        )
    return tokens


def booster_increment(kind: Column) -> Column:
    return (
        when(kind == "booster", BOOSTER_INCREMENT)
        .when(kind == "damper", -BOOSTER_INCREMENT)
        .otherwise(0.0)
    )


def contrast_weight(pos: Column, contrast_pos: Column) -> Column:
    """Return the weight of the word at 0-based `pos`, given the first contrast word's 1-based position (0 if none)."""
    return when(contrast_pos == 0, 1.0).otherwise(
        when(pos + 1 < contrast_pos, BEFORE_CONTRAST_WEIGHT)
        .when(pos + 1 > contrast_pos, AFTER_CONTRAST_WEIGHT)
        .otherwise(1.0)
    )


def score_in_context(
    texts: DataFrame, keys: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """Score `content`, adjusting each term for preceding negators, boosters and dampers, and for contrast."""
    neighbours = [
        shift_array("words", distance).alias(f"before_{distance}")
        for distance in DISTANCE_WEIGHTS
    ]
    tokenized_df = evaluate_once(texts, words=words("content"))
    tokens = (
        tokenized_df.withColumn("contrast_at", array_position("words", CONTRAST_WORD))
        .select(
            *keys,
            "contrast_at",
            posexplode_outer(arrays_zip(col("words").alias("word"), *neighbours)),
        )
        .select(
            *keys,
            "col.*",
            contrast_weight(col("pos"), col("contrast_at")).alias("weight"),
        )
    )
    hits = with_neighbour_kinds(
        tokens.join(get_sentiment_terms(lexicon), "word", "left"), lexicon
    )

    hits = hits.withColumn("value", col("valence").cast("double"))
    for distance, distance_weight in DISTANCE_WEIGHTS.items():
        kind = col(f"kind_{distance}")
        valence = col("value")
        boosted = valence + booster_increment(kind) * signum(valence) * distance_weight
        hits = hits.withColumn(
            "value",
            when(kind == "negator", valence * NEGATION_FACTOR).otherwise(boosted),
        )
    is_negated = lit("negator").isin(
        *(col(f"kind_{distance}") for distance in DISTANCE_WEIGHTS)
    )
    return hits.groupBy(*keys).agg(
        *alias_columns(
            hits=count("valence").cast("int"),
            negated_hits=count_if(col("valence").isNotNull() & is_negated).cast("int"),
            score=normalize_score(F.sum(col("value") * col("weight"))),
        )
    )
