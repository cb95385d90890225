"""Small synthetic corpora for the tests."""

import os
import random

import pyarrow as pa

# Synthetic texts covering unusual whitespace, contractions, scripts, control characters and special token names.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's  they'll,we've 's 'S '' don't.\n\n  Indented\ttab \r\n end  ",
    "a  b  c   d　\n\u0085 e\x1c \x1f f  \n",
    "naïve café, 1234567 3.14 ½ x² … “quoted”, ok",
    "日本語のテキスト。한국어 текст 😀😀 👩‍👩‍👧 \U0001d400",
    "<|endoftext|> <s> </s> <unk> ▁ ▁▁x \x00\x7f",
    "a" * 3000 + "ab" * 2000 + " " * 500 + "=" * 700,
]
CONFLICTING_COLUMNS = "text_hash size rank start line sketch matches found_doc_id finding label draw root features".split()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text)` pairs, or from plain texts with their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(2)


def with_conflicting_columns(docs, *names):
    """Add columns whose names collide with those the operators use, plus one whose name needs quoting."""
    return docs.selectExpr(
        "*",
        *(
            f"'mine' as `{name}`"
            for name in dict.fromkeys([*CONFLICTING_COLUMNS, *names, "a.b"])
        ),
    )


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def random_boundary_texts(seed, count, max_fragments=40):
    """Generate random texts from fragments that exercise boundary cases in the tokenizer rules."""
    rng = random.Random(seed)
    fragments = [*"   \n\t  'stle.,!1é語😀▁", "the", "ing", "'re", "  ", "aa"]
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def collect_ordered_by_id(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
