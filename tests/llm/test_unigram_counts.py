import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    random_boundary_texts,
    random_text,
    tokenizer_path,
    with_conflicting_columns,
)
from wickwire.llm.queries import PIECE_FILE, token_counts
from wickwire.llm.unigram_counts import WORD_START, UnigramCounter, with_token_counts


def reference_model(scores, byte_fallback):
    byte_pieces = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    return Unigram(
        [("\U0010ffff", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def counter(spark):
    return UnigramCounter.load(spark, PIECE_FILE)


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))
    normal_piece_ids = range(
        processor.piece_to_id("<0xFF>") + 1, processor.get_piece_size()
    )
    model = reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in normal_piece_ids},
        byte_fallback=True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


def test_counts_match_reference_unigram_tokenizer(spark, counter, library_count):
    texts = [*EDGE_CASE_TEXTS, *random_boundary_texts(1, 1000), random_text(2, 100_000)]
    assert collect_ordered_by_id(
        with_token_counts(documents(spark, texts), counter), "n_tokens"
    ) == [*map(library_count, texts)]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(30))
def test_handles_ties_unknown_characters_and_cross_word_pieces(seed, byte_fallback):
    rng = random.Random(seed)
    suffix_alphabet = f"abé{WORD_START}" if seed % 2 else "abé"
    first_chars = rng.choices(f"abé{WORD_START}", k=25)
    pieces = (
        char + "".join(rng.choices(suffix_alphabet, k=rng.randint(0, 3)))
        for char in first_chars
    )
    scores = {piece: -float(len(piece) + rng.randint(0, 1)) for piece in pieces}
    texts = [
        "".join(rng.choices(f"aabbé語{WORD_START}", k=rng.randint(0, 30)))
        for _ in range(200)
    ]
    model = reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, str, byte_fallback).count(pa.array(texts))
    assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert UnigramCounter(scores, str, byte_fallback=False).count(
        pa.array(["abcd"])
    ).to_pylist() == [3]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, counter, library_count
):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a text"), (1, "a text"), (None, "a text")]), "n_tokens"
    )
    counts_df = with_token_counts(docs, counter)
    assert [(row.n_tokens, row["size"]) for row in counts_df.collect()] == [
        (library_count("a text"), "mine")
    ] * 3
    assert with_token_counts(docs.limit(0), counter).collect() == []


def test_token_counts_query_covers_every_document(spark, tiny, library_count):
    docs = pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    assert dict(token_counts(spark, tiny).collect()) == {
        doc["doc_id"]: library_count(doc["text"]) for doc in docs
    }
