import hashlib
import random
from array import array
from base64 import b64decode

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_by_id,
    random_boundary_texts,
    random_text,
    tokenizer_path,
    with_conflicting_columns,
)
from wickwire.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    with_decoded,
    with_round_trip,
    with_token_ids,
)
from wickwire.llm.queries import RANK_FILE, byte_pair_round_trip


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def load_ranks(file):
    with open(tokenizer_path(file), "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark, RANK_FILE)


@pytest.mark.parametrize("file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(spark, file):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *random_boundary_texts(1, 3000),
        random_text(2, 5000),
        random_text(3, 5000).replace(" ", ""),
    ]
    encoded = (
        BytePairCodec.load(spark, tokenizer_path(file))
        .encode(pa.array(texts))
        .to_arrow(packed=False)
    )
    assert encoded.to_pylist() == list(map(tiktoken_encoder(load_ranks(file)), texts))


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(200)]
    encoded = BytePairCodec(ranks).encode(pa.array(texts)).to_arrow(packed=False)
    assert encoded.to_pylist() == list(map(tiktoken_encoder(ranks), texts))


def test_edge_case_and_very_long_texts_round_trip(spark, codec):
    texts = [*EDGE_CASE_TEXTS, random_text(4, 2000) * 400]
    decoded_df = with_decoded(
        with_token_ids(documents(spark, texts), codec), codec
    ).drop("token_ids", "text")
    assert collect_ordered_by_id(decoded_df, "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_unknown_and_null_ids_decode_to_null(spark, codec):
    rows = enumerate([[31373, 995], [], None, [31373, None], [-1], [50256]])
    decoded_df = with_decoded(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(1),
        codec,
    )
    assert collect_ordered_by_id(decoded_df, "decoded") == [
        b"hello world",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, codec
):
    rows = [(1, "hello"), (1, "hello"), (None, "hello")]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    result_df = with_round_trip(docs, codec)
    assert result_df.columns == docs.columns
    assert [
        (row.token_ids, row.decoded, row["a.b"]) for row in result_df.collect()
    ] == [([31373], b"hello", "mine")] * 3
    assert with_round_trip(docs.limit(0), codec).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, tiny):
    encode = tiktoken_encoder(load_ranks(RANK_FILE))
    expected = set()
    for doc in pq.read_table(f"{tiny}/documents.parquet").to_pylist():
        ids = array("I", encode(doc["text"]))
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, doc["text"].encode())
        )
        expected.add((doc["doc_id"], len(ids), *digests))
    assert set(byte_pair_round_trip(spark, tiny).collect()) == expected
