import zlib
from array import array
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_boundary_texts,
    random_text,
    tokenizer_path,
    with_conflicting_columns,
)
from wickwire.llm.queries import END_ID, TOKENIZER_FILE, token_files
from wickwire.llm.task_files import finished_file
from wickwire.llm.token_files import TextEncoder, read_token_files, write_token_files


def reference_token_ids(texts, file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(file))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder.load(spark, TOKENIZER_FILE)


def stored(spark, output_dir):
    return sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, file):
    texts = [*filter(None, EDGE_CASE_TEXTS), *random_boundary_texts(1, 3000)]
    encoded = (
        TextEncoder.load(spark, file).encode(pa.array(texts)).to_arrow(packed=False)
    )
    assert encoded.to_pylist() == reference_token_ids(texts, file)


def test_shards_are_ordered_by_doc_id_and_memory_mappable(spark, encoder, tmp_path):
    output_dir = tmp_path / "a 100% folder"
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000), *random_boundary_texts(2, 50)]
    write_token_files(
        documents(spark, [*enumerate(texts)][::-1]),
        str(output_dir),
        encoder,
        END_ID,
        shards=5,
    )
    expected = [[*ids, END_ID] for ids in reference_token_ids(texts)]
    offsets = accumulate(map(len, expected), initial=0)
    assert stored(spark, output_dir) == [
        (i, offset, len(ids), ids)
        for i, (offset, ids) in enumerate(zip(offsets, expected))
    ]

    shards = sorted(output_dir.glob("*.bin"))
    assert len(shards) == 5
    assert np.concatenate(
        [np.memmap(shard, "<u2") for shard in shards]
    ).tolist() == list(chain(*expected))
    lengths = [np.diff(np.memmap(shard.with_suffix(".idx"), "<u8")) for shard in shards]
    assert np.concatenate(lengths).tolist() == list(map(len, expected))


def test_handles_null_and_duplicate_ids_conflicting_columns_and_large_ids(
    spark, encoder, tmp_path
):
    docs = documents(
        spark, [(2**62, "hello"), (-3, "hello"), (-3, "hello"), (None, None)]
    )
    write_token_files(
        with_conflicting_columns(docs, "shard"),
        str(tmp_path),
        encoder,
        end_id=70_000,
        shards=1,
    )
    hello_ids = [31373, 70_000]
    expected = [
        (None, 0, 1, [70_000]),
        (-3, 1, 2, hello_ids),
        (-3, 3, 2, hello_ids),
        (2**62, 5, 2, hello_ids),
    ]
    assert stored(spark, tmp_path) == expected


def test_handles_shard_with_only_null_doc_ids(spark, encoder, tmp_path):
    write_token_files(
        documents(spark, [(None, None), (None, "")]), str(tmp_path), encoder, END_ID
    )
    assert stored(spark, tmp_path) == [(None, 0, 1, [END_ID]), (None, 1, 1, [END_ID])]


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), encoder, END_ID)
    assert stored(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["more"]), str(tmp_path), encoder, END_ID)


def test_shard_write_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), finished_file(
        tmp_path.as_uri(), "shard.bin"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard.bin").exists()
    for _ in range(2):
        with finished_file(tmp_path.as_uri(), "shard.bin") as file:
            file.write(b"whole")
    assert (tmp_path / "shard.bin").read_bytes() == b"whole"


def test_token_files_query_matches_reference_tokenizer(spark, tiny):
    docs = pq.read_table(f"{tiny}/documents.parquet").sort_by("doc_id").to_pydict()
    expected = [array("I", [*ids, END_ID]) for ids in reference_token_ids(docs["text"])]
    lengths = list(map(len, expected))
    expected_rows = zip(
        docs["doc_id"],
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, expected),
    )
    assert sorted(token_files(spark, tiny).collect()) == list(expected_rows)
