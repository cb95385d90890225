import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import random_text
from tests.llm.test_warc import http, record
from wickwire.llm.cli import main
from wickwire.llm.token_files import read_token_files
from wickwire.llm.warc import read_warc

TEXTS = [random_text(1, 40), random_text(1, 40), "hello"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inputs")
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": TEXTS, "lang": ["xx", None, None]}),
        folder / "docs",
    )
    pq.write_table(pa.table({"doc_id": [0], "toxic": [0]}), folder / "labels")
    pq.write_table(pa.table({"item_id": [0], "text": ["Hello!"]}), folder / "benchmark")
    return folder


def run(folder, command_line):
    """Run a CLI command, replacing `@` with the input folder, and return its output directory."""
    output_dir = folder / command_line.split()[0]
    main([*command_line.replace("@", str(folder)).split(), "--output", str(output_dir)])
    return str(output_dir)


def read_output_column(output_dir, column):
    return pq.read_table(output_dir).sort_by("doc_id")[column].to_pylist()


@pytest.mark.parametrize(
    ("line", "name", "expected"),
    [
        ("score-toxicity --labels @/labels", "toxicity", [0, 0, 0]),
        ("identify-languages --examples @/docs", "lang_pred", ["xx"] * 3),
        ("dedup-lines --min-bytes 50", "text", [TEXTS[0], "", "hello"]),
        ("dedup-documents --percent 90", "doc_id", [0, 2]),
        ("decontaminate --benchmark @/benchmark", "doc_id", [0, 1]),
    ],
)
def test_classification_and_filtering_commands(folder, line, name, expected):
    assert read_output_column(run(folder, f"{line} --docs @/docs"), name) == expected


@pytest.mark.parametrize(
    ("command", "name"), [("fingerprint", "fingerprint"), ("count-tokens", "n_tokens")]
)
def test_fingerprint_and_token_count_commands(folder, command, name):
    original, duplicate, other = read_output_column(
        run(folder, f"{command} --docs @/docs"), name
    )
    assert original == duplicate != other


def test_encode_decode_round_trip(folder):
    decoded_dir = run(folder, f"decode --encoded {run(folder, 'encode --docs @/docs')}")
    assert read_output_column(decoded_dir, "decoded") == [
        text.encode() for text in TEXTS
    ]


def test_token_files_end_each_document_with_the_given_id(spark, folder):
    tokens_df = read_token_files(
        spark, run(folder, "write-tokens --docs @/docs --end-id 7 --shards 1")
    )
    assert [row.token_ids[-1] for row in tokens_df.collect()] == [7, 7, 7]


def test_derive_extracts_plain_text_from_warc(spark, folder):
    (folder / "made-up.warc").write_bytes(record(http(b"<p>Some text"), "a"))
    derived_df = read_warc(spark, run(folder, "derive --archive @/made-up.warc"))
    assert b"Some text" in [row.block for row in derived_df.collect()]
