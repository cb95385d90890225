"""Command-line interface with one subcommand per operator.

Each command writes to a new directory. Commands that filter or annotate documents preserve the input columns, so
they can be chained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickwire.commands import build_command_parser, run_command
from wickwire.llm.byte_pairs import BytePairCodec, with_decoded, with_token_ids
from wickwire.llm.decontamination import remove_contaminated
from wickwire.llm.derivatives import build_derivatives
from wickwire.llm.languages import fit_languages, with_language
from wickwire.llm.line_dedup import remove_repeated_runs
from wickwire.llm.near_duplicates import remove_near_duplicates
from wickwire.llm.queries import PIECE_FILE, RANK_FILE, TOKENIZER_FILE
from wickwire.llm.syncmers import with_fingerprints
from wickwire.llm.token_files import TextEncoder, write_token_files
from wickwire.llm.toxicity import fit_toxicity, with_toxicity
from wickwire.llm.unigram_counts import UnigramCounter, with_token_counts
from wickwire.llm.warc import SUFFIXES
from wickwire.operators.balance import spread

OPTIONS = {
    "docs": {"help": "a Parquet table with doc_id and text"},
    "output": {"help": "a new folder for the result"},
    "examples": {"help": "the documents to learn from, if not those to be judged"},
    "labels": {"help": "a Parquet table of doc_id and toxic, which is 1 or 0"},
    "min_bytes": {
        "type": int,
        "help": "the shortest run of lines to delete; by default there is no minimum",
    },
    "percent": {"type": int, "help": "the similarity that links two documents"},
    "width": {"type": int, "help": "the words in a shingle"},
    "benchmark": {"help": "a Parquet table of item_id and text"},
    "window": {"type": int, "help": "the words in a row that make a match"},
    "vocabulary": {
        "help": "a tokenizer's file: a path, or a name in the folder TOKENIZER_DIR"
    },
    "encoded": {"help": "a Parquet table with token_ids"},
    "end_id": {"type": int, "help": "the id that follows each document"},
    "shards": {
        "type": int,
        "help": "the most shards to write; by default one per shuffle partition",
    },
    "archive": {"help": "a folder of WARC files"},
    "codec": {"choices": SUFFIXES, "help": "the compression of each record"},
}


def score_toxicity(spark, docs, labels, output, examples=None):
    """Train on labelled documents and add a toxicity score from 0 to 1 to each document."""
    model = fit_toxicity(
        spark.read.parquet(examples or docs), spark.read.parquet(labels)
    )
    with_toxicity(_read_documents(spark, docs), model).write.parquet(output)


def identify_languages(spark, docs, output, examples=None):
    """Train on documents with a lang label and add lang_pred and lang_score to each document."""
    with_language(
        _read_documents(spark, docs),
        fit_languages(spark.read.parquet(examples or docs)),
    ).write.parquet(output)


def dedup_lines(spark, docs, output, min_bytes=0):
    """Remove duplicate runs of lines, keeping the first occurrence."""
    remove_repeated_runs(_read_documents(spark, docs), min_bytes).write.parquet(output)


def dedup_documents(spark, docs, output, percent=80, width=5):
    """Keep one document from each cluster of near-duplicates."""
    remove_near_duplicates(_read_documents(spark, docs), percent, width).write.parquet(
        output
    )


def decontaminate(spark, docs, benchmark, output, window=10):
    """Drop documents that contain benchmark text."""
    remove_contaminated(
        _read_documents(spark, docs), spark.read.parquet(benchmark), window
    ).write.parquet(output)


def fingerprint(spark, docs, output):
    """Add a closed-syncmer fingerprint to each document."""
    with_fingerprints(spark.read.parquet(docs)).write.parquet(output)


def count_tokens(spark, docs, output, vocabulary=PIECE_FILE):
    """Add n_tokens to each document, using a SentencePiece model as a unigram vocabulary."""
    with_token_counts(
        _read_documents(spark, docs), UnigramCounter.load(spark, vocabulary)
    ).write.parquet(output)


def encode(spark, docs, output, vocabulary=RANK_FILE):
    """Add token_ids to each document, using a BPE rank file."""
    with_token_ids(
        _read_documents(spark, docs), BytePairCodec.load(spark, vocabulary)
    ).write.parquet(output)


def decode(spark, encoded, output, vocabulary=RANK_FILE):
    """Add the bytes decoded from each row's token_ids."""
    with_decoded(
        spark.read.parquet(encoded), BytePairCodec.load(spark, vocabulary)
    ).write.parquet(output)


def write_tokens(spark, docs, output, end_id, vocabulary=TOKENIZER_FILE, shards=0):
    """Write all documents' token IDs as flat files that a training job can memory-map."""
    write_token_files(
        spark.read.parquet(docs),
        output,
        TextEncoder.load(spark, vocabulary),
        end_id,
        shards,
    )


def derive(spark, archive, output, codec="gzip"):
    """Write metadata (WAT) and plain-text (WET) records for the responses in a web archive."""
    build_derivatives(spark, archive, output, codec)


COMMANDS = (
    score_toxicity,
    identify_languages,
    dedup_lines,
    dedup_documents,
    decontaminate,
    fingerprint,
    count_tokens,
    encode,
    decode,
    write_tokens,
    derive,
)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path), "doc_id")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_command_parser(
        "wickwire.llm", "Prepare text for training language models.", COMMANDS, OPTIONS
    )
    run_command(parser, argv)
