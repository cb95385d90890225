"""Batch sentiment inference with a pretrained text classifier. Requires `onnxruntime` and `tokenizers`.

A model is a directory containing a standard sequence classifier export: `model.onnx`, `tokenizer.json`, and a
`config.json` whose `id2label` includes a positive and a negative class. Models have a maximum sequence length, so each
text is split into windows that are distributed across tasks, and the scores are averaged per text. No text is dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    posexplode,
)

from wickwire.functions.columns import alias_columns
from wickwire.ingest.news_messages import deduplicate_articles
from wickwire.operators.balance import task_count
from wickwire.scratch import materialize
from wickwire.sources import files

MAX_MODEL_BYTES = 2**30
WINDOW_TOKENS = 512
WINDOWS_PER_CALL = 32

_SENTIMENT_LABELS = ("positive", "negative")


def _tokenize_into_windows(
    vocabulary: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary.value)
    tokenizer.no_padding()
    tokenizer.enable_truncation(size)
    for batch in batches:
        encoded = (
            [first, *first.overflowing]
            for first in map(tokenizer.encode, batch["text"].to_pylist())
        )
        windows = pa.array(
            ([window.ids for window in text] for text in encoded),
            pa.list_(pa.list_(pa.int32())),
        )
        yield pa.record_batch({"text_id": batch["text_id"], "windows": windows})


def _classify(
    network: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # Use a single thread because Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        network.value, options, providers=["CPUExecutionProvider"]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, WINDOWS_PER_CALL):
            windows = batch.slice(start, WINDOWS_PER_CALL)
            inputs = _pad_windows(windows["ids"])
            logits = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            exp_logits = np.exp(
                logits - logits.max(axis=1, keepdims=True), dtype=np.float64
            )
            probabilities = pa.array(
                list(exp_logits / exp_logits.sum(axis=1, keepdims=True))
            )
            yield windows.drop_columns("ids").append_column("chances", probabilities)


def _pad_windows(windows: pa.ListArray) -> dict[str, np.ndarray]:
    lengths = windows.value_lengths().to_numpy()
    mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
    ids = np.zeros(mask.shape, np.int64)
    ids[mask] = windows.flatten().to_numpy()
    return {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }


def classify_texts(
    texts: DataFrame, model_dir: str, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    """Score each `text`, keyed by an integer `text_id`, as the `positive` probability minus the `negative` one.

    The model is broadcast to each executor once. Windows are weighted by token count in their text's score.
    """
    spark = texts.sparkSession
    id2label = json.loads(files.read_text(spark, f"{model_dir}/config.json"))[
        "id2label"
    ]
    label2id = {label.lower(): int(label_id) for label_id, label in id2label.items()}
    if not all(label in label2id for label in _SENTIMENT_LABELS):
        raise ValueError(
            f"the model's classes {sorted(label2id)} do not include positive and negative"
        )
    tokenizer_bc, model_bc = (
        spark.sparkContext.broadcast(
            files.read_bytes(spark, f"{model_dir}/{name}", MAX_MODEL_BYTES)
        )
        for name in ("tokenizer.json", "model.onnx")
    )

    # Inference is expensive per byte, so set the partition count explicitly instead of leaving it to AQE.
    num_partitions = task_count(spark)
    tokenized = (
        texts.select("text_id", coalesce("text", lit("")).alias("text"))
        .repartition(num_partitions, "text_id")
        .mapInArrow(
            partial(_tokenize_into_windows, tokenizer_bc, window_tokens),
            "text_id bigint, windows array<array<int>>",
        )
    )
    classified = (
        tokenized.select("text_id", posexplode("windows").alias("window_no", "ids"))
        .repartition(num_partitions, "text_id", "window_no")
        .select("text_id", F.size("ids").alias("tokens"), "ids")
        .sortWithinPartitions("tokens")
        .mapInArrow(
            partial(_classify, model_bc),
            "text_id bigint, tokens int, chances array<double>",
        )
    )
    weight = greatest("tokens", lit(1))
    positive, negative = (
        F.sum(col("chances")[label2id[label]] * weight) / F.sum(weight)
        for label in _SENTIMENT_LABELS
    )
    return classified.groupBy("text_id").agg(
        *alias_columns(window_count=count("*"), token_count=F.sum("tokens")),
        *alias_columns(positive=positive, negative=negative, score=positive - negative),
    )


def classify_articles(messages: DataFrame, model_dir: str) -> DataFrame:
    """Score the title and content of every article in the news topic, returning one row per `url`."""
    articles = deduplicate_articles(messages, "title", "content").withColumnRenamed(
        "msg_id", "text_id"
    )
    articles = materialize(
        articles.select(
            "url", "text_id", concat_ws(" ", "title", "content").alias("text")
        )
    )
    return (
        articles.drop("text")
        .join(classify_texts(articles, model_dir), "text_id")
        .drop("text_id")
    )
