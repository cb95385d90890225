"""Helpers for running NumPy code over a text column in size-limited Arrow slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DataType

SLICE_BYTES = 2**22


def sanitize_text(column: Column | str = "text") -> Column:
    """Prepare text for the operators by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF. `func` must return one value per row."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)
            )

    return map_slices(sanitize_text())


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most `slice_bytes` of text each. An oversized row gets its own slice."""
    offsets = flatten_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of roughly `target_rows` rows."""
    buffered, row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its start offsets plus the final end offset."""
    _, offsets, data = (large_binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any key differs from the previous row."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


class _PickleByValue:
    """Wrapper that serializes a value along with its class definition, and unpickles as the value itself."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
