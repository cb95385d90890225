"""Direct file I/O from Spark tasks, for formats that have no Spark data source.

The directory must also be accessible to PyArrow: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wickwire.sources.files import locate


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path as Spark resolves it, so that executors use the same location."""
    file_system, path = locate(spark, folder)
    return file_system.makeQualified(path).toString()


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create a task output directory and return its qualified path. Raises `FileExistsError` if it is not empty."""
    file_system, path = locate(spark, folder)
    if file_system.exists(path) and file_system.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    file_system.mkdirs(path)
    return qualify_path(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def finished_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success. A retried task overwrites the file."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_unfinished-{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_stream(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=2**20)


def load_array(uri: str, dtype: str) -> np.ndarray:
    """Load a flat binary array. Files on a mounted file system are memory-mapped; others are read in full."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)
