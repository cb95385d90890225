"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wickwire.sources.files import locate

_application_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    root = _shared_root(spark)
    if root not in _application_dirs:
        app_dir = f"{root}/wickwire-{uuid4().hex}"
        file_system, path = locate(spark, app_dir)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _application_dirs[root] = app_dir
    return f"{_application_dirs[root]}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so that long-running streams do not accumulate files."""
    scratch_dir = new_scratch_path(spark, "scope")
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system, path = locate(spark, scratch_dir)
        file_system.delete(path, True)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, using `read_session` if provided.

    This truncates the lineage and gives Spark accurate size statistics: it broadcasts the result only if it is
    below the broadcast threshold, and otherwise uses a shuffle that allows skewed join keys to be split.
    """
    spark = read_session or df.sparkSession
    scratch_dir = _scope_dir.get()
    path = (
        f"{scratch_dir}/{uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "stage")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
