"""Run a streaming query with a `foreachBatch` handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickwire.scratch import materialize, scratch_scope


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    period: float | None = None,
) -> StreamingQuery:
    """Call `handler(batch_df, batch)` for each micro-batch, committing it to `checkpoint_dir` once the call returns.

    If `period` is set, trigger every `period` seconds and return the running query immediately. Otherwise, process
    all available data and return the terminated query. `batch` is a label that is stable across retries of a batch.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so starting from a fresh checkpoint produces new batch labels.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace(
            "-", ""
        )
        with scratch_scope(spark):
            # Materialize to parse the batch only once and move it to the caller's session, where AQE is enabled.
            handler(materialize(batch_df, spark), f"{query_id[:12]}b{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if period is not None:
        return writer.trigger(
            processingTime=f"{round(period * 1000)} milliseconds"
        ).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
