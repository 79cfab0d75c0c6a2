"""Structured Streaming sources and drivers for the event extract.

The event table is read as a file stream. Stored as a folder of part files, it
grows by new files, processed in modification order; a single file is one arrival. Each query keeps its progress
in a checkpoint folder under the shared ``spark.checkpoint.dir``, so a restart
after a stop resumes from the last committed batch. Sinks are written through
``foreachBatch`` with idempotent writes, so a batch replayed after a failure
changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trainlytics.sources.raw import COMPLETIONS, RAW_SCHEMAS, is_folder, table_path


def event_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """The raw events under ``folder`` as a stream of up to ``files_per_batch``
    files per micro-batch, oldest first; the same rows that the batch reader gives."""
    path = table_path(folder, COMPLETIONS)
    reader = (
        spark.readStream.schema(RAW_SCHEMAS[COMPLETIONS])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Feeds every micro-batch to ``handle(batch, batch_id)``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running until stopped.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Waits for an available-now query to finish; re-raises its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
