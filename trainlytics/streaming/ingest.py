"""Streaming ingest of raw events into an append-only clean event table.

Exact redeliveries (rows equal in all eight raw columns) are dropped by
Spark's streaming deduplication on a compact row identity (event id, emission
time and a hash of the whole row), whose state lives in the query checkpoint:
a copy is recognised however late it arrives, and no watermark ever discards a
late row. Each surviving row is typed and reconciled like the staging view; rows
with an invalid date go to the quarantine table with a reason.
Every micro-batch is written into its own ``batch_id`` partition with
overwrite, so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators import cleansing
from trainlytics.streaming.daily import IDENTITY, row_identity
from trainlytics.streaming.events import drain, run_batches
from trainlytics.streaming.store import exists, write_partitions


CLEAN_EVENTS_SCHEMA = (
    "event_id string, employee_id string, course_id string, enrolled_date date, completed_date date, "
    "quiz_score double, status string, days_to_complete int"
)


class CompletionsIngest:
    """Appends deduplicated, typed events from a stream; quarantines bad dates."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.clean_path = os.path.join(root, "clean_events")
        self.quarantine_path = os.path.join(root, "quarantine")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        tagged = F.lit(batch_id).alias("batch_id")
        clean = cleansing.finish_events(cleansing.typed_events(batch)).select("*", tagged)
        bad = cleansing.event_quarantine_rows(batch).select("*", tagged)
        write_partitions(clean, self.clean_path, "batch_id")
        write_partitions(bad, self.quarantine_path, "batch_id")

    def start(self, stream: DataFrame, available_now: bool = True):
        # The state keeps one compact key per distinct row: event id, emission
        # time and a hash of all eight columns, not the whole row.
        deduplicated = row_identity(stream).dropDuplicates(IDENTITY).drop("row_hash")
        return run_batches(deduplicated, self.handle, self.checkpoint, available_now=available_now)

    def run(self, stream: DataFrame) -> None:
        drain(self.start(stream))

    def clean_events(self) -> DataFrame:
        if not exists(self.spark, self.clean_path):
            return self.spark.createDataFrame([], CLEAN_EVENTS_SCHEMA)
        return self.spark.read.parquet(self.clean_path).select(*cleansing.CLEAN_EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).drop("batch_id")
