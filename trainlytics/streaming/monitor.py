"""Running counts of bad event rows by kind, from the event stream.

Each micro-batch writes its own counts into its ``batch_id`` partition
(overwritten on replay), and the running totals are the sum over partitions.
Redeliveries need memory across batches: an append-only table of row identities knows
the batch that first delivered each row. A redelivered copy carries its original's
emission time, so a batch looks up only the days its rows were emitted on, not the whole
history. The smallest batch id per identity counts, so a replayed batch sees the same
first deliveries as the original run and counts the same redeliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.functions.columns import blank_to_null, is_bad_date, parse_score
from trainlytics.streaming.daily import IDENTITY, row_identity
from trainlytics.streaming.deltas import DeltaTable
from trainlytics.streaming.store import exists, write_partitions

KINDS = ["null_event_id", "blank_employee", "bad_date", "bad_score", "score_out_of_range", "redelivery"]


def kind_flags() -> dict[str, Column]:
    """Per raw row, whether it shows each problem (a row can show several)."""
    score_text = blank_to_null("quiz_score")
    score = parse_score("quiz_score")
    return {
        "null_event_id": F.col("event_id").isNull(),
        "blank_employee": blank_to_null("employee_id").isNull(),
        "bad_date": is_bad_date("enrolled_date") | is_bad_date("completed_date"),
        "bad_score": score_text.isNotNull() & score.isNull(),
        "score_out_of_range": F.coalesce((score < 0) | (score > 100), F.lit(False)),
    }


def first_deliveries(seen: DataFrame) -> DataFrame:
    """The first batch of each row identity."""
    return seen.groupBy(*IDENTITY, "event_date").agg(F.min("first_batch").alias("first_batch"))


class QualityMonitor:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen = DeltaTable(spark, os.path.join(root, "seen_rows"), "event_date", first_deliveries)
        self.counts_path = os.path.join(root, "batch_counts")

    def apply(self, raw_batch: DataFrame, batch_id: int) -> None:
        ident = row_identity(raw_batch)
        seen = ident.select(
            *IDENTITY,
            F.lit(batch_id).cast("bigint").alias("first_batch"),
            F.to_date("event_ts").alias("event_date"),
        )
        _, new = self.seen.append(seen)
        first_seen = self.seen.related(new, ["event_date", *IDENTITY]).where(F.col("first_batch") == batch_id).count()
        flags = kind_flags()
        totals = ident.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(f).alias(k) for k, f in flags.items()])
        rows = F.array(
            *[F.struct(F.lit(k).alias("kind"), F.col(k).alias("rows")) for k in flags],
            F.struct(F.lit("redelivery").alias("kind"), (F.col("_rows") - F.lit(first_seen)).alias("rows")),
        )
        counts = totals.select(F.inline(rows)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        write_partitions(counts, self.counts_path, "batch_id")

    def result(self) -> DataFrame:
        kinds = self.spark.createDataFrame([(k,) for k in KINDS], "kind string")
        if not exists(self.spark, self.counts_path):
            return kinds.withColumn("rows", F.lit(0).cast("bigint"))
        totals = self.spark.read.parquet(self.counts_path).groupBy("kind").agg(F.sum("rows").alias("rows"))
        return kinds.join(totals, "kind", "left").select(
            "kind", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
        )
