"""Daily completions per skill, maintained from the event stream.

Completed, dated event rows are appended and count once per raw-row identity (event id,
emission time and a hash of the whole row). A batch adds new (day, skill) counts for the
days it touches, made from all rows of those days, and the newest count of each day and
skill is valid. So events arriving weeks late update their own day and nothing is double
counted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators import cleansing
from trainlytics.operators.coverage import is_completed
from trainlytics.operators.joins import broadcast_if_small
from trainlytics.operators.materialize import materialize
from trainlytics.sources.raw import EVENT_COLUMNS
from trainlytics.streaming.deltas import DeltaTable, latest

IDENTITY = ["event_id", "event_ts", "row_hash"]


def row_identity(raw: DataFrame) -> DataFrame:
    """Adds a hash of all eight raw columns; with the event id and emission time
    it identifies a delivered row."""
    return raw.withColumn("row_hash", F.xxhash64(*[F.col(c) for c in EVENT_COLUMNS]))


def completed_rows(raw_batch: DataFrame, skills: DataFrame) -> DataFrame:
    """Completed, dated rows of a raw batch with identity and skill."""
    typed = cleansing.typed_events(row_identity(raw_batch), keep=("event_ts", "row_hash"))
    finished = cleansing.finish_events(typed)
    done = finished.where(is_completed() & F.col("completed_date").isNotNull())
    return done.join(skills, "course_id", "left").select(
        "event_id",
        "event_ts",
        "row_hash",
        "employee_id",
        "completed_date",
        "skill",
    )


class DailyCompletions:
    """Merges raw event batches into per-day, per-skill completion counts."""

    def __init__(self, spark: SparkSession, root: str, courses: DataFrame):
        self.spark = spark
        self.rows = DeltaTable(spark, os.path.join(root, "completed_rows"), "completed_date", lambda df: df.dropDuplicates(IDENTITY))
        self.counts = DeltaTable(spark, os.path.join(root, "daily"), "day", latest(["day", "skill"]))
        self.skills = materialize(courses.select("course_id", F.col("target_skill").alias("skill")))

    def apply(self, raw_batch: DataFrame) -> None:
        place, new = self.rows.append(completed_rows(raw_batch, broadcast_if_small(self.skills)))
        daily = self.rows.related(new, ["completed_date"]).groupBy(F.col("completed_date").alias("day"), "skill").agg(
            F.count(F.lit(1)).alias("completions"),
            F.count_distinct("employee_id").alias("learners"),
        )
        self.counts.append(daily.withColumn("as_of", F.lit(place)))

    def result(self) -> DataFrame:
        counts = self.counts.read()
        if counts is None:
            return self.spark.createDataFrame([], "day date, skill string, completions bigint, learners bigint")
        return counts.select("day", "skill", "completions", "learners")
