"""Employee-skill coverage kept current batch by batch.

Two append-only tables hold what is needed, so that a batch writes only rows of its own:

* the event table: typed event rows, of which one survives per event grain (event id,
  learner, course, enrolment date), exactly as the clean layer defines it;
* partial coverage: per (enrolment month, learner, skill) the four coverage measures of
  the surviving events. A batch adds new rows for the months of the learners that it
  names, and the newest row of each key counts.

The measures merge exactly across months (completed and best score by maximum,
fastest by minimum, attempts by sum), so coverage is a grouped merge of the
partials joined to the employee table. After any sequence of batches, whatever
their boundaries, it equals coverage computed once over all events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators import cleansing
from trainlytics.operators.coverage import COVERAGE_COLUMNS, merge_measures, skill_measures
from trainlytics.operators.joins import with_courses
from trainlytics.operators.materialize import materialize
from trainlytics.sources.layers import COVERAGE_SCHEMA
from trainlytics.streaming.deltas import DeltaTable, latest

MONTH = "enrol_month"


class CoverageMaintainer:
    """Merges raw event batches into stored partial coverage under ``root``."""

    def __init__(self, spark: SparkSession, root: str, courses: DataFrame, employees: DataFrame):
        self.spark = spark
        self.events = DeltaTable(spark, os.path.join(root, "events"), MONTH, cleansing.event_survivors)
        self.partials = DeltaTable(spark, os.path.join(root, "partial_coverage"), MONTH, latest([MONTH, "employee_id", "skill"]))
        # Dimensions are read by every batch; store them once.
        self.courses = materialize(courses)
        self.employees = materialize(employees)

    def apply(self, raw_batch: DataFrame) -> None:
        """Merges one batch of raw event rows (any subset, in any order)."""
        typed = cleansing.typed_events(raw_batch).withColumn(MONTH, F.trunc("enrolled_date", "month"))
        place, new = self.events.append(typed)
        events = with_courses(cleansing.finish_events(self.events.related(new, [MONTH, "employee_id"])), self.courses)
        partials = events.groupBy(MONTH, "employee_id", "skill").agg(*skill_measures())
        self.partials.append(partials.withColumn("as_of", F.lit(place)))

    def result(self) -> DataFrame:
        """Coverage over everything merged so far."""
        partials = self.partials.read()
        if partials is None:
            return self.spark.createDataFrame([], COVERAGE_SCHEMA)
        per_skill = partials.groupBy("employee_id", "skill").agg(*merge_measures())
        people = self.employees.select("employee_id", "department", "role_title")
        return per_skill.join(people, "employee_id", "left").select(*COVERAGE_COLUMNS)


def batches_in_stored_order(raw_events: DataFrame, batches: int) -> DataFrame:
    """Tags raw rows with a batch number following their stored order.

    Positions come from the scan order of the files; approximate quantiles of
    the position cut them into ``batches`` contiguous runs. Boundaries need not
    be exact: the merge gives the same result for any split.
    """
    positioned = raw_events.withColumn("_pos", F.monotonically_increasing_id())
    positioned = materialize(positioned)
    cuts = positioned.agg(
        F.percentile_approx("_pos", [i / batches for i in range(1, batches)], 1000).alias("q")
    ).first()["q"] or []
    batch = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        batch = F.when(F.col("_pos") <= F.lit(cuts[i]), F.lit(i)).otherwise(batch)
    return positioned.withColumn("batch", batch).drop("_pos")
