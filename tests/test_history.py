"""Monthly coverage and enrolment histories keep the rules that trend reports and models rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize_rows
from trainlytics import jobs

EVENTS = (
    "event_id string, employee_id string, course_id string, enrolled_date date, completed_date date, quiz_score double, "
    "status string, days_to_complete int"
)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def tables(spark, rows):
    """Made-up events, (employee, course, enrolled, completed, score), with two courses and one known employee."""
    events = [
        (f"EV{i}", e, c, day(a), day(b), s, "completed" if b else "enrolled", (day(b) - day(a)).days if a and b else None)
        for i, (e, c, a, b, s) in enumerate(rows)
    ]
    courses = spark.createDataFrame([("C1", "writing"), ("C2", "safety")], "course_id string, target_skill string")
    people = spark.createDataFrame([("E1", "Sales", "Clerk")], "employee_id string, department string, role_title string")
    return spark.createDataFrame(events, EVENTS), courses, people


def test_the_last_snapshot_is_the_coverage_of_dated_events(spark):
    layers = jobs.Layers(spark, data_dir("sf0.001"))
    dated = layers.completions.where("enrolled_date is not null or completed_date is not null")
    snapshots = jobs.coverage_as_of(spark, data_dir("sf0.001")).cache()
    last = snapshots.where(F.col("month") == snapshots.agg(F.max("month")).first()[0]).drop("month")
    want = jobs.coverage.skill_coverage(dated, layers.courses, layers.employees)
    assert normalize_rows(last.collect()) == normalize_rows(want.collect())
    # A row stays in all later snapshots.
    months = snapshots.select("month").distinct()
    per_row = snapshots.groupBy("employee_id", "department", "role_title", "skill").agg(F.min("month").alias("since"), F.count("*").alias("n"))
    expected = per_row.join(F.broadcast(months), F.col("month") >= F.col("since")).groupBy(*per_row.columns).count()
    assert expected.where("count <> n").isEmpty()
    snapshots.unpersist()
