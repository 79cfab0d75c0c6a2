"""The outreach plan and the forward-looking model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trainlytics import jobs
from trainlytics.operators import outreach
from trainlytics.operators.model import OneClassLabelError, load_model


def test_a_group_is_numbered_by_many_tasks(spark):
    # Most rows have no group, and many share their first order column.
    rows = spark.range(20000).select((F.col("id") % 7).alias("score"), "id", F.when(F.col("id") % 50 == 0, F.col("id") % 3).alias("team"))
    order = [F.col("score").desc(), F.col("id").asc()]
    numbered = outreach.number_within(rows, "team", order, "place").collect()
    teams = {}
    for r in sorted(numbered, key=lambda r: (-r["score"], r["id"])):
        teams.setdefault(r["team"], []).append(r["place"])
    assert sorted(map(len, teams.values())) == [133, 133, 134, 19600]
    assert all(places == list(range(1, len(places) + 1)) for places in teams.values())


def test_the_best_course_of_a_skill(spark):
    courses = spark.createDataFrame(
        [("C1", "writing", 5), ("C2", "writing", 6), ("C3", "writing", 7), ("C4", "safety", None), (None, "safety", 1), ("C5", None, 2)],
        "course_id string, target_skill string, estimated_hours int",
    )
    rates = spark.createDataFrame([("C2", 0.5), ("C3", 0.5), (None, 1.0)], "course_id string, completion_rate double")
    found = {tuple(r) for r in outreach.best_courses(courses, rates).collect()}
    assert found == {("writing", "C2", 6), ("safety", "C4", None)}


def test_plans_cover_every_gap_in_order(spark):
    folder = data_dir("sf0.001")
    plan = jobs.manager_outreach_plan(spark, folder).collect()
    gaps = {(r["employee_id"], r["skill"]) for r in jobs.role_skill_gaps(spark, folder).collect()}
    assert {(r["employee_id"], r["skill"]) for r in plan} == gaps and len(plan) == len(gaps)
    lists = {}
    for r in plan:
        rank = (r["propensity"] is None, -(r["propensity"] or 0), r["employee_id"], r["skill"])
        lists.setdefault(r["manager_id"], []).append((r["priority"], rank))
    for rows in lists.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [r for _, r in rows] == sorted(r for _, r in rows)


HISTORY = (
    "event_id string, employee_id string, course_id string, enrolled_date date, completed_date date, skill string, department string, "
    "role_title string, prior_attempts long, prior_skills long, prior_completions long, prior_avg_score double, prior_avg_days double, finished int"
)


def enrolments(spark, n, finish):
    """Made-up enrolments, one a day, finished after the number of days that ``finish`` tells."""
    rows = []
    for i in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        done = finish(i)
        # The last department appears in the test part only.
        rows.append((f"EV{i}", "E1", "C1", day, done and day + dt.timedelta(days=done), "writing", "Sales" if i < n * 9 // 10 else "New", None,
                     i % 4, 1, i % 2, None, None, int(bool(done))))
    return spark.createDataFrame(rows, HISTORY)
