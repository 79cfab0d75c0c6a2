"""Physical plans stay on the JVM and scale out: no Python evaluation, no window
without a partition key, no cartesian or nested-loop join. Also the coverage
invariants that must hold however the input is partitioned."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from trainlytics import jobs
from trainlytics.operators import cleansing, coverage, joins
from trainlytics.sources.raw import RawTables

LAZY_JOBS = [
    "clean_employees",
    "clean_courses",
    "clean_completions",
    "stage_completions",
    "reconcile_status",
    "quarantine_report",
    "enrich_events",
    "skill_coverage",
    "skill_coverage_mart",
    "department_summary_events",
    "department_summary_skills",
    "employee_rollup",
    "layer_row_counts",
    "source_contract_checks",
    "department_spelling_map",
    "unparseable_values_report",
    "status_conflict_report",
    "event_retry_report",
    "orphan_events_report",
    "reenrolment_report",
    "course_effectiveness",
    "monthly_training_activity",
    "training_hours_by_employee",
    "open_skill_gaps",
    "department_skill_matrix",
    "manager_team_coverage",
    "safety_training_compliance",
    "role_skill_gaps",
    "path_parity_report",
    "approx_learners_by_department",
    "dimension_duplicate_report",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_is_jvm_side_and_partitioned(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    for line in plan.splitlines():
        if "Window [" in line:
            spec = re.search(r"\], \[(.*?)\], \[", line)
            assert spec and spec.group(1).strip(), f"window without partition key: {line}"


def test_attempts_sum_to_clean_events(spark):
    path = data_dir("odd")
    events = jobs.clean_completions(spark, path).count()
    total = jobs.skill_coverage(spark, path).agg(F.sum("attempts")).first()[0]
    assert total == events


def test_coverage_does_not_depend_on_partitioning(spark):
    raw = RawTables(spark, data_dir("odd"))
    courses, employees = cleansing.clean_courses(raw.courses), cleansing.clean_employees(raw.employees)
    base = coverage.skill_coverage(cleansing.clean_completions(raw.completions), courses, employees).collect()
    shuffled = cleansing.clean_completions(raw.completions.repartition(13, "event_ts").sortWithinPartitions(F.rand(5)))
    assert_same_rows(coverage.skill_coverage(shuffled, courses.repartition(3), employees.repartition(5)), base)


def test_hot_learner_and_hot_course(spark, tmp_path):
    """A third of all events from one learner on one course: the result is exact
    and the deduplication aggregates partially before its shuffle."""
    import datetime as dt
    from collections import Counter

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Made-up extracts for this test.
    people = [(f"P{i}", "ops", "Clerk", "2020-01-01", "") for i in range(30)]
    courses = [("K1", "Hot", "safety", "1"), ("K2", "Cold", "sql", "2")]
    events = []
    for i in range(900):
        who = "P0" if i % 3 == 0 else f"P{i % 30}"
        course = "K1" if i % 3 == 0 else "K2"
        events.append((f"V{i}", who, course, "2024-01-01", "2024-01-05" if i % 2 else "", "70.0", "enrolled"))
    events += events[:300]  # redeliveries of the first third
    root = tmp_path / "hot"
    root.mkdir()
    cols = ["employee_id", "department", "role_title", "hire_date", "manager_id"]
    pq.write_table(pa.table({c: [r[i] for r in people] for i, c in enumerate(cols)}), root / "hris_employees.parquet")
    cols = ["course_id", "course_title", "target_skill", "estimated_hours"]
    pq.write_table(pa.table({c: [r[i] for r in courses] for i, c in enumerate(cols)}), root / "course_catalog.parquet")
    cols = ["event_id", "employee_id", "course_id", "enrolled_date", "completed_date", "quiz_score", "status"]
    data = {c: [r[i] for r in events] for i, c in enumerate(cols)}
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data["event_ts"] = pa.array([base + dt.timedelta(seconds=int(r[0][1:])) for r in events], pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table(data), root / "lms_completions.parquet")

    result = jobs.skill_coverage(spark, str(root))
    skills = {"K1": "safety", "K2": "sql"}
    attempts = Counter((r[1], skills[r[2]]) for r in {r[0]: r for r in events}.values())
    got = {(r["employee_id"], r["skill"]): r["attempts"] for r in result.collect()}
    assert got == dict(attempts)
    plan = _plan(jobs.clean_completions(spark, str(root)))
    first_exchange = plan.index("Exchange")
    assert "partial_min" in plan[first_exchange:], "survivor selection must aggregate before shuffling"


def test_events_without_a_learner_are_spread_over_the_tasks(spark):
    """Half of all events have no id: they keep their row, match nobody and share no task."""
    events = spark.range(4000).selectExpr(
        "concat('V', id) AS event_id", "if(id % 2 = 0, NULL, concat('P', id % 50)) AS employee_id", "'K1' AS course_id", "DATE'2024-01-01' AS enrolled_date")
    people = spark.range(40).selectExpr("concat('P', id) AS employee_id", "'ops' AS department").hint("merge")
    joined = joins.with_people(events, people)
    assert joined.columns == [*events.columns, "department"]
    assert joined.count() == 4000 and joined.where("department IS NOT NULL").count() == 1600
    assert joined.where("employee_id IS NULL AND department IS NOT NULL").isEmpty()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in joined.where("employee_id IS NULL").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 500
