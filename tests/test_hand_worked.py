"""A small hand-worked case with one instance of each data problem, and the
results worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows
from trainlytics import jobs

# Made-up rows for this test: ids, names and scores are invented.
EMPLOYEES = [
    ("A1", "data", "Analyst", "2020-01-06", ""),
    ("A2", "Data ", "Analyst", "2021-03-01", "A1"),
    ("A3", " field sales", "Rep", "2022-07-11", "A1"),
    ("A4", "DATA", "Lead", "2019-05-20", ""),
]
COURSES = [
    ("K1", "Query basics", "sql", "2"),
    ("K2", "Query tuning", "sql", "4"),
    ("K3", "Scripting", "python", "3"),
]
EVENTS = [
    ("V1", "A1", "K1", "2024-01-01", "2024-01-11", "80.0", "completed"),
    ("V1", "A1", "K1", "2024-01-01", "2024-01-11", "80.0", "completed"),
    ("V2", "A1", "K2", "2024-02-01", "2024-02-21", "90.0", "in_progress"),
    ("V3", "A1", "K3", "2024-03-01", "", "", "dropped"),
    ("V4", "A2", "K1", "2024-01-05", "", "", "completed"),
    ("V5", "A2", "K3", "2024-02-27", "2024-03-01", "n/a", "completed"),
    ("V6", "A3", "K3", "2024-04-01", "", "", "enrolled"),
    ("V6", "A3", "K3", "2024-04-01", "2024-04-06", "70.0", "completed"),
    ("V7", "A3", "K9", "2024-05-01", "", "", "enrolled"),
    ("V8", "A9", "K1", "2024-06-01", "", "", "enrolled"),
]

COVERAGE = [
    ("A1", "Data", "Analyst", "python", 0, None, None, 1),
    ("A1", "Data", "Analyst", "sql", 1, 90.0, 10, 2),
    ("A2", "Data", "Analyst", "python", 1, None, 3, 1),
    ("A2", "Data", "Analyst", "sql", 1, None, None, 1),
    ("A3", "Field Sales", "Rep", "python", 1, 70.0, 5, 1),
    ("A3", "Field Sales", "Rep", None, 0, None, None, 1),
    ("A9", None, None, "sql", 0, None, None, 1),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("hand")
    pq.write_table(
        pa.table({n: [r[i] for r in EMPLOYEES] for i, n in enumerate(
            ["employee_id", "department", "role_title", "hire_date", "manager_id"])}),
        root / "hris_employees.parquet",
    )
    pq.write_table(
        pa.table({n: [r[i] for r in COURSES] for i, n in enumerate(
            ["course_id", "course_title", "target_skill", "estimated_hours"])}),
        root / "course_catalog.parquet",
    )
    cols = ["event_id", "employee_id", "course_id", "enrolled_date", "completed_date", "quiz_score", "status"]
    data = {n: [r[i] for r in EVENTS] for i, n in enumerate(cols)}
    # Emission times: one per delivery, copies of a row share theirs.
    stamps = [dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i) for i in range(len(EVENTS))]
    stamps[1] = stamps[0]
    data["event_ts"] = pa.array(stamps, pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table(data), root / "lms_completions.parquet")
    pq.write_table(
        pa.table({"role_title": ["Analyst", "Rep"], "skill": ["sql", "sql"], "priority": ["required", "required"]}),
        root / "role_skills.parquet",
    )
    return str(root)


def test_coverage(spark, folder):
    assert_same_rows(jobs.skill_coverage(spark, folder), COVERAGE)


def test_coverage_mart_counts_conflicting_retry_twice(spark, folder):
    mart = [r if r[:4] != ("A3", "Field Sales", "Rep", "python") else r[:7] + (2,) for r in COVERAGE]
    assert_same_rows(jobs.skill_coverage_mart(spark, folder), mart)


def test_department_summaries(spark, folder):
    assert_same_rows(
        jobs.department_summary_events(spark, folder),
        [("Data", 2, 4, 85.0), ("Field Sales", 1, 1, 70.0), (None, 1, 0, None)],
    )
    assert_same_rows(
        jobs.department_summary_skills(spark, folder),
        [("Data", 2, 3, 90.0, 6.5), ("Field Sales", 1, 1, 70.0, 5.0), (None, 1, 0, None, None)],
    )


def test_employee_features(spark, folder):
    assert_same_rows(
        jobs.employee_features(spark, folder),
        [
            ("A1", "Data", "Analyst", 3, 1, 2, 90.0, 10.0, 0.5, 0),
            ("A2", "Data", "Analyst", 2, 2, 2, 80.0, 3.0, 1.0, 1),
            ("A3", "Field Sales", "Rep", 2, 1, 1, 70.0, 5.0, 1.0, 1),
            ("A9", None, None, 1, 0, 1, 80.0, 5.0, 0.0, 0),
        ],
    )
    medians = {r["employee_id"]: r["median_rate"] for r in jobs.label_above_median(spark, folder).collect()}
    assert set(medians.values()) == {0.75}


def test_role_gaps_and_chain(spark, folder):
    assert_same_rows(
        jobs.role_skill_gaps(spark, folder),
        [("A3", "Field Sales", "Rep", "sql", "never_started", 0)],
    )
    assert_same_rows(
        jobs.management_chain(spark, folder),
        [("A1", "A1", 0, "ok"), ("A2", "A1", 1, "ok"), ("A3", "A1", 1, "ok"), ("A4", "A4", 0, "ok")],
    )


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory):
    """The same case as header CSV exports without emission times, with the
    event columns in another order."""
    import csv

    root = tmp_path_factory.mktemp("hand_csv")

    def write(name, header, rows):
        with open(root / f"{name}.csv", "w", newline="", encoding="utf-8") as fh:
            out = csv.writer(fh)
            out.writerow(header)
            out.writerows(rows)

    write("hris_employees", ["employee_id", "department", "role_title", "hire_date", "manager_id"], EMPLOYEES)
    write("course_catalog", ["course_id", "course_title", "target_skill", "estimated_hours"], COURSES)
    order = [6, 0, 1, 2, 3, 4, 5]
    names = ["event_id", "employee_id", "course_id", "enrolled_date", "completed_date", "quiz_score", "status"]
    write("lms_completions", [names[i] for i in order], [[r[i] for i in order] for r in EVENTS])
    write("role_skills", ["role_title", "skill", "priority"], [("Analyst", "sql", "required"), ("Rep", "sql", "required")])
    return str(root)


def test_csv_extracts_give_the_same_coverage(spark, csv_folder):
    assert_same_rows(jobs.skill_coverage(spark, csv_folder), COVERAGE)
    raw = jobs.scan_parquet(spark, csv_folder)
    assert raw.columns[-1] == "event_ts" and raw.where("event_ts IS NOT NULL").count() == 0
