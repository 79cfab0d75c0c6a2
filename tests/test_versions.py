"""Published versions stay readable and unchanged whatever happens to later ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalize_rows
from trainlytics import jobs
from trainlytics.operators import cleansing, coverage
from trainlytics.sources import versions
from trainlytics.sources.raw import RawTables


def test_readers_see_complete_versions_only(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(versions.NoVersionError):
        versions.read_version(spark, root, "a")
    one = spark.range(3)
    versions.publish_version(spark, root, 2023, {"a": one, "b": one})
    # The second table breaks off, as a lost cluster would.
    broken = one.select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(PySparkException):
        versions.publish_version(spark, root, 2024, {"a": spark.range(9), "b": broken})
    assert versions.read_version(spark, root, "a").count() == 3
    with pytest.raises(versions.NoVersionError):
        versions.read_version(spark, root, "a", 2024)
    versions.publish_version(spark, root, 2024, {"a": spark.range(5), "b": one})
    versions.publish_version(spark, root, 2023, {"a": spark.range(4), "b": one})
    assert versions.read_version(spark, root, "a").count() == 5
    found = versions.read_all_versions(spark, root, "a").groupBy("version").count().collect()
    assert {tuple(r) for r in found} == {(2023, 4), (2024, 5)}


def test_yearly_reports(spark, tmp_path):
    folder, store = data_dir("odd"), str(tmp_path / "reports")
    first = normalize_rows(jobs.published_report_history(spark, folder, store).collect())
    current = versions.read_version(spark, store, "department_training_summary")
    assert normalize_rows(current.collect()) == normalize_rows(jobs.department_summary_events(spark, folder).collect())
    coverage = versions.read_version(spark, store, "employee_skill_coverage")
    assert coverage.count() == jobs.skill_coverage(spark, folder).count()
    assert normalize_rows(jobs.published_report_history(spark, folder, store).collect()) == first


def test_yearly_reports_clean_the_events_once(spark, tmp_path, monkeypatch):
    """Each version equals the reports on the events sent so far, though the events are cleaned once, not once a year."""
    # Made up for the test: retries of later years that change, replace or only repeat an event, with and without a learner.
    sent = [
        (2021, None, None, "enrolled"), (2022, "2022-01-02", "50", "completed"), (2022, "2022-01-02", "70", "completed"),
        (2024, None, "90", "dropped"), (2025, "2025-01-01", None, None),
    ]
    rows = [
        (f"E{i}", learner, f"C{i % 3}", "2021-02-03", done, score, status, dt.datetime(year, 6, 1))
        for i, learner in enumerate(["L1", "L1", "L2", None, None, " ", "L9"])
        for year, done, score, status in sent[i % 3 :]
    ]
    tables = {
        "lms_completions": (rows, "event_id string, employee_id string, course_id string, enrolled_date string, completed_date string, "
                            "quiz_score string, status string, event_ts timestamp"),
        "course_catalog": ([("C0", "a", "sql", "3"), ("C1", "b", "sql", "3")],
                           "course_id string, course_title string, target_skill string, estimated_hours string"),
        "hris_employees": ([("L1", "Sales", "rep", "2020-01-01", None), ("L2", "Legal", "clerk", "2020-01-01", "L1")],
                           "employee_id string, department string, role_title string, hire_date string, manager_id string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    typed, cleaned, store = cleansing.typed_events, [], str(tmp_path / "reports")
    monkeypatch.setattr(cleansing, "typed_events", lambda *a, **k: cleaned.append(1) or typed(*a, **k))
    jobs.published_report_history(spark, str(tmp_path), store)
    assert len(cleaned) == 1

    raw = RawTables(spark, str(tmp_path))
    courses, employees = cleansing.clean_courses(raw.courses), cleansing.clean_employees(raw.employees)
    assert list(versions.published_versions(spark, store)) == [2021, 2022, 2024, 2025]
    for year in versions.published_versions(spark, store):
        clean = cleansing.clean_completions(raw.completions.where(F.year("event_ts") <= year))
        for table, expected in {
            "employee_skill_coverage": coverage.skill_coverage(clean, courses, employees),
            "department_training_summary": coverage.department_summary_events(clean, employees),
        }.items():
            assert normalize_rows(versions.read_version(spark, store, table, year).collect()) == normalize_rows(expected.collect())
