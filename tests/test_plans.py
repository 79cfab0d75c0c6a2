"""Batch plans: lossless CSV round trip, idempotent reruns, and training gated on
the data contracts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from trainlytics.functions import parse_score
from trainlytics.operators import quality
from trainlytics.plans import refresh
from trainlytics.sources import layers
from trainlytics.sources.raw import RawTables


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up coverage rows with awkward text for this test.
    rows = [
        ("E1", "\tengineering", "  padded role  ", "stream_processing", 1, 72.3, 4, 2),
        ("E2", "Opérations", 'Lead, "Special" Projects', None, 0, None, None, 1),
        (None, None, None, "workplace_safety", 1, 100.0, -3, 7),
        ("E3", "Customer  Care", "Agent", "service_design", 0, 0.1, 0, 9_000_000_000),
    ]
    df = spark.createDataFrame(rows, layers.COVERAGE_SCHEMA)
    path = str(tmp_path / "coverage_csv")
    layers.write_csv(df.repartition(3), path)
    back = layers.read_csv(spark, path, layers.COVERAGE_SCHEMA)
    assert_same_rows(back, rows)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) >= 1


def test_silver_rerun_is_identical(spark, tmp_path):
    raw = RawTables(spark, data_dir("odd"))
    out = str(tmp_path / "silver")
    first = {r["table"]: r["rows"] for r in refresh.silver_refresh(spark, raw, out).collect()}
    stored = {n: layers.read_layer(spark, out, n).collect() for n in refresh.SILVER_TABLES}
    second = {r["table"]: r["rows"] for r in refresh.silver_refresh(spark, raw, out).collect()}
    assert first == second
    for n in refresh.SILVER_TABLES:
        assert_same_rows(layers.read_layer(spark, out, n), stored[n])
    assert layers.read_layer(spark, out, "quarantine").count() > 0


def test_daily_refresh_skips_training_on_failed_contracts(spark, tmp_path):
    run = refresh.daily_refresh(
        spark, RawTables(spark, data_dir("sf0.001")), str(tmp_path / "daily"), str(tmp_path / "model"), prefix="t1_"
    )
    tables = {r["table"] for r in run.tables.collect()}
    assert not run.trained and run.failed and run.reason
    assert "employee_features" not in tables
    assert {"employees", "employee_skill_coverage", "fct_employee_skill_coverage", "stg_completions"} <= tables


def test_stages_after_a_failure():
    def broken():
        raise RuntimeError("made up for the test")

    def ended(steps):
        return [(s.status, s.failed_tests, s.blocked_by) for s in refresh.run_stages(steps, only_when_all_passed=("train",))]

    fine, two_failed = (lambda: 0), (lambda: 2)
    assert ended({"a": fine, "train": fine}) == [("succeeded", 0, None)] * 2
    assert ended({"a": two_failed, "b": fine, "train": fine}) == [("failed", 2, None), ("succeeded", 0, None), ("skipped", 0, "a")]
    assert ended({"a": two_failed, "b": broken, "c": fine, "train": fine}) == [
        ("failed", 2, None), ("failed", 0, None), ("skipped", 0, "a"), ("skipped", 0, "a"),
    ]


def test_the_command_line_tells_of_a_failed_run(tmp_path, monkeypatch, capsys, spark):
    from trainlytics import __main__ as command
    from trainlytics import session

    monkeypatch.setattr(session, "build_session", lambda master: spark)
    monkeypatch.setattr(spark, "stop", lambda: None)
    out = str(tmp_path / "status")
    assert command.main(["daily_run_status", data_dir("sf0.001"), out, "--master", "local[2]"]) == 1
    assert "contracts failed" in capsys.readouterr().err
    stages = [tuple(r) for r in spark.read.parquet(out).orderBy("position").collect()]
    assert [s[1:3] for s in stages] == [
        ("source_tests", "failed"), ("clean_layer", "succeeded"), ("reporting_layer", "succeeded"), ("marts", "succeeded"),
        ("mart_tests", "failed"), ("model_training", "skipped"),
    ]
    assert stages[-1][4] == "source_tests" and stages[0][3] > 0


def _contract_clean_copy(spark, folder: str, out: str) -> str:
    """Writes a copy of the raw tables trimmed so that all fifteen contracts pass."""
    raw = RawTables(spark, folder)
    employees = (
        raw.employees.where(F.col("employee_id").isNotNull() & F.col("department").isNotNull())
        .where(F.trim("department") != "")
        .dropDuplicates(["employee_id"])
    )
    courses = raw.courses.where(F.col("target_skill").isin(quality.CURRENT_SKILLS)).dropDuplicates(["course_id"])
    score = parse_score("quiz_score")
    events = (
        raw.completions.where(F.col("event_id").isNotNull())
        .join(employees.select("employee_id"), "employee_id", "left_semi")
        .join(courses.select("course_id"), "course_id", "left_semi")
        .where(score.isNull() | score.between(0, 100))
    )
    for name, df in {"hris_employees": employees, "course_catalog": courses, "lms_completions": events}.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"{name}.parquet"))
    raw.role_skills.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "role_skills.parquet"))
    return out


def test_daily_refresh_trains_when_contracts_pass(spark, tmp_path):
    folder = _contract_clean_copy(spark, data_dir("sf0.001"), str(tmp_path / "raw"))
    run = refresh.daily_refresh(
        spark, RawTables(spark, folder), str(tmp_path / "daily"), str(tmp_path / "model"), prefix="t2_"
    )
    assert run.trained and not run.failed, run.reason
    counts = {r["table"]: r["rows"] for r in run.tables.collect()}
    assert counts["employee_features"] > 0
    assert os.path.isdir(str(tmp_path / "model"))


def test_writers_refuse_to_replace_unrelated_folders(spark, tmp_path):
    import pytest

    foreign = tmp_path / "notes"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not a dataset")  # made up for the test
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(FileExistsError):
        layers.write_layer(df, str(tmp_path), "notes")
    with pytest.raises(FileExistsError):
        layers.write_csv(df, str(foreign))
    assert (foreign / "keep.txt").read_text() == "not a dataset"
    layers.write_layer(df, str(tmp_path), "fresh")
    layers.write_layer(df, str(tmp_path), "fresh")
    assert layers.read_layer(spark, str(tmp_path), "fresh").count() == 1


def test_both_paths_agree_without_repeats(spark, tmp_path):
    from trainlytics import jobs

    folder = _contract_clean_copy(spark, data_dir("odd"), str(tmp_path / "raw"))
    raw = RawTables(spark, folder)
    # One row per event id: no redeliveries and no superseded notices remain.
    events = raw.completions.dropDuplicates(["event_id"])
    events.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "lms_completions_once.parquet"))
    once = spark.read.parquet(os.path.join(folder, "lms_completions_once.parquet"))
    once.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "lms_completions.parquet"))
    assert_same_rows(jobs.skill_coverage(spark, folder), jobs.skill_coverage_mart(spark, folder).collect())
    assert jobs.path_parity_report(spark, folder).count() == 0
