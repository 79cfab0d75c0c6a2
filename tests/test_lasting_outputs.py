"""Tables and models kept in a lasting folder: replaced by each run, usable by later ones."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from trainlytics import jobs
from trainlytics.operators import model
from trainlytics.sources import layers


def test_store_holds_one_copy_of_the_latest_run(spark, tmp_path):
    store = tmp_path / "store"
    jobs.refresh_to_store(spark, data_dir("sf0.001"), str(store))
    # What a stopped write leaves behind, and a file of somebody else; both made up for the test.
    (store / "silver" / "courses" / "_SUCCESS").unlink()
    (store / "silver" / "courses" / "_temporary").mkdir()
    (store / "notes.txt").write_text("keep")
    rows = jobs.refresh_to_store(spark, data_dir("odd"), str(store)).collect()
    counts = {r["location"]: r["rows"] for r in rows}
    coverage = jobs.skill_coverage(spark, data_dir("odd")).collect()
    assert len(rows) == len(counts) == 7
    assert counts["gold/employee_skill_coverage"] == counts["gold/employee_skill_coverage.csv"] == len(coverage)
    assert counts["silver/courses"] == jobs.clean_courses(spark, data_dir("odd")).count()
    assert_same_rows(layers.read_csv(spark, str(store / "gold/employee_skill_coverage.csv"), layers.COVERAGE_SCHEMA), coverage)
    assert (store / "notes.txt").read_text() == "keep"


def test_saved_model_scores_other_employees(spark, tmp_path):
    saved = str(tmp_path / "model")
    with pytest.raises(model.IncompleteModelError):
        jobs.score_saved_model(spark, data_dir("odd"), saved)
    jobs.propensity_training_run(spark, data_dir("sf0.001"), saved)
    scored = jobs.score_saved_model(spark, data_dir("odd"), saved)
    rows = scored.collect()
    assert len(rows) == jobs.employee_features(spark, data_dir("odd")).count()
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    assert_same_rows(jobs.score_saved_model(spark, data_dir("odd"), saved), rows)


def test_clean_jobs_store_their_quarantine(spark, tmp_path):
    folder = data_dir("odd")
    wanted = {r["table_name"]: r["count"] for r in jobs.quarantine_report(spark, folder).groupBy("table_name").count().collect()}
    for job, table in ((jobs.clean_employees, "hris_employees"), (jobs.clean_courses, "course_catalog"), (jobs.clean_completions, "lms_completions")):
        job(spark, folder, str(tmp_path / table))
        assert spark.read.parquet(str(tmp_path / table / "quarantine")).count() == wanted[table] > 0
