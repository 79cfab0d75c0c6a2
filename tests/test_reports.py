"""Reports without an exact SQL statement, checked against exact brute force."""

from __future__ import annotations

from tests.conftest import data_dir, duck_for
from trainlytics import jobs
from trainlytics.reference_sql import reference_sql


def test_approx_learners_within_five_percent(spark):
    path = data_dir("sf0.01")
    con = duck_for(path)
    exact = {
        r[0]: (r[1], r[2])
        for r in con.sql(
            f"SELECT department, count(DISTINCT employee_id), count(*) FROM ({reference_sql('enrich_events')}) "
            "GROUP BY department"
        ).fetchall()
    }
    got = {r["department"]: (r["learners"], r["events"]) for r in jobs.approx_learners_by_department(spark, path).collect()}
    assert got.keys() == exact.keys()
    for dept, (learners, events) in got.items():
        want_learners, want_events = exact[dept]
        assert events == want_events
        assert abs(learners - want_learners) <= 0.05 * want_learners, (dept, learners, want_learners)


def test_event_grain_unique_after_cleaning_but_not_in_staging(spark):
    from trainlytics.operators import reports

    path = data_dir("odd")
    assert reports.event_key_duplicates(jobs.clean_completions(spark, path)).count() == 0
    assert jobs.event_key_uniqueness_check(spark, path).count() > 0


def test_monthly_sketches_merge_to_distinct_learners(spark):
    from trainlytics.operators import reports

    path = data_dir("sf0.01")
    sketches = jobs.department_learner_sketches(spark, path)
    merged = {r["department"]: r["learners"] for r in reports.learners_over_months(sketches).collect()}
    con = duck_for(path)
    exact = dict(
        con.sql(
            f"SELECT department, count(DISTINCT employee_id) FROM ({reference_sql('enrich_events')}) "
            "WHERE employee_id IS NOT NULL AND enrolled_date IS NOT NULL GROUP BY department"
        ).fetchall()
    )
    assert merged.keys() == exact.keys()
    for dept, want in exact.items():
        assert abs(merged[dept] - want) <= 0.05 * want, (dept, merged[dept], want)
    monthly = sketches.collect()
    assert all(r["learners"] >= 1 for r in monthly)
