"""Operational reports over the raw, clean and coverage tables.

Each report is a grouped aggregate planned so that the wide inputs (events,
coverage) are reduced by key before any join with a table that grows with the
data, and small fixed tables (catalogue, role requirements) are broadcast only
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainlytics.functions.columns import (
    is_bad_date,
    is_bad_hours,
    is_bad_score,
    normalize_label,
)
from trainlytics.operators.coverage import COVERAGE_KEYS, is_completed
from trainlytics.operators.joins import broadcast_if_small, with_people
from trainlytics.sources.raw import EVENT_COLUMNS

SAFETY_SKILL = "workplace_safety"
REQUIRED = "required"


def _ratio(num: str, den: str) -> F.Column:
    return (F.col(num) / F.when(F.col(den) != 0, F.col(den))).cast("double")


# ---------------------------------------------------------- raw-data reports


def department_spelling_map(raw_employees: DataFrame) -> DataFrame:
    """Every raw department spelling, its canonical value, rows and employees."""
    per_id = raw_employees.groupBy(F.col("department").alias("raw_department"), "employee_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_id.groupBy("raw_department").agg(
        F.sum("rows").alias("rows"),
        F.count("employee_id").alias("employees"),
    ).select("raw_department", normalize_label("raw_department").alias("department"), "rows", "employees")


def unparseable_values_report(raw_employees: DataFrame, raw_courses: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Raw values failing their parse rule, counted per table, column and value."""

    def failing(df: DataFrame, table: str, column: str, bad) -> DataFrame:
        return df.where(bad(column)).groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "rows")

    parts = [
        failing(raw_employees, "hris_employees", "hire_date", is_bad_date),
        failing(raw_courses, "course_catalog", "estimated_hours", is_bad_hours),
    ]
    # The three event columns are unpivoted in one pass over the event table.
    checks = F.array(
        F.when(is_bad_date("enrolled_date"), F.struct(F.lit("enrolled_date").alias("c"), F.col("enrolled_date").alias("v"))),
        F.when(is_bad_date("completed_date"), F.struct(F.lit("completed_date").alias("c"), F.col("completed_date").alias("v"))),
        F.when(is_bad_score("quiz_score"), F.struct(F.lit("quiz_score").alias("c"), F.col("quiz_score").alias("v"))),
    )
    events = (
        raw_events.where(is_bad_date("enrolled_date") | is_bad_date("completed_date") | is_bad_score("quiz_score"))
        .select(F.explode(checks).alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy(F.col("x.c").alias("column_name"), F.col("x.v").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("lms_completions").alias("table_name"), "column_name", "raw_value", "rows")
    )
    return parts[0].unionByName(parts[1]).unionByName(events)


def event_retry_report(raw_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct payloads, conflicts."""
    payloads = raw_events.where(F.col("event_id").isNotNull()).groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = payloads.groupBy("event_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("payloads"),
    )
    return per_id.where(F.col("deliveries") >= 2).select(
        "event_id",
        "deliveries",
        "payloads",
        (F.col("deliveries") - F.col("payloads")).alias("exact_copies"),
        (F.col("payloads") > 1).alias("conflicting"),
    )


def event_key_duplicates(events: DataFrame) -> DataFrame:
    """Event-grain keys (NULLs grouping together) held by more than one row."""
    return (
        events.groupBy("event_id", "employee_id", "course_id", "enrolled_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


# -------------------------------------------------------- clean-data reports


STATUS_KINDS = ["promoted", "completed_without_date", "other_case_completed", "missing_status"]


def status_conflict_report(clean_events_with_raw_status: DataFrame) -> DataFrame:
    """Clean events whose sent status disagrees with the completion date, by kind.

    Kinds are tested in order and a row counts once; all kinds are listed.
    """
    raw = F.col("raw_status")
    has_date = F.col("completed_date").isNotNull()
    exact = F.coalesce(raw == F.lit("completed"), F.lit(False))
    kind = (
        F.when(has_date & ~exact, F.lit("promoted"))
        .when(exact & ~has_date, F.lit("completed_without_date"))
        .when(~exact & F.coalesce(F.lower(raw) == F.lit("completed"), F.lit(False)), F.lit("other_case_completed"))
        .when(raw.isNull() & ~has_date, F.lit("missing_status"))
    )
    counts = clean_events_with_raw_status.agg(
        *[F.count_if(kind == F.lit(k)).alias(k) for k in STATUS_KINDS]
    )
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("events")) for k in STATUS_KINDS])
    return counts.select(F.inline(rows))


def course_effectiveness(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course id as sent: enrolments, completions, rate, mean score, median days.

    The median is exact (mean of the two middle values for an even count). Its
    per-course state is one counter per distinct day count, which the fixed date
    span bounds, and it is merged map-side, so the hot compulsory course does
    not overload one task.
    """
    per_course = events.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count_if(is_completed()).alias("completions"),
        F.avg("quiz_score").alias("avg_quiz_score"),
        F.median("days_to_complete").alias("median_days"),
    )
    skills = broadcast_if_small(courses.select("course_id", F.col("target_skill").alias("skill")))
    return per_course.join(skills, "course_id", "left").select(
        "course_id",
        "skill",
        "enrolments",
        "completions",
        _ratio("completions", "enrolments").alias("completion_rate"),
        "avg_quiz_score",
        F.col("median_days").cast("double").alias("median_days"),
    )


def monthly_training_activity(events: DataFrame) -> DataFrame:
    """Per calendar month: enrolments, completions and distinct enrolling learners.

    Each event contributes an enrolment to the month of its enrolment date and,
    when completed with a date, a completion to the month of that date.
    """
    enrol = F.struct(
        F.trunc("enrolled_date", "month").alias("month"), F.lit(True).alias("is_enrol"), F.col("employee_id").alias("who")
    )
    done = F.struct(
        F.trunc("completed_date", "month").alias("month"), F.lit(False).alias("is_enrol"), F.lit(None).cast("string").alias("who")
    )
    both = F.array(
        F.when(F.col("enrolled_date").isNotNull(), enrol),
        F.when(is_completed() & F.col("completed_date").isNotNull(), done),
    )
    activity = events.select(F.explode(both).alias("a")).where(F.col("a").isNotNull()).select("a.*")
    # Learners are counted distinct per month via a (month, learner) pre-aggregate.
    per_learner = activity.groupBy("month", "who").agg(
        F.count_if(F.col("is_enrol")).alias("enrolments"),
        F.count_if(~F.col("is_enrol")).alias("completions"),
    )
    return per_learner.groupBy("month").agg(
        F.sum("enrolments").alias("enrolments"),
        F.sum("completions").alias("completions"),
        F.count_if(F.col("who").isNotNull() & (F.col("enrolments") > 0)).alias("learners"),
    ).select("month", "enrolments", "completions", "learners")


def reenrolment_report(events: DataFrame) -> DataFrame:
    """Learner-course pairs enrolled under two or more event ids."""
    keyed = events.where(
        F.col("employee_id").isNotNull() & F.col("event_id").isNotNull() & F.col("course_id").isNotNull()
    )
    per_event = keyed.groupBy("employee_id", "course_id", "event_id").agg(
        F.min("enrolled_date").alias("first_enrolled"),
        F.max("enrolled_date").alias("last_enrolled"),
        F.max(is_completed()).alias("ever_completed"),
    )
    return (
        per_event.groupBy("employee_id", "course_id")
        .agg(
            F.count(F.lit(1)).alias("enrolments"),
            F.min("first_enrolled").alias("first_enrolled"),
            F.max("last_enrolled").alias("last_enrolled"),
            F.max("ever_completed").alias("ever_completed"),
        )
        .where(F.col("enrolments") >= 2)
    )


def training_hours_by_employee(events: DataFrame, courses: DataFrame, employees: DataFrame) -> DataFrame:
    """Estimated hours of distinct courses completed, per learner."""
    done = events.where(is_completed() & F.col("employee_id").isNotNull()).select("employee_id", "course_id").distinct()
    hours = broadcast_if_small(courses.select("course_id", "estimated_hours"))
    per_learner = (
        done.join(hours, "course_id", "left")
        .groupBy("employee_id")
        .agg(
            F.count("course_id").alias("courses_completed"),
            F.sum(F.coalesce(F.col("estimated_hours"), F.lit(0))).cast("bigint").alias("hours"),
        )
    )
    people = employees.select("employee_id", "department")
    return per_learner.join(people, "employee_id", "left").select(
        "employee_id", "department", "courses_completed", "hours"
    )


def orphan_events_report(events: DataFrame, courses: DataFrame, employees: DataFrame) -> DataFrame:
    """Clean events whose learner or course is missing from the clean dimensions."""
    known_courses = broadcast_if_small(courses.select("course_id", F.lit(True).alias("_course_known")))
    known_people = employees.where(F.col("employee_id").isNotNull()).select(
        "employee_id", F.lit(True).alias("_person_known")
    )
    rows = events.select("event_id", "employee_id", "course_id", "enrolled_date").join(known_courses, "course_id", "left")
    flagged = with_people(rows, known_people).select(
        "event_id",
        "employee_id",
        "course_id",
        "enrolled_date",
        F.col("_person_known").isNull().alias("missing_employee"),
        F.col("_course_known").isNull().alias("missing_course"),
    )
    return flagged.where(F.col("missing_employee") | F.col("missing_course"))


# ----------------------------------------------------- coverage-based reports


def open_skill_gaps(coverage: DataFrame) -> DataFrame:
    """Skills a known learner started (has attempts) but never completed."""
    return coverage.where(
        (F.col("skill_completed") == 0) & F.col("employee_id").isNotNull() & F.col("skill").isNotNull()
    ).select("employee_id", "department", "role_title", "skill", "attempts")


def department_skill_matrix(coverage: DataFrame) -> DataFrame:
    """Per department and skill: learners, learners who completed, and the share.

    Coverage holds one row per learner and skill, so counting rows counts
    distinct learners.
    """
    return (
        coverage.where(F.col("employee_id").isNotNull())
        .groupBy("department", "skill")
        .agg(
            F.count("employee_id").alias("learners"),
            F.count_if(F.col("skill_completed") == 1).alias("completed"),
        )
        .select("department", "skill", "learners", "completed", _ratio("completed", "learners").alias("completed_share"))
    )


def _learner_progress(coverage: DataFrame) -> DataFrame:
    """Per learner: has coverage, has completed anything, skills completed."""
    return coverage.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.lit(True).alias("active"),
        (F.max("skill_completed") == 1).alias("completing"),
        F.sum("skill_completed").alias("skills_completed"),
    )


def manager_team_coverage(employees: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per line manager: direct reports, reports active, reports completing, and
    skills completed across the team."""
    reports = employees.where(
        F.col("employee_id").isNotNull()
        & F.col("manager_id").isNotNull()
        & (F.col("manager_id") != F.col("employee_id"))
    ).select("employee_id", "manager_id")
    joined = reports.join(_learner_progress(coverage), "employee_id", "left")
    return joined.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("active_reports"),
        F.count_if(F.coalesce(F.col("completing"), F.lit(False))).alias("completing_reports"),
        F.coalesce(F.sum("skills_completed"), F.lit(0)).cast("bigint").alias("team_skills_completed"),
    )


def safety_training_compliance(employees: DataFrame, coverage: DataFrame, skill: str = SAFETY_SKILL) -> DataFrame:
    """Per department: employees, and those who completed the compulsory skill."""
    compliant = coverage.where(
        (F.col("skill") == F.lit(skill)) & (F.col("skill_completed") == 1) & F.col("employee_id").isNotNull()
    ).select("employee_id").distinct().withColumn("compliant", F.lit(True))
    people = employees.where(F.col("employee_id").isNotNull()).select("employee_id", "department")
    return (
        people.join(compliant, "employee_id", "left")
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.count_if(F.coalesce(F.col("compliant"), F.lit(False))).alias("compliant"),
        )
        .select("department", "employees", "compliant", _ratio("compliant", "employees").alias("compliant_share"))
    )


def required_skills(role_skills: DataFrame) -> DataFrame:
    """Distinct (role_title, skill) pairs marked required in any row."""
    return role_skills.where(F.col("priority") == F.lit(REQUIRED)).select("role_title", "skill").distinct()


def role_skill_gaps(employees: DataFrame, coverage: DataFrame, role_skills: DataFrame) -> DataFrame:
    """Per employee, each skill their role requires and they have not completed.

    The role requirements are a small fixed table and are broadcast after a
    size check, so a role held by many employees causes no skew.
    """
    needed = broadcast_if_small(required_skills(role_skills))
    people = employees.where(F.col("employee_id").isNotNull()).select("employee_id", "department", "role_title")
    wanted = people.join(needed, "role_title", "inner")
    progress = coverage.where(F.col("employee_id").isNotNull() & F.col("skill").isNotNull()).groupBy(
        "employee_id", "skill"
    ).agg(
        F.max("skill_completed").alias("done"),
        F.sum("attempts").alias("attempts"),
    )
    joined = wanted.join(progress, ["employee_id", "skill"], "left")
    return joined.where(F.coalesce(F.col("done"), F.lit(0)) != 1).select(
        "employee_id",
        "department",
        "role_title",
        "skill",
        F.when(F.col("done").isNull(), F.lit("never_started")).otherwise(F.lit("started_not_finished")).alias("gap"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


# ------------------------------------------------------------ path parity


PARITY_MEASURES = [
    ("attempts", "attempts"),
    ("skill_completed", "skill_completed"),
    ("best_quiz_score", "best_quiz_score"),
    ("fastest_days_to_complete", "fastest_days"),
]


def path_parity_report(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows where two coverage tables disagree, keyed null-safely.

    ``side`` says whether the key is only on the left, only on the right, or on
    both with some measure different (NULL equal to NULL).
    """
    lhs = left.select(*COVERAGE_KEYS, *[F.col(m).alias(f"{out}_left") for m, out in PARITY_MEASURES], F.lit(True).alias("_l"))
    rhs = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in COVERAGE_KEYS],
        *[F.col(m).alias(f"{out}_right") for m, out in PARITY_MEASURES],
        F.lit(True).alias("_r"),
    )
    cond = None
    for k in COVERAGE_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = lhs.join(rhs, cond, "full_outer")
    same = None
    for _, out in PARITY_MEASURES:
        c = F.col(f"{out}_left").eqNullSafe(F.col(f"{out}_right"))
        same = c if same is None else same & c
    side = (
        F.when(F.col("_r").isNull(), F.lit("left_only"))
        .when(F.col("_l").isNull(), F.lit("right_only"))
        .otherwise(F.lit("both"))
    )
    keys = [F.when(F.col("_l").isNotNull(), F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in COVERAGE_KEYS]
    return joined.where(F.col("_l").isNull() | F.col("_r").isNull() | ~same).select(
        *keys,
        side.alias("side"),
        "attempts_left",
        "attempts_right",
        "skill_completed_left",
        "skill_completed_right",
        "best_quiz_score_left",
        "best_quiz_score_right",
        "fastest_days_left",
        "fastest_days_right",
    )


def approx_learners_by_department(events: DataFrame, employees: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct learners and exact events per department.

    Events are reduced per learner before the employee join; learners are then
    estimated with a HyperLogLog++ sketch (relative standard deviation ``rsd``),
    whose per-partition sketches merge without any exact distinct shuffle.
    """
    per_learner = events.groupBy("employee_id").agg(F.count(F.lit(1)).alias("events"))
    people = employees.select("employee_id", "department")
    return (
        per_learner.join(people, "employee_id", "left")
        .groupBy("department")
        .agg(
            F.approx_count_distinct("employee_id", rsd).alias("learners"),
            F.sum("events").alias("events"),
        )
    )



def dimension_duplicate_report(raw_employees: DataFrame, raw_courses: DataFrame) -> DataFrame:
    """Employee and course ids listed in more than one raw row.

    Per id: rows received, distinct payloads (all columns compared exactly),
    exact copies, and whether the copies conflict. Conflicting copies are the
    rows where the clean layer's survivor rule decides what is kept.
    """

    def per_table(df: DataFrame, table: str, key: str) -> DataFrame:
        payloads = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_id = payloads.groupBy(key).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("payloads"))
        return per_id.where(F.col("copies") >= 2).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("record_id"),
            F.col("copies").alias("rows"),
            "payloads",
            (F.col("copies") - F.col("payloads")).alias("exact_copies"),
            (F.col("payloads") > 1).alias("conflicting"),
        )

    return per_table(raw_employees, "hris_employees", "employee_id").unionByName(
        per_table(raw_courses, "course_catalog", "course_id")
    )


SKETCH_LG_K = 12


def department_learner_sketches(events: DataFrame, employees: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per department and enrolment month, a mergeable distinct-learner sketch.

    Each row holds a HyperLogLog sketch of the month's learners and its estimate.
    Dashboards union the sketches of any range of months (see
    :func:`learners_over_months`) without rescanning events. Events are reduced to
    (learner, month) before the employee join, so hot learners are combined
    map-side.
    """
    per_learner_month = (
        events.where(F.col("employee_id").isNotNull() & F.col("enrolled_date").isNotNull())
        .groupBy("employee_id", F.trunc("enrolled_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    people = employees.select("employee_id", "department")
    return (
        per_learner_month.join(people, "employee_id", "left")
        .groupBy("department", "month")
        .agg(F.hll_sketch_agg("employee_id", lg_k).alias("sketch"), F.sum("events").alias("events"))
        .select("department", "month", F.hll_sketch_estimate("sketch").alias("learners"), "events", "sketch")
    )


def learners_over_months(sketches: DataFrame) -> DataFrame:
    """Distinct-learner estimates per department over all months given, by
    merging the stored monthly sketches."""
    return sketches.groupBy("department").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("learners"), F.sum("events").alias("events")
    )


def required_skill_completion_by_role(employees: DataFrame, coverage: DataFrame, role_skills: DataFrame) -> DataFrame:
    """Per role and each skill it requires: holders, holders who started it,
    holders who completed it, and the completed share.

    Roles listed with required skills but held by nobody appear with zero
    holders. Role requirements are broadcast after a size check; the per-role
    counts aggregate partially, so a role held by many employees is no hot spot.
    """
    needed = broadcast_if_small(required_skills(role_skills))
    people = employees.where(F.col("employee_id").isNotNull()).select("employee_id", "role_title")
    progress = coverage.where(F.col("employee_id").isNotNull() & F.col("skill").isNotNull()).groupBy(
        "employee_id", "skill"
    ).agg(F.max("skill_completed").alias("done"))
    per_holder = people.join(needed, "role_title", "inner").join(progress, ["employee_id", "skill"], "left")
    counts = per_holder.groupBy("role_title", "skill").agg(
        F.count(F.lit(1)).alias("holders"),
        F.count_if(F.col("done").isNotNull()).alias("started"),
        F.count_if(F.col("done") == 1).alias("completed"),
    )
    return needed.join(counts, ["role_title", "skill"], "left").select(
        "role_title",
        "skill",
        F.coalesce(F.col("holders"), F.lit(0)).cast("bigint").alias("holders"),
        F.coalesce(F.col("started"), F.lit(0)).cast("bigint").alias("started"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed"),
        _ratio("completed", "holders").alias("completed_share"),
    )
