"""Employee-skill coverage and the reports built on it.

Several courses teach one skill, so the central grain is (employee, skill).
Coverage measures are independent: the best score and the fastest completion may
come from different events, neither is limited to completed events, and
``attempts`` counts dropped enrolments too.

Plan shape: events are joined to the (broadcast) catalogue and aggregated to one
row per (employee_id, skill) *before* the employee join, so the join that grows
with the data carries one row per learner-skill instead of one per event, and a
very active learner is pre-aggregated on the map side instead of skewing a join
partition. Department and role depend on employee_id alone, so the result equals
grouping the fully joined events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainlytics.functions.columns import COMPLETED
from trainlytics.operators.joins import with_courses

COVERAGE_KEYS = ["employee_id", "department", "role_title", "skill"]
COVERAGE_MEASURES = ["skill_completed", "best_quiz_score", "fastest_days_to_complete", "attempts"]
COVERAGE_COLUMNS = COVERAGE_KEYS + COVERAGE_MEASURES


def is_completed(status: Column | str = "status") -> Column:
    """Exactly 'completed' (case-sensitive); NULL counts as not completed."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(COMPLETED), F.lit(False))


#: Values from here on are summed as doubles; all others exactly.
FAR_VALUE = 1e12


def rounded_mean(total: Column, far_total: Column, count: Column, places: int = 1) -> Column:
    """The mean rounded half away from zero, in exact decimal arithmetic; NULL when ``count`` is 0.

    ``total`` and ``far_total`` come from :func:`exact_total` and :func:`far_total`.
    Only when a value was too large for the exact sum is the mean a double's.
    """
    n = F.when(count > 0, count)
    exact = F.round(total.try_cast("decimal(24,6)") / n.cast("decimal(18,0)"), places).cast("double")
    rough = F.round((F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(far_total, F.lit(0.0))) / n, places)
    return F.coalesce(F.when(far_total.isNull(), exact), rough)


def exact_total(c: str) -> Column:
    """The exact sum of all values but very large ones."""
    return F.sum(F.when(F.abs(F.col(c)) < FAR_VALUE, F.col(c)).cast("decimal(18,6)"))


def far_total(c: str) -> Column:
    """The sum of the very large values, NULL when there are none."""
    return F.sum(F.when(F.abs(F.col(c)) >= FAR_VALUE, F.col(c).cast("double")))


def skill_measures() -> list[Column]:
    """The four coverage measures over event rows."""
    return [
        F.max(F.when(is_completed(), F.lit(1)).otherwise(F.lit(0))).alias("skill_completed"),
        F.max("quiz_score").alias("best_quiz_score"),
        F.min("days_to_complete").alias("fastest_days_to_complete"),
        F.count(F.lit(1)).alias("attempts"),
    ]


def merge_measures() -> list[Column]:
    """The four measures combined from partial coverage rows (of disjoint events)."""
    return [
        F.max("skill_completed").alias("skill_completed"),
        F.max("best_quiz_score").alias("best_quiz_score"),
        F.min("fastest_days_to_complete").alias("fastest_days_to_complete"),
        F.sum("attempts").alias("attempts"),
    ]


def rollup_coverage(events: DataFrame, courses: DataFrame, employees: DataFrame, unique_employees: bool) -> DataFrame:
    """Coverage from typed events and the two dimension tables.

    With ``unique_employees`` (one row per employee id, as the clean layer
    guarantees) the learner join is one-to-one; otherwise every matching employee
    row yields its own joined rows, and identical (department, role) copies add
    their attempts, as a row-level join would.
    """
    per_skill = with_courses(events, courses).groupBy("employee_id", "skill").agg(*skill_measures())
    people = employees.select("employee_id", "department", "role_title")
    joined = per_skill.join(people, "employee_id", "left")
    if not unique_employees:
        joined = joined.groupBy(*COVERAGE_KEYS).agg(*merge_measures())
    return joined.select(*COVERAGE_COLUMNS)


def skill_coverage(events: DataFrame, courses: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per (employee, department, role, skill) attempted, from clean tables."""
    return rollup_coverage(events, courses, employees, unique_employees=True)


def skill_coverage_mart(staged_events: DataFrame, staged_courses: DataFrame, staged_employees: DataFrame) -> DataFrame:
    """The same rollup over staging views, which keep repeated ids.

    Conflicting retries, repeated course listings and repeated employee rows each
    add attempts; on input without repeats it equals :func:`skill_coverage`.
    """
    return rollup_coverage(staged_events, staged_courses, staged_employees, unique_employees=False)


def department_summary_events(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department, from events: learners, completed events, mean score (1 d.p.).

    Events are first reduced to one row per learner, which makes the distinct
    learner count a plain count and keeps the employee join small. The mean is
    over every non-NULL score, out-of-range ones included.
    """
    per_learner = events.groupBy("employee_id").agg(*event_totals())
    people = employees.select("employee_id", "department")
    return summarise_departments(per_learner.join(people, "employee_id", "left"), F.count("employee_id"))


def event_totals() -> list[Column]:
    """What :func:`summarise_departments` needs of event rows."""
    return [
        F.count_if(is_completed()).alias("completions"),
        exact_total("quiz_score").alias("score_total"),
        far_total("quiz_score").alias("far_scores"),
        F.count("quiz_score").alias("scores"),
    ]


def summarise_departments(totals: DataFrame, learners: Column) -> DataFrame:
    """Per department, the sums of :func:`event_totals` rows as a report; ``learners`` counts the learners among them."""
    by_dept = totals.groupBy("department").agg(
        learners.alias("employees_engaged"),
        F.sum("completions").alias("completions"),
        F.sum("score_total").alias("score_total"),
        F.sum("far_scores").alias("far_scores"),
        F.sum("scores").alias("scores"),
    )
    return by_dept.select(
        "department",
        "employees_engaged",
        "completions",
        rounded_mean(F.col("score_total"), F.col("far_scores"), F.col("scores")).alias("avg_quiz_score"),
    )


def department_summary_skills(coverage: DataFrame) -> DataFrame:
    """Per department, from coverage: learners, completed skills, mean best score
    and mean fastest days, each mean to 1 d.p. in exact decimal arithmetic."""
    per_learner = coverage.groupBy("department", "employee_id").agg(
        F.sum("skill_completed").alias("completions"),
        exact_total("best_quiz_score").alias("score_total"),
        far_total("best_quiz_score").alias("far_scores"),
        F.count("best_quiz_score").alias("scores"),
        exact_total("fastest_days_to_complete").alias("days_total"),
        F.count("fastest_days_to_complete").alias("days"),
    )
    by_dept = per_learner.groupBy("department").agg(
        F.count("employee_id").alias("employees_engaged"),
        F.sum("completions").alias("completions"),
        F.sum("score_total").alias("score_total"),
        F.sum("far_scores").alias("far_scores"),
        F.sum("scores").alias("scores"),
        F.sum("days_total").alias("days_total"),
        F.sum("days").alias("days"),
    )
    return by_dept.select(
        "department",
        "employees_engaged",
        F.col("completions").cast("bigint").alias("completions"),
        rounded_mean(F.col("score_total"), F.col("far_scores"), F.col("scores")).alias("avg_quiz_score"),
        rounded_mean(F.col("days_total"), F.lit(None).cast("double"), F.col("days")).alias("avg_days_to_complete"),
    )


def employee_rollup(coverage: DataFrame) -> DataFrame:
    """Per employee (non-NULL id), from coverage with one row per employee-skill.

    A completed NULL-skill row adds to ``skills_completed`` but not to
    ``skills_touched``. Means are unweighted over the employee's skill rows.
    """
    return (
        coverage.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.min("department").alias("department"),
            F.min("role_title").alias("role_title"),
            F.sum("attempts").alias("total_attempts"),
            F.sum("skill_completed").cast("bigint").alias("skills_completed"),
            F.count("skill").alias("skills_touched"),
            F.avg("best_quiz_score").alias("avg_quiz_score"),
            F.avg("fastest_days_to_complete").alias("avg_days_to_complete"),
        )
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as a single union plan."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
