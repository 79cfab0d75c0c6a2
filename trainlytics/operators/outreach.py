"""Whom a manager should talk to first, and which course to propose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainlytics.operators.joins import broadcast_if_small
from trainlytics.operators.materialize import materialize


def number_within(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``, numbering each group's rows 1, 2, 3 ... in the given order.

    The rows are dealt into ranges of (group, order), each range is numbered by itself, and the counts of the ranges
    before it are added. A group that holds most rows is therefore numbered by many tasks. NULL is a group. The order
    should tell all rows apart.
    """
    dealt = df.repartitionByRange(F.col(group), *order)
    # Stored, because the ranges are drawn from a sample and must stay the same for both steps below.
    dealt = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(group, "_range").count().select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    numbered = dealt.withColumn("_within", within)
    joined = numbered.join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return joined.select(*df.columns, (F.col("_within") + F.col("_before")).cast("bigint").alias(name))


def best_courses(courses: DataFrame, effectiveness: DataFrame) -> DataFrame:
    """``skill, course_id, estimated_hours`` of the course that most of its learners complete, for each skill.

    Courses that nobody enrolled in come last; ties go to the least course id.
    """
    rates = effectiveness.select(F.col("course_id").alias("_course"), "completion_rate")
    listed = courses.where(F.col("course_id").isNotNull() & F.col("target_skill").isNotNull())
    rated = listed.join(rates, F.col("course_id") == F.col("_course"), "left")
    worst_first = F.struct((-F.coalesce("completion_rate", F.lit(-1.0))).alias("rate"), "course_id", "estimated_hours")
    best = rated.groupBy(F.col("target_skill").alias("skill")).agg(F.min(worst_first).alias("best"))
    return best.select("skill", "best.course_id", "best.estimated_hours")


def manager_outreach_plan(scored_gaps: DataFrame, employees: DataFrame, courses: DataFrame, effectiveness: DataFrame) -> DataFrame:
    """Per manager, the required skills their people lack, likeliest to be closed first, each with a course.

    ``scored_gaps`` is computed once, so the order agrees with the propensity returned.
    """
    managers = employees.where(F.col("employee_id").isNotNull()).select("employee_id", "manager_id")
    offers = broadcast_if_small(best_courses(courses, effectiveness))
    rows = scored_gaps.join(managers, "employee_id", "left").join(offers, "skill", "left")
    order = [F.col("propensity").desc_nulls_last(), F.col("employee_id").asc(), F.col("skill").asc()]
    return number_within(rows, "manager_id", order, "priority").select(
        "manager_id", "priority", "employee_id", "skill", "gap", "course_id", "estimated_hours", "propensity"
    )
