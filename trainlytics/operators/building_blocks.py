"""Audit views of the individual cleaning steps, one raw row or key per row.

They show what each parsing and deduplication rule does to the data, for
checking a source before the full clean layer is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainlytics.functions.columns import blank_to_null, normalize_label, parse_hours, parse_iso_date, parse_score
from trainlytics.operators import cleansing
from trainlytics.sources.raw import EVENT_COLUMNS


def normalized_departments(raw_employees: DataFrame) -> DataFrame:
    return raw_employees.select(F.col("department").alias("raw_department")).distinct().select(
        "raw_department", normalize_label("raw_department").alias("department")
    )


def parsed_dates(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(
        "event_id",
        F.col("enrolled_date").alias("enrolled_text"),
        parse_iso_date("enrolled_date").alias("enrolled_date"),
        F.col("completed_date").alias("completed_text"),
        parse_iso_date("completed_date").alias("completed_date"),
    )


def parsed_scores(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(
        "event_id", F.col("quiz_score").alias("score_text"), parse_score("quiz_score").alias("quiz_score")
    )


def parsed_hours(raw_courses: DataFrame) -> DataFrame:
    return raw_courses.select(
        "course_id", F.col("estimated_hours").alias("hours_text"), parse_hours("estimated_hours").alias("estimated_hours")
    )


def blanked_event_fields(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(
        "event_id",
        F.col("employee_id").alias("employee_text"),
        blank_to_null("employee_id").alias("employee_id"),
        F.col("status").alias("status_text"),
        blank_to_null("status").alias("status"),
    )


def course_survivors(raw_courses: DataFrame) -> DataFrame:
    survivors = cleansing.clean_courses(raw_courses, extra=[F.count(F.lit(1)).alias("listings")])
    return survivors.select("course_id", "listings", "course_title", "target_skill", "estimated_hours")


def event_grain_survivors(raw_events: DataFrame) -> DataFrame:
    typed = cleansing.typed_events(raw_events)
    survivors = cleansing.event_survivors(typed, extra=[F.count(F.lit(1)).alias("grain_rows")])
    return survivors.select(*cleansing.EVENT_GRAIN, "grain_rows", "completed_date", "quiz_score", "raw_status")


def exact_rows(raw_events: DataFrame) -> DataFrame:
    return raw_events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
