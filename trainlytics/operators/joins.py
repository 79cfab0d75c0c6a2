"""Event-to-dimension joins.

Events drive every join: a left equi-join keeps events whose course or learner is
unknown, and they form NULL groups downstream. Ids match exactly, so
``'c1010'`` or ``'C1010 '`` match nothing.

The course catalogue is broadcast only after its size is checked; the employee
table grows with the data, so its join is left to Spark's planner (sort-merge,
or a broadcast chosen by adaptive execution from measured shuffle sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap whatever the
    size; a larger side is joined by shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def course_skills(courses: DataFrame) -> DataFrame:
    """course_id -> skill lookup, size-checked for broadcast."""
    return broadcast_if_small(courses.select("course_id", F.col("target_skill").alias("skill")))


def with_courses(events: DataFrame, courses: DataFrame) -> DataFrame:
    """Adds each event's skill; an unknown or NULL course gives NULL.

    With a catalogue that repeats a course id (staging), an event yields one row
    per matching listing.
    """
    lookup = course_skills(courses)
    return events.join(lookup, "course_id", "left").select(*events.columns, "skill")


def with_people(events: DataFrame, people: DataFrame) -> DataFrame:
    """Adds the columns of ``people``, which has one row per ``employee_id``; unknown learners get NULLs.

    Events without an id match nobody. They are spread over the tasks by a hash of the event, since as one key they
    would all meet in a single task.
    """
    spread = F.xxhash64("event_id", "course_id", "enrolled_date").cast("string")
    known = people.withColumnRenamed("employee_id", "_person")
    same = (F.coalesce("employee_id", spread) == F.col("_person")) & F.col("employee_id").isNotNull()
    return events.join(known, same, "left").drop("_person")


def enrich_events(events: DataFrame, courses: DataFrame, employees: DataFrame) -> DataFrame:
    """Adds skill, department and role to each event; unmatched events keep NULLs."""
    people = employees.where(F.col("employee_id").isNotNull()).select("employee_id", "department", "role_title")
    return with_people(with_courses(events, courses), people).select(*events.columns, "skill", "department", "role_title")
