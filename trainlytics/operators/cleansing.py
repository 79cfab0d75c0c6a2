"""Clean ("silver") and staging transforms of the raw extracts.

Two families, kept apart on purpose:

* ``clean_*`` deduplicate: one row per employee id, per course id, and per event
  grain (event id, learner, course, enrolment date), with a fixed survivor rule.
* ``stage_*`` keep every raw row except exact event redeliveries, the way a
  warehouse staging view would; repeated dimension rows therefore multiply joins.

Both apply the same parsing rules from :mod:`trainlytics.functions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainlytics.functions.columns import (
    blank_to_null,
    days_between,
    is_bad_date,
    is_bad_hours,
    normalize_label,
    nulls_last,
    parse_hours,
    parse_iso_date,
    parse_score,
    reconcile_status,
)
from trainlytics.operators.dedup import ascending_nulls_last, dedup_exact, keep_first
from trainlytics.sources.raw import EVENT_COLUMNS

EMPLOYEE_COLUMNS = ["employee_id", "department", "role_title", "hire_date", "manager_id"]
COURSE_COLUMNS = ["course_id", "course_title", "target_skill", "estimated_hours"]
CLEAN_EVENT_COLUMNS = [
    "event_id",
    "employee_id",
    "course_id",
    "enrolled_date",
    "completed_date",
    "quiz_score",
    "status",
    "days_to_complete",
]
EVENT_GRAIN = ["event_id", "employee_id", "course_id", "enrolled_date"]


def _blank_all(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[blank_to_null(c).alias(c) if c in columns else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- employees


def typed_employees(raw: DataFrame) -> DataFrame:
    """Per raw row: blanks to NULL, department normalised, hire date typed."""
    return _blank_all(raw.select(*EMPLOYEE_COLUMNS), EMPLOYEE_COLUMNS).select(
        "employee_id",
        normalize_label("department").alias("department"),
        "role_title",
        parse_iso_date("hire_date").alias("hire_date"),
        "manager_id",
    )


def clean_employees(raw: DataFrame) -> DataFrame:
    """One row per employee id (NULL ids form one group).

    The survivor is the row smallest in (department, role_title, hire_date,
    manager_id) after cleaning, NULLs last. Invalid hire dates become NULL; the
    rows are reported by :func:`quarantine_rows`.
    """
    typed = typed_employees(raw)
    rest = EMPLOYEE_COLUMNS[1:]
    return keep_first(typed, ["employee_id"], ascending_nulls_last(rest)).select(*EMPLOYEE_COLUMNS)


def stage_employees(raw: DataFrame) -> DataFrame:
    """Every raw row; department and hire date cleaned, blank manager to NULL.

    employee_id and role_title stay exactly as sent, empty strings included.
    """
    return raw.select(
        "employee_id",
        normalize_label("department").alias("department"),
        "role_title",
        parse_iso_date("hire_date").alias("hire_date"),
        blank_to_null("manager_id").alias("manager_id"),
    )


# ------------------------------------------------------------------ courses


def typed_courses(raw: DataFrame) -> DataFrame:
    return _blank_all(raw.select(*COURSE_COLUMNS), COURSE_COLUMNS).select(
        "course_id",
        "course_title",
        "target_skill",
        parse_hours("estimated_hours").alias("estimated_hours"),
    )


def clean_courses(raw: DataFrame, extra=()) -> DataFrame:
    """One row per course id; the survivor is smallest in (title, skill, hours).

    Titles and skills are kept as sent, so case or spacing variants of a skill
    stay distinct; hours that are not a whole number become NULL. ``extra``
    aggregates are computed in the same pass and appended.
    """
    typed = typed_courses(raw)
    return keep_first(typed, ["course_id"], ascending_nulls_last(COURSE_COLUMNS[1:]), extra)


def stage_courses(raw: DataFrame) -> DataFrame:
    """Every raw row; ids, titles and skills exactly as sent, hours typed."""
    return raw.select(
        "course_id",
        "course_title",
        "target_skill",
        parse_hours("estimated_hours").alias("estimated_hours"),
    )


# ------------------------------------------------------------------- events


def _typed_events(blank: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Types a blank-to-NULL event frame; keeps the sent status as raw_status
    and carries the ``keep`` columns through unchanged."""
    enrolled = parse_iso_date("enrolled_date")
    completed = parse_iso_date("completed_date")
    return blank.where(~is_bad_date("enrolled_date") & ~is_bad_date("completed_date")).select(
        "event_id",
        "employee_id",
        "course_id",
        enrolled.alias("enrolled_date"),
        completed.alias("completed_date"),
        parse_score("quiz_score").alias("quiz_score"),
        F.col("status").alias("raw_status"),
        *keep,
    )


def _finish_events(typed: DataFrame, keep_raw_status: bool) -> DataFrame:
    known = set(EVENT_GRAIN) | {"completed_date", "quiz_score", "raw_status"}
    extra = [c for c in typed.columns if c not in known]
    out = typed.select(
        *EVENT_GRAIN,
        "completed_date",
        "quiz_score",
        reconcile_status("raw_status", "completed_date").alias("status"),
        days_between("enrolled_date", "completed_date").alias("days_to_complete"),
        "raw_status",
        *extra,
    )
    return out if keep_raw_status else out.drop("raw_status")


def typed_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw event rows with blanks as NULL, typed, invalid-date rows left out.

    Keeps the sent status as ``raw_status`` and the ``keep`` columns as they
    are; no deduplication.
    """
    blank = _blank_all(raw.select(*EVENT_COLUMNS[:7], *keep), EVENT_COLUMNS[:7])
    return _typed_events(blank, tuple(keep))


def _survivor_order() -> list[Column]:
    return (
        nulls_last(F.unix_date("completed_date"), descending=True)
        + nulls_last("quiz_score", descending=True)
        + nulls_last("raw_status")
    )


def event_survivors(typed: DataFrame, extra=()) -> DataFrame:
    """One typed row per event grain (NULLs equal), the survivor being the row
    with the latest completion date, then the highest score, then the smallest
    sent status, NULLs last each time. Extra columns ride along; ``extra``
    aggregates are computed in the same pass."""
    return keep_first(typed, EVENT_GRAIN, _survivor_order(), extra)


def survivors_by_delivery(typed: DataFrame, keys: list[str]) -> DataFrame:
    """The row that :func:`event_survivors` keeps of each event grain after each ``delivery`` that holds some of its rows.

    It stays the survivor before the delivery ``until`` (NULL: for good). ``keys`` are the grain and columns that depend on it alone.
    """
    found = keep_first(typed, [*keys, "delivery"], _survivor_order())
    rest = [c for c in found.columns if c not in (*keys, "delivery")]
    in_time = Window.partitionBy(*keys).orderBy("delivery")
    order = [o.alias(f"_o{i}") for i, o in enumerate(_survivor_order())]
    best = F.min(F.struct(*order, *rest)).over(in_time).alias("_best")
    found = found.select(*keys, "delivery", F.lead("delivery").over(in_time).alias("until"), best)
    return found.select(*keys, "delivery", "until", *[F.col(f"_best.{c}").alias(c) for c in rest])


def finish_events(typed: DataFrame, keep_raw_status: bool = False) -> DataFrame:
    """Reconciled status and days to complete, in the clean column order."""
    return _finish_events(typed, keep_raw_status)


def clean_completions(raw: DataFrame, keep_raw_status: bool = False) -> DataFrame:
    """One row per event grain, typed and reconciled.

    Rows with a non-blank, invalid enrolment or completion date are left out
    (see :func:`quarantine_rows`). Per grain (event_id, employee_id, course_id,
    enrolled_date; NULLs equal) the survivor has the latest completion date,
    then the highest score, then the smallest sent status, NULLs last each time.
    Set ``keep_raw_status`` to also return the survivor's status as sent.
    """
    return _finish_events(event_survivors(typed_events(raw)), keep_raw_status)


def stage_completions(raw: DataFrame, keep_raw_status: bool = False) -> DataFrame:
    """Drops rows equal in all eight raw columns, then types every other row.

    A completion and an earlier enrolment notice under one event id both stay.
    """
    distinct = dedup_exact(raw.select(*EVENT_COLUMNS))
    blank = _blank_all(distinct.drop("event_ts"), EVENT_COLUMNS[:7])
    return _finish_events(_typed_events(blank), keep_raw_status)


def reconciled_status_rows(raw: DataFrame) -> DataFrame:
    """For every raw event row with valid dates, the status the clean layer uses."""
    typed = typed_events(raw)
    status = reconcile_status("raw_status", "completed_date")
    return typed.select(
        "event_id",
        "raw_status",
        "completed_date",
        status.alias("status"),
        (~status.eqNullSafe(F.col("raw_status"))).alias("promoted"),
    )


# --------------------------------------------------------------- quarantine


def _refused(raw: DataFrame, table: str, key: str, column: str, is_bad: Column, reason: str) -> DataFrame:
    return raw.where(is_bad).select(
        F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.lit(reason).alias("reason"), F.col(column).alias("raw_value")
    )


def employee_quarantine_rows(raw_employees: DataFrame) -> DataFrame:
    """Raw HR rows with an invalid hire date."""
    return _refused(raw_employees, "hris_employees", "employee_id", "hire_date", is_bad_date("hire_date"), "bad_hire_date")


def course_quarantine_rows(raw_courses: DataFrame) -> DataFrame:
    """Raw course listings whose hours are no whole number."""
    return _refused(raw_courses, "course_catalog", "course_id", "estimated_hours", is_bad_hours("estimated_hours"), "bad_hours")


def quarantine_rows(raw_employees: DataFrame, raw_courses: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Raw rows holding a non-blank value that fails its parse rule, with a reason.

    One row per failing value and raw row, repeats included: an event whose two
    dates both fail appears twice. record_id is the row's id as sent.
    """
    found = employee_quarantine_rows(raw_employees).unionByName(course_quarantine_rows(raw_courses))
    return found.unionByName(event_quarantine_rows(raw_events))


def event_quarantine_rows(raw_events: DataFrame) -> DataFrame:
    """Raw event rows with an invalid enrolment or completion date, with a reason;
    a row failing both appears twice. One pass over the event table."""
    reasons = F.array(
        F.when(is_bad_date("enrolled_date"), F.struct(F.lit("bad_enrolled_date").alias("r"), F.col("enrolled_date").alias("v"))),
        F.when(is_bad_date("completed_date"), F.struct(F.lit("bad_completed_date").alias("r"), F.col("completed_date").alias("v"))),
    )
    return (
        raw_events.where(is_bad_date("enrolled_date") | is_bad_date("completed_date"))
        .select(F.col("event_id"), F.explode(reasons).alias("x"))
        .where(F.col("x").isNotNull())
        .select(
            F.lit("lms_completions").alias("table_name"),
            F.col("event_id").alias("record_id"),
            F.col("x.r").alias("reason"),
            F.col("x.v").alias("raw_value"),
        )
    )
