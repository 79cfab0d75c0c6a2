"""Column rules on edge inputs."""

from __future__ import annotations

import datetime as dt

from trainlytics.functions import (
    blank_to_null,
    days_between,
    is_bad_date,
    is_bad_hours,
    is_bad_score,
    normalize_label,
    parse_hours,
    parse_iso_date,
    parse_score,
    reconcile_status,
)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_normalize_label(spark):
    got = _apply(spark, [" customer  care ", "\tEngineering", "OPÉRATIONS", "pre-sales HR", "", "   ", None], normalize_label)
    assert got == ["Customer  Care", "\tengineering", "Opérations", "Pre-sales Hr", None, None, None]


def test_parse_iso_date(spark):
    values = ["2024-02-29", "2023-02-29", "2019-02-30", "2024-13-01", "15/04/2020", "2024-1-5", " 2024-01-05", "", None]
    assert _apply(spark, values, parse_iso_date) == [dt.date(2024, 2, 29)] + [None] * 8
    assert _apply(spark, values, is_bad_date) == [False, True, True, True, True, True, True, False, False]


def test_parse_score(spark):
    values = ["80.5", " 72.0 ", "-1", "140.0", "1e2", "NaN", "n/a", "1.5d", "\t5", "", None]
    assert _apply(spark, values, parse_score) == [80.5, 72.0, -1.0, 140.0, 100.0, None, None, None, None, None, None]
    assert _apply(spark, values, is_bad_score) == [False] * 5 + [True] * 4 + [False, False]


def test_parse_hours(spark):
    values = ["3", " 12 ", "0012", "2.5", "90 min", "-1", "99999999999", "", None]
    assert _apply(spark, values, parse_hours) == [3, 12, 12, None, None, None, None, None, None]
    assert _apply(spark, values, is_bad_hours) == [False, False, False, True, True, True, False, False, False]


def test_blank_to_null_keeps_spaces(spark):
    assert _apply(spark, ["", " ", "x", None], blank_to_null) == [None, " ", "x", None]


def test_reconcile_status_and_days(spark):
    rows = [
        ("in_progress", dt.date(2024, 1, 1), dt.date(2024, 1, 11)),
        ("completed", dt.date(2024, 1, 1), None),
        ("Completed", dt.date(2024, 1, 1), None),
        (None, dt.date(2024, 1, 1), None),
        (None, dt.date(2024, 2, 27), dt.date(2024, 3, 1)),
        ("dropped", dt.date(2024, 3, 10), dt.date(2024, 3, 1)),
        ("enrolled", None, dt.date(2024, 3, 1)),
    ]
    df = spark.createDataFrame(rows, "status string, enrolled date, completed date")
    got = [tuple(r) for r in df.select(reconcile_status("status", "completed"), days_between("enrolled", "completed")).collect()]
    assert got == [
        ("completed", 10),
        ("completed", None),
        ("Completed", None),
        (None, None),
        ("completed", 3),
        ("completed", -9),
        ("completed", None),
    ]
