"""Shared fixtures: one Spark session per test run, raw-table folders, and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from trainlytics.session import build_session

RAW_TABLES = ("hris_employees", "course_catalog", "lms_completions", "role_skills")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app_name="trainlytics-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _raw(v):
    """Comparable form without rounding."""
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_raw(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _rounded(rows: Counter) -> Counter:
    out: Counter = Counter()
    for row, n in rows.items():
        out[tuple(_norm(v) for v in row)] += n
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_within_tolerance(missing: Counter, extra: Counter) -> bool:
    """Rows left over after exact matching pair up when their doubles differ only
    in the last bits (a mean on a rounding boundary can land either side)."""
    pool = list(extra.elements())
    for row in missing.elements():
        match = next((i for i, cand in enumerate(pool) if _close(row, cand)), None)
        if match is None:
            return False
        pool.pop(match)
    return not pool


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Multiset equality of a Spark result and DuckDB rows, doubles at 6 d.p."""
    if columns is not None:
        assert spark_df.columns == list(columns), spark_df.columns
    got = Counter(tuple(_raw(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(_raw(v) for v in row) for row in duck_rows)
    got_n, want_n = _rounded(got), _rounded(want)
    if got_n != want_n and _pair_within_tolerance(want - got, got - want):
        return
    got, want = got_n, want_n
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing e.g. {missing}; "
                             f"{sum((got - want).values())} extra e.g. {extra}")
