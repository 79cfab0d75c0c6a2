"""Every job that has a plain-SQL statement returns exactly the statement's rows,
on the regular tables and on the small copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from trainlytics import jobs
from trainlytics.reference_sql import names, reference_sql

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    con = duck_for(path)
    rel = con.sql(reference_sql(name))
    expected = rel.fetchall()
    result = getattr(jobs, name)(spark, path)
    assert result.columns == [c for c in rel.columns], (result.columns, rel.columns)
    assert_same_rows(result, expected)
