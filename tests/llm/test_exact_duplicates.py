"""Exact duplicates against the same rule in plain SQL and Python."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import assert_same_rows, data_dir
from trainlytics.llm import exact_duplicates

# Made-up texts; the last ones repeat an id.
ROWS = [
    (1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, " \r\n "), (7, "A b"), (8, "a b"), (9, "x" * 300_000),
    (10, "x" * 300_000), (11, "unique"), (11, "unique"), (12, "other"), (12, "another"), (None, "ab  "), (None, "alone"),
]


def plain(rows):
    groups = {}
    for i, (key, text) in enumerate(rows):
        text = text or ""
        groups.setdefault(text.translate(dict.fromkeys(map(ord, " \t\n\x0b\f\r"))), []).append((-len(text), key is not None, key or 0, i))
    out = []
    for members in groups.values():
        best = min(members)
        out += [(rows[i][0], rows[best[3]][0], len(members), i == best[3]) for *_, i in members]
    return sorted(out, key=str)


@pytest.mark.parametrize("positions", [1, 50, exact_duplicates.POSITIONS])
def test_groups_of_odd_rows(spark, positions):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    found = exact_duplicates.mark_duplicates(docs, positions=positions).drop("text_sha256").collect()
    # Of copies with one key and length, any one may be the one that stays.
    assert sorted(map(tuple, found), key=str) == plain(ROWS)


def test_groups_beyond_the_largest_are_joined_too(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "LARGEST_GROUPS", 1)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(map(tuple, exact_duplicates.mark_duplicates(docs).drop("text_sha256").collect()), key=str) == plain(ROWS)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_match_sql(spark, folder):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(data_dir(folder), 'documents.parquet')}')")
    want = con.sql(exact_duplicates.DOCUMENT_COPIES_SQL).fetchall()
    assert_same_rows(exact_duplicates.document_copies(spark, data_dir(folder)), want)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(k, t, i, "s") for i, (k, t) in enumerate(ROWS)], "doc_id long, text string, sha long, `may.repeat` string")
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted((k for k, _, _, stays in plain(ROWS) if stays), key=str)


def test_an_empty_table_has_no_duplicates(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.mark_duplicates(docs).isEmpty() and exact_duplicates.drop_duplicates(docs).isEmpty()
