"""Append-only tables: content after appends, replays, stops and compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trainlytics.streaming import deltas
from trainlytics.streaming.deltas import DeltaTable, latest


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "day int, name string, n int, as_of int")


def _content(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deltas, "FAN_OUT", 3)
    return DeltaTable(spark, str(tmp_path / "table"), "day", latest(["day", "name"]))


def test_newest_rows_count_through_compactions(spark, table):
    assert table.read() is None
    expected = {}
    for i in range(1, 11):
        rows = [(i % 4, "a", i, i), (None, None, 10 * i, i), (i, "b", None, i)]
        table.append(_rows(spark, *rows))
        expected |= {row[:2]: row for row in rows}
        assert _content(table.read()) == sorted(expected.values(), key=str)
    # Ten batches: one of nine, made of three of three, and the last.
    assert [b.level for b in table.batches()] == [2, 0]
    assert len(table.replaced_folders()) == 12


def test_a_batch_that_comes_again_changes_nothing(spark, table):
    batch = _rows(spark, (1, "a", 1, 1), (2, "a", 2, 1))
    table.append(batch)
    table.append(batch)
    assert _content(table.read()) == [(1, "a", 1, 1), (2, "a", 2, 1)]


@pytest.mark.parametrize("batches_before", [1, 2])
def test_a_stop_before_the_announcement_leaves_the_old_content(spark, table, monkeypatch, batches_before):
    for i in range(batches_before):
        table.append(_rows(spark, (i, "a", i, i)))
    before = _content(table.read())

    def stopped(_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(deltas.Batch, "name", stopped)
        with pytest.raises(RuntimeError):
            table.append(_rows(spark, (7, "a", 7, 7)))
    assert _content(table.read()) == before
    table.append(_rows(spark, (7, "a", 7, 7)))
    assert _content(table.read()) == [*before, (7, "a", 7, 7)]


def test_a_stop_during_compaction_loses_nothing(spark, table, monkeypatch):
    for i in range(2):
        table.append(_rows(spark, (i, "a", i, i)))

    def stopped(_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(table, "combine", stopped)
        with pytest.raises(RuntimeError):
            table.append(_rows(spark, (2, "a", 2, 2)))
    assert _content(table.read()) == [(0, "a", 0, 0), (1, "a", 1, 1), (2, "a", 2, 2)]
    table.compact()
    assert [b.level for b in table.batches()] == [1]
    assert _content(table.read()) == [(0, "a", 0, 0), (1, "a", 1, 1), (2, "a", 2, 2)]


def test_related_rows_share_all_keys(spark, table):
    table.append(_rows(spark, (1, "a", 1, 1), (1, None, 2, 1), (2, "a", 3, 1), (None, "a", 4, 1)))
    wanted = _rows(spark, (1, None, 0, 0), (None, "a", 0, 0), (3, "a", 0, 0))
    assert _content(table.related(wanted, ["day", "name"])) == [(1, None, 2, 1), (None, "a", 4, 1)]
    assert _content(table.related(wanted.where(F.lit(False)), ["day"])) == []
