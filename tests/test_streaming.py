"""Streams over several arrival files, with a restart part-way and a replayed
batch, end equal to the batch queries over all rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir
from trainlytics import jobs
from trainlytics.operators import cleansing, coverage
from trainlytics.sources.raw import RawTables
from trainlytics.streaming.coverage import CoverageMaintainer
from trainlytics.streaming.daily import DailyCompletions
from trainlytics.streaming.events import drain, event_stream, run_batches
from trainlytics.streaming.ingest import CompletionsIngest
from trainlytics.streaming.monitor import QualityMonitor

PARTS = 4


@pytest.fixture(scope="module")
def arrivals():
    """The small odd-rows event table cut into arrival files; the last file
    carries rows emitted earliest, so it arrives late."""
    table = pq.read_table(os.path.join(data_dir("odd"), "lms_completions.parquet"))
    order = pc.sort_indices(table, sort_keys=[("event_ts", "descending")])
    table = table.take(order)
    n = table.num_rows
    cuts = [table.slice(i * n // PARTS, (i + 1) * n // PARTS - i * n // PARTS) for i in range(PARTS)]
    return cuts


def _write(folder: str, cuts, upto: int):
    """The event table as a folder of part files, beside another table whose name begins alike."""
    table = os.path.join(folder, "lms_completions.parquet")
    os.makedirs(table, exist_ok=True)
    pq.write_table(cuts[0], os.path.join(folder, "lms_completions_once.parquet"))
    for i in range(upto):
        path = os.path.join(table, f"part-{i}.parquet")
        if not os.path.exists(path):
            pq.write_table(cuts[i], path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _run_in_two_phases(spark, cuts, handler, root):
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=root)
    checkpoint = os.path.join(root, "checkpoint")
    _write(folder, cuts, 2)
    drain(run_batches(event_stream(spark, folder, files_per_batch=1), handler, checkpoint))
    _write(folder, cuts, PARTS)
    drain(run_batches(event_stream(spark, folder, files_per_batch=1), handler, checkpoint))


def test_stream_ingest_equals_staging(spark, arrivals, tmp_path):
    root = str(tmp_path)
    ingest = CompletionsIngest(spark, os.path.join(root, "out"))
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=root)
    _write(folder, arrivals, 2)
    ingest.run(event_stream(spark, folder, files_per_batch=1))
    _write(folder, arrivals, PARTS)
    ingest.run(event_stream(spark, folder, files_per_batch=1))
    expected = cleansing.stage_completions(RawTables(spark, data_dir("odd")).completions)
    assert_same_rows(ingest.clean_events(), expected.collect())


def test_stream_coverage_with_restart_and_replay(spark, arrivals, tmp_path):
    raw = RawTables(spark, data_dir("odd"))
    courses, employees = cleansing.clean_courses(raw.courses), cleansing.clean_employees(raw.employees)
    maintainer = CoverageMaintainer(spark, str(tmp_path / "cov"), courses, employees)
    batches = []

    def handle(batch, batch_id):
        maintainer.apply(batch)
        batches.append(batch_id)

    _run_in_two_phases(spark, arrivals, handle, str(tmp_path))
    assert len(batches) == PARTS
    expected = coverage.skill_coverage(cleansing.clean_completions(raw.completions), courses, employees).collect()
    assert_same_rows(maintainer.result(), expected)
    # Replaying a batch that was already merged changes nothing.
    replay = spark.createDataFrame(arrivals[1].to_pandas(), raw.completions.schema)
    maintainer.apply(replay)
    assert_same_rows(maintainer.result(), expected)


def test_stream_daily_and_monitor(spark, arrivals, tmp_path):
    raw = RawTables(spark, data_dir("odd"))
    daily = DailyCompletions(spark, str(tmp_path / "daily"), cleansing.clean_courses(raw.courses))
    monitor = QualityMonitor(spark, str(tmp_path / "monitor"))

    def handle(batch, batch_id):
        daily.apply(batch)
        monitor.apply(batch, batch_id)

    _run_in_two_phases(spark, arrivals, handle, str(tmp_path))
    assert_same_rows(daily.result(), jobs.streaming_daily_completions(spark, data_dir("odd")).collect())
    assert_same_rows(monitor.result(), jobs.streaming_quality_monitor(spark, data_dir("odd")).collect())
    before = {r["kind"]: r["rows"] for r in monitor.result().collect()}
    assert before["redelivery"] > 0
    # A replay of the last batch under its own id leaves the counts unchanged.
    replay = spark.createDataFrame(arrivals[PARTS - 1].to_pandas(), raw.completions.schema)
    monitor.apply(replay, PARTS - 1)
    assert {r["kind"]: r["rows"] for r in monitor.result().collect()} == before


def test_jobs_resume_in_their_folder(spark, arrivals, tmp_path, monkeypatch):
    folder = tempfile.mkdtemp(prefix="arrivals-", dir=tmp_path)
    for table in ("hris_employees", "course_catalog"):
        os.symlink(os.path.join(data_dir("odd"), f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    _write(folder, arrivals, 2)
    store = {job: str(tmp_path / job.__name__) for job in (jobs.completions_stream_ingest, jobs.streaming_skill_coverage)}
    for job, root in store.items():
        job(spark, folder, root)
    _write(folder, arrivals, PARTS)

    # The jobs stop half-way through the next batch, after their first table was written.
    def stopped(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(cleansing, "event_quarantine_rows", stopped)
        broken.setattr("trainlytics.streaming.coverage.skill_measures", stopped)
        for job, root in store.items():
            with pytest.raises(Exception, match="made up for the test"):
                job(spark, folder, root)
    assert_same_rows(jobs.completions_stream_ingest(spark, folder, store[jobs.completions_stream_ingest]), jobs.stage_completions(spark, data_dir("odd")).collect())
    assert_same_rows(jobs.streaming_skill_coverage(spark, folder, store[jobs.streaming_skill_coverage]), jobs.skill_coverage(spark, data_dir("odd")).collect())
