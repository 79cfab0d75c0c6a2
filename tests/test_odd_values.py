"""Values and situations that real extracts bring now and then; all rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainlytics.functions.columns import parse_hours, parse_iso_date, parse_score
from trainlytics.operators.coverage import department_summary_events
from trainlytics.sources.layers import ensure_replaceable, read_csv, read_layer, write_csv, write_layer


def test_text_with_a_final_line_break_does_not_parse(spark):
    df = spark.createDataFrame([("2024-01-05\n", "7\n", "12\n"), ("2024-01-05", "7", "12")], "d string, s string, h string")
    rows = df.select(parse_iso_date("d"), parse_score("s"), parse_hours("h")).collect()
    assert tuple(rows[0]) == (None, None, None)
    assert None not in tuple(rows[1])


@pytest.mark.parametrize(("scores", "mean"), [([80.05, 80.05], 80.1), ([1e20, 1e20], 1e20), ([1e40, 0.0], 5e39), ([None], None), ([-3.0, 150.0], 73.5)])
def test_department_mean_takes_any_score(spark, scores, mean):
    events = spark.createDataFrame([("E1", "completed", s) for s in scores], "employee_id string, status string, quiz_score double")
    people = spark.createDataFrame([("E1", "Sales")], "employee_id string, department string")
    got = department_summary_events(events, people).first()["avg_quiz_score"]
    assert got == (None if mean is None else pytest.approx(mean, rel=1e-12))


def test_csv_keeps_line_breaks(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", 1), ("c\r\nd, \"e\"", 2), (" f ", 3)], "text string, n int")
    write_csv(df, str(tmp_path / "out"))
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.IntegerType())])
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), schema).collect())) == sorted(map(tuple, df.collect()))


def test_a_stopped_write_is_replaced_but_other_folders_are_not(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(os.path.join(root, "layer", "_temporary", "0"))
    write_layer(spark.range(3), root, "layer")
    assert read_layer(spark, root, "layer").agg(F.sum("id")).first()[0] == 3
    os.makedirs(os.path.join(root, "letters"))
    open(os.path.join(root, "letters", "dear.txt"), "w").close()
    with pytest.raises(FileExistsError):
        ensure_replaceable(spark, os.path.join(root, "letters"))
