"""Model invariants: probabilities, importances, reload, one-class refusal,
and a planted signal that the forest must learn."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trainlytics import jobs
from trainlytics.operators import features as feat
from trainlytics.operators import model as mdl


def test_predictions_and_importances(spark):
    path = data_dir("sf0.001")
    preds = jobs.predict_propensity(spark, path)
    rows = preds.collect()
    assert rows
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    assert {r["split"] for r in rows} == {"train", "test"}
    imp = jobs.feature_importances(spark, path).collect()
    assert sorted(r["feature"] for r in imp) == sorted(feat.MODEL_INPUTS)
    assert all(a["importance"] >= b["importance"] for a, b in zip(imp, imp[1:]))
    assert all(r["importance"] >= 0.0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert [r["rank"] for r in imp] == [1, 2, 3, 4, 5, 6]


def test_model_roundtrip_identical(spark):
    rows = jobs.model_roundtrip(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        assert r["probability_saved"] == r["probability_loaded"]
        assert r["prediction_saved"] == r["prediction_loaded"]


def _toy(spark, label_rule):
    # Made-up employees for this test; the label follows ``label_rule``.
    rows = []
    for i in range(400):
        dept = ["A", "B", "C"][i % 3]
        attempts = i % 17
        rows.append((f"E{i}", dept, f"R{i % 5}", attempts + 1, 1, i % 7 + 1, float(50 + i % 40), float(i % 20), 0.5, label_rule(i, attempts)))
    schema = (
        "employee_id string, department string, role_title string, total_attempts bigint, "
        "skills_completed bigint, skills_touched bigint, avg_quiz_score double, "
        "avg_days_to_complete double, completion_rate double, high_completer int"
    )
    return spark.createDataFrame(rows, schema)


def test_one_class_label_is_refused(spark):
    df = _toy(spark, lambda i, a: 0)
    with pytest.raises(mdl.OneClassLabelError):
        mdl.train_propensity(df, feat.fit_encoders(df), numTrees=5)


def test_planted_signal_is_learned(spark):
    df = _toy(spark, lambda i, a: int(a >= 8))
    encoders = feat.fit_encoders(df)
    split = feat.stratified_split(df, feat.LABEL, "employee_id", 0.25, 42)
    fitted = mdl.train_propensity(split.where(F.col("split") == "train"), encoders, numTrees=20)
    scored = mdl.predict_propensity(fitted, split.where(F.col("split") == "test"))
    auc, pos, neg = mdl.roc_auc(scored, feat.LABEL, "probability")
    assert pos > 0 and neg > 0
    assert auc > 0.95
    # Codes are plain numbers: no categorical split in any tree.
    assert " in {" not in mdl.forest_of(fitted).toDebugString


def test_training_run_metrics(spark):
    metrics = {r["metric"]: r["value"] for r in jobs.propensity_training_run(spark, data_dir("sf0.001")).collect()}
    assert set(metrics) == {
        "accuracy", "roc_auc", "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1",
        "support_0", "support_1", "train_rows", "test_rows",
    }
    n = metrics["train_rows"] + metrics["test_rows"]
    assert metrics["test_rows"] == -(-n * 2 // 10)
    assert metrics["support_0"] + metrics["support_1"] == metrics["test_rows"]
    for k in ("accuracy", "roc_auc", "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1"):
        assert 0.0 <= metrics[k] <= 1.0
