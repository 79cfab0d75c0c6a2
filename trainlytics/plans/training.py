"""The propensity model job: features, encoders, split, fit, evaluation, save.

Intermediate tables that several steps read (the employee rollup, the feature
table with its split) are materialised once in the shared checkpoint folder,
so the exact-median searches, the encoders, the split and the forest all read
stored rows instead of replaying the cleaning and rollup plan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators import coverage as cov
from trainlytics.operators import features as feat
from trainlytics.operators import model as mdl
from trainlytics.operators.materialize import materialize

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.2


def rule_score(df: DataFrame) -> DataFrame:
    """A simple baseline score and prediction: repeat attempts beyond one per
    skill, and whether there are at least three of them."""
    score = F.col("total_attempts") - F.col("skills_touched")
    return df.withColumn("score", score).withColumn("prediction", (score >= 3).cast("int"))


@dataclass
class PreparedData:
    """Feature table (with split) and the encoders fitted on all of it."""

    features: DataFrame
    encoders: list[StringIndexerModel]

    @property
    def train(self) -> DataFrame:
        return self.features.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.features.where(F.col("split") == "test")


def employee_rollup(coverage: DataFrame) -> DataFrame:
    """The per-employee rollup, stored once for the steps that scan it repeatedly."""
    return materialize(cov.employee_rollup(coverage))


def build_features(coverage: DataFrame) -> DataFrame:
    return materialize(feat.employee_features(employee_rollup(coverage)))


def prepare(coverage: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> PreparedData:
    """Features, encoders (fitted on every employee) and the stratified split."""
    features = build_features(coverage)
    encoders = feat.fit_encoders(features)
    split = feat.stratified_split(features, feat.LABEL, "employee_id", test_fraction, seed)
    return PreparedData(materialize(split), encoders)


def fit(data: PreparedData) -> PipelineModel:
    return mdl.train_propensity(data.train, data.encoders)


def evaluate(spark: SparkSession, model: PipelineModel, data: PreparedData) -> DataFrame:
    """Test-part metrics: accuracy, ROC AUC, per-class precision/recall/F1,
    supports, and the sizes of both parts; one row per metric."""
    scored = mdl.predict_propensity(model, data.test)
    report = {r["class"]: r for r in mdl.classification_report(scored, feat.LABEL, "prediction").collect()}
    auc, _, _ = mdl.roc_auc(scored, feat.LABEL, "probability")
    sizes = {r["split"]: r["count"] for r in data.features.groupBy("split").count().collect()}
    rows = [
        ("accuracy", report["accuracy"]["precision"]),
        ("roc_auc", auc),
        ("precision_0", report["0"]["precision"]),
        ("recall_0", report["0"]["recall"]),
        ("f1_0", report["0"]["f1"]),
        ("precision_1", report["1"]["precision"]),
        ("recall_1", report["1"]["recall"]),
        ("f1_1", report["1"]["f1"]),
        ("support_0", float(report["0"]["support"])),
        ("support_1", float(report["1"]["support"])),
        ("train_rows", float(sizes.get("train", 0))),
        ("test_rows", float(sizes.get("test", 0))),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


@dataclass
class TrainingRun:
    metrics: DataFrame
    importances: DataFrame
    model: PipelineModel
    model_path: str
    feature_rows: int


def run(spark: SparkSession, coverage: DataFrame, model_path: str) -> TrainingRun:
    """The whole model job; saves the fitted pipeline (encoders and forest)."""
    data = prepare(coverage)
    model = fit(data)
    mdl.save_model(model, model_path)
    metrics = evaluate(spark, model, data)
    importances = mdl.feature_importances(spark, model)
    for row in importances.collect():
        log.info("importance of %s: %.4f", row["feature"], row["importance"])
    return TrainingRun(metrics, importances, model, model_path, data.features.count())
