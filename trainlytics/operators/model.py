"""Completion-propensity forest: fit, score, evaluate, persist.

The model is one ``PipelineModel``: the department and role encoders, a step
that turns their codes into plain numbers (an encoder marks its output as
categorical, which would change how the forest splits), the vector assembler
and the random forest. Saving the pipeline saves the encoders with the forest.

Training input is hash-partitioned by employee id and sorted within
partitions before fitting, so bootstrap sampling (seeded per partition) gives
the same forest on every run whatever the upstream partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trainlytics.operators.features import LABEL, MODEL_INPUTS

FOREST_SETTINGS = {
    "numTrees": 200,
    "maxDepth": 6,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "2",
    "seed": 42,
}
# Execution settings only: more histogram memory lets each pass over the data
# grow more nodes (200 trees fit about a third faster), and caching node ids
# avoids re-deriving each row's node from the root at every level.
FOREST_EXECUTION = {"maxMemoryInMB": 1024, "cacheNodeIds": True}
LEAST_PARTITIONS = 8
ROWS_PER_PARTITION = 50_000


class OneClassLabelError(ValueError):
    """The training label has a single class, so no classifier can be fitted."""


def _plain_codes() -> SQLTransformer:
    # Arithmetic yields a column without the encoder's categorical metadata.
    return SQLTransformer(
        statement=(
            "SELECT *, department_idx * 1.0 AS department_enc, role_idx * 1.0 AS role_enc FROM __THIS__"
        )
    )


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="keep")


def feature_pipeline(encoders: list[StringIndexerModel]) -> PipelineModel:
    """Encoders, plain codes and assembler as one fitted transformer."""
    return PipelineModel(stages=[*encoders, _plain_codes(), _assembler()])


def assemble_features(features: DataFrame, encoders: list[StringIndexerModel]) -> DataFrame:
    """Per employee the six model inputs, in order, as an array of doubles."""
    assembled = feature_pipeline(encoders).transform(features)
    return assembled.select("employee_id", vector_to_array("features").alias("features"), LABEL)


def stable_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt and sorted by ``keys`` over a number of partitions that follows its row count,
    so that a fit on the same rows gives the same model."""
    partitions = max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def train_propensity(train: DataFrame, encoders: list[StringIndexerModel], **settings) -> PipelineModel:
    """Fits the forest on the training rows of the feature table.

    Raises :class:`OneClassLabelError` before fitting when the label has one
    class, since a one-class forest would predict nothing useful.
    """
    classes = [r[0] for r in train.select(LABEL).distinct().collect()]
    if len(classes) < 2:
        raise OneClassLabelError(
            f"training label {LABEL!r} has {len(classes)} class(es) {classes}; refusing to fit a classifier"
        )
    params = {**FOREST_SETTINGS, **FOREST_EXECUTION, **settings}
    forest = RandomForestClassifier(featuresCol="features", labelCol="_label", **params)
    prepared = stable_order(train.withColumn("_label", F.col(LABEL).cast("double")), "employee_id")
    stages = [*encoders, _plain_codes(), _assembler(), forest]
    return Pipeline(stages=stages).fit(prepared)


def predict_propensity(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (of class 1) and ``prediction`` (1 when above 0.5)."""
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return scored.select(
        *df.columns,
        F.when(p1 > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        p1.alias("probability"),
    )


def forest_of(model: PipelineModel):
    return model.stages[-1]


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity importance of each input, ranked (ties by input order)."""
    values = forest_of(model).featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(MODEL_INPUTS[i], float(values[i]), rank[i]) for i in range(len(values))]
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema).orderBy("rank")


def save_model(model: PipelineModel, path: str) -> None:
    """Writes forest and encoders to ``path``, replacing an earlier saved model
    (and nothing else: any other existing folder is refused)."""
    from trainlytics.sources.layers import ensure_replaceable

    ensure_replaceable(SparkSession.getActiveSession(), path, markers=("metadata", "stages"))
    model.write().overwrite().save(path)


class IncompleteModelError(ValueError):
    """No complete saved model (encoders and forest) is stored at the given place."""


def load_model(path: str) -> PipelineModel:
    """The encoders and forest that :func:`save_model` stored at ``path``."""
    try:
        model = PipelineModel.load(path)
    except Exception as error:
        raise IncompleteModelError(f"no complete propensity model at {path}") from error
    if not model.stages or not isinstance(forest_of(model), RandomForestClassificationModel):
        raise IncompleteModelError(f"the model at {path} does not end in a forest")
    return model


# --------------------------------------------------------------- evaluation


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class precision, recall, F1, support; accuracy; macro and weighted means.

    One aggregate over the rows gives the confusion counts; the report rows are
    arithmetic on that single row. Empty denominators give 0.
    """
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def safe(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    metrics = c.select(
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), n.alias("n"), safe(tp + tn, n).alias("acc"),
    )
    def f1(pc, rc):
        return F.when(pc + rc == 0, F.lit(0.0)).otherwise(2 * pc * rc / (pc + rc))

    m = metrics.select(
        "*", f1(F.col("p1"), F.col("r1")).alias("f1_1"), f1(F.col("p0"), F.col("r0")).alias("f1_0")
    )

    def row(name, prec, rec, f, support):
        return F.struct(
            F.lit(name).alias("class"),
            prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    def w(a, b):
        return safe(a * F.col("s0") + b * F.col("s1"), F.col("n"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row(
            "macro avg",
            (F.col("p0") + F.col("p1")) / 2,
            (F.col("r0") + F.col("r1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2,
            F.col("n"),
        ),
        row("weighted avg", w(F.col("p0"), F.col("p1")), w(F.col("r0"), F.col("r1")), w(F.col("f1_0"), F.col("f1_1")), F.col("n")),
    )
    return m.select(F.inline(rows))


def roc_auc(df: DataFrame, label: str, score: str) -> tuple[float | None, int, int]:
    """Exact area under the ROC curve (ties count half), positives, negatives.

    Uses MLlib's binary metrics with binning off, which sorts the scores in a
    distributed way and accumulates per distinct score.
    """
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    pos, neg = counts["pos"], counts["neg"]
    if pos == 0 or neg == 0:
        return None, pos, neg
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    prepared = df.select(F.col(score).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
    return float(evaluator.evaluate(prepared)), pos, neg


def roc_auc_frame(spark: SparkSession, df: DataFrame, label: str, score: str) -> DataFrame:
    auc, pos, neg = roc_auc(df, label, score)
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")
