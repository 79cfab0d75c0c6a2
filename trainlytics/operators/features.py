"""Per-employee feature table, label, encoders and the train/test split.

All medians are exact and computed over the whole employee table before any
split, as the model's definition requires. The split has exact per-label sizes
and is decided per row from a seeded hash, so it does not depend on
partitioning or row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainlytics.operators.stats import exact_median, kth_smallest

SCORE = "avg_quiz_score"
DAYS = "avg_days_to_complete"
RATE = "completion_rate"
LABEL = "high_completer"

FEATURE_COLUMNS = [
    "employee_id",
    "department",
    "role_title",
    "total_attempts",
    "skills_completed",
    "skills_touched",
    SCORE,
    DAYS,
    RATE,
    LABEL,
]

ENCODED_COLUMNS = ["department", "role_title"]
MODEL_INPUTS = ["department_enc", "role_enc", "total_attempts", "skills_touched", SCORE, DAYS]


def with_completion_rate(rollup: DataFrame) -> DataFrame:
    """Skills completed over skills touched; 0.0 when no skill was touched.

    A completed NULL-skill row counts as completed but not as touched, so the
    rate can exceed 1.
    """
    rate = F.when(F.col("skills_touched") == 0, F.lit(0.0)).otherwise(
        F.col("skills_completed").cast("double") / F.col("skills_touched")
    )
    return rollup.withColumn(RATE, rate)


def impute_median(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Fills NULLs of each column with its exact median over the whole table.

    Adds an ``imputed_<column>`` flag per column. A column with no value stays
    NULL. Pass ``medians`` to reuse already computed values.
    """
    medians = medians if medians is not None else {c: exact_median(df, c) for c in columns}
    out = df
    for c in columns:
        m = medians[c]
        flag = F.col(c).isNull() & F.lit(m is not None)
        out = out.withColumn(f"imputed_{c}", flag).withColumn(c, F.coalesce(F.col(c), F.lit(m).cast("double")))
    return out


def label_above_median(df: DataFrame, column: str, out: str = LABEL, median: float | None = None) -> DataFrame:
    """1 when ``column`` is strictly above its exact median, else 0 (ties get 0)."""
    median = median if median is not None else exact_median(df, column)
    return df.withColumn(f"median_{column}", F.lit(median).cast("double")).withColumn(
        out, F.coalesce(F.col(column) > F.lit(median), F.lit(False)).cast("int")
    )


def employee_features(rollup: DataFrame) -> DataFrame:
    """The model's feature table from the employee rollup.

    ``rollup`` should be materialised: three exact medians are searched on it.
    """
    rated = with_completion_rate(rollup)
    medians = {SCORE: exact_median(rated, SCORE), DAYS: exact_median(rated, DAYS), RATE: exact_median(rated, RATE)}
    imputed = rated.select(
        *[c for c in rated.columns if c not in (SCORE, DAYS)],
        F.coalesce(F.col(SCORE), F.lit(medians[SCORE]).cast("double")).alias(SCORE),
        F.coalesce(F.col(DAYS), F.lit(medians[DAYS]).cast("double")).alias(DAYS),
    )
    labelled = imputed.withColumn(LABEL, F.coalesce(F.col(RATE) > F.lit(medians[RATE]), F.lit(False)).cast("int"))
    return labelled.select(*FEATURE_COLUMNS)


# ----------------------------------------------------------------- encoders


def fit_encoders(df: DataFrame, columns: list[str] = ENCODED_COLUMNS) -> list[StringIndexerModel]:
    """One label encoder per column: distinct non-NULL values coded 0..k-1 in
    ascending code-point order; NULL and unseen values get code k.

    The value list is the encoder's state and lives in the model, as with any
    fitted string indexer; it is sorted by Spark, not on the driver.
    """
    models = []
    for c in columns:
        labels = [r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().orderBy(c).collect()]
        out = "department_idx" if c == "department" else "role_idx"
        models.append(StringIndexerModel.from_labels(labels, inputCol=c, outputCol=out, handleInvalid="keep"))
    return models


def encoding_table(features: DataFrame, encoders: list[StringIndexerModel]) -> DataFrame:
    """(column_name, value, code, employees) for every value each encoder saw."""
    parts = []
    coded = features
    for enc in encoders:
        coded = enc.transform(coded)
    for enc in encoders:
        c, out = enc.getInputCol(), enc.getOutputCol()
        parts.append(
            coded.groupBy(F.col(c).alias("value"), F.col(out).cast("int").alias("code"))
            .agg(F.count(F.lit(1)).alias("employees"))
            .select(F.lit(c).alias("column_name"), "value", "code", "employees")
        )
    return parts[0].unionByName(parts[1])


# -------------------------------------------------------------------- split


def split_quotas(label_counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Exact test rows per label: ceil(f n) in total, each label the floor of its
    proportional share, leftovers to the largest remainders (smaller label first)."""
    n = sum(label_counts.values())
    frac = Fraction(str(test_fraction))
    total = math.ceil(frac * n)
    shares = {lab: Fraction(total * cnt, n) for lab, cnt in label_counts.items()}
    quotas = {lab: math.floor(s) for lab, s in shares.items()}
    leftover = total - sum(quotas.values())
    by_remainder = sorted(label_counts, key=lambda lab: (-(shares[lab] - quotas[lab]), lab))
    for lab in by_remainder[:leftover]:
        quotas[lab] += 1
    return quotas


def _split_hash(key: str, seed: int):
    return F.xxhash64(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))


def stratified_split(df: DataFrame, label: str, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train' or 'test') with exact per-label test sizes.

    Within each label the test rows are those smallest in (seeded hash of the
    key, key). The per-label cut-off is found with the distributed exact rank
    search, so no label's rows are gathered in one task.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df.withColumn("split", F.lit("train"))
    quotas = split_quotas(counts, test_fraction)
    hashed = df.withColumn("_h", _split_hash(key, seed))
    is_test = F.lit(False)
    for lab, q in quotas.items():
        if q <= 0:
            continue
        of_label = hashed.where(F.col(label) == F.lit(lab))
        cut = kth_smallest(of_label, "_h", q - 1)
        take_tied = q - cut.less
        tied = [r[0] for r in of_label.where(F.col("_h") == F.lit(cut.value)).select(key).orderBy(key).limit(take_tied).collect()]
        last_key = tied[-1]
        inside = (F.col("_h") < F.lit(cut.value)) | ((F.col("_h") == F.lit(cut.value)) & (F.col(key) <= F.lit(last_key)))
        is_test = is_test | ((F.col(label) == F.lit(lab)) & inside)
    return hashed.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_h")
