"""Stored layers, CSV exports, and named views and tables.

Every write replaces its target in full (the jobs are full refreshes), and
Spark's file committer only publishes a table once all its tasks succeed, so a
rerun after a failure rewrites the same table from the same input. CSV exports
are written as part files by the executors; nothing is collected on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("role_title", T.StringType()),
        T.StructField("skill", T.StringType()),
        T.StructField("skill_completed", T.IntegerType()),
        T.StructField("best_quiz_score", T.DoubleType()),
        T.StructField("fastest_days_to_complete", T.IntegerType()),
        T.StructField("attempts", T.LongType()),
    ]
)

EMPLOYEES_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("role_title", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("manager_id", T.StringType()),
    ]
)

DEPARTMENT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("department", T.StringType()),
        T.StructField("employees_engaged", T.LongType()),
        T.StructField("completions", T.LongType()),
        T.StructField("avg_quiz_score", T.DoubleType()),
    ]
)


def layer_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def ensure_replaceable(
    spark: SparkSession,
    path: str,
    markers: tuple[str, ...] = ("_SUCCESS", "_temporary"),
    partition_column: str | None = None,
) -> None:
    """Refuses to replace anything but an earlier output of these writers.

    A write in overwrite mode deletes what is at ``path``. That is only allowed
    when the path is missing, empty, holds a dataset that Spark wrote or was
    stopped while writing (it carries one of ``markers``), or, for a table partitioned by ``partition_column``, holds
    only that column's partition folders, so a wrong argument can never wipe
    unrelated files.
    """
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        if fs.exists(hpath):
            raise FileExistsError(f"{path} is a file, not a dataset written by this library")
        return
    if len(fs.listStatus(hpath)) == 0:
        return
    jvm = spark.sparkContext._jvm
    if any(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, m)) for m in markers):
        return
    if partition_column is not None:
        names = [st.getPath().getName() for st in fs.listStatus(hpath)]
        if all(n.startswith((f"{partition_column}=", "_", ".")) for n in names):
            return
    raise FileExistsError(f"refusing to replace {path}: it is not a dataset written by this library")


def write_layer(df: DataFrame, root: str, name: str) -> str:
    """Replaces the Parquet dataset ``root/name`` with ``df``; returns its path."""
    path = layer_path(root, name)
    ensure_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, name))


def _csv_options() -> dict[str, str]:
    # Spaces and tabs around text are data here (padded departments), so the
    # writer and reader must not trim them. NULL is an empty field.
    return {
        "header": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "encoding": "UTF-8",
    }


def write_csv(df: DataFrame, path: str) -> str:
    """Exports ``df`` as header CSV part files under ``path`` (no index column)."""
    ensure_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**_csv_options()).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a header CSV export back with its declared schema, binding by name."""
    return (
        spark.read.schema(schema)
        .options(**_csv_options())
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        # A quoted text can hold line breaks.
        .option("multiLine", "true")
        .csv(path)
    )


def publish_view(df: DataFrame, name: str) -> str:
    """Exposes ``df`` under ``name`` for SQL, replacing an earlier view."""
    df.createOrReplaceTempView(name)
    return name


def publish_table(df: DataFrame, name: str, path: str) -> str:
    """Stores ``df`` as the named table ``name`` at ``path``, rebuilt in full."""
    ensure_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return name
