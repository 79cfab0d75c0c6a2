"""Parquet tables with a partition for each batch, which a replay of the batch replaces.

Spark writes the new files to a staging folder and swaps the partitions only when the
job commits, so the old files stay readable for every task, including retried ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trainlytics.sources.layers import ensure_replaceable


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))) or (
        fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0
    )


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replaces exactly the partitions present in ``df``."""
    ensure_replaceable(df.sparkSession, path, partition_column=column)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
