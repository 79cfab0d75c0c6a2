"""Readers for the raw extracts.

Each extract is read with a declared schema: every column is text except the
event emission time. Columns bind by name, so a reordered file still lands in
the right columns, and nothing is inferred (inference costs a scan and would read
an id such as ``007`` as a number).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPLOYEES = "hris_employees"
COURSES = "course_catalog"
COMPLETIONS = "lms_completions"
ROLE_SKILLS = "role_skills"


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    EMPLOYEES: T.StructType(_text("employee_id", "department", "role_title", "hire_date", "manager_id")),
    COURSES: T.StructType(_text("course_id", "course_title", "target_skill", "estimated_hours")),
    COMPLETIONS: T.StructType(
        _text("event_id", "employee_id", "course_id", "enrolled_date", "completed_date", "quiz_score", "status")
        + [T.StructField("event_ts", T.TimestampType(), True)]
    ),
    ROLE_SKILLS: T.StructType(_text("role_title", "skill", "priority")),
}

# The eight columns that make a delivered event row; two rows equal in all of
# them are one redelivered event.
EVENT_COLUMNS = [f.name for f in RAW_SCHEMAS[COMPLETIONS].fields]


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


# Columns an extract may lack: header CSV exports of the event table carry no
# emission time; it then reads as NULL.
OPTIONAL_COLUMNS = {COMPLETIONS: ("event_ts",)}


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as a table of several part files is."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one raw extract under ``data_dir``: ``<name>.parquet``, or else a
    header CSV export ``<name>.csv``.

    The declared schema binds columns by name; columns not in the schema are
    never read. Partitions follow the files' stored row order.
    """
    parquet = table_path(data_dir, name)
    if not _path_exists(spark, parquet):
        csv = table_path(data_dir, name, "csv")
        if _path_exists(spark, csv):
            return read_raw_csv(spark, csv, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(parquet)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one raw extract exported as header CSV, binding columns by name.

    The header line is read first and the declared types are laid out in its
    order, so a reordered export still lands in the right columns; a missing
    required column is an error. Empty fields (quoted or not) read as NULL;
    spaces around values are kept, because the cleaning rules need them.
    """
    declared = RAW_SCHEMAS[name]
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    optional = OPTIONAL_COLUMNS.get(name, ())
    missing = [f.name for f in declared.fields if f.name not in header and f.name not in optional]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    by_name = {f.name: f for f in declared.fields}
    layout = T.StructType([by_name.get(c, T.StructField(c, T.StringType(), True)) for c in header])
    df = (
        spark.read.schema(layout)
        .option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(
        *[F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


class RawTables:
    """The four raw extracts of one load, read lazily from a folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def employees(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, EMPLOYEES)

    @property
    def courses(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, COURSES)

    @property
    def completions(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, COMPLETIONS)

    @property
    def role_skills(self) -> DataFrame:
        return read_raw(self.spark, self.data_dir, ROLE_SKILLS)

