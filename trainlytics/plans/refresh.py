"""Full-refresh batch jobs: clean layer, reporting layer, marts, daily run.

Each job rebuilds its outputs from the raw extracts and replaces what was
stored before, so rerunning after a failure or a stop part-way gives the same
tables. Steps hand stored tables to the next step rather than lazy plans, which
keeps every plan short and lets a lost executor recompute from files.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators import cleansing, coverage, history, quality
from trainlytics.operators.materialize import materialize
from trainlytics.plans import training
from trainlytics.sources import layers, versions
from trainlytics.sources.layers import COVERAGE_SCHEMA, DEPARTMENT_EVENTS_SCHEMA
from trainlytics.sources.raw import RawTables

log = logging.getLogger(__name__)

SILVER_TABLES = ("employees", "courses", "completions")
GOLD_TABLES = ("employee_skill_coverage", "department_training_summary")
STAGING_VIEWS = ("stg_employees", "stg_courses", "stg_completions")
MART_TABLES = (quality.COVERAGE_MART, quality.DEPARTMENT_MART)


def _counts(spark: SparkSession, counts: list[tuple[str, int]], key: str = "table") -> DataFrame:
    return spark.createDataFrame(counts, f"`{key}` string, rows bigint")


def _stored_count(spark: SparkSession, root: str, name: str) -> int:
    return layers.read_layer(spark, root, name).count()


# --------------------------------------------------------------- clean layer


def silver_refresh(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Cleans the three extracts into ``out_dir``; returns stored row counts.

    Rows refused for unparseable values go to the ``quarantine`` table.
    """
    clean = {
        "employees": cleansing.clean_employees(raw.employees),
        "courses": cleansing.clean_courses(raw.courses),
        "completions": cleansing.clean_completions(raw.completions),
    }
    for name, df in clean.items():
        layers.write_layer(df, out_dir, name)
    layers.write_layer(cleansing.quarantine_rows(raw.employees, raw.courses, raw.completions), out_dir, "quarantine")
    return _counts(spark, [(name, _stored_count(spark, out_dir, name)) for name in SILVER_TABLES])


@dataclass
class CleanTables:
    """The stored clean layer."""

    employees: DataFrame
    courses: DataFrame
    completions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> CleanTables:
        return cls(*(layers.read_layer(spark, root, n) for n in SILVER_TABLES))


# ----------------------------------------------------------- reporting layer


def gold_refresh(spark: SparkSession, clean: CleanTables, out_dir: str) -> DataFrame:
    """Builds coverage and the event-based department summary from the clean
    tables, stores both, exports both as header CSV, returns stored counts."""
    built = {
        "employee_skill_coverage": coverage.skill_coverage(clean.completions, clean.courses, clean.employees),
        "department_training_summary": coverage.department_summary_events(clean.completions, clean.employees),
    }
    for name, df in built.items():
        layers.write_layer(df, out_dir, name)
        layers.write_csv(layers.read_layer(spark, out_dir, name), layers.layer_path(out_dir, f"{name}_csv"))
    return _counts(spark, [(name, _stored_count(spark, out_dir, name)) for name in GOLD_TABLES])


def read_gold_csv(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    schema = COVERAGE_SCHEMA if name == "employee_skill_coverage" else DEPARTMENT_EVENTS_SCHEMA
    return layers.read_csv(spark, layers.layer_path(out_dir, f"{name}_csv"), schema)


def refresh_to_store(spark: SparkSession, raw: RawTables, store: str) -> DataFrame:
    """Replaces the current clean and reporting tables under the lasting folder ``store``.

    Returns (``location, rows``) of the seven outputs, counted as read back.
    Nothing else in the folder is touched.
    """
    silver_dir, gold_dir = layers.layer_path(store, "silver"), layers.layer_path(store, "gold")
    for name, df in {
        "employees": cleansing.clean_employees(raw.employees),
        "courses": cleansing.clean_courses(raw.courses),
        "completions": cleansing.clean_completions(raw.completions),
    }.items():
        layers.write_layer(df, silver_dir, name)
    clean = CleanTables.read(spark, silver_dir)
    rows = [(f"silver/{name}", _stored_count(spark, silver_dir, name)) for name in SILVER_TABLES]
    for name, df, schema in (
        ("employee_skill_coverage", coverage.skill_coverage(clean.completions, clean.courses, clean.employees), COVERAGE_SCHEMA),
        ("department_training_summary", coverage.department_summary_events(clean.completions, clean.employees), DEPARTMENT_EVENTS_SCHEMA),
    ):
        layers.write_layer(df, gold_dir, name)
        exported = layers.write_csv(layers.read_layer(spark, gold_dir, name), layers.layer_path(gold_dir, f"{name}.csv"))
        rows += [
            (f"gold/{name}", _stored_count(spark, gold_dir, name)),
            (f"gold/{name}.csv", layers.read_csv(spark, exported, schema).count()),
        ]
    return _counts(spark, rows, key="location")


def publish_yearly_reports(spark: SparkSession, raw: RawTables, store: str) -> None:
    """For each year in which events were sent (UTC), publishes the reports on all events up to its end as that version.

    Earlier versions stay as they are, and readers see the last complete one throughout.
    """
    year = F.year(F.to_utc_timestamp("event_ts", F.current_timezone()))
    employees, courses = materialize(cleansing.clean_employees(raw.employees)), materialize(cleansing.clean_courses(raw.courses))
    deliveries = [delivery for (delivery,) in raw.completions.select(year.alias("year")).distinct().orderBy("year").collect()]
    built = materialize(history.coverage_by_delivery(raw.completions.withColumn("delivery", year), deliveries, courses, employees))
    for delivery in deliveries:
        tables = {
            "employee_skill_coverage": history.delivered_coverage(built, delivery),
            "department_training_summary": history.delivered_departments(built, delivery),
        }
        versions.publish_version(spark, store, delivery, tables)


# ---------------------------------------------------------------------- marts


@dataclass
class MartsBuild:
    relations: DataFrame
    source_checks: DataFrame
    mart_checks: DataFrame
    failures: list = field(default_factory=list)

    @property
    def passed(self) -> bool:
        return not self.failures


def _stored_checks(spark: SparkSession, checks: DataFrame, out_dir: str, name: str) -> tuple[DataFrame, list]:
    """The check results as stored in ``out_dir``, and those that failed."""
    stored = spark.read.parquet(layers.write_layer(checks, out_dir, name))
    failures = quality.failed_checks(stored)
    for failure in failures:
        log.warning("contract failed: %s.%s %s (%d failures)", *failure)
    return stored, failures


def run_source_checks(spark: SparkSession, raw: RawTables, out_dir: str) -> tuple[DataFrame, list]:
    """The tests on the raw extracts, stored, and those that failed."""
    return _stored_checks(spark, quality.source_contract_checks(raw.employees, raw.courses, raw.completions), out_dir, "source_checks")


def publish_marts(spark: SparkSession, raw: RawTables, out_dir: str, prefix: str = "") -> DataFrame:
    """Publishes the staging views and rebuilds the two mart tables; returns one row per relation with its size."""
    staged = {
        "stg_employees": cleansing.stage_employees(raw.employees),
        "stg_courses": cleansing.stage_courses(raw.courses),
        "stg_completions": cleansing.stage_completions(raw.completions),
    }
    for name, df in staged.items():
        layers.publish_view(df, prefix + name)
    fct = coverage.skill_coverage_mart(*(spark.table(prefix + n) for n in ("stg_completions", "stg_courses", "stg_employees")))
    layers.publish_table(fct, prefix + quality.COVERAGE_MART, layers.layer_path(out_dir, quality.COVERAGE_MART))
    rpt = coverage.department_summary_skills(spark.table(prefix + quality.COVERAGE_MART))
    layers.publish_table(rpt, prefix + quality.DEPARTMENT_MART, layers.layer_path(out_dir, quality.DEPARTMENT_MART))
    relations = [(name, "view", spark.table(prefix + name).count()) for name in STAGING_VIEWS]
    relations += [(name, "table", spark.table(prefix + name).count()) for name in MART_TABLES]
    return spark.createDataFrame(relations, "relation string, kind string, rows bigint")


def run_mart_checks(spark: SparkSession, out_dir: str, prefix: str = "") -> tuple[DataFrame, list]:
    """The tests on the published marts, stored, and those that failed."""
    marts = (spark.table(prefix + name) for name in (quality.COVERAGE_MART, quality.DEPARTMENT_MART))
    return _stored_checks(spark, quality.mart_contract_checks(*marts), out_dir, "mart_checks")


def marts_build(spark: SparkSession, raw: RawTables, out_dir: str, prefix: str = "") -> MartsBuild:
    """Source tests, staging views, the two mart tables, then mart tests.

    Relations are built and listed even when a test fails; the failures mark
    the build as failed. ``prefix`` namespaces the view and table names.
    """
    source_checks, source_failures = run_source_checks(spark, raw, out_dir)
    relations = publish_marts(spark, raw, out_dir, prefix)
    mart_checks, mart_failures = run_mart_checks(spark, out_dir, prefix)
    return MartsBuild(relations, source_checks, mart_checks, source_failures + mart_failures)


def failure_text(failures: list) -> str:
    """Failed tests in one line."""
    return "; ".join(f"{t}.{c} {test}: {n} failures" for t, c, test, n in failures)


# ----------------------------------------------------------------- daily run

SUCCEEDED, FAILED, SKIPPED = "succeeded", "failed", "skipped"


@dataclass
class Stage:
    """How one stage of a run ended."""

    name: str
    status: str
    failed_tests: int = 0
    blocked_by: str | None = None
    error: Exception | None = None


def run_stages(steps: dict[str, Callable[[], int]], only_when_all_passed: tuple[str, ...] = ()) -> list[Stage]:
    """Runs the steps in order; each returns how many of its tests failed.

    A step that raises ends the run: all later ones are skipped. Failed tests skip only the stages named in ``only_when_all_passed``.
    """
    stages: list[Stage] = []
    for name, step in steps.items():
        failed = next((s for s in stages if s.status == FAILED), None)
        if failed and (name in only_when_all_passed or any(s.error for s in stages)):
            stages.append(Stage(name, SKIPPED, blocked_by=failed.name))
            log.error("%s skipped: %s failed", name, failed.name)
            continue
        try:
            failed_tests = step()
        except Exception as error:
            log.exception("%s failed", name)
            stages.append(Stage(name, FAILED, error=error))
        else:
            stages.append(Stage(name, FAILED if failed_tests else SUCCEEDED, failed_tests))
    return stages


@dataclass
class DailyRun:
    """What a daily run produced. ``tables`` and ``checks`` cover the stages that ran."""

    stages: list[Stage]
    tables: DataFrame
    checks: DataFrame | None = None
    failures: list = field(default_factory=list)
    metrics: DataFrame | None = None

    @property
    def failed(self) -> bool:
        return any(s.status == FAILED for s in self.stages)

    @property
    def trained(self) -> bool:
        return self.stages[-1].status == SUCCEEDED

    @property
    def error(self) -> Exception | None:
        return next((s.error for s in self.stages if s.error), None)

    @property
    def reason(self) -> str | None:
        """Why the run failed, None if it did not."""
        parts = [f"{s.name} failed: {s.error}" for s in self.stages if s.error]
        if self.failures:
            parts.append(f"contracts failed: {failure_text(self.failures)}")
        return "; ".join(parts) or None

    def status(self, spark: SparkSession) -> DataFrame:
        """One row per stage, in order."""
        rows = [(i + 1, s.name, s.status, s.failed_tests, s.blocked_by) for i, s in enumerate(self.stages)]
        return spark.createDataFrame(rows, "position int, stage string, status string, failed_tests bigint, blocked_by string")


def daily_refresh(spark: SparkSession, raw: RawTables, out_dir: str, model_path: str, prefix: str = "") -> DailyRun:
    """Source tests, clean layer, reporting layer, marts with their tests, and
    the model only when all fifteen tests pass. Never raises for a failed stage: look at the run's ``failed``."""
    silver_dir, gold_dir, marts_dir = (layers.layer_path(out_dir, n) for n in ("silver", "gold", "marts"))
    run = DailyRun([], _counts(spark, []))

    def add_tables(counts: DataFrame) -> int:
        run.tables = run.tables.unionByName(counts)
        return 0

    def add_checks(found: tuple[DataFrame, list]) -> int:
        run.checks = found[0] if run.checks is None else run.checks.unionByName(found[0])
        run.failures += found[1]
        return len(found[1])

    def train() -> int:
        trained = training.run(spark, layers.read_layer(spark, gold_dir, "employee_skill_coverage"), model_path)
        run.metrics = trained.metrics
        return add_tables(_counts(spark, [("employee_features", trained.feature_rows)]))

    run.stages = run_stages(
        {
            "source_tests": lambda: add_checks(run_source_checks(spark, raw, marts_dir)),
            "clean_layer": lambda: add_tables(silver_refresh(spark, raw, silver_dir)),
            "reporting_layer": lambda: add_tables(gold_refresh(spark, CleanTables.read(spark, silver_dir), gold_dir)),
            "marts": lambda: add_tables(
                publish_marts(spark, raw, marts_dir, prefix).select(F.col("relation").alias("table"), "rows")
            ),
            "mart_tests": lambda: add_checks(run_mart_checks(spark, marts_dir, prefix)),
            "model_training": train,
        },
        only_when_all_passed=("model_training",),
    )
    if run.failed:
        log.error("daily run failed: %s", run.reason)
    return run
