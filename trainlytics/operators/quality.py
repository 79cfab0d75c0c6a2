"""Declared data-contract checks.

Each ``check_*`` returns its violations as a DataFrame; an empty result passes.
Counting follows the usual warehouse test conventions: ``not_null`` and
``accepted_range`` count rows, ``unique`` / ``unique_combination`` count
offending values or groups, and ``accepted_values`` counts distinct offending
values, with NULL passing a value list.

The contract suites evaluate many checks per table in one conditional
aggregate over that table, plus one grouped pass per uniqueness check, and
return one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve current skills a coverage row may name.
CURRENT_SKILLS = [
    "stream_processing",
    "data_visualization",
    "cloud_cost_control",
    "incident_response",
    "contract_drafting",
    "people_coaching",
    "budget_forecasting",
    "privacy_compliance",
    "supplier_negotiation",
    "statistics_basics",
    "service_design",
    "workplace_safety",
]

CHECK_COLUMNS = ["table_name", "column_name", "test", "failures", "passed"]


# ------------------------------------------------------------ single checks


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged; empty strings are values."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value seen in more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each combination of ``columns`` seen more than once; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside ``values`` (exact match), with its rows."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_accepted_range(df: DataFrame, column: str, lower, upper) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside [lower, upper], unchanged."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < F.lit(lower)) | (c > F.lit(upper))))


# ------------------------------------------------------------ contract suite


@dataclass(frozen=True)
class Contract:
    """One declared test on one column (or column list) of one table."""

    table_name: str
    column_name: str
    test: str
    values: tuple = ()
    bounds: tuple = ()


SOURCE_CONTRACTS = [
    Contract("hris_employees", "employee_id", "not_null"),
    Contract("hris_employees", "employee_id", "unique"),
    Contract("course_catalog", "course_id", "not_null"),
    Contract("course_catalog", "course_id", "unique"),
    Contract("lms_completions", "event_id", "not_null"),
]

COVERAGE_MART = "fct_employee_skill_coverage"
DEPARTMENT_MART = "rpt_department_training_summary"

MART_CONTRACTS = [
    Contract(COVERAGE_MART, "employee_id,skill", "unique_combination"),
    Contract(COVERAGE_MART, "employee_id", "not_null"),
    Contract(COVERAGE_MART, "skill", "not_null"),
    Contract(COVERAGE_MART, "skill", "accepted_values", values=tuple(CURRENT_SKILLS)),
    Contract(COVERAGE_MART, "skill_completed", "not_null"),
    Contract(COVERAGE_MART, "skill_completed", "accepted_values", values=(0, 1)),
    Contract(COVERAGE_MART, "best_quiz_score", "accepted_range", bounds=(0, 100)),
    Contract(DEPARTMENT_MART, "department", "not_null"),
    Contract(DEPARTMENT_MART, "department", "unique"),
    Contract(DEPARTMENT_MART, "employees_engaged", "not_null"),
]


def _scan_measure(c: Contract) -> Column | None:
    """Failure count of a check that one pass over the table can answer."""
    col = F.col(c.column_name) if c.test != "unique_combination" else None
    if c.test == "not_null":
        return F.count_if(col.isNull())
    if c.test == "accepted_range":
        lo, hi = c.bounds
        return F.count_if(col.isNotNull() & ((col < F.lit(lo)) | (col > F.lit(hi))))
    return None


GROUPED_TESTS = ("unique", "unique_combination", "accepted_values")


def _grouped_failures(df: DataFrame, c: Contract) -> DataFrame:
    """Failure count of a grouped check: offending values or groups."""
    if c.test == "unique":
        offenders = check_unique(df, c.column_name)
    elif c.test == "accepted_values":
        offenders = check_accepted_values(df, c.column_name, c.values)
    else:
        offenders = check_unique_combination(df, c.column_name.split(","))
    return offenders.agg(F.count(F.lit(1)).alias("failures"))


def _row(c: Contract, failures: Column) -> Column:
    return F.struct(
        F.lit(c.table_name).alias("table_name"),
        F.lit(c.column_name).alias("column_name"),
        F.lit(c.test).alias("test"),
        failures.cast("bigint").alias("failures"),
    )


def run_contracts(tables: dict[str, DataFrame], contracts: Sequence[Contract]) -> DataFrame:
    """Evaluates ``contracts`` over the named ``tables``; one row per contract.

    Row-level checks of one table share a single aggregate; each uniqueness or
    value-list check is one grouped pass over only the offending rows. Every contract yields a row, failing or not.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        own = [c for c in contracts if c.table_name == name]
        scans = [(c, _scan_measure(c)) for c in own if _scan_measure(c) is not None]
        if scans:
            agg = df.agg(*[m.alias(f"m{i}") for i, (_, m) in enumerate(scans)])
            rows = F.array(*[_row(c, F.col(f"m{i}")) for i, (c, _) in enumerate(scans)])
            parts.append(agg.select(F.inline(rows)))
        for c in own:
            if c.test in GROUPED_TESTS:
                parts.append(_grouped_failures(df, c).select(F.inline(F.array(_row(c, F.col("failures"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0).select(*CHECK_COLUMNS)


def source_contract_checks(raw_employees: DataFrame, raw_courses: DataFrame, raw_events: DataFrame) -> DataFrame:
    """The five raw-source tests; empty strings count as values, not NULL."""
    return run_contracts(
        {"hris_employees": raw_employees, "course_catalog": raw_courses, "lms_completions": raw_events},
        SOURCE_CONTRACTS,
    )


def mart_contract_checks(coverage_mart: DataFrame, department_mart: DataFrame) -> DataFrame:
    """The ten tests on the coverage and department marts."""
    return run_contracts({COVERAGE_MART: coverage_mart, DEPARTMENT_MART: department_mart}, MART_CONTRACTS)


def quality_report(source_checks: DataFrame, mart_checks: DataFrame) -> DataFrame:
    """All fifteen contracts, one row each."""
    return source_checks.unionByName(mart_checks)


def failed_checks(checks: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failing contracts of a (small) check result, for run logs and gating."""
    return [
        (r["table_name"], r["column_name"], r["test"], r["failures"])
        for r in checks.where(~F.col("passed")).collect()
    ]
