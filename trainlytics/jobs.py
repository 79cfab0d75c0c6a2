"""Ready-to-run jobs: each takes a session and the folder holding the raw
extracts, and returns the job's result as a (lazy, where possible) DataFrame.

These are the entry points a scheduler or notebook calls. Each one reads the
whole raw tables, so its work grows with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators import (
    building_blocks,
    cleansing,
    coverage,
    features,
    forward_model,
    hierarchy,
    history,
    joins,
    model,
    organisation,
    outreach,
    quality,
    reports,
    skill_model,
    stats,
)
from trainlytics.operators.materialize import materialize
from trainlytics.plans import refresh, training
from trainlytics.session import work_dir
from trainlytics.sources import layers, versions
from trainlytics.sources.raw import RawTables
from trainlytics.streaming.coverage import CoverageMaintainer, batches_in_stored_order
from trainlytics.streaming.daily import DailyCompletions
from trainlytics.streaming.events import drain, event_stream, run_batches
from trainlytics.streaming.ingest import CompletionsIngest
from trainlytics.streaming.monitor import QualityMonitor


class Layers:
    """The clean and staging layers of one raw load, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = RawTables(spark, data_dir)

    @property
    def employees(self) -> DataFrame:
        return cleansing.clean_employees(self.raw.employees)

    @property
    def courses(self) -> DataFrame:
        return cleansing.clean_courses(self.raw.courses)

    @property
    def completions(self) -> DataFrame:
        return cleansing.clean_completions(self.raw.completions)

    @property
    def stg_employees(self) -> DataFrame:
        return cleansing.stage_employees(self.raw.employees)

    @property
    def stg_courses(self) -> DataFrame:
        return cleansing.stage_courses(self.raw.courses)

    @property
    def stg_completions(self) -> DataFrame:
        return cleansing.stage_completions(self.raw.completions)

    def coverage(self) -> DataFrame:
        return coverage.skill_coverage(self.completions, self.courses, self.employees)

    def coverage_mart(self) -> DataFrame:
        return coverage.skill_coverage_mart(self.stg_completions, self.stg_courses, self.stg_employees)


# ------------------------------------------------------------- clean layer


def _set_aside(spark: SparkSession, refused: DataFrame, store: str | None) -> None:
    """Stores the raw rows with unparseable values as the table ``quarantine`` in ``store`` (a new folder if not given)."""
    layers.write_layer(refused, store or work_dir(spark, "quarantine"), "quarantine")


def clean_employees(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cleaned HR extract: one row per employee id; rows with an invalid date also go to the quarantine in ``store``."""
    found = Layers(spark, data_dir)
    _set_aside(spark, cleansing.employee_quarantine_rows(found.raw.employees), store)
    return found.employees


def clean_courses(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cleaned course catalogue: one row per course id; listings with invalid hours also go to the quarantine in ``store``."""
    found = Layers(spark, data_dir)
    _set_aside(spark, cleansing.course_quarantine_rows(found.raw.courses), store)
    return found.courses


def clean_completions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Cleaned events: one row per event grain, typed and reconciled; rows with an invalid date go to the quarantine in ``store``."""
    found = Layers(spark, data_dir)
    _set_aside(spark, cleansing.event_quarantine_rows(found.raw.completions), store)
    return found.completions


def stage_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of employees: normalised, not deduplicated."""
    return Layers(spark, data_dir).stg_employees


def stage_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of courses: hours typed, not deduplicated."""
    return Layers(spark, data_dir).stg_courses


def stage_completions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Staging view of events: exact redeliveries removed, then typed; rows with an invalid date go to the quarantine in ``store``."""
    found = Layers(spark, data_dir)
    _set_aside(spark, cleansing.event_quarantine_rows(found.raw.completions), store)
    return found.stg_completions


def reconcile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw event row, the sent status and the status the clean layer uses."""
    return cleansing.reconciled_status_rows(RawTables(spark, data_dir).completions)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows refused or repaired because a value does not parse."""
    raw = RawTables(spark, data_dir)
    return cleansing.quarantine_rows(raw.employees, raw.courses, raw.completions)


# ---------------------------------------------------------------- rollups


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with skill, department and role attached."""
    layers = Layers(spark, data_dir)
    return joins.enrich_events(layers.completions, layers.courses, layers.employees)


def skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per employee and skill attempted, completion, best score,
    fastest completion and attempts."""
    return Layers(spark, data_dir).coverage()


def skill_coverage_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage from the staging views, where repeats add attempts."""
    return Layers(spark, data_dir).coverage_mart()


def coverage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage as it stood at the end of each month, for trends."""
    layers = Layers(spark, data_dir)
    return history.coverage_as_of(layers.completions, layers.courses, layers.employees)


def enrolment_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment, the learner's earlier record on other skills, and whether it was finished."""
    layers = Layers(spark, data_dir)
    return history.enrolment_history(layers.completions, layers.courses, layers.employees)


def department_summary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department from events: learners, completed events, mean score."""
    layers = Layers(spark, data_dir)
    return coverage.department_summary_events(layers.completions, layers.employees)


def department_summary_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department from the coverage mart: learners, completed skills, means."""
    return coverage.department_summary_skills(Layers(spark, data_dir).coverage_mart())


def employee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee from coverage: attempts, skills completed and touched, means."""
    return coverage.employee_rollup(Layers(spark, data_dir).coverage())


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table the clean and reporting layers produce."""
    layers = Layers(spark, data_dir)
    return coverage.row_counts(
        {
            "employees": layers.employees,
            "courses": layers.courses,
            "completions": layers.completions,
            "employee_skill_coverage": layers.coverage(),
            "department_training_summary": coverage.department_summary_events(layers.completions, layers.employees),
        }
    )


# ------------------------------------------------------------ quality checks


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-mart rows with no skill (the mart's not-null test on skill)."""
    return quality.check_not_null(Layers(spark, data_dir).coverage_mart(), "skill")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employee ids that occur in more than one HR row."""
    return quality.check_unique(RawTables(spark, data_dir).employees, "employee_id")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event-grain keys (as sent) held by more than one event row."""
    return quality.check_unique_combination(
        RawTables(spark, data_dir).completions, ["event_id", "employee_id", "course_id", "enrolled_date"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-mart skills outside the twelve current skills."""
    return quality.check_accepted_values(Layers(spark, data_dir).coverage_mart(), "skill", quality.CURRENT_SKILLS)


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-mart rows whose best score lies outside 0 to 100."""
    return quality.check_accepted_range(Layers(spark, data_dir).coverage_mart(), "best_quiz_score", 0, 100)


def source_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five declared raw-source tests with failure counts."""
    raw = RawTables(spark, data_dir)
    return quality.source_contract_checks(raw.employees, raw.courses, raw.completions)


def _marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both marts, each computed once into the checkpoint folder."""
    mart = materialize(Layers(spark, data_dir).coverage_mart())
    return mart, materialize(coverage.department_summary_skills(mart))


def mart_contract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten declared tests on the coverage and department marts."""
    return quality.mart_contract_checks(*_marts(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen declared contracts with failure counts."""
    return quality.quality_report(source_contract_checks(spark, data_dir), mart_contract_checks(spark, data_dir))


# ----------------------------------------------------------------- reports


def department_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw department spelling with its canonical value and usage."""
    return reports.department_spelling_map(RawTables(spark, data_dir).employees)


def unparseable_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw values that fail their parse rule."""
    raw = RawTables(spark, data_dir)
    return reports.unparseable_values_report(raw.employees, raw.courses, raw.completions)


def status_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose sent status disagrees with the completion date, by kind."""
    events = cleansing.clean_completions(RawTables(spark, data_dir).completions, keep_raw_status=True)
    return reports.status_conflict_report(events)


def event_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once, with copies and distinct payloads."""
    return reports.event_retry_report(RawTables(spark, data_dir).completions)


def event_key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-grain keys repeated in the staging events (conflicting retries)."""
    return reports.event_key_duplicates(Layers(spark, data_dir).stg_completions)


def orphan_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose learner or course is unknown."""
    layers = Layers(spark, data_dir)
    return reports.orphan_events_report(layers.completions, layers.courses, layers.employees)


def reenrolment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner-course pairs enrolled under more than one event id."""
    return reports.reenrolment_report(Layers(spark, data_dir).completions)


def course_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: enrolments, completions, rate, mean score, median days."""
    layers = Layers(spark, data_dir)
    return reports.course_effectiveness(layers.completions, layers.courses)


def monthly_training_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly enrolments, completions and enrolling learners."""
    return reports.monthly_training_activity(Layers(spark, data_dir).completions)


def training_hours_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated hours of distinct courses each learner completed."""
    layers = Layers(spark, data_dir)
    return reports.training_hours_by_employee(layers.completions, layers.courses, layers.employees)


def open_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills each employee started but has not finished."""
    return reports.open_skill_gaps(Layers(spark, data_dir).coverage())


def department_skill_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and skill: learners, completers and completed share."""
    return reports.department_skill_matrix(Layers(spark, data_dir).coverage())


def manager_team_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line manager: reports, active reports, completing reports."""
    layers = Layers(spark, data_dir)
    return reports.manager_team_coverage(layers.employees, layers.coverage())


def manager_org_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager: everyone below at any depth, and the skills they completed."""
    layers = Layers(spark, data_dir)
    return organisation.manager_org_coverage(layers.employees, layers.coverage())


def safety_training_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: employees who completed workplace safety."""
    layers = Layers(spark, data_dir)
    return reports.safety_training_compliance(layers.employees, layers.coverage())


def role_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee, required skills of their role not yet completed."""
    layers = Layers(spark, data_dir)
    return reports.role_skill_gaps(layers.employees, layers.coverage(), layers.raw.role_skills)


def path_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where clean-layer coverage and the staging mart disagree."""
    layers = Layers(spark, data_dir)
    return reports.path_parity_report(layers.coverage(), layers.coverage_mart())


def approx_learners_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct learners per department (within a few percent)."""
    layers = Layers(spark, data_dir)
    return reports.approx_learners_by_department(layers.completions, layers.employees)


# ------------------------------------------------------- features and model


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: skills completed over skills touched (0 when none)."""
    rollup = coverage.employee_rollup(Layers(spark, data_dir).coverage())
    return features.with_completion_rate(rollup).select(
        "employee_id", "skills_completed", "skills_touched", "completion_rate"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and mean days with gaps filled by each column's exact median."""
    rollup = training.employee_rollup(Layers(spark, data_dir).coverage())
    filled = features.impute_median(rollup, [features.SCORE, features.DAYS])
    return filled.select(
        "employee_id",
        features.SCORE,
        features.DAYS,
        F.col(f"imputed_{features.SCORE}").alias("imputed_score"),
        F.col(f"imputed_{features.DAYS}").alias("imputed_days"),
    )


def label_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-completer label: completion rate strictly above its exact median."""
    rollup = training.employee_rollup(Layers(spark, data_dir).coverage())
    labelled = features.label_above_median(features.with_completion_rate(rollup), features.RATE)
    return labelled.select(
        "employee_id", features.RATE, F.col(f"median_{features.RATE}").alias("median_rate"), features.LABEL
    )


def employee_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's per-employee feature table with the label."""
    return training.build_features(Layers(spark, data_dir).coverage())


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of every department and role value, with employee counts."""
    table = training.build_features(Layers(spark, data_dir).coverage())
    return features.encoding_table(table, features.fit_encoders(table))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee the six model inputs in order, with the label."""
    table = training.build_features(Layers(spark, data_dir).coverage())
    return model.assemble_features(table, features.fit_encoders(table))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, exact-size 80/20 split of employees keeping the label balance."""
    table = training.build_features(Layers(spark, data_dir).coverage())
    split = features.stratified_split(table, features.LABEL, "employee_id", training.TEST_FRACTION, training.SEED)
    return split.select("employee_id", features.LABEL, "split")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the rule-based baseline prediction against the label."""
    table = training.rule_score(training.build_features(Layers(spark, data_dir).coverage()))
    return model.classification_report(table, features.LABEL, "prediction")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the rule-based baseline score against the label."""
    table = training.rule_score(training.build_features(Layers(spark, data_dir).coverage()))
    return model.roc_auc_frame(spark, table, features.LABEL, "score")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feature medians, approximated in one pass for huge tables."""
    rollup = features.with_completion_rate(coverage.employee_rollup(Layers(spark, data_dir).coverage()))
    return stats.approx_medians(rollup, [features.SCORE, features.DAYS, features.RATE])


def _fitted(spark: SparkSession, data_dir: str):
    data = training.prepare(Layers(spark, data_dir).coverage())
    return data, training.fit(data)


def train_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the forest on the training part; its predictions on that part."""
    data, fitted = _fitted(spark, data_dir)
    scored = model.predict_propensity(fitted, data.train)
    return scored.select("employee_id", features.LABEL, "prediction", "probability")


def predict_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every employee with the fitted forest."""
    data, fitted = _fitted(spark, data_dir)
    scored = model.predict_propensity(fitted, data.features)
    return scored.select("employee_id", "split", features.LABEL, "prediction", "probability")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each model input, ranked."""
    _, fitted = _fitted(spark, data_dir)
    return model.feature_importances(spark, fitted)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the fitted pipeline, loads it, and scores every employee with both."""
    data, fitted = _fitted(spark, data_dir)
    path = work_dir(spark, "propensity-model")
    model.save_model(fitted, path)
    loaded = model.load_model(path)
    saved = model.predict_propensity(fitted, data.features).select(
        "employee_id", F.col("probability").alias("probability_saved"), F.col("prediction").alias("prediction_saved")
    )
    again = model.predict_propensity(loaded, data.features).select(
        "employee_id", F.col("probability").alias("probability_loaded"), F.col("prediction").alias("prediction_loaded")
    )
    return saved.join(again, "employee_id").select(
        "employee_id", "probability_saved", "probability_loaded", "prediction_saved", "prediction_loaded"
    )


def propensity_training_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The model job end to end; returns the test-part metrics and saves the model in ``store`` (a new folder if not given)."""
    result = training.run(spark, Layers(spark, data_dir).coverage(), store or work_dir(spark, "propensity-model"))
    return result.metrics


def score_saved_model(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Scores the current employees with the model saved in the folder ``store``, fitting nothing.

    Without ``store``, a training run over the same tables saves the model first.
    """
    if store is None:
        store = work_dir(spark, "propensity-model")
        training.run(spark, Layers(spark, data_dir).coverage(), store)
    saved = model.load_model(store)
    table = training.build_features(Layers(spark, data_dir).coverage())
    return model.predict_propensity(saved, table).select("employee_id", "prediction", "probability")


def skill_gap_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required skills each employee lacks, with their completion propensity."""
    layers = Layers(spark, data_dir)
    cov_table = materialize(layers.coverage())
    gaps = reports.role_skill_gaps(layers.employees, cov_table, layers.raw.role_skills)
    data = training.prepare(cov_table)
    fitted = training.fit(data)
    scores = model.predict_propensity(fitted, data.features).select(
        "employee_id", F.col("probability").alias("propensity")
    )
    return gaps.join(scores, "employee_id", "left").select(
        "employee_id", "role_title", "skill", "gap", "attempts", "propensity"
    )


def manager_outreach_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manager, their people's required skill gaps in order of likely success, each with a course."""
    layers = Layers(spark, data_dir)
    effectiveness = reports.course_effectiveness(layers.completions, layers.courses)
    gaps = materialize(skill_gap_scoring(spark, data_dir))
    return outreach.manager_outreach_plan(gaps, layers.employees, layers.courses, effectiveness)


def forward_propensity_run(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Learns from earlier enrolments who will finish, tests on later ones, and saves the model in ``store`` (a new folder if not given)."""
    rows = enrolment_history_features(spark, data_dir)
    return forward_model.run(spark, rows, store or work_dir(spark, "forward-model")).metrics


# ------------------------------------------------------------- batch plans


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean layer refresh into a fresh folder; stored row counts."""
    return refresh.silver_refresh(spark, RawTables(spark, data_dir), work_dir(spark, "silver"))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean layer, then coverage and department summary stored and exported."""
    silver_dir = work_dir(spark, "silver")
    refresh.silver_refresh(spark, RawTables(spark, data_dir), silver_dir)
    return refresh.gold_refresh(spark, refresh.CleanTables.read(spark, silver_dir), work_dir(spark, "gold"))


def refresh_to_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replaces the clean and reporting tables in the lasting folder ``store`` (a new one if not given)."""
    return refresh.refresh_to_store(spark, RawTables(spark, data_dir), store or work_dir(spark, "store"))


def published_report_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publishes both reporting tables anew for each year of events in ``store`` (a new folder if not given).

    Returns the department summaries of all versions, as readers see them.
    """
    store = store or work_dir(spark, "reports")
    refresh.publish_yearly_reports(spark, RawTables(spark, data_dir), store)
    return versions.read_all_versions(spark, store, "department_training_summary")


def marts_build(spark: SparkSession, data_dir: str, on_failure: Callable[[str], None] | None = None) -> DataFrame:
    """Staging views, the two marts and their contract tests; relation sizes.

    ``on_failure`` gets the failed tests, if any.
    """
    built = refresh.marts_build(spark, RawTables(spark, data_dir), work_dir(spark, "marts"))
    if built.failures and on_failure:
        on_failure(f"contracts failed: {refresh.failure_text(built.failures)}")
    return built.relations


def _daily_run(spark: SparkSession, data_dir: str, on_failure: Callable[[str], None] | None) -> refresh.DailyRun:
    run = refresh.daily_refresh(
        spark, RawTables(spark, data_dir), work_dir(spark, "daily"), work_dir(spark, "propensity-model")
    )
    if run.failed and on_failure:
        on_failure(run.reason)
    return run


def daily_refresh(spark: SparkSession, data_dir: str, on_failure: Callable[[str], None] | None = None) -> DataFrame:
    """The whole daily run; training only when every contract passes.

    ``on_failure`` gets the reason if the run failed. Without it, a stage that broke off raises its error in the end.
    """
    run = _daily_run(spark, data_dir, on_failure)
    if run.error and not on_failure:
        raise run.error
    return run.tables


def daily_run_status(spark: SparkSession, data_dir: str, on_failure: Callable[[str], None] | None = None) -> DataFrame:
    """Runs the daily stages and tells how each ended and what blocked it."""
    return _daily_run(spark, data_dir, on_failure).status(spark)


def coverage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports coverage as header CSV and returns the rows read back."""
    path = work_dir(spark, "coverage-csv")
    layers.write_csv(Layers(spark, data_dir).coverage(), path)
    return layers.read_csv(spark, path, layers.COVERAGE_SCHEMA)


# ------------------------------------------------- incremental and streaming


# Each stream keeps its progress and its tables in one folder. Given the same ``store`` again, it goes on where it stopped.


def completions_stream_ingest(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Streams the event table into an append-only clean event table."""
    ingest = CompletionsIngest(spark, store or work_dir(spark, "completions-ingest"))
    ingest.run(event_stream(spark, data_dir))
    return ingest.clean_events()


def coverage_incremental_merge(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merges the event table into stored coverage in stored-order batches."""
    layers_ = Layers(spark, data_dir)
    maintainer = CoverageMaintainer(spark, work_dir(spark, "coverage-merge"), layers_.courses, layers_.employees)
    tagged = batches_in_stored_order(layers_.raw.completions, batches)
    for b in range(batches):
        maintainer.apply(tagged.where(F.col("batch") == b).drop("batch"))
    return maintainer.result()


def streaming_skill_coverage(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Coverage maintained by a streaming query over the event files."""
    layers_ = Layers(spark, data_dir)
    root = store or work_dir(spark, "coverage-stream")
    maintainer = CoverageMaintainer(spark, root, layers_.courses, layers_.employees)
    drain(run_batches(event_stream(spark, data_dir), lambda b, _: maintainer.apply(b), f"{root}/_checkpoint"))
    return maintainer.result()


def streaming_daily_completions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per completion day and skill, completions and learners from the stream."""
    root = store or work_dir(spark, "daily-completions")
    daily = DailyCompletions(spark, root, Layers(spark, data_dir).courses)
    drain(run_batches(event_stream(spark, data_dir), lambda b, _: daily.apply(b), f"{root}/_checkpoint"))
    return daily.result()


def streaming_quality_monitor(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Running counts of bad event rows by kind from the stream."""
    root = store or work_dir(spark, "quality-monitor")
    monitor = QualityMonitor(spark, root)
    drain(run_batches(event_stream(spark, data_dir), monitor.apply, f"{root}/_checkpoint"))
    return monitor.result()


# ------------------------------------------------------------ hierarchy etc.


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: top manager, chain depth, and ok / broken / cycle status."""
    return hierarchy.management_chain(materialize(Layers(spark, data_dir).employees))


def per_skill_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open required-skill gaps scored by a per-skill completion model."""
    layers_ = Layers(spark, data_dir)
    cov_table = materialize(layers_.coverage())
    gaps = reports.role_skill_gaps(layers_.employees, cov_table, layers_.raw.role_skills)
    in_progress = skill_model.skills_in_progress(layers_.completions, layers_.courses)
    return skill_model.score_gaps(cov_table, gaps, in_progress)


def dimension_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and course ids sent more than once, with conflicting copies flagged."""
    raw = RawTables(spark, data_dir)
    return reports.dimension_duplicate_report(raw.employees, raw.courses)


# --------------------------------------------------------- building blocks


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event extract read with its declared schema (columns bound by name)."""
    return RawTables(spark, data_dir).completions


def scan_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extracts published as named views; events read back by name."""
    raw = RawTables(spark, data_dir)
    for name, df in {
        "raw_hris_employees": raw.employees,
        "raw_course_catalog": raw.courses,
        "raw_lms_completions": raw.completions,
    }.items():
        layers.publish_view(df, name)
    return spark.table("raw_lms_completions")


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events stored as a Parquet layer (replacing it) and read back."""
    root = work_dir(spark, "layer")
    layers.write_layer(Layers(spark, data_dir).completions, root, "completions")
    return layers.read_layer(spark, root, "completions")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean employees exported as header CSV part files and read back."""
    path = work_dir(spark, "employees-csv")
    layers.write_csv(Layers(spark, data_dir).employees, path)
    return layers.read_csv(spark, path, layers.EMPLOYEES_SCHEMA)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging events published as a named view and read back by name."""
    layers.publish_view(Layers(spark, data_dir).stg_completions, "stg_completions")
    return spark.table("stg_completions")


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage mart stored as a named table, rebuilt in full, read by name."""
    path = work_dir(spark, "mart-table")
    layers.publish_table(Layers(spark, data_dir).coverage_mart(), "fct_employee_skill_coverage", path)
    return spark.table("fct_employee_skill_coverage")


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw department text with its canonical spelling."""
    return building_blocks.normalized_departments(RawTables(spark, data_dir).employees)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw event row, the date texts and the dates they parse to."""
    return building_blocks.parsed_dates(RawTables(spark, data_dir).completions)


def parse_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw event row, the score text and the score it parses to."""
    return building_blocks.parsed_scores(RawTables(spark, data_dir).completions)


def parse_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw course listing, the hours text and the whole hours it parses to."""
    return building_blocks.parsed_hours(RawTables(spark, data_dir).courses)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw event row, the learner and status texts with blanks turned NULL."""
    return building_blocks.blanked_event_fields(RawTables(spark, data_dir).completions)


def days_to_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean event, the calendar days from enrolment to completion."""
    return Layers(spark, data_dir).completions.select(
        "event_id", "employee_id", "course_id", "enrolled_date", "completed_date", "days_to_complete"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving listing per course id, with how many listings it had."""
    return building_blocks.course_survivors(RawTables(spark, data_dir).courses)


def dedup_event_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving row per event grain, with how many valid rows shared it."""
    return building_blocks.event_grain_survivors(RawTables(spark, data_dir).completions)


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw event row with the number of identical copies received."""
    return building_blocks.exact_rows(RawTables(spark, data_dir).completions)


def join_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events with the skill of their course (NULL for unknown courses)."""
    layers_ = Layers(spark, data_dir)
    return joins.with_courses(layers_.completions, layers_.courses)


def refresh_pipeline(spark: SparkSession, data_dir: str, on_failure: Callable[[str], None] | None = None) -> DataFrame:
    """The end-to-end refresh; the same job as the daily run."""
    return daily_refresh(spark, data_dir, on_failure)


def department_learner_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and month, mergeable learner sketches for dashboards."""
    layers_ = Layers(spark, data_dir)
    return reports.department_learner_sketches(layers_.completions, layers_.employees)


def required_skill_completion_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role and required skill: holders, starters, completers, share."""
    layers_ = Layers(spark, data_dir)
    return reports.required_skill_completion_by_role(layers_.employees, layers_.coverage(), layers_.raw.role_skills)
