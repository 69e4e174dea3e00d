"""Entry points that build each model table from a Parquet source folder with the default rules."""

from pyspark.sql import DataFrame, SparkSession

from peerbench.plans import mart
from peerbench.plans.model import Model


def stage_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Return all roster rows with normalized IDs and parsed years alongside the raw values."""
    return Model.read(spark, folder).stg_learners


def stage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all session rows with normalized IDs and strictly parsed dates."""
    return Model.read(spark, folder).stg_curricular_experiences


def stage_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Return all session-to-competency links with canonical domain labels."""
    return Model.read(spark, folder).stg_competency_crosswalk


def stage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events with normalized IDs, parsed scores and dates, and quality statuses."""
    return Model.read(spark, folder).stg_assessment_events


def learner_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge roster rows into one row per learner, excluding names and emails."""
    return Model.read(spark, folder).dim_learner


def session_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently delivered row per session, with its conflicting titles and dates."""
    return Model.read(spark, folder).dim_session


def competency_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each competency domain in the crosswalk with its link count."""
    return Model.read(spark, folder).dim_competency


def event_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return all assessment events, flagged for orphan IDs and indicator eligibility."""
    return Model.read(spark, folder).fact


def coverage_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs the mart must cover: every active learner with a cohort, in every domain."""
    return Model.read(spark, folder).coverage_grid


def expand_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indicator's evidence: one row per eligible event and crosswalk link."""
    return Model.read(spark, folder).evidence.select(
        "learner_id", "cohort_year", "competency_domain", "event_id", "score_pct"
    )


def pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average score and evidence count per learner and domain."""
    model = Model.read(spark, folder)
    return mart.pair_scores(model.pair_totals, model.cohort_members)


def peer_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median of learner average scores per cohort and domain."""
    return Model.read(spark, folder).peer_benchmarks


def progression_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active learner's status and gap from the cohort median in every domain."""
    return Model.read(spark, folder).mart
