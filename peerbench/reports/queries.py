"""Dashboard report queries, each computed from a folder of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from peerbench.plans.model import Model
from peerbench.reports import coverage, signals
from peerbench.sources.store import Store


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Count active learners, review/strength signals, limited-evidence pairs and unused events."""
    return signals.headline_kpis(Model.read(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count learner-domain pairs and learners per status, labelled and ordered for display."""
    return signals.add_status_labels(
        signals.status_distribution(Model.read(spark, folder))
    )


def domain_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count learner-domain pairs by domain and status, in long format for charting."""
    return signals.domain_status_counts(Model.read(spark, folder).mart)


def domain_status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot domain counts by status to show where the evidence is too limited to interpret."""
    return signals.domain_status_matrix(domain_status_counts(spark, folder))


def follow_up_list(spark: SparkSession, folder: str) -> DataFrame:
    """Rank review and strength signals by ascending gap from the cohort median."""
    return signals.follow_up_list(Model.read(spark, folder).scored_pairs)


def follow_up_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the follow-up list as human-readable CSV and return the exported rows."""
    pairs = Model.read(spark, folder).scored_pairs
    return signals.publish_follow_up_export(pairs, Store.scratch(spark))[
        signals.FOLLOW_UP_EXPORT
    ]


def cohort_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's median score across all domains."""
    return signals.cohort_medians(Model.read(spark, folder).peers)


def score_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per score quality status."""
    return coverage.score_quality_counts(Model.read(spark, folder).scored_events)


def coverage_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events used by the indicator and those excluded for each reason."""
    return coverage.coverage_reasons(Model.read(spark, folder).fact)


def dashboard_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Format the most frequent score quality statuses and coverage reasons as dashboard notes."""
    return coverage.dashboard_notes(Model.read(spark, folder).fact)
