"""Source profiling queries, each computed from a folder of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from peerbench.plans.model import Model
from peerbench.profiling import keys, values
from peerbench.profiling.profile import Profile
from peerbench.sources.tables import ParquetSources


def normalize_learner_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw learner ID variant in the roster and events to its normalized join key."""
    sources = ParquetSources(spark, folder)
    return keys.learner_id_spellings(
        sources["raw_learners"], sources["raw_assessment_events"]
    )


def classify_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed values, ratio and quality status of each distinct raw score and maximum."""
    return values.profile_raw_scores(Model.read(spark, folder).raw_events)


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed date and detected format of each distinct raw date."""
    return values.profile_raw_dates(Model.read(spark, folder).raw_events)


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each of the four source tables."""
    return Profile.read(spark, folder).dataset_inventory()


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure key uniqueness in each source table."""
    return Profile.read(spark, folder).key_cardinality()


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return learner and session IDs that are duplicated after normalization."""
    return Profile.read(spark, folder).duplicate_keys()


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate roster emails and whether deduplicating by ID resolves them."""
    return Profile.read(spark, folder).duplicate_emails()


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count cohort, matriculation year, status and domain values to reveal anomalies."""
    return Profile.read(spark, folder).value_frequencies()


def unmapped_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return listed sessions that have no competency mapping."""
    return Profile.read(spark, folder).unmapped_sessions()


def multi_domain_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions whose events fan out across multiple competency links."""
    return Profile.read(spark, folder).multi_domain_sessions()


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return learner and session IDs that appear only in the events."""
    return Profile.read(spark, folder).orphan_keys()


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count and date range for each date format."""
    return Profile.read(spark, folder).date_format_profile()


def out_of_window_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return events dated outside the academic year, with their raw values."""
    return Profile.read(spark, folder).out_of_window_events()


def score_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return negative and above-maximum scores, with their raw values."""
    return Profile.read(spark, folder).score_outliers()


def exclusion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events excluded by each preliminary check."""
    return Profile.read(spark, folder).exclusion_funnel()


def feasible_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return evidence that passes the preliminary checks, once per distinct domain."""
    return Profile.read(spark, folder).feasible_rows()


def feasibility_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the feasible rows are sufficient to compare learners with their cohort."""
    return Profile.read(spark, folder).feasibility_summary()


def profile_model_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile profile and model totals by cross-tabulating how each classifies the events."""
    return Profile.read(spark, folder).reconciliation()
