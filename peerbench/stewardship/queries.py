"""Entry points for the stewardship reports, each computed from a folder of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from peerbench.plans.model import Model
from peerbench.sources.tables import ParquetSources
from peerbench.stewardship import enrolment, events, linkage, offices, roster, scoring


def learner_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicts between roster rows that share an ID and may be different people."""
    return roster.learner_conflicts(Model.read(spark, folder).stg_learners)


def cohort_matriculation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether a cohort's learners matriculated together and are comparable peers."""
    return roster.cohort_matriculation_check(Model.read(spark, folder).dim_learner)


def learner_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each learner ID to a person by following shared emails transitively."""
    return roster.learner_identity_clusters(Model.read(spark, folder).stg_learners)


def fuzzy_learner_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Find learner IDs that likely belong to one person, despite typos and changed emails."""
    return linkage.fuzzy_learner_linkage(Model.read(spark, folder).stg_learners)


def learner_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each learner's status and cohort history from the roster and its updates."""
    model = Model.read(spark, folder)
    return enrolment.learner_status_history(
        model.dim_learner, model.tables["roster_updates"]
    )


def results_while_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Find leaves of absence and other inactive periods in which a learner has results."""
    events_df = Model.read(spark, folder).dated_events
    return enrolment.results_while_inactive(
        events_df, learner_status_history(spark, folder)
    )


def duplicate_event_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify duplicate event IDs as copies or conflicts and report their use in the indicator."""
    return events.duplicate_event_audit(Model.read(spark, folder))


def orphan_id_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List the roster IDs that each unmatched learner ID could be a typo of."""
    model = Model.read(spark, folder)
    return events.orphan_id_candidates(model.keyed_events, model.stg_learners)


def unmapped_session_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sessions with no competency mapping by how many events a mapping would recover."""
    return events.unmapped_session_backlog(Model.read(spark, folder))


def frequent_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs in at least 0.1% of events, such as placeholder learners and dominant sessions."""
    return events.frequent_event_keys(Model.read(spark, folder).keyed_events)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of 50 events per coverage reason for manual review."""
    return events.audit_sample(Model.read(spark, folder))


def session_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile scores by session and instrument, including how often another scale was used."""
    return scoring.session_score_profile(Model.read(spark, folder).scored_events)


def score_anomaly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank in-range scores that look like data entry errors, most anomalous first."""
    return scoring.score_anomaly_ranking(Model.read(spark, folder).scored_events)


def assessment_timing_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions with results dated before delivery or long after it."""
    model = Model.read(spark, folder)
    return offices.assessment_timing_check(model.dated_events, model.dim_session)


def regrade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize regraded, voided and added results and their score changes per session."""
    return offices.regrade_summary(Model.read(spark, folder))


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate uploads, whose results would otherwise be double-counted."""
    return offices.resent_uploads(ParquetSources(spark, folder)["assessment_uploads"])
