"""Entry points that fit each model on a folder of Parquet sources and return its results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from peerbench.learning import (
    early_warning,
    pair_estimates,
    segments,
    session_domains,
    session_effects,
)
from peerbench.plans.model import Model
from peerbench.sources.store import Store, Version

log = logging.getLogger(__name__)


def session_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust learner scores for session difficulty, and session scores for learner ability."""
    return session_effects.session_adjusted_scores(
        Model.read(spark, folder).eligible_events
    )


def early_warning_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each pair's risk of a year-end review signal from first-term data."""
    version = early_warning.publish_early_warnings(
        Model.read(spark, folder), Store.scratch(spark)
    )
    _log_quality(version, early_warning.QUALITY_TABLE)
    return version[early_warning.RISKS_TABLE]


def estimate_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each learner's score in each domain from their other domains."""
    version = pair_estimates.publish_pair_estimates(
        Model.read(spark, folder), Store.scratch(spark)
    )
    _log_quality(version, pair_estimates.QUALITY)
    return version[pair_estimates.ESTIMATES_TABLE]


def learner_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster learners into four segments with similar strengths and weaknesses."""
    version = segments.publish_segments(Model.read(spark, folder), Store.scratch(spark))
    return version[segments.MEMBERS_TABLE]


def suggest_session_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each session's domain from its title, block and modality."""
    version = session_domains.publish_suggestions(
        Model.read(spark, folder), Store.scratch(spark)
    )
    _log_quality(version, session_domains.QUALITY)
    return version[session_domains.SUGGESTIONS_TABLE].drop("session_title")


def _log_quality(version: Version, table: str) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table, version[table].first().asDict())
