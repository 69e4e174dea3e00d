"""Fact table reports: indicator coverage and exclusion reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.display import (
    underscores_to_spaces,
    capitalize_first,
    format_thousands,
)
from peerbench.functions.text import map_labels
from peerbench.labels import SCORE_CLASS_LABELS
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import union_with_labels
from peerbench.operators.ranking import rank_labels
from peerbench.plans.fact import coverage_reason
from peerbench.scratch import checkpoint


def score_quality_counts(events: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count events per score quality status, ranked by frequency and with display labels."""
    counts = count_rows(
        events, "score_quality_status", name="event_count", weight=weight_col
    )
    return rank_labels(counts, "score_quality_status", "event_count").select(
        "position",
        "score_quality_status",
        map_labels(F.col("score_quality_status"), SCORE_CLASS_LABELS).alias(
            "profile_label"
        ),
        "event_count",
    )


def coverage_reasons(fact: DataFrame) -> DataFrame:
    """Count events per coverage reason, ranked most frequent first."""
    counts = count_rows(fact, coverage_reason(), name="event_count")
    return rank_labels(counts, "reason", "event_count")


def top_quality_summary(quality_counts: DataFrame, top_n: int = 4) -> DataFrame:
    """Summarize the most frequent quality statuses in one `note`. Empty input yields no rows."""
    phrase = F.concat_ws(
        " ",
        format_thousands(F.col("event_count")),
        underscores_to_spaces(F.col("score_quality_status")),
    )
    phrases = F.sort_array(F.collect_list(F.struct("position", phrase.alias("phrase"))))
    return (
        quality_counts.filter(F.col("position") <= top_n)
        .agg(
            F.min("position").alias("position"),
            F.array_join(phrases.phrase, ", ").alias("note"),
        )
        .filter("position IS NOT NULL")
    )


def top_coverage_reasons(reason_counts: DataFrame, top_n: int = 6) -> DataFrame:
    """Return the most frequent coverage reasons, each as a `note` and a formatted count."""
    return reason_counts.filter(F.col("position") <= top_n).select(
        "position",
        capitalize_first(F.col("reason")).alias("note"),
        format_thousands(F.col("event_count")).alias("count_text"),
    )


def dashboard_notes(fact: DataFrame) -> DataFrame:
    """Build the dashboard footnotes in a single scan of the fact table."""
    counts = checkpoint(count_rows(fact, "score_quality_status", coverage_reason()))
    reason_counts = count_rows(counts, "reason", name="event_count", weight="row_count")
    notes = {
        "score_quality": top_quality_summary(score_quality_counts(counts, "row_count")),
        "coverage": top_coverage_reasons(
            rank_labels(reason_counts, "reason", "event_count")
        ),
    }
    return union_with_labels(notes, "section")
