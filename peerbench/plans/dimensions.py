"""Dimension tables for learners, sessions and competency domains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.operators.entities import (
    collect_variants,
    count_rows,
    detect_conflicts,
    latest_record,
    merge_duplicates,
)
from peerbench.operators.frames import compute_once

_SOURCE_RECORD_COLUMNS = ("source_record_count", "has_likely_dup_source_records")
_LEARNER_ATTRIBUTES = (
    "cohort_year",
    "matriculation_year",
    "matriculation_year_quality",
    "status",
)

LEARNER_COLUMNS = (
    "learner_id",
    *_LEARNER_ATTRIBUTES,
    *_SOURCE_RECORD_COLUMNS,
    "has_missing_cohort",
    "raw_learner_ids_seen",
    "raw_cohorts_seen",
)


def build_learner_dimension(
    staged_df: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate learners by id, omitting names and emails. Null ids are merged into one row.

    Conflicts are resolved by taking the maximum of each attribute independently. The raw id and
    cohort values are retained so that the merge can be audited.
    """
    deduplicated_df = merge_duplicates(
        staged_df,
        "learner_id",
        **{name: F.max(name) for name in (*_LEARNER_ATTRIBUTES, *extra_columns)},
        has_missing_cohort=F.count("cohort_year") == 0,
        raw_learner_ids_seen=collect_variants(F.col("raw_learner_id")),
        raw_cohorts_seen=collect_variants(F.col("raw_cohort")),
    )
    return deduplicated_df.select(*LEARNER_COLUMNS, *extra_columns)


def session_dimension(staged_df: DataFrame) -> DataFrame:
    """Return the latest record per session id by delivery date, flagging duplicates and conflicts.

    Rows with a null id are dropped, but a malformed date in those rows still fails the job.
    """
    valid_df = compute_once(
        staged_df.withColumnsRenamed({"session_id": "id", "delivery_date": "date"}),
        session_id=F.col("id"),
        delivery_date=F.col("date"),
    ).filter("session_id IS NOT NULL")
    deduplicated_df = merge_duplicates(
        valid_df,
        "session_id",
        latest=latest_record("delivery_date", "session_title", "block", "modality"),
        has_metadata_conflict=detect_conflicts("session_title", "delivery_date"),
        raw_session_titles_seen=collect_variants(F.col("session_title")),
        raw_delivery_dates_seen=collect_variants(F.col("delivery_date")),
    )
    return deduplicated_df.select(
        "session_id",
        "latest.session_title",
        "latest.block",
        "latest.delivery_date",
        "latest.modality",
        *_SOURCE_RECORD_COLUMNS,
        "has_metadata_conflict",
        "raw_session_titles_seen",
        "raw_delivery_dates_seen",
    )


def build_competency_dimension(links: DataFrame) -> DataFrame:
    """Return one row per competency domain in the crosswalk, with its link count."""
    return count_rows(links, "competency_domain", name="crosswalk_row_count")
