"""Reports for the course offices: suspect assessment dates, regrades and duplicate uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.numbers import settle
from peerbench.operators.components import link_to_first
from peerbench.operators.entities import count_rows, latest_per_key
from peerbench.operators.joins import broadcast_if_small, drop_null_keys, lookup
from peerbench.operators.skew import HotKeys
from peerbench.plans.fact import has_valid_score, is_in_window
from peerbench.plans.model import Model
from peerbench.plans.staging import stage_events
from peerbench.scratch import checkpoint
from peerbench.sources.schemas import CORRECTION_ORDER


def assessment_timing_check(
    events_df: DataFrame, sessions_df: DataFrame, max_days: int = 30
) -> DataFrame:
    """Find sessions with results dated before delivery or more than `max_days` after it.

    These results pass the date window check, but their date or session may be wrong. Results
    outside the window are reported elsewhere and are not counted here.
    """
    daily_counts_df = count_rows(
        events_df.filter(is_in_window()), "session_id", "assessment_date"
    )
    lag_days = F.datediff("assessment_date", "delivery_date")
    event_count = F.col("row_count")
    return (
        daily_counts_df.join(drop_null_keys(sessions_df, "delivery_date"), "session_id")
        .groupBy("session_id", "delivery_date")
        .agg(
            F.sum(event_count).alias("event_count"),
            F.sum(F.when(lag_days < 0, event_count).otherwise(0)).alias("early_events"),
            F.sum(F.when(lag_days > max_days, event_count).otherwise(0)).alias(
                "late_events"
            ),
            F.min(lag_days).alias("min_days_after"),
            F.max(lag_days).alias("max_days_after"),
        )
        .filter("early_events + late_events > 0")
    )


def regrade_summary(model: Model) -> DataFrame:
    """Summarize, per session, the events regraded, voided or added by their latest correction.

    A score change counts only if the score is valid before and after; multiple exported rows for
    one event are averaged. Voided events count under their exported session, and all others under
    their corrected session.
    """
    corrections_df = drop_null_keys(model.tables["assessment_corrections"], "event_id")
    valid_score = F.when(has_valid_score(), F.col("score_pct"))
    latest_corrections_df = latest_per_key(
        corrections_df, ["event_id"], CORRECTION_ORDER
    )
    after_df = checkpoint(
        stage_events(latest_corrections_df, model.rules, keep=("is_void",)).select(
            "event_id", "is_void", "session_id", valid_score.alias("new_score")
        )
    )
    corrected_ids_df = broadcast_if_small(after_df.select("event_id"))
    raw_df = model.tables["raw_assessment_events"]
    exported_df = lookup(
        raw_df, corrected_ids_df, ["event_id"], "left_semi", HotKeys(raw_df)
    )
    before_df = (
        stage_events(exported_df, model.rules)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("old_rows"),
            F.max("session_id").alias("old_session"),
            F.avg(valid_score).alias("old_score"),
        )
    )

    is_void = F.col("is_void")
    was_exported = F.col("old_rows").isNotNull()
    score_change = F.when(~is_void, settle(F.col("new_score") - F.col("old_score")))
    session_id = F.when(is_void, F.col("old_session")).otherwise(F.col("session_id"))
    return (
        after_df.join(before_df, "event_id", "left")
        .filter(was_exported | ~is_void)
        .groupBy(session_id.alias("session_id"))
        .agg(
            F.count_if(was_exported & ~is_void).alias("regraded_events"),
            F.count_if(is_void).alias("voided_events"),
            F.count_if(~was_exported).alias("added_events"),
            F.count_if(score_change > 0).alias("raised_scores"),
            F.count_if(score_change < 0).alias("lowered_scores"),
            F.avg(score_change).alias("avg_score_change_pct"),
        )
    )


def resent_uploads(uploads_df: DataFrame) -> DataFrame:
    """Pair each duplicate upload with the first upload of the same content, under any file name."""
    digests_df = uploads_df.filter("content != ''").select(
        F.struct("uploaded_at", "upload_id", "file_name").alias("this"),
        F.sha2("content", 256).alias("digest"),
    )
    return link_to_first(checkpoint(digests_df), "this", "digest", "first").select(
        "this.upload_id",
        "this.uploaded_at",
        "this.file_name",
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("first.uploaded_at").alias("first_uploaded_at"),
    )
