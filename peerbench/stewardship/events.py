"""Event quality checks: duplicate IDs, mistyped learner IDs, unmapped sessions and hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.labels import ScoreClass
from peerbench.operators.edits import find_single_edit_pairs
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import explode_records, stack
from peerbench.operators.joins import drop_null_keys, lookup, checkpoint_lookup
from peerbench.operators.ranking import number_rows
from peerbench.operators.sampling import stratified_sample
from peerbench.plans.fact import coverage_reason, is_scorable
from peerbench.plans.model import Model
from peerbench.plans.staging import (
    RAW_EVENT_NAMES,
    parse_event_dates,
    parse_event_scores,
    stage_distinct_events,
)
from peerbench.scratch import checkpoint

_SKETCH_GROUPS = 256


def duplicate_event_audit(model: Model) -> DataFrame:
    """Classify duplicate event IDs as copies or conflicts and report their use in the indicator."""
    raw_df = model.source_events
    duplicate_ids_df = checkpoint_lookup(
        count_rows(drop_null_keys(raw_df, "event_id"), "event_id").filter(
            "row_count > 1"
        )
    )
    duplicates_df = lookup(
        raw_df, duplicate_ids_df, ["event_id"], "left_semi", model.hot_keys
    )
    versions_df = stage_distinct_events(duplicates_df, model.rules)
    is_eligible = F.col("use_in_indicator")
    return (
        model.flag_eligible(versions_df)
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.when(F.count("*") == 1, "exact_copy").otherwise("conflict").alias("kind"),
            F.sum(F.when(is_eligible, F.col("copies")).otherwise(0)).alias(
                "eligible_rows"
            ),
            F.min(F.when(is_eligible, F.col("score_pct"))).alias("min_score_pct"),
            F.max(F.when(is_eligible, F.col("score_pct"))).alias("max_score_pct"),
        )
    )


def orphan_id_candidates(events_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """For each event learner ID missing from the roster, list the roster IDs one edit away.

    A learner is suggested only when there is exactly one candidate.
    """
    roster_ids_df = checkpoint(roster_df.select("learner_id").distinct())
    unmatched_df = count_rows(events_df, "learner_id").join(
        roster_ids_df, "learner_id", "left_anti"
    )
    orphans_df = drop_null_keys(checkpoint(unmatched_df), "learner_id").toDF(
        "orphan_learner_id", "event_count"
    )
    candidates_df = (
        find_single_edit_pairs(orphans_df.select("orphan_learner_id"), roster_ids_df)
        .groupBy("orphan_learner_id")
        .agg(F.sort_array(F.collect_list("learner_id")).alias("found"))
    )
    candidate_ids = F.col("found")
    return orphans_df.join(candidates_df, "orphan_learner_id", "left").select(
        *orphans_df.columns,
        F.coalesce(candidate_ids, F.array()).alias("candidate_ids"),
        F.when(F.size(candidate_ids) == 1, candidate_ids[0]).alias(
            "suggested_learner_id"
        ),
    )


def unmapped_session_backlog(model: Model) -> DataFrame:
    """Rank sessions with no competency mapping by how many events a mapping would recover."""
    mapped_ids_df = model.stg_competency_crosswalk.select("session_id").distinct()

    def filter_unmapped(df: DataFrame) -> DataFrame:
        non_null_df = drop_null_keys(df, "session_id")
        return lookup(
            non_null_df, mapped_ids_df, ["session_id"], "left_anti", model.hot_keys
        )

    event_counts_df = (
        parse_event_dates(
            parse_event_scores(filter_unmapped(model.keyed_events), model.rules),
            model.rules,
        )
        .groupBy("session_id", "learner_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("score_quality_status") == ScoreClass.PASS_FAIL).alias(
                "pass_fail"
            ),
            F.count_if(is_scorable()).alias("scorable"),
        )
    )
    listed_df = filter_unmapped(
        model.stg_curricular_experiences.select("session_id").distinct()
    )
    learners_df = drop_null_keys(model.learner_lookup, "learner_id")
    unmapped_df = stack(
        [
            lookup(event_counts_df, learners_df, ["learner_id"], hot=model.hot_keys),
            listed_df.withColumn("is_listed", F.lit(True)),
        ]
    ).fillna(0)
    recoverable_count = F.when(F.col("is_benchmarked"), F.col("scorable")).otherwise(0)
    backlog_df = unmapped_df.groupBy("session_id").agg(
        (F.count("is_listed") > 0).alias("is_listed"),
        F.sum("events").alias("event_count"),
        F.sum("pass_fail").alias("pass_fail_events"),
        F.sum(recoverable_count).alias("recoverable_events"),
        F.count_if(recoverable_count > 0).alias("recoverable_learners"),
    )
    return number_rows(backlog_df, F.desc("recoverable_events"), "session_id")


def frequent_event_keys(events_df: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find learner and session IDs in at least 1 / `one_in_n` of events, using top-k sketches.

    Only sketches are shuffled, and they are merged in two stages so that no task receives one from
    every other task. Counts are never underestimated and are overestimated by less than half the
    reporting threshold, so no frequent ID is missed regardless of row order.
    """
    max_items_tracked = 10 * one_in_n
    ids_df = events_df.select(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("sketch_group"),
        explode_records(
            {"entity": entity, "id": null_to_empty(F.col(f"{entity}_id"))}
            for entity in ("learner", "session")
        ),
    )
    sketches_df = (
        ids_df.groupBy("entity", "sketch_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {max_items_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("entity")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("total_events"),
        )
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in_n})"))
    return sketches_df.select(
        "entity", estimates.alias("normalized_id", "approx_event_count"), "total_events"
    ).filter(F.col("approx_event_count") * one_in_n >= F.col("total_events"))


def audit_sample(model: Model, sample_size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of `sample_size` raw events per coverage reason.

    Events are flagged once and sampled by row hash, so only hashes are shuffled. The full columns
    are then fetched for the sampled rows only.
    """
    event_cols = ("event_id", *RAW_EVENT_NAMES.values())
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*event_cols, *map(F.isnull, event_cols)).alias("identity")
    flagged_df = model.flag_events(model.stg_assessment_events.select("*", row_hash))
    candidates_df = checkpoint(
        count_rows(flagged_df, coverage_reason(), "identity", name="copies")
    )
    # Both are safe to broadcast because there are only fourteen possible reasons.
    strata_df = F.broadcast(
        count_rows(candidates_df, "reason", name="stratum_rows", weight="copies")
    )
    sample_df = F.broadcast(
        stratified_sample(
            candidates_df, "reason", ["identity"], "copies", sample_size, seed
        )
    )
    return (
        model.raw_events.select(*event_cols, row_hash)
        .join(sample_df, "identity")
        .join(strata_df, "reason")
        .select("reason", "sample_number", "stratum_rows", *event_cols)
        .distinct()
    )
