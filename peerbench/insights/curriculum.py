"""Rollups of evidence coverage and scores across the curriculum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.labels import Status
from peerbench.operators.frames import explode_records
from peerbench.operators.joins import lookup
from peerbench.operators.quantiles import exact_quantiles
from peerbench.operators.skew import HotKeys
from peerbench.plans.mart import PEER_GROUP_KEYS, has_status
from peerbench.reports.signals import monitor_learners
from peerbench.scratch import checkpoint


def evidence_coverage_rollup(mart: DataFrame) -> DataFrame:
    """Compute the share of interpretable pairs by cohort and domain, with subtotals and a total."""
    # Indexed by the cube's grouping id.
    levels = F.lit(["cohort_domain", "cohort", "domain", "all"])
    interpreted_count = F.count_if(
        has_status(Status.MONITOR, Status.ON_TRACK, Status.STRENGTH)
    )
    rollup = mart.cube(*PEER_GROUP_KEYS).agg(
        levels[F.grouping_id().cast("int")].alias("level"),
        F.count("*").alias("pair_count"),
        F.count_if(F.col("valid_event_count") > 0).alias("scored_pairs"),
        interpreted_count.alias("interpreted_pairs"),
        F.try_divide(interpreted_count, F.count("*")).alias("interpreted_share"),
        F.sum("valid_event_count").alias("evidence_rows"),
        monitor_learners(),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def block_modality_score_rollup(
    eligible_events: DataFrame, sessions: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Aggregate eligible events of known sessions by block and modality, by block, and overall.

    A single pass pre-aggregates the events to the distinct scores, sessions and learners of each
    block and modality. Every rollup level is then computed from that much smaller result.
    """
    dimensions = ("block", "modality")
    value_cols = ("score_pct", "session_id", "learner_id")
    enriched = lookup(
        eligible_events,
        sessions.select("session_id", *dimensions),
        ["session_id"],
        "inner",
        hot_keys,
    )
    value_counts = checkpoint(
        enriched.groupingSets(
            [(*dimensions, column) for column in value_cols], *dimensions, *value_cols
        ).agg(F.count("*").alias("events"))
    )

    group_keys = ("level", *dimensions)
    counts_by_level = value_counts.select(
        _explode_rollup_levels(), *value_cols, "events"
    )
    score_weight = F.when(F.col("score_pct").isNotNull(), F.col("events"))
    summary = (
        counts_by_level.groupBy(*group_keys, *value_cols)
        .agg(F.sum("events").alias("events"))
        .groupBy(*group_keys)
        .agg(
            F.count("session_id").alias("session_count"),
            F.count("learner_id").alias("learner_count"),
            (F.sum(score_weight * F.col("score_pct")) / F.sum(score_weight)).alias(
                "avg_score_pct"
            ),
        )
    )
    medians = exact_quantiles(
        counts_by_level.filter("score_pct IS NOT NULL"),
        group_keys,
        "score_pct",
        {"median_score_pct": 0.5},
        count="event_count",
        weight="events",
    )
    return lookup(summary, medians, group_keys, "inner").select(
        *group_keys,
        "event_count",
        "session_count",
        "learner_count",
        "avg_score_pct",
        "median_score_pct"
    )


def _explode_rollup_levels() -> Column:
    block = F.col("block")
    modality = F.col("modality")
    null_string = F.lit(None).cast("string")
    return explode_records(
        [
            {"level": "block_modality", "block": block, "modality": modality},
            {"level": "block", "block": block, "modality": null_string},
            {"level": "all", "block": null_string, "modality": null_string},
        ]
    )
