"""Check whether the sources have enough evidence for an indicator, using lenient screening rules.

These rules intentionally differ from the model's: dates are not validated, any active roster row
makes a learner active, links are deduplicated and null IDs match each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.labels import CoverageReason, ScreeningResult
from peerbench.operators.entities import count_rows
from peerbench.operators.joins import lookup
from peerbench.operators.ranking import rank_labels
from peerbench.operators.skew import HotKeys, repartition_for_aggregation
from peerbench.plans.fact import coverage_reason, has_valid_score, is_active
from peerbench.plans.mart import left_join_domain_weights
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.scratch import checkpoint, materialize


def screen_events(
    events: DataFrame,
    roster: DataFrame,
    links: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `profile_outcome`: the first check each event fails, or `kept` if it passes them all."""
    linked_sessions = links.select(
        "session_id", F.lit(True).alias("is_linked")
    ).distinct()
    with_enrolment = lookup(
        events, _summarize_enrolment(roster, rules), ["learner_id"], hot=hot
    )
    return lookup(with_enrolment, linked_sessions, ["session_id"], hot=hot).select(
        *events.columns, _screening_outcome().alias("profile_outcome")
    )


def count_screened_events(
    events: DataFrame,
    roster: DataFrame,
    links: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Count screened events by learner, domain and score quality status, for reuse across reports.

    `row_count` counts an event in each of its domains, while `events` counts it in only one. The
    counts for a skewed learner ID may be split across multiple rows.
    """
    null_safe_key = {"session_id": null_to_empty(F.col("session_id"))}
    domains = links.select("session_id", "competency_domain").withColumns(null_safe_key)
    is_linked = F.when(F.isnotnull("weight"), True).alias("is_linked")
    weighted_events = left_join_domain_weights(
        events.withColumns(null_safe_key), domains, hot
    )
    counts = (
        repartition_for_aggregation(
            weighted_events, "learner_id", F.struct("session_id", "score_pct"), hot
        )
        .groupBy(
            "learner_id",
            "_lane",
            "competency_domain",
            is_linked,
            "score_quality_status",
        )
        .agg(F.count("*").alias("row_count"), F.count_if("is_first").alias("events"))
        .drop("_lane")
    )
    return lookup(
        counts, _summarize_enrolment(roster, rules), ["learner_id"], shuffled=True
    ).select(*counts.columns, _screening_outcome().alias("profile_outcome"))


def exclusion_funnel(
    screened_events: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count excluded events by reason, most frequent first."""
    reason = F.col("profile_outcome").alias("reason")
    counts = count_rows(screened_events, reason, name="event_count", weight=weight)
    return rank_labels(
        counts.filter(F.col("reason") != ScreeningResult.KEPT), "reason", "event_count"
    )


def feasible_rows(
    events: DataFrame,
    roster: DataFrame,
    links: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return events that pass screening, with one row per distinct domain of their session."""
    active_learners = _summarize_enrolment(roster, rules).filter(
        "was_active AND cohort_year IS NOT NULL"
    )
    domains = links.select("session_id", "competency_domain").distinct()
    valid_events = lookup(
        events.filter(has_valid_score()), active_learners, ["learner_id"], "inner", hot
    )
    return lookup(valid_events, domains, ["session_id"], "inner", hot).select(
        null_to_empty(F.col("learner_id")).alias("learner_id"),
        "cohort_year",
        null_to_empty(F.col("competency_domain")).alias("competency_domain"),
        "score_pct",
    )


def feasibility_summary(evidence: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row counting valid rows, learners, and pairs with one or with multiple rows."""
    row_count = F.col("row_count")
    return count_rows(evidence, "learner_id", "competency_domain", weight=weight).agg(
        F.coalesce(F.sum(row_count), F.lit(0)).alias("valid_rows"),
        F.count_distinct(null_to_empty(F.col("learner_id"))).alias(
            "learners_with_evidence"
        ),
        F.count_if(row_count > 1).alias("pairs_with_two_or_more"),
        F.count_if(row_count == 1).alias("pairs_with_one"),
    )


def reconcile(
    fact: DataFrame, roster: DataFrame, links: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count events by screening outcome and model coverage reason, flagging where they agree."""
    # Screening only checks whether a session is linked, which the fact table records for non-null
    # IDs. Mapping those IDs to two placeholders pre-aggregates each learner's events to a few rows.
    has_id = F.isnotnull("session_id")
    placeholder_id = F.when(F.col("competency_crosswalk_count") > 0, "linked").when(
        has_id, "unlinked"
    )
    placeholder_links = materialize(
        links.select(F.when(has_id, "linked").alias("session_id")).distinct()
    )
    event_counts = checkpoint(
        count_rows(
            fact,
            "learner_id",
            placeholder_id.alias("session_id"),
            "score_quality_status",
            coverage_reason().alias("model_reason"),
            name="events",
        )
    )
    passes_screening = F.col("profile_outcome") == ScreeningResult.KEPT
    used_by_model = F.col("model_reason") == CoverageReason.USED
    return (
        screen_events(
            event_counts, roster, placeholder_links, rules, HotKeys(event_counts)
        )
        .groupBy("profile_outcome", "model_reason")
        .agg(F.sum("events").alias("event_count"))
        .withColumn("agrees", passes_screening == used_by_model)
    )


def _summarize_enrolment(roster: DataFrame, rules: Rules) -> DataFrame:
    return roster.groupBy("learner_id").agg(
        (F.count_if(is_active(rules)) > 0).alias("was_active"),
        F.max("cohort_year").alias("cohort_year"),
    )


def _screening_outcome() -> Column:
    return (
        F.when(F.col("was_active").isNull(), ScreeningResult.ORPHAN_LEARNER)
        .when(~F.col("was_active"), ScreeningResult.NOT_ACTIVE)
        .when(F.col("is_linked").isNull(), ScreeningResult.NO_LINK)
        .when(~has_valid_score(), ScreeningResult.INVALID_SCORE)
        .when(F.col("cohort_year").isNull(), ScreeningResult.NO_COHORT)
        .otherwise(ScreeningResult.KEPT)
    )
