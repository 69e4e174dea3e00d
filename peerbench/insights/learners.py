"""Learner-level reports for advisers. None includes names or email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.numbers import is_pass_fail_mark, settle
from peerbench.labels import Status
from peerbench.operators.entities import count_rows
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.ranking import rank_fractions
from peerbench.plans import mart
from peerbench.plans.fact import is_active, is_in_window
from peerbench.plans.model import Model
from peerbench.plans.staging import parse_event_dates
from peerbench.reports.signals import filter_follow_up_rows
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.sources.store import Store, Version

REVIEW_PACKETS_TABLE = "review_packets"
REVIEW_EVIDENCE_TABLE = "review_evidence"

_EVIDENCE_FIELDS = (
    "competency_domain",
    "assessment_date",
    "event_id",
    "session_id",
    "score_raw",
    "max_score_raw",
)


def pass_fail_summary(model: Model) -> DataFrame:
    """Count each active learner's passes, fails and review signals for the academic year.

    The indicator excludes pass/fail results. A fail takes precedence over a pass on the same date.
    """
    rules = model.rules
    event_date = F.col("assessment_date")
    score = F.col("score_raw")
    is_fail = is_pass_fail_mark(score, rules.fail_mark)
    pass_fail_events = model.keyed_events.filter(
        is_pass_fail_mark(score, rules.pass_mark, rules.fail_mark)
    )
    summary = (
        parse_event_dates(pass_fail_events, rules)
        .filter(is_in_window())
        .groupBy("learner_id")
        .agg(
            F.count_if(~is_fail).alias("pass_count"),
            F.count_if(is_fail).alias("fail_count"),
            F.max(event_date).alias("latest_date"),
            F.when(
                F.max(F.when(is_fail, event_date)) == F.max(event_date), rules.fail_mark
            )
            .otherwise(rules.pass_mark)
            .alias("latest_result"),
        )
    )
    active_learners = model.dim_learner.filter(is_active(rules)).select(
        "learner_id", "cohort_year"
    )
    signals = model.scored_pairs.filter(mart.has_status(Status.MONITOR))
    return (
        active_learners.join(summary, "learner_id")
        .join(
            count_rows(signals, "learner_id", name="monitor_pairs"),
            "learner_id",
            "left",
        )
        .fillna({"monitor_pairs": 0})
    )


def review_evidence(model: Model) -> DataFrame:
    """Return the distinct evidence rows for all review signals, with their counts in `copies`.

    Unlike the packets, this collects no arrays, so it scales to any number of results per learner.
    """
    signals = model.scored_pairs.filter(mart.has_status(Status.MONITOR))
    monitored_pairs = checkpoint_lookup(signals.select(*mart.PAIR_KEYS))
    evidence = lookup(
        model.weighed_events,
        monitored_pairs,
        mart.PAIR_KEYS,
        "left_semi",
        model.hot_keys,
    )
    return count_rows(
        evidence, "learner_id", *_EVIDENCE_FIELDS, name="copies", weight="weight"
    )


def learner_review_packets(model: Model, evidence: DataFrame) -> DataFrame:
    """Build one row per learner with a review signal, with their `review_evidence` as an array."""
    domain = F.col("competency_domain")
    gap = F.col("gap_from_cohort_median_pct")
    is_monitor = mart.has_status(Status.MONITOR)
    is_strength = mart.has_status(Status.STRENGTH)
    sorted_by_gap = F.sort_array(
        F.collect_list(F.when(is_monitor, F.struct(gap, domain)))
    )
    signals = (
        model.scored_pairs.filter(is_monitor | is_strength)
        .groupBy("learner_id")
        .agg(
            F.max("cohort_year").alias("cohort_year"),
            sorted_by_gap["competency_domain"].alias("monitor_domains"),
            F.min(F.when(is_monitor, gap)).alias("worst_gap"),
            F.sort_array(F.collect_list(F.when(is_strength, domain))).alias(
                "strength_domains"
            ),
        )
    )

    row_with_count = F.struct(F.struct(*_EVIDENCE_FIELDS).alias("row"), "copies")
    repeated_rows = F.transform(
        F.sort_array(F.collect_list(row_with_count)),
        lambda entry: F.transform(
            F.sequence(F.lit(1), entry.copies), lambda _: entry.row
        ),
    )
    evidence_by_learner = evidence.groupBy("learner_id").agg(
        F.flatten(repeated_rows).alias("evidence")
    )
    return signals.join(evidence_by_learner, "learner_id")


def publish_review_packets(model: Model, store: Store) -> Version:
    """Write the review packets and their row-level evidence, replacing earlier versions."""
    draft = store.draft()
    draft.write(REVIEW_EVIDENCE_TABLE, review_evidence(model))
    draft.write(
        REVIEW_PACKETS_TABLE,
        learner_review_packets(model, draft[REVIEW_EVIDENCE_TABLE]),
    )
    return draft.commit()


def signal_robustness(model: Model) -> DataFrame:
    """Check whether each signal's gap still meets the threshold without its most extreme score.

    A single mistyped score can trigger a review signal. The lowest-scoring evidence row is excluded
    for review signals and the highest for strengths; the benchmark is not recomputed.
    """
    totals = mart.pair_totals(
        model.weighed_events, lowest=F.min("score_pct"), highest=F.max("score_pct")
    )
    signals = filter_follow_up_rows(model.scored_pairs_from(totals))

    event_count = F.col("valid_event_count")
    extreme_score = F.when(mart.has_status(Status.MONITOR), F.col("lowest")).otherwise(
        F.col("highest")
    )
    leave_one_out_avg = F.try_divide(
        F.col("learner_avg_score_pct") * event_count - extreme_score, event_count - 1
    )
    gap = settle(leave_one_out_avg - F.col("cohort_median_score_pct"))
    is_robust = (event_count > 1) & (
        mart.classify_gap(gap, model.rules.gap_threshold) == F.col("monitor_status")
    )
    return signals.select(
        "learner_id",
        *mart.PEER_GROUP_KEYS,
        "monitor_status",
        event_count,
        "gap_from_cohort_median_pct",
        extreme_score.alias("extreme_score_pct"),
        gap.alias("gap_without_extreme"),
        is_robust.alias("still_holds"),
    )


def cohort_percentile_ranks(
    peers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each peer's exact rank (highest score first) and percentile by cohort and domain."""
    group_size = F.col("group_size")
    return (
        rank_fractions(peers, mart.PEER_GROUP_KEYS, "learner_avg_score_pct")
        .filter(group_size >= rules.min_peers)
        .select(
            "learner_id",
            *mart.PEER_GROUP_KEYS,
            "learner_avg_score_pct",
            group_size.alias("peer_count"),
            (F.col("higher") + 1).alias("peer_rank"),
            F.try_divide("lower", group_size - 1).alias("percentile"),
        )
    )
