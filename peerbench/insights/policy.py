"""What-if analyses of the signals under alternative policies, to inform leadership decisions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.numbers import settle
from peerbench.insights.scenarios import Scenario, compare_scenarios
from peerbench.labels import ScoreClass, Status
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import create_literal_df, stack
from peerbench.operators.joins import flag_orphans, lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys
from peerbench.plans import mart
from peerbench.plans.fact import has_valid_score, is_in_window, is_scorable
from peerbench.plans.model import Model
from peerbench.plans.staging import RAW_EVENT_NAMES
from peerbench.reports.signals import monitor_learners, count_pairs_with_status
from peerbench.rules import DEFAULT_RULES, Rules


def threshold_sensitivity(
    model: Model,
    threshold_points: Sequence[int] = (5, 10, 15, 20),
    min_events: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count signals for every combination of gap threshold and minimum event count.

    A higher minimum also leaves fewer peers, so benchmarks are recomputed for each minimum.
    """
    min_counts = list(dict.fromkeys([model.rules.min_events, *min_events]))
    comparisons = compare_scenarios(
        model,
        model.weighed_events,
        [
            Scenario(F.col("weight"), F.col("score_pct"), min_count)
            for min_count in min_counts
        ],
        [(0, min_counts.index(min_count)) for min_count in min_events],
    )
    status = mart.progression_status(
        F.col("min_events"), model.rules.min_peers, F.col("threshold_points") / 100
    )
    classified = comparisons.withColumn(
        "threshold_points", F.explode(F.lit(list(threshold_points)))
    ).withColumn("monitor_status", status)
    # Placeholder rows don't affect counts; they keep each combination when no pair has evidence.
    param_grid = create_literal_df(
        classified.sparkSession,
        [
            {"threshold_points": points, "min_events": min_count}
            for points, min_count in product(threshold_points, min_events)
        ],
    )
    return (
        stack([classified, param_grid])
        .groupBy(*param_grid.columns)
        .agg(
            count_pairs_with_status(Status.MONITOR),
            count_pairs_with_status(Status.STRENGTH),
            count_pairs_with_status(Status.ON_TRACK),
            count_pairs_with_status(Status.LIMITED_EVIDENCE),
            count_pairs_with_status(Status.LIMITED_BENCHMARK),
            monitor_learners(),
            F.count_if(F.col("monitor_status") != F.col("before_status")).alias(
                "changed_pairs"
            ),
        )
    )


def score_policy_impact(model: Model, extra_credit_limit: float = 1.1) -> DataFrame:
    """Count the status transitions that would result from including scores above the maximum.

    The `cap` policy caps them all at 100%. The `extra_credit` policy includes those up to
    `extra_credit_limit` at their actual ratio.
    """
    weight = F.col("weight")
    ratio = F.col("score_pct")
    min_events = model.rules.min_events
    # Clamp first, because an extreme ratio would overflow during rounding.
    within_limit = (
        settle(F.least(ratio, F.lit(extra_credit_limit + 1))) <= extra_credit_limit
    )
    policies = {
        "cap": Scenario(weight, F.least(ratio, F.lit(1.0)), min_events),
        "extra_credit": Scenario(F.when(within_limit, weight), ratio, min_events),
    }
    baseline = Scenario(F.when(has_valid_score(), weight), ratio, min_events)
    events = model.stg_assessment_events.filter(
        is_in_window()
        & F.col("score_quality_status").isin(ScoreClass.VALID, ScoreClass.ABOVE_MAX)
    )
    comparisons = compare_scenarios(
        model,
        mart.join_domain_weights(events, model.evidence_links, model.hot_keys),
        [baseline, *policies.values()],
        [(0, 1), (0, 2)],
        whole_grid=True,
    )
    return count_rows(
        comparisons,
        F.lit(list(policies))[F.col("comparison")].alias("policy"),
        F.col("before_status").alias("current_status"),
        F.col("monitor_status").alias("policy_status"),
        name="pair_count",
    )


def strict_evidence_impact(model: Model) -> DataFrame:
    """The pairs whose status rests on repeated results, repeated links or unlisted sessions."""
    dedup_cols = ("event_id", "instrument", *RAW_EVENT_NAMES.values())
    scorable = model.stg_assessment_events.filter(is_scorable())
    distinct_events = count_rows(
        scorable, *dedup_cols, "learner_id", "session_id", "score_pct", name="copies"
    )
    known_sessions = model.stg_curricular_experiences.select("session_id").distinct()
    links = flag_orphans(
        model.evidence_links, known_sessions, "session_id", "is_unlisted"
    )
    ratio = F.col("score_pct")
    min_events = model.rules.min_events
    comparisons = compare_scenarios(
        model,
        mart.join_domain_weights(distinct_events, links, model.hot_keys),
        [
            Scenario(F.col("copies") * F.col("weight"), ratio, min_events),
            Scenario(F.when(~F.col("is_unlisted"), 1), ratio, min_events),
        ],
        [(0, 1)],
    )
    return comparisons.filter("monitor_status != before_status").select(
        "learner_id",
        "cohort_year",
        "competency_domain",
        F.col("before_status").alias("current_status"),
        F.col("monitor_status").alias("strict_status"),
        F.col("before_count").alias("current_event_count"),
        F.col("valid_event_count").alias("strict_event_count"),
        F.col("before_gap").alias("current_gap"),
        F.col("gap_from_cohort_median_pct").alias("strict_gap"),
    )


def benchmark_mean_vs_median(
    scored_pairs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare signal counts under median and mean benchmarks for each group with enough peers."""
    avg_score = F.col("learner_avg_score_pct")
    peers = scored_pairs.filter(
        mart.has_status(Status.MONITOR, Status.ON_TRACK, Status.STRENGTH)
    )
    means = checkpoint_lookup(
        peers.groupBy(*mart.PEER_GROUP_KEYS).agg(
            F.avg(avg_score).alias("mean_score_pct")
        )
    )
    status_by_benchmark = {
        "median": F.col("monitor_status"),
        "mean": mart.classify_gap(
            settle(avg_score - F.col("mean_score_pct")), rules.gap_threshold
        ),
    }
    return (
        lookup(peers, means, mart.PEER_GROUP_KEYS, "inner", HotKeys(peers))
        .withColumns(status_by_benchmark)
        .groupBy(
            *mart.PEER_GROUP_KEYS,
            F.col("cohort_benchmark_learner_count").alias("peer_count"),
            F.col("cohort_median_score_pct").alias("median_score_pct"),
            "mean_score_pct",
        )
        .agg(
            *(
                F.count_if(F.col(benchmark) == status).alias(f"{status}_by_{benchmark}")
                for status, benchmark in product(
                    (Status.MONITOR, Status.STRENGTH), status_by_benchmark
                )
            ),
            F.count_if(F.col("median") != F.col("mean")).alias("changed_pairs"),
        )
    )
