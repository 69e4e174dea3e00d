"""Progression mart: compares each learner with their cohort median in every competency domain.

A *pair* is a (learner, competency domain) combination. Its *evidence* has one row per eligible
assessment event and crosswalk link from that event's session to the domain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.functions.numbers import settle
from peerbench.labels import Status
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import alias_columns
from peerbench.operators.joins import (
    broadcast_if_small,
    drop_null_keys,
    lookup,
    cross_join_values,
)
from peerbench.operators.quantiles import exact_quantiles
from peerbench.operators.skew import HotKeys
from peerbench.plans.fact import is_benchmarked, is_scorable
from peerbench.rules import DEFAULT_RULES, Rules

PAIR_KEYS = ("learner_id", "competency_domain")
PEER_GROUP_KEYS = ("cohort_year", "competency_domain")
PAIR_SCORE_COLUMNS = (
    "learner_id",
    "cohort_year",
    "competency_domain",
    "valid_event_count",
    "learner_avg_score_pct",
)
MART_COLUMNS = (
    *PAIR_SCORE_COLUMNS,
    "cohort_median_score_pct",
    "cohort_benchmark_learner_count",
    "gap_from_cohort_median_pct",
    "monitor_status",
)
QUARTILES = {"p25_score_pct": 0.25, "median_score_pct": 0.5, "p75_score_pct": 0.75}


def has_status(*statuses: Status) -> Column:
    """Return a predicate matching mart rows with any of the given statuses."""
    return F.col("monitor_status").isin(*statuses)


def is_peer(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching pairs with enough valid events to count towards a benchmark."""
    return F.col("valid_event_count") >= rules.min_events


def cohort_members(learners: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the ID and cohort year of every learner included in the mart."""
    return learners.filter(is_benchmarked(rules)).select("learner_id", "cohort_year")


def join_cohort_members(
    df: DataFrame, members: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Inner join `df` to cohort members on `learner_id`, adding the cohort year."""
    return lookup(
        df, drop_null_keys(members, "learner_id"), ["learner_id"], "inner", hot
    )


def coverage_grid(members: DataFrame, domains: DataFrame) -> DataFrame:
    """Cross join cohort members with domains so that pairs without evidence are included."""
    return cross_join_values(members, domains.select("competency_domain"))


def expand_events(
    events: DataFrame, members: DataFrame, links: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Expand eligible staged events to one row per link, adding the cohort year and domain."""
    domains = drop_null_keys(links, "session_id").select(
        "session_id", "competency_domain"
    )
    eligible_events = join_cohort_members(events.filter(is_scorable()), members, hot)
    return lookup(eligible_events, domains, ["session_id"], "inner", hot)


def join_domain_weights(
    events: DataFrame, links: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join events to their session's deduplicated links, with each link's row count as `weight`."""
    return lookup(events, _compute_link_weights(links), ["session_id"], "inner", hot)


def left_join_domain_weights(
    events: DataFrame, links: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Like `join_domain_weights`, but keep unmatched events with a null `weight`.

    `is_first` is true on exactly one row per event, so a single aggregation can count both
    evidence rows and events.
    """
    row_number = F.row_number().over(
        Window.partitionBy("session_id").orderBy("competency_domain")
    )
    weights = _compute_link_weights(links).withColumn("is_first", row_number == 1)
    return lookup(events, weights, ["session_id"], hot=hot).fillna({"is_first": True})


def _compute_link_weights(links: DataFrame) -> DataFrame:
    return count_rows(
        drop_null_keys(links, "session_id"), *links.columns, name="weight"
    )


def pair_totals(
    weighted_events: DataFrame, *extra_keys: str | Column, **others: Column
) -> DataFrame:
    """Aggregate weighted events per pair into `valid_event_count`, `score_sum` and any `others`.

    The roster is joined after this aggregation, so individual events are never shuffled by learner
    and a placeholder ID with millions of events is reduced to a few rows.
    """
    return weighted_events.groupBy(*PAIR_KEYS, *extra_keys).agg(
        F.sum("weight").alias("valid_event_count"),
        F.sum(F.col("weight") * F.col("score_pct")).alias("score_sum"),
        *alias_columns(others),
    )


def merge_pair_totals(totals: DataFrame, **others: Column) -> DataFrame:
    """Sum partial `pair_totals` into one row per pair, adding any aggregates in `others`."""
    sums = {name: F.sum(name) for name in ("valid_event_count", "score_sum")}
    return totals.groupBy(*PAIR_KEYS).agg(*alias_columns({**sums, **others}))


def pair_scores(totals: DataFrame, members: DataFrame) -> DataFrame:
    """Return the evidence count and arithmetic mean score ratio per cohort member and domain.

    Any extra columns in `totals` are passed through.
    """
    avg_score = F.col("score_sum") / F.col("valid_event_count")
    extra_columns = totals.drop(*PAIR_SCORE_COLUMNS, "score_sum").columns
    return (
        join_cohort_members(totals, members)
        .withColumn("learner_avg_score_pct", avg_score)
        .select(*PAIR_SCORE_COLUMNS, *extra_columns)
    )


def peer_benchmarks(
    peers: DataFrame, group_keys: Sequence[str] = PEER_GROUP_KEYS
) -> DataFrame:
    """Compute the exact median of peer average scores and the peer count for each group."""
    return exact_quantiles(
        peers,
        group_keys,
        "learner_avg_score_pct",
        {"cohort_median_score_pct": 0.5},
        count="cohort_benchmark_learner_count",
    )


def join_scores_to_grid(grid: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join pair scores onto the coverage grid. Null learner IDs and domains never match."""
    return lookup(
        grid, drop_null_keys(scores, *PAIR_KEYS).drop("cohort_year"), PAIR_KEYS
    )


def add_peer_gaps(
    scores: DataFrame,
    benchmarks: DataFrame,
    group_keys: Sequence[str] = PEER_GROUP_KEYS,
) -> DataFrame:
    """Add each pair's benchmark and its gap from the median. Expects checkpointed `benchmarks`."""
    benchmark_lookup = broadcast_if_small(
        drop_null_keys(benchmarks, "competency_domain")
    )
    gap = settle(F.col("learner_avg_score_pct") - F.col("cohort_median_score_pct"))
    joined = lookup(scores, benchmark_lookup, group_keys, hot=HotKeys(scores))
    return joined.withColumn("gap_from_cohort_median_pct", gap)


def classify_gap(gap: Column, threshold: Column | float) -> Column:
    """Map a gap to a `Status`, assuming both the learner and the benchmark have enough evidence.

    A gap exactly at the threshold is classified as `MONITOR` or `STRENGTH`.
    """
    return (
        F.when(F.abs(gap) < threshold, Status.ON_TRACK)
        .when(gap < 0, Status.MONITOR)
        .otherwise(Status.STRENGTH)
    )


def progression_status(
    min_events: Column | int, min_peers: int, threshold: Column | float
) -> Column:
    """Return the `Status` expression for the output of `add_peer_gaps`.

    The gap is classified only when both `min_events` and `min_peers` are met.
    """
    event_count = F.col("valid_event_count")
    benchmark_status = F.when(
        F.col("cohort_benchmark_learner_count") >= min_peers,
        classify_gap(F.col("gap_from_cohort_median_pct"), threshold),
    ).otherwise(Status.LIMITED_BENCHMARK)
    return (
        F.when(event_count >= min_events, benchmark_status)
        .when(event_count > 0, Status.LIMITED_EVIDENCE)
        .otherwise(Status.NOT_SCORED)
    )


def assign_statuses(
    scores: DataFrame, benchmarks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build mart rows from pair scores, or from the coverage grid joined to those scores."""
    status = progression_status(rules.min_events, rules.min_peers, rules.gap_threshold)
    gaps = add_peer_gaps(scores.fillna({"valid_event_count": 0}), benchmarks)
    return gaps.withColumn("monitor_status", status)
