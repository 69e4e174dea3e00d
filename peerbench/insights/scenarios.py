"""Compute and compare several mart scenarios in a single pass over the events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import alias_columns, explode_records, stack
from peerbench.plans import mart
from peerbench.plans.model import Model
from peerbench.scratch import checkpoint, materialize


@dataclass(frozen=True)
class Scenario:
    """A scoring policy, defined as expressions over an event joined to one of its domains.

    Attributes:
        weight: Number of evidence rows the event contributes; 0 or null excludes it.
        score: Score ratio used for the event.
        min_events: Minimum evidence count for a pair to be evaluated and to qualify as a peer.
    """

    weight: Column
    score: Column
    min_events: int


def compare_scenarios(
    model: Model,
    weighted_events: DataFrame,
    scenarios: Sequence[Scenario],
    comparisons: Sequence[tuple[int, int]],
    whole_grid: bool = False,
) -> DataFrame:
    """Return each pair's before and after status per comparison, using per-scenario benchmarks.

    Totals for all scenarios are kept in one wide row per pair, which avoids joining marts together.
    Each comparison scans the checkpointed rows separately, so filtering on one prunes the others.

    Args:
        model: Supplies the cohort members, the coverage grid and the rules.
        weighted_events: Output of `mart.join_domain_weights`.
        scenarios: The scenarios to evaluate.
        comparisons: Indexes into `scenarios`, as (before, after).
        whole_grid: Whether to include pairs that have no row in `weighted_events`.

    Returns:
        One row per pair and comparison: `comparison`, an index into `comparisons`; the mart's
        columns under the second scenario; and `before_count`, `before_gap` and `before_status`.
    """
    pairs = checkpoint(
        mart.join_cohort_members(
            _aggregate_scenario_totals(weighted_events, scenarios), model.cohort_members
        )
    )

    def scenario_columns(index: int) -> dict[str, Column]:
        return {
            "scenario": F.lit(index),
            "min_events": F.lit(scenarios[index].min_events),
            "valid_event_count": F.coalesce(f"count_{index}", F.lit(0)),
            "learner_avg_score_pct": F.col(f"average_{index}"),
        }

    group_keys = (*mart.PEER_GROUP_KEYS, "scenario")
    scenario_scores = pairs.select(
        *mart.PEER_GROUP_KEYS,
        explode_records(map(scenario_columns, range(len(scenarios)))),
    )
    benchmarks = checkpoint(
        mart.peer_benchmarks(
            scenario_scores.filter("valid_event_count >= min_events"), group_keys
        )
    )

    def with_status(df: DataFrame, prefix: str) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {f"{prefix}_{name}": name for name in scenario_columns(0)}
        )
        rules = model.rules
        status = mart.progression_status(
            F.col("min_events"), rules.min_peers, rules.gap_threshold
        )
        return mart.add_peer_gaps(renamed, benchmarks, group_keys).withColumn(
            "monitor_status", status
        )

    records = (
        {
            "comparison": index,
            **{
                f"before_{name}": value
                for name, value in scenario_columns(before).items()
            },
            **{
                f"after_{name}": value
                for name, value in scenario_columns(after).items()
            },
        }
        for index, (before, after) in enumerate(comparisons)
    )
    pairs_to_compare = (
        materialize(mart.join_scores_to_grid(model.coverage_grid, pairs))
        if whole_grid
        else pairs.filter("competency_domain IS NOT NULL")
    )
    key_cols = ("learner_id", *mart.PEER_GROUP_KEYS)
    comparison_rows = stack(
        pairs_to_compare.select(*key_cols, *alias_columns(record)) for record in records
    )
    with_before_status = with_status(comparison_rows, "before").select(
        *key_cols,
        "comparison",
        *(f"after_{name}" for name in scenario_columns(0)),
        F.col("valid_event_count").alias("before_count"),
        F.col("gap_from_cohort_median_pct").alias("before_gap"),
        F.col("monitor_status").alias("before_status"),
    )
    return with_status(with_before_status, "after").drop("scenario")


def _aggregate_scenario_totals(
    weighted_events: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    agg_exprs = []
    for index, scenario in enumerate(scenarios):
        count = F.sum(scenario.weight)
        average = F.try_divide(F.sum(scenario.weight * scenario.score), count)
        agg_exprs += [count.alias(f"count_{index}"), average.alias(f"average_{index}")]
    return weighted_events.groupBy(*mart.PAIR_KEYS).agg(*agg_exprs)
