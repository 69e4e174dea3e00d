"""Month-end snapshots of the mart and score trends for each learner-domain pair."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.dates import date_literal
from peerbench.functions.numbers import settle
from peerbench.insights.scenarios import Scenario, compare_scenarios
from peerbench.operators.entities import count_rows
from peerbench.operators.skew import repartition_for_aggregation
from peerbench.plans import mart
from peerbench.plans.model import Model
from peerbench.rules import Rules
from peerbench.sources.store import Store, Version

SNAPSHOTS_TABLE = "mart_snapshots"


def month_ends(rules: Rules) -> list[date]:
    """Return the last day of each month that overlaps the academic year."""
    end_dates = []
    month_start = rules.window_start.replace(day=1)
    while month_start <= rules.window_end:
        month_start = (month_start + timedelta(days=31)).replace(day=1)
        end_dates.append(month_start - timedelta(days=1))
    return end_dates


def monthly_snapshots(model: Model) -> DataFrame:
    """Compute the mart as of each `month_end`, with the prior month's status as `previous_status`."""
    end_dates = [date_literal(end_date) for end_date in month_ends(model.rules)]
    as_of_weights = [
        F.when(F.col("assessment_date") <= end_date, F.col("weight"))
        for end_date in end_dates
    ]
    comparisons = compare_scenarios(
        model,
        model.weighed_events,
        [
            Scenario(weight, F.col("score_pct"), model.rules.min_events)
            for weight in as_of_weights
        ],
        [
            (max(month_index - 1, 0), month_index)
            for month_index in range(len(end_dates))
        ],
        whole_grid=True,
    )
    month_index = F.col("comparison")
    return comparisons.select(
        *mart.MART_COLUMNS,
        F.when(month_index > 0, F.col("before_status")).alias("previous_status"),
        F.array(*end_dates)[month_index].alias("month_end"),
    )


def backfill_snapshots(model: Model, store: Store) -> Version:
    """Write the monthly snapshots, partitioned by month, replacing those from earlier runs."""
    draft = store.draft()
    snapshots = monthly_snapshots(model)
    partitions = {
        end_date: snapshots.filter(F.col("month_end") == date_literal(end_date))
        for end_date in month_ends(model.rules)
    }
    draft.write_by_date(SNAPSHOTS_TABLE, "month_end", partitions)
    return draft.commit()


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Count pairs by month, domain and status transition, including unchanged statuses."""
    transition_keys = (
        "month_end",
        "competency_domain",
        "previous_status",
        "monitor_status",
    )
    return count_rows(snapshots, *transition_keys, name="pair_count")


def learner_score_trends(model: Model, min_dates: int = 3) -> DataFrame:
    """Compute the least-squares score slope of each pair scored on at least `min_dates` dates."""
    event_date = F.col("assessment_date")
    event_count = F.col("valid_event_count")
    score_sum = F.col("score_sum")
    elapsed = F.datediff(event_date, date_literal(model.rules.window_start)).cast(
        "double"
    )

    mean_elapsed = F.sum(event_count * elapsed) / F.sum(event_count)
    sum_of_products = F.sum(score_sum * elapsed) - mean_elapsed * F.sum(score_sum)
    sum_of_squares = F.sum(event_count * elapsed * elapsed) - mean_elapsed * F.sum(
        event_count * elapsed
    )
    slope = F.when(
        F.count("*") >= min_dates, F.try_divide(sum_of_products, sum_of_squares)
    )
    trend_aggs = {
        "first_date": F.min(event_date),
        "last_date": F.max(event_date),
        "slope_per_30_days": settle(30 * slope),
        "latest_score_pct": F.max_by(score_sum / event_count, event_date),
    }

    repartitioned = repartition_for_aggregation(
        model.weighed_events, "learner_id", event_date, model.hot_keys
    )
    daily_totals = mart.pair_totals(repartitioned, event_date, "_lane")
    return (
        model.scored_pairs_from(mart.merge_pair_totals(daily_totals, **trend_aggs))
        .filter("slope_per_30_days IS NOT NULL")
        .select(*mart.PAIR_KEYS, "valid_event_count", *trend_aggs, "monitor_status")
    )
