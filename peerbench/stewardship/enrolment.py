"""Learner status and cohort history. The model applies the latest values to the whole year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerbench.functions.text import normalize_text
from peerbench.operators.entities import count_rows, latest_per_key
from peerbench.operators.frames import stack
from peerbench.operators.joins import drop_null_keys
from peerbench.plans.fact import is_in_window
from peerbench.plans.staging import stage_learners
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.sources.schemas import UPDATE_ORDER

_TRACKED_COLUMNS = ("status", "cohort_year")


def learner_status_history(
    learners_df: DataFrame, updates_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history of each learner's status and cohort, with one row per period.

    `valid_from` is inclusive and is null for the initial state from `learners_df`. `valid_until` is
    exclusive and is null for the current period. The last update of a day applies to that whole
    day, so a learner has at most one row per day regardless of the number of updates.
    """
    staged_df = drop_null_keys(
        stage_learners(updates_df, rules, keep=UPDATE_ORDER), "learner_id"
    ).select(
        "learner_id",
        F.to_date("changed_at").alias("valid_from"),
        *_TRACKED_COLUMNS,
        *UPDATE_ORDER
    )
    states_df = stack(
        [
            drop_null_keys(learners_df, "learner_id").select(
                "learner_id", *_TRACKED_COLUMNS
            ),
            latest_per_key(staged_df, ["learner_id", "valid_from"], UPDATE_ORDER),
        ]
    )
    learner_window = Window.partitionBy("learner_id").orderBy("valid_from")
    state = F.struct(*_TRACKED_COLUMNS)
    return (
        states_df.withColumn(
            "is_repeat", state.eqNullSafe(F.lag(state).over(learner_window))
        )
        .filter("NOT is_repeat")
        .withColumn("valid_until", F.lead("valid_from").over(learner_window))
        .select(
            "learner_id", "valid_from", "valid_until", *_TRACKED_COLUMNS, "update_id"
        )
    )


def results_while_inactive(
    events_df: DataFrame, history_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find periods in which a learner is known to be inactive but has results for the year.

    `is_misspelled_active` flags statuses that differ from the active status only in case or
    padding. These need a roster correction rather than a review of the results.
    """
    event_date = F.col("assessment_date")
    is_misspelled = normalize_text(F.col("status")).eqNullSafe(
        normalize_text(F.lit(rules.active_status))
    )
    daily_counts_df = count_rows(
        events_df.filter(is_in_window()), "learner_id", event_date
    )
    return (
        daily_counts_df.join(
            history_df.filter(F.col("status") != rules.active_status), "learner_id"
        )
        .filter(F.isnull("valid_from") | (event_date >= F.col("valid_from")))
        .filter(F.isnull("valid_until") | (event_date < F.col("valid_until")))
        .groupBy("learner_id", "valid_from", "valid_until", "status")
        .agg(
            F.sum("row_count").alias("event_count"),
            F.min(event_date).alias("first_date"),
            F.max(event_date).alias("last_date"),
        )
        .withColumn("is_misspelled_active", is_misspelled)
    )
