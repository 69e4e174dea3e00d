"""Source value profiling: frequencies, score and date parsing, and outliers.

`events` always refers to raw events with staging column names, as in `Model.raw_events`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.dates import detect_date_format
from peerbench.functions.text import empty_to_null, null_to_empty, map_labels
from peerbench.labels import OUT_OF_RANGE, SCORE_CLASS_LABELS, DateQuality
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import create_literal_df, explode_records, stack
from peerbench.operators.ranking import number_rows
from peerbench.plans.staging import parse_event_dates, parse_event_scores
from peerbench.rules import DEFAULT_RULES, Rules

MISSING = "(missing)"
ALL_FORMATS = "all"

_EVENT_IDS = ("event_id", "raw_learner_id", "raw_session_id")


def value_frequencies(roster: DataFrame, links: DataFrame) -> DataFrame:
    """Count rows by cohort, matriculation year, status and domain, ranked within each field."""
    roster_values = {
        "cohort": F.coalesce("cohort_year", F.lit(MISSING)),
        "matriculation_year": F.coalesce(
            empty_to_null(F.col("raw_matriculation_year")), F.lit(MISSING)
        ),
        "status": null_to_empty(F.col("status")),
    }
    link_values = {"competency_domain": null_to_empty(F.col("competency_domain"))}
    values = stack(
        df.select(
            explode_records(
                {"field": name, "value": value} for name, value in fields.items()
            )
        )
        for df, fields in ((roster, roster_values), (links, link_values))
    )
    counts = count_rows(values, "field", "value")
    ranked = number_rows(counts, "field", F.desc("row_count"), "value")
    # Safe to broadcast: one row for each of the four fields.
    field_offsets = F.broadcast(
        ranked.groupBy("field").agg(F.min("position").alias("start"))
    )
    rank_in_field = (F.col("position") - F.col("start") + 1).cast("int")
    return ranked.join(field_offsets, "field").select(
        "field", "value", "row_count", rank_in_field.alias("position")
    )


def profile_raw_scores(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each distinct raw score and maximum pair, and count its events."""
    score_counts = count_rows(events, "score_raw", "max_score_raw", name="event_count")
    return parse_event_scores(score_counts, rules).select(
        "score_raw",
        "max_score_raw",
        "score_numeric",
        "max_score_numeric",
        "score_pct",
        "score_quality_status",
        "event_count",
    )


def profile_raw_dates(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse each distinct raw date and count its events."""
    date_counts = count_rows(events, "assessment_date_raw", name="event_count")
    return parse_event_dates(date_counts, rules).select(
        "assessment_date_raw",
        "assessment_date",
        detect_date_format(
            F.col("assessment_date_raw"), F.col("assessment_date")
        ).alias("date_format"),
        "assessment_date_quality",
        "event_count",
    )


def date_format_profile(parsed_dates: DataFrame) -> DataFrame:
    """Return the event count and date range per format, always including an `all` total row."""
    rollup_format = F.explode(F.array("date_format", F.lit(ALL_FORMATS)))
    exploded = parsed_dates.withColumn("date_format", rollup_format)
    zero_total = create_literal_df(
        parsed_dates.sparkSession, [{"date_format": ALL_FORMATS, "event_count": 0}]
    )
    return (
        stack([exploded, zero_total])
        .groupBy("date_format")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("assessment_date").alias("first_date"),
            F.max("assessment_date").alias("last_date"),
        )
    )


def out_of_window_events(parsed_events: DataFrame) -> DataFrame:
    """Return events whose parsed date falls outside the academic year."""
    out_of_window = parsed_events.filter(
        F.col("assessment_date_quality") == DateQuality.OUTSIDE_WINDOW
    )
    return out_of_window.select(*_EVENT_IDS, "assessment_date_raw", "assessment_date")


def score_outliers(scored_events: DataFrame) -> DataFrame:
    """Return events whose parsed score is negative or exceeds a valid maximum."""
    quality = F.col("score_quality_status")
    label = map_labels(quality, SCORE_CLASS_LABELS).alias("score_class")
    outliers = scored_events.filter(quality.isin(*OUT_OF_RANGE))
    return outliers.select(*_EVENT_IDS, "score_raw", "max_score_raw", label)
