"""Staging layer: adds typed and normalized columns alongside the raw ones. No rows are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions import dates, numbers
from peerbench.functions.identifiers import normalize_code, normalize_prefixed_id
from peerbench.functions.text import canonicalize_labels, flag_sentinels
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import compute_once
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.sources.schemas import EVENT_FIELDS

# Maps source event columns to the staged columns that preserve their raw values.
RAW_EVENT_NAMES = {
    "learner_id": "raw_learner_id",
    "session_id": "raw_session_id",
    "score": "score_raw",
    "max_score": "max_score_raw",
    "assessment_date": "assessment_date_raw",
}

STAGED_EVENT_COLUMNS = (
    "event_id",
    "raw_learner_id",
    "learner_id",
    "raw_session_id",
    "session_id",
    "instrument",
    "score_raw",
    "max_score_raw",
    "score_numeric",
    "max_score_numeric",
    "score_pct",
    "score_quality_status",
    "assessment_date_raw",
    "assessment_date",
    "assessment_date_quality",
)


def normalize_learner_id(column: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalize a raw learner ID column and alias it as `learner_id`."""
    return normalize_prefixed_id(F.col(column), rules.id_prefix, rules.id_width).alias(
        "learner_id"
    )


def normalize_session_id(column: str) -> Column:
    """Normalize a raw session ID column and alias it as `session_id`."""
    return normalize_code(F.col(column)).alias("session_id")


def stage_learners(
    roster: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Normalize learner IDs, extract cohort years and validate matriculation years."""
    raw_year = F.col("matriculation_year")
    return roster.select(
        F.col("learner_id").alias("raw_learner_id"),
        normalize_learner_id("learner_id", rules),
        "first_name",
        "last_name",
        F.col("cohort").alias("raw_cohort"),
        dates.extract_year(F.col("cohort")).alias("cohort_year"),
        raw_year.alias("raw_matriculation_year"),
        numbers.parse_integer(raw_year).alias("matriculation_year"),
        flag_sentinels(raw_year, rules.year_sentinels).alias(
            "matriculation_year_quality"
        ),
        "email",
        "status",
        *keep,
    )


def stage_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows with a normalized id and a delivery date. A malformed date fails the job."""
    return sessions.select(
        F.col("session_id").alias("raw_session_id"),
        normalize_session_id("session_id"),
        "session_title",
        "block",
        dates.parse_date_strict(F.col("delivery_date"), "delivery date").alias(
            "delivery_date"
        ),
        "modality",
    )


def stage_crosswalk(links: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize session IDs and canonicalize domain labels in the competency crosswalk."""
    domain = F.col("competency_domain")
    return links.select(
        F.col("session_id").alias("raw_session_id"),
        normalize_session_id("session_id"),
        domain.alias("raw_competency_domain"),
        canonicalize_labels(domain, rules.domain_aliases).alias("competency_domain"),
    )


def stage_events(
    events: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Normalize IDs, parse scores and dates, and add quality statuses to assessment events.

    Jobs that need only some of these steps can call them directly to scan fewer columns.
    """
    staged_events = parse_event_dates(
        parse_event_scores(
            add_normalized_keys(rename_to_raw_columns(events), rules), rules
        ),
        rules,
    )
    return staged_events.select(*STAGED_EVENT_COLUMNS, *keep)


def stage_distinct_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate events on all source fields and stage them, with the row count in `copies`."""
    return stage_events(
        count_rows(events, *EVENT_FIELDS, name="copies"), rules, keep=("copies",)
    )


def unstage_events(staged_events: DataFrame) -> DataFrame:
    """Reconstruct the source rows from staged events."""
    return staged_events.select(
        [RAW_EVENT_NAMES.get(name, name) for name in EVENT_FIELDS]
    ).toDF(*EVENT_FIELDS)


def rename_to_raw_columns(events: DataFrame) -> DataFrame:
    """Rename source event columns to the raw column names used in staging."""
    return events.withColumnsRenamed(RAW_EVENT_NAMES)


def add_normalized_keys(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the normalized `learner_id` and `session_id`."""
    return events.select(
        "*",
        normalize_learner_id("raw_learner_id", rules),
        normalize_session_id("raw_session_id"),
    )


def parse_event_scores(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the score and maximum score, then add their ratio and a quality status."""
    raw_score = F.col("score_raw")
    raw_max_score = F.col("max_score_raw")
    score = F.col("score_numeric")
    max_score = F.col("max_score_numeric")
    pass_fail_marks = (rules.pass_mark, rules.fail_mark)
    quality = numbers.classify_score(
        raw_score, raw_max_score, score, max_score, pass_fail_marks
    )
    return compute_once(
        events,
        score_numeric=numbers.parse_number(raw_score),
        max_score_numeric=numbers.parse_number(raw_max_score),
    ).withColumns(
        {
            "score_pct": numbers.safe_ratio(score, max_score),
            "score_quality_status": quality,
        }
    )


def parse_event_dates(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the assessment date and flag whether it falls within the academic year."""
    parsed_date = dates.parse_mixed_dates(F.col("assessment_date_raw"))
    quality = dates.flag_date_window(
        F.col("assessment_date"), rules.window_start, rules.window_end
    )
    return compute_once(events, assessment_date=parsed_date).withColumn(
        "assessment_date_quality", quality
    )
