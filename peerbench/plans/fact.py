"""The event fact table: one row per assessment result. Invalid rows are flagged, not dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions.display import underscores_to_spaces
from peerbench.labels import CoverageReason, DateQuality, ScoreClass
from peerbench.operators.frames import stack
from peerbench.operators.joins import (
    fits_broadcast,
    flag_orphans,
    drop_null_keys,
    lookup,
)
from peerbench.operators.sieves import lookup_flags
from peerbench.operators.skew import HotKeys
from peerbench.rules import DEFAULT_RULES, Rules

FACT_COLUMNS = (
    "event_id",
    "learner_id",
    "session_id",
    "instrument",
    "assessment_date",
    "assessment_date_raw",
    "assessment_date_quality",
    "score_raw",
    "max_score_raw",
    "score_numeric",
    "max_score_numeric",
    "score_pct",
    "score_quality_status",
    "has_orphan_learner",
    "has_orphan_session",
    "competency_crosswalk_count",
    "use_in_indicator",
)

_ORPHAN_SESSION_DEFAULTS = {"has_orphan_session": True, "competency_crosswalk_count": 0}


def is_active(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a learner's status exactly matches the active status; null if unknown."""
    return F.col("status") == rules.active_status


def is_benchmarked(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a learner is active and has a cohort to benchmark against."""
    return is_active(rules) & F.col("cohort_year").isNotNull()


def has_valid_score() -> Column:
    """Check whether a result's score is a number between zero and its maximum."""
    return F.col("score_quality_status") == ScoreClass.VALID


def is_in_window() -> Column:
    """Check whether a result's date falls within the academic year."""
    return F.col("assessment_date_quality") == DateQuality.IN_WINDOW


def is_scorable() -> Column:
    """Check whether a result passes the score and date validations, which require no join."""
    return has_valid_score() & is_in_window()


def learner_lookup(learners: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the learner lookup table used to flag events."""
    return learners.select("learner_id", is_benchmarked(rules).alias("is_benchmarked"))


def session_lookup(sessions: DataFrame, links: DataFrame) -> DataFrame:
    """Build a session lookup table that provides the orphan flag and link count in one join."""
    session_refs = stack(
        df.select("session_id", F.lit(is_link).alias("is_link"))
        for df, is_link in ((sessions, False), (links, True))
    )
    return (
        drop_null_keys(session_refs, "session_id")
        .groupBy("session_id")
        .agg(
            F.bool_and("is_link").alias("has_orphan_session"),
            F.count_if("is_link").alias("competency_crosswalk_count"),
        )
    )


def flag_events(
    staged_df: DataFrame,
    learners: DataFrame,
    sessions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the fact table's flags to a batch or streaming DataFrame of staged events.

    `learners` and `sessions` are the outputs of `learner_lookup` and `session_lookup`.
    """
    enriched_df = lookup(staged_df, sessions, ["session_id"], hot=hot).fillna(
        _ORPHAN_SESSION_DEFAULTS
    )
    return flag_eligible(enriched_df, learners, rules.require_known_session, hot)


def flag_stored_events(
    staged_df: DataFrame,
    learners: DataFrame,
    sessions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the same flags as `flag_events` with less shuffling. Input should be cheap to rescan."""
    if fits_broadcast(learners) and fits_broadcast(sessions):
        return flag_events(
            staged_df, F.broadcast(learners), F.broadcast(sessions), rules
        )
    known_learners = drop_null_keys(learners, "learner_id").withColumn(
        "has_orphan_learner", F.lit(False)
    )
    flagged_df = lookup_flags(
        staged_df, {"session_id": sessions, "learner_id": known_learners}, hot
    )
    enriched_df = flagged_df.fillna(
        _ORPHAN_SESSION_DEFAULTS | {"has_orphan_learner": True}
    )
    return _add_use_in_indicator(enriched_df, rules.require_known_session)


def flag_eligible(
    events: DataFrame,
    learners: DataFrame,
    require_known_session: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `has_orphan_learner` and `use_in_indicator` to events that already have a link count.

    `use_in_indicator` is null when the learner's status is unknown and all other conditions hold.
    """
    flagged_df = flag_orphans(events, learners, "learner_id", "has_orphan_learner", hot)
    return _add_use_in_indicator(flagged_df, require_known_session)


def _add_use_in_indicator(
    flagged_df: DataFrame, require_known_session: bool
) -> DataFrame:
    is_eligible = (
        is_scorable()
        & (F.col("competency_crosswalk_count") > 0)
        & ~F.col("has_orphan_learner")
        & F.col("is_benchmarked")
    )
    if require_known_session:
        is_eligible &= ~F.col("has_orphan_session")
    return flagged_df.withColumn("use_in_indicator", is_eligible).drop("is_benchmarked")


def coverage_reason() -> Column:
    """Return the first matching `reason` a fact row is included in or excluded from the indicator."""
    return (
        F.when(F.col("use_in_indicator"), CoverageReason.USED)
        .when(F.col("has_orphan_learner"), CoverageReason.ORPHAN_LEARNER)
        .when(F.col("has_orphan_session"), CoverageReason.ORPHAN_SESSION)
        .when(F.col("competency_crosswalk_count") == 0, CoverageReason.NO_LINK)
        .when(~is_in_window(), CoverageReason.OUTSIDE_WINDOW)
        .when(~has_valid_score(), underscores_to_spaces(F.col("score_quality_status")))
        .otherwise(CoverageReason.OTHER)
        .alias("reason")
    )
