"""Enums and display labels used in the model's tables and in reports."""

from enum import StrEnum


class ScoreClass(StrEnum):
    """Classification of a raw score and its maximum after parsing."""

    PASS_FAIL = "pass_fail"
    MISSING = "missing_score"
    NOT_A_NUMBER = "other_non_numeric_score"
    MISSING_MAX = "numeric_score_missing_max"
    MAX_NOT_A_NUMBER = "non_numeric_max_score"
    MAX_NOT_POSITIVE = "non_positive_max_score"
    NEGATIVE = "negative_score"
    ABOVE_MAX = "above_max_score"
    VALID = "valid_numeric_in_range"


class DateQuality(StrEnum):
    """Whether an assessment date was parsed and falls within the academic year."""

    UNPARSED = "unparsed"
    OUTSIDE_WINDOW = "outside_expected_window"
    IN_WINDOW = "in_expected_window"


class Status(StrEnum):
    """A learner's status in one competency, listed in report display order."""

    STRENGTH = "strength"
    ON_TRACK = "on_track"
    MONITOR = "monitor"
    LIMITED_EVIDENCE = "limited_evidence"
    NOT_SCORED = "not_scored"
    LIMITED_BENCHMARK = "limited_benchmark"


class CoverageReason(StrEnum):
    """Why the indicator included or excluded a result. Invalid scores use their score class."""

    USED = "Used in progression indicator"
    ORPHAN_LEARNER = "Orphan learner reference"
    ORPHAN_SESSION = "Orphan session reference"
    NO_LINK = "No competency crosswalk"
    OUTSIDE_WINDOW = "Outside expected date window"
    OTHER = "Other not indicator-eligible event"


class ScreeningResult(StrEnum):
    """Outcome of applying the source profile's initial screening rules to a result."""

    ORPHAN_LEARNER = "orphan learner"
    NOT_ACTIVE = "non-active learner"
    NO_LINK = "no competency crosswalk"
    INVALID_SCORE = "not valid numeric in [0, max]"
    NO_COHORT = "missing cohort"
    KEPT = "kept"


OUT_OF_RANGE = (ScoreClass.NEGATIVE, ScoreClass.ABOVE_MAX)

# Neutrally worded display labels for each status.
STATUS_LABELS = {
    Status.STRENGTH: "Strength",
    Status.ON_TRACK: "On track",
    Status.MONITOR: "Review suggested",
    Status.LIMITED_EVIDENCE: "Limited evidence",
    Status.NOT_SCORED: "Not scored",
    Status.LIMITED_BENCHMARK: "Limited benchmark",
}

# Display labels for each score class in the source profile.
SCORE_CLASS_LABELS = {
    ScoreClass.PASS_FAIL: "pass/fail score",
    ScoreClass.MISSING: "missing score",
    ScoreClass.NOT_A_NUMBER: "other non-numeric score",
    ScoreClass.MISSING_MAX: "numeric score missing max_score",
    ScoreClass.MAX_NOT_A_NUMBER: "non-numeric max_score",
    ScoreClass.MAX_NOT_POSITIVE: "non-positive max_score",
    ScoreClass.NEGATIVE: "negative score",
    ScoreClass.ABOVE_MAX: "score above max_score",
    ScoreClass.VALID: "valid numeric in range",
}
