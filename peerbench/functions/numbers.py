"""Numeric parsing and score arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerbench.functions.text import is_blank, trim, full_match_pattern
from peerbench.labels import ScoreClass

_INTEGER_PATTERN = full_match_pattern(r"[+-]?\d+")
_DECIMAL_PATTERN = full_match_pattern(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")

DECIMALS = 9


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; return null for anything else."""
    return F.when(text.rlike(_INTEGER_PATTERN), trim(text).try_cast("int"))


def parse_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a finite double; return null for anything else.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal.
    """
    # Fast path: most values are digits only and need neither the full pattern nor trimming.
    numeric_text = F.when(text.rlike(r"\A\d+\z"), text).when(
        text.rlike(_DECIMAL_PATTERN), trim(text)
    )
    number = numeric_text.try_cast("double")
    # Infinity minus itself is NaN, so values that overflow become null.
    return F.nanvl(number + (number - number), F.lit(None))


def safe_ratio(value: Column, maximum: Column) -> Column:
    """Return `value / maximum`, uncapped, or null if the maximum is not positive."""
    return F.when(maximum > 0, value / maximum)


def settle(fraction: Column) -> Column:
    """Round to nine decimal places, with ties away from zero.

    This removes floating-point error before comparisons: without rounding, 0.6 - 0.7 is slightly
    greater than -0.1. `F.round` is avoided because it allocates a BigDecimal for every row.
    """
    scale = 10.0**DECIMALS
    return F.signum(fraction) * F.floor(F.abs(fraction) * scale + 0.5) / scale + 0.0


def is_pass_fail_mark(text: Column, *marks: str) -> Column:
    """Check whether a score is one of the given pass/fail marks, ignoring case."""
    return F.upper(trim(text)).isin(*map(str.upper, marks))


def classify_score(
    score_text: Column,
    max_text: Column,
    score: Column,
    maximum: Column,
    marks: Sequence[str],
) -> Column:
    """Return the `ScoreClass` of a result from its raw and parsed score and maximum.

    Score parsing errors take precedence, followed by an invalid maximum, then range checks.
    """
    unparsed_score_class = (
        F.when(is_pass_fail_mark(score_text, *marks), ScoreClass.PASS_FAIL)
        .when(is_blank(score_text), ScoreClass.MISSING)
        .otherwise(ScoreClass.NOT_A_NUMBER)
    )
    unparsed_max_class = F.when(is_blank(max_text), ScoreClass.MISSING_MAX).otherwise(
        ScoreClass.MAX_NOT_A_NUMBER
    )
    return (
        F.when(score.isNull(), unparsed_score_class)
        .when(maximum.isNull(), unparsed_max_class)
        .when(maximum <= 0, ScoreClass.MAX_NOT_POSITIVE)
        .when(score < 0, ScoreClass.NEGATIVE)
        .when(score > maximum, ScoreClass.ABOVE_MAX)
        .otherwise(ScoreClass.VALID)
    )
