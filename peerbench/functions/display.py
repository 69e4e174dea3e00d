"""Locale-independent formatting of values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerbench.functions.numbers import DECIMALS

NULL_PLACEHOLDER = "—"


def percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. 0.8125 as `81.3%`."""
    return _null_to_placeholder(
        F.concat(_to_percentage_points(fraction).cast("string"), F.lit("%"))
    )


def point_gap(fraction: Column) -> Column:
    """Format as signed percentage points, e.g. 0.12 as `+12.0 pp` and -0.1 as `-10.0 pp`."""
    points = _to_percentage_points(fraction)
    sign = F.when(points < 0, "-").otherwise("+")
    return _null_to_placeholder(
        F.concat(sign, F.abs(points).cast("string"), F.lit(" pp"))
    )


def format_thousands(count: Column) -> Column:
    """Format a count with thousands separators, e.g. 2480 as `2,480`."""
    return F.format_number(count, 0)


def underscores_to_spaces(code: Column) -> Column:
    """Replace underscores with spaces, e.g. `pass_fail` becomes `pass fail`."""
    return F.replace(code, F.lit("_"), F.lit(" "))


def capitalize_first(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.overlay(text, F.upper(F.substring(text, 1, 1)), 1, 1)


def _to_percentage_points(fraction: Column) -> Column:
    # Decimals represent ties exactly; a double may fall just below a tie and round the wrong way.
    return F.round(fraction.cast(f"decimal(18,{DECIMALS})") * 100, 1)


def _null_to_placeholder(text: Column) -> Column:
    return F.coalesce(text, F.lit(NULL_PLACEHOLDER))
