"""Parse dates and years from strings.

Dates are matched by regex, rewritten to ISO and cast. This is faster than trying each formatter
in turn, and independent of the session's time zone, ANSI mode and parser policy.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerbench.functions.text import is_blank, trim, full_match_pattern
from peerbench.labels import DateQuality


class DateFormat(NamedTuple):
    """A date format, its regex and an optional replacement that converts matches to ISO."""

    format: str
    pattern: str
    to_iso: str | None


_YEAR = r"(?!0000)(\d{4})"
_MONTH_DAY = r"(\d\d?)/(\d\d?)"

ISO = DateFormat("%Y-%m-%d", full_match_pattern(_YEAR + r"-\d\d?-\d\d?"), None)

# Supported assessment date formats. Two-digit years map to 1969 through 2068.
DATE_FORMATS = (
    ISO,
    DateFormat("%m/%d/%Y", full_match_pattern(f"{_MONTH_DAY}/{_YEAR}"), "$3-$1-$2"),
    DateFormat(
        "%m/%d/%y",
        full_match_pattern(f"{_MONTH_DAY}/([0-5][0-9]|6[0-8])"),
        "20$3-$1-$2",
    ),
    DateFormat(
        "%m/%d/%y", full_match_pattern(f"{_MONTH_DAY}/(69|[7-9][0-9])"), "19$3-$1-$2"
    ),
)


def parse_mixed_dates(
    text: Column, formats: tuple[DateFormat, ...] = DATE_FORMATS
) -> Column:
    """Parse with the first matching format; return null if none matches or the date is invalid."""
    iso_candidates = [
        F.when(
            text.rlike(fmt.pattern),
            (
                F.regexp_replace(text, fmt.pattern, fmt.to_iso)
                if fmt.to_iso
                else trim(text)
            ),
        )
        for fmt in formats
    ]
    return F.coalesce(*iso_candidates).try_cast("date")


def detect_date_format(
    text: Column, parsed: Column, formats: tuple[DateFormat, ...] = DATE_FORMATS
) -> Column:
    """Return the format used to parse `text` into `parsed`, or `unparsed` if parsing failed."""
    matches = [
        F.when(parsed.isNotNull() & text.rlike(fmt.pattern), fmt.format)
        for fmt in formats
    ]
    return F.coalesce(*matches, F.lit(DateQuality.UNPARSED))


def parse_date_strict(text: Column, field: str) -> Column:
    """Parse an ISO date, returning null if blank.

    Any other value fails the job with an error that includes `field` and the value.
    """
    error = F.raise_error(F.concat(F.lit(f"Malformed {field}: "), text))
    return F.when(~is_blank(text), F.coalesce(parse_mixed_dates(text, (ISO,)), error))


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.lit(value.isoformat()).cast("date")


def flag_date_window(date_col: Column, start: date, end: date) -> Column:
    """Return the `DateQuality` of a date. Both window bounds are inclusive."""
    return (
        F.when(
            date_col.between(date_literal(start), date_literal(end)),
            DateQuality.IN_WINDOW,
        )
        .when(date_col.isNotNull(), DateQuality.OUTSIDE_WINDOW)
        .otherwise(DateQuality.UNPARSED)
    )


def extract_year(label: Column) -> Column:
    """Extract the first 20xx year from a label such as `Class of 2027` as a string, or null."""
    return F.regexp_substr(label, F.lit("20[0-9]{2}"))
