"""String trimming, pattern matching and label mapping."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace found around source values: space, tab, carriage return, line feed and no-break space.
WHITESPACE = " \t\r\n\xa0"
WHITESPACE_PATTERN = r"[ \t\r\n\xa0]"


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return trim(null_to_empty(text)) == ""


def normalize_text(text: Column) -> Column:
    """Trim and lowercase free text for comparison; return null if blank."""
    return empty_to_null(F.lower(trim(text)))


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the whole value, allowing surrounding whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*{pattern}{WHITESPACE_PATTERN}*\z"


def map_labels(value: Column, labels: Mapping) -> Column:
    """Look up the value in `labels`; return null if it is not found."""
    return F.try_element_at(F.create_map(*map(F.lit, chain(*labels.items()))), value)


def canonicalize_labels(text: Column, aliases: Mapping[str, str]) -> Column:
    """Map an alias to its canonical label, ignoring case and extra whitespace.

    Unmapped text keeps its case and only has its whitespace normalized. Blank text becomes null.
    """
    cleaned = F.regexp_replace(trim(text), f"{WHITESPACE_PATTERN}+", " ")
    canonical = map_labels(
        F.upper(cleaned), {alias.upper(): label for alias, label in aliases.items()}
    )
    return F.coalesce(canonical, empty_to_null(cleaned))


def flag_sentinels(text: Column, sentinels: Mapping[str, str]) -> Column:
    """Return `missing` if null or empty, a sentinel's flag on an exact match, else `provided`."""
    flag = map_labels(null_to_empty(text), {"": "missing", **sentinels})
    return F.coalesce(flag, F.lit("provided"))
