"""Normalize inconsistently formatted ids into canonical join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerbench.functions.text import empty_to_null, trim


def normalize_code(raw: Column) -> Column:
    """Trim and uppercase a code; return null if blank."""
    return empty_to_null(F.upper(trim(raw)))


def normalize_prefixed_id(raw: Column, prefix: str, width: int = 4) -> Column:
    """Trim and uppercase an id and remove its hyphens; return null if the result is empty.

    Numeric ids, with or without `prefix`, become `prefix` plus the number zero-padded to `width`
    digits: `7` and `lr-007` both become `LR0007`. Longer numbers are never truncated, as that
    would make different people's ids collide.
    """
    cleaned = F.replace(F.upper(trim(raw)), F.lit("-"), F.lit(""))
    digits_lookahead = r"(?=\d++\z)"
    padded = F.regexp_replace(
        cleaned, rf"\A(?:{prefix})?{digits_lookahead}", prefix + "0" * width
    )
    excess_zeros_pattern = rf"\A{prefix}{digits_lookahead}0*(?=\d{{{width}}})"
    # Fast path: most ids are already canonical, and one match is much cheaper than the rewrite.
    is_canonical = raw.rlike(rf"\A{prefix}[1-9]\d{{{width - 1},}}\z")
    return F.when(is_canonical, raw).when(
        cleaned != "", F.regexp_replace(padded, excess_zeros_pattern, prefix)
    )
