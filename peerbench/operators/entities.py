"""Deduplicate source records into one row per entity.

These operators use aggregations rather than window functions, so partial aggregation reduces a hot
key to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import alias_columns

VARIANT_SEPARATOR = "; "


def merge_duplicates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return one row per key with `aggregates`, the source record count and a duplicate flag."""
    return df.groupBy(key).agg(
        *alias_columns(aggregates),
        F.count("*").alias("source_record_count"),
        (F.count("*") > 1).alias("has_likely_dup_source_records"),
    )


def collect_variants(column: Column) -> Column:
    """Aggregate distinct values into a sorted, delimited string, or null if there are none."""
    variants = F.sort_array(F.collect_set(column.cast("string")))
    return F.when(F.size(variants) > 0, F.array_join(variants, VARIANT_SEPARATOR))


def detect_conflicts(*columns: str) -> Column:
    """Return an aggregate that is true if any column has multiple distinct non-null values."""
    return F.greatest(F.lit(False), *(F.min(name) != F.max(name) for name in columns))


def latest_record(*order_by: str) -> Column:
    """Return an aggregate for the greatest struct of the `order_by` columns. Nulls sort first."""
    return F.max(F.struct(*order_by))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, as determined by `order_by`."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        latest_record(*order_by, *other_columns).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(df.columns)


def count_rows(
    df: DataFrame,
    *keys: str | Column,
    name: str = "row_count",
    weight: str | None = None
) -> DataFrame:
    """Group by `keys` and return each group's row count in the column `name`.

    For pre-aggregated input, `weight` names the count column to sum instead.
    """
    return df.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias(name)
    )
