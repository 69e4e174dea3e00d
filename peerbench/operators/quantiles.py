"""Exact per-group quantiles that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.operators.joins import broadcast_if_small, lookup
from peerbench.operators.skew import HotKeys
from peerbench.scratch import checkpoint

# Maximum number of rows from one group that a single task processes.
TASK_LIMIT = 500_000
HISTOGRAM_CELLS = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count: str,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with linearly interpolated quantiles of its finite, non-null values.

    Spark's `percentile` buffers an entire group in one task, so it is only used for groups of up to
    `TASK_LIMIT` rows. Larger groups use histograms to locate each target rank, which shuffles
    counts instead of values.

    Args:
        df: The input. It is read more than once, so it should be stored or checkpointed.
        keys: The grouping columns. Null is treated as a regular key value.
        value: The column to compute quantiles for.
        quantiles: A mapping from output column name to probability.
        count: The output column for the number of values.
        weight: An optional column with the frequency of each row's value.
    """
    values = df.select(
        *keys,
        F.col(value).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).cast("long").alias("_weight"),
    )
    large_groups = (
        values.groupBy(*keys)
        .agg(*_range_aggregates())
        .filter(F.col("_rows") > TASK_LIMIT)
    )
    if large_groups.isEmpty():
        return _quantiles_by_percentile(values, keys, quantiles, count)

    large_groups = checkpoint(large_groups)
    hot = HotKeys(values)
    small_group_values = lookup(
        values, broadcast_if_small(large_groups), keys, "left_anti", hot
    )
    return _quantiles_by_percentile(
        small_group_values, keys, quantiles, count
    ).unionByName(
        _quantiles_by_histogram(values, large_groups, keys, quantiles, count, hot)
    )


def _range_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        F.sum("_weight").alias("_mass"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _quantiles_by_percentile(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float], count: str
) -> DataFrame:
    percentiles = F.percentile("_value", list(quantiles.values()), F.col("_weight"))
    return values.groupBy(*keys).agg(
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        F.sum("_weight").alias(count),
    )


def _quantiles_by_histogram(
    values: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    count: str,
    hot: HotKeys,
) -> DataFrame:
    """Refine histograms to find the values at each quantile's adjacent ranks, then interpolate."""
    positions = {
        name: (F.col(count) - 1) * probability
        for name, probability in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    search_ranges = group_stats.withColumnRenamed("_mass", count).select(
        "*",
        F.lit(0).alias("_below"),
        F.explode(F.array_distinct(F.array(*ranks))).alias("_rank"),
    )
    while not search_ranges.filter("_low < _high").isEmpty():
        search_ranges = checkpoint(
            _narrow_search_ranges(values, search_ranges, keys, count, hot)
        )

    def interpolate(position: Column) -> Column:
        weight = 1 - F.abs(F.col("_rank") - position)
        return F.sum(F.when(weight > 0, weight * F.col("_low")))

    return search_ranges.groupBy(*keys, count).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _narrow_search_ranges(
    values: DataFrame,
    search_ranges: DataFrame,
    keys: Sequence[str],
    count: str,
    hot: HotKeys,
) -> DataFrame:
    """Split each search range into buckets and keep the one containing the target rank."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bucket = F.when(F.col("_rows") <= TASK_LIMIT, value).otherwise(
        F.floor(F.try_divide(value - low, high - low) * HISTOGRAM_CELLS)
    )
    histogram = (
        lookup(values, broadcast_if_small(search_ranges), keys, "inner", hot)
        .filter(value.between(low, high))
        .groupBy(*keys, count, "_rank", "_below", bucket.alias("_cell"))
        .agg(*_range_aggregates())
    )
    cumulative_weight = F.sum("_mass").over(
        Window.partitionBy(*keys, "_rank").orderBy("_cell")
    )
    return (
        histogram.withColumn(
            "_below", F.col("_below") + cumulative_weight - F.col("_mass")
        )
        .filter("_below <= _rank AND _rank < _below + _mass")
        .drop("_cell", "_mass")
    )
