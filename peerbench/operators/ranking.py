"""Row numbering and ranking without moving an entire table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.functions.numbers import settle
from peerbench.operators.entities import count_rows
from peerbench.operators.joins import lookup
from peerbench.operators.skew import HotKeys
from peerbench.scratch import checkpoint

RANK_BUCKETS = 10_000


def number_rows(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort the rows and prepend a 1-based `position` column.

    The sorted data is checkpointed to fix its partition boundaries. Each partition then numbers its
    own rows, offset by the sizes of the preceding partitions. Only one summary row per partition is
    collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    start_positions = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, first_row_id), start in zip(partition_stats, start_positions):
        offsets[partition_id] = start - first_row_id
    position = F.col("_serial") + F.lit(offsets)[F.col("_slice")]
    return sorted_df.select(position.alias("position"), *df.columns)


def rank_labels(counts: DataFrame, label_column: str, count_column: str) -> DataFrame:
    """Rank a fixed set of labels from 1 by descending count, breaking ties by label.

    All rows are processed in a single task, so use `number_rows` for labels of unbounded
    cardinality.
    """
    entries = F.sort_array(
        F.collect_list(F.struct(-F.col(count_column), label_column, count_column))
    )
    return (
        counts.agg(entries.alias("entries"))
        .select(F.posexplode("entries"))
        .select(
            (F.col("pos") + 1).alias("position"),
            f"col.{label_column}",
            f"col.{count_column}",
        )
    )


def rank_fractions(
    df: DataFrame, keys: Sequence[str], fraction_column: str
) -> DataFrame:
    """Add `group_size` and the number of rows in the group with a `lower` and `higher` fraction.

    Fractions range from 0 to 1 and are compared to nine decimal places. The range is bucketed, so
    one window runs over a group's buckets and another over the at most 100,000 distinct values in a
    bucket. `df` is read more than once and should be stored or checkpointed.
    """
    rounded_df = df.withColumn("_value", settle(F.col(fraction_column)))
    bucket = F.floor(F.col("_value") * RANK_BUCKETS).alias("_cell")

    group_window = Window.partitionBy(*keys)
    bucket_offsets = count_rows(rounded_df, *keys, bucket, name="_rows").select(
        *keys,
        "_cell",
        (F.sum("_rows").over(group_window.orderBy("_cell")) - F.col("_rows")).alias(
            "_before_cell"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    bucket_window = Window.partitionBy(*keys, "_cell").orderBy("_value")
    cumulative_count = F.col("_before_cell") + F.sum("_rows").over(bucket_window)
    value_counts = count_rows(rounded_df, *keys, bucket, "_value", name="_rows")
    ranks = lookup(value_counts, bucket_offsets, [*keys, "_cell"], "inner").select(
        *keys,
        "_value",
        "group_size",
        (cumulative_count - F.col("_rows")).alias("lower"),
        (F.col("group_size") - cumulative_count).alias("higher"),
    )
    return lookup(
        rounded_df, ranks, ["_value", *keys], "inner", HotKeys(rounded_df)
    ).drop("_value")
