"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.operators.joins import lookup
from peerbench.scratch import checkpoint


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a column for each of `measures` with its inclusive running total within the group.

    Rows are range-partitioned so that a large group spans many tasks, then checkpointed to fix the
    partition boundaries. Each partition computes local totals and adds an offset from preceding
    partitions. Only one group can continue into a partition from an earlier one, so at most one row
    per partition is broadcast.
    """
    # Including the input partition id in the range key lets tied rows span several partitions.
    partitioned_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .select(*df.columns, F.spark_partition_id().alias("_range"))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_range",
            *keys,
            F.count("*").over(preceding_window).alias("_earlier_ranges"),
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in measures)
            ).alias("_carry"),
        )
        .filter("_earlier_ranges > 0")
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = [
        (
            F.coalesce(F.col("_carry")[name], F.lit(0))
            + F.sum(measure).over(running_window)
        ).alias(name)
        for name, measure in measures.items()
    ]
    return lookup(partitioned_df, F.broadcast(offsets), ["_range", *keys]).select(
        *df.columns, *totals
    )
