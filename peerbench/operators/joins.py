"""Skew-tolerant joins between a large table and its lookup tables."""

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from peerbench.operators.skew import HotKeys, get_shuffle_partitions, will_be_broadcast
from peerbench.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
INLINE_LIMIT = 1000

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 3_000_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Null-safe join `lookup_df` to `df` on `keys`, preserving the column order of `df`.

    Spark broadcasts `lookup_df` if it is small. Otherwise both sides are shuffled, and key skew in
    `df` is handled in two ways:

    - Values of the first join key that `hot` reports are salted, regardless of session settings.
    - Adaptive query execution splits any partition that is still too large. This requires both
      inputs to come directly from a shuffle, which a plain equi-join would skip for a table just
      aggregated by `keys`. Null-safe keys hash differently, so `lookup_df` always gets its own
      shuffle.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. `shuffled` forces a sort-merge join, for a
    table that is much larger than Spark estimates, such as the key column of a wide file.
    """
    num_salts = (
        hot.slices(keys[0])
        if hot and (shuffled or not will_be_broadcast(lookup_df))
        else None
    )
    if num_salts is not None:
        # A retried task has the same partition id, so the salt is stable across retries.
        salted_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
        replicated_df = lookup_df.withColumn("_salt", _explode_range(num_salts))
        return lookup(
            salted_df, replicated_df, [*keys, "_salt"], how, shuffled=shuffled
        ).drop("_salt")

    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    right_df = lookup_df.hint("merge") if shuffled else lookup_df
    return df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class PartitionedTable:
    """A checkpointed table pre-partitioned by `key`, so that joins shuffle only the other side.

    Hot keys are salted across several tasks. Lost partitions are recomputed from the checkpoint.
    """

    def __init__(self, df: DataFrame, key: str):
        num_salts = HotKeys(df).slices(key)
        self._slices = F.lit(1) if num_salts is None else num_salts
        self._keys = [key, "_salt"]
        count = df.count()
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            2,
            min(cores, count // _MIN_ROWS_PER_TASK),
            math.ceil(count / _MAX_ROWS_PER_TASK),
        )
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(*df.columns), self._slices)
        )
        self._rows = (
            self._with_place(salted_df)
            .drop(*self._keys)
            .repartition(num_partitions, "_place")
            .sortWithinPartitions("_place")
            .persist(StorageLevel.DISK_ONLY)
        )
        # Spark only reuses the partitioning once the cache is materialized.
        self._rows.count()

    def join(self, other_df: DataFrame) -> DataFrame:
        """Return the null-safe inner join with `other_df` on the partition key."""
        replicated_df = self._with_place(
            other_df.withColumn("_salt", _explode_range(self._slices))
        )
        return self._rows.join(replicated_df.hint("merge"), "_place").drop(
            "_place", "_salt"
        )

    def close(self) -> None:
        """Unpersist the table. Call this once no join result will be read again."""
        self._rows.unpersist()

    def _with_place(self, df: DataFrame) -> DataFrame:
        # concat_ws omits the separator for a null key, keeping it distinct from an empty string.
        return df.withColumn("_place", F.concat_ws(":", *reversed(self._keys)))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of `keys`, so that a null-safe lookup cannot match them."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def flag_orphans(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_column: str,
    hot: HotKeys | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, and mark unmatched rows in `flag_column`.

    A null key is always an orphan.
    """
    parent_df = drop_null_keys(lookup_df, key).withColumn(flag_column, F.lit(False))
    return lookup(df, parent_df, [key], hot=hot, shuffled=shuffled).fillna(
        {flag_column: True}
    )


def count_links(links: DataFrame, key: str, name: str) -> DataFrame:
    """Return the number of link rows for each non-null key in the column `name`."""
    return drop_null_keys(links, key).groupBy(key).agg(F.count("*").alias(name))


def attach_link_counts(
    df: DataFrame, links: DataFrame, key: str, name: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add the link count for each row's key, defaulting to 0. The join never fans out."""
    return lookup(df, count_links(links, key, name), [key], hot=hot).fillna({name: 0})


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame's measured size is within the broadcast limit."""
    row_bytes = F.lit(8 * len(df.columns) + 8).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it is within the broadcast limit.

    Spark overestimates the size of an aggregate over a large input, and would shuffle the large
    side of a join before runtime statistics correct the estimate.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def checkpoint_lookup(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is small enough."""
    return broadcast_if_small(checkpoint(lookup_df))


def cross_join_values(df: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join `df` with `values`, a single-column DataFrame of distinct values.

    Up to `INLINE_LIMIT` values are inlined in the query plan, avoiding a shuffle. Larger sets are
    grouped into blocks of about that size and joined on block id. Each block is replicated across
    salt buckets to maintain parallelism when there are few blocks.
    """
    (field,) = values.schema
    head_values = [value for (value,) in values.limit(INLINE_LIMIT + 1).collect()]
    if len(head_values) <= INLINE_LIMIT:
        array_literal = F.lit(head_values).cast(
            f"array<{field.dataType.simpleString()}>"
        )
        return df.withColumn(field.name, F.explode(array_literal))

    num_blocks = math.ceil(values.count() / INLINE_LIMIT)
    blocks_df = values.groupBy(
        F.pmod(F.hash(field.name), F.lit(num_blocks)).alias("_block")
    ).agg(F.collect_list(F.struct(field.name)).alias("_values"))
    num_salts = math.ceil(4 * get_shuffle_partitions(df.sparkSession) / num_blocks)
    salted_df = df.withColumn("_lane", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    joined_df = lookup(
        salted_df.withColumn("_block", _explode_range(num_blocks)),
        blocks_df.withColumn("_lane", _explode_range(num_salts)),
        ["_block", "_lane"],
        "inner",
    )
    return joined_df.select(*df.columns, F.inline("_values"))


def _explode_range(count: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
