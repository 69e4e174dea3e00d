"""Detect hot keys that would cause data skew in a shuffle join."""

import math
import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty, map_labels

# Tables with fewer rows than this cannot overload a task.
MIN_ROWS = 10_000
SAMPLE_SHARE = 0.05
# Target compressed input size per task for a high-cardinality aggregation.
GROUPING_TASK_BYTES = 6 * 1024 * 1024

# A value must occur in at least 1 in N rows to be hot. This bounds what the driver collects.
_SAMPLE_ONE_IN = 1000
_SKETCH_GROUPS = 256
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

KeyFrequencies = dict[str, dict[str, float]]


class HotKeys:
    """The frequent values in the key columns of `df`, with their relative frequencies.

    Profiling is lazy: nothing is read until a join requests a key that is not in `known`. That key
    and all of `keys` are then profiled in one pass. Frequencies are estimated from sketches of a
    sample, so they are approximate, but they only affect load balancing and never join results.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        known: KeyFrequencies | None = None,
    ):
        self._rows = df
        self._keys = keys
        self.known = dict(known or {})
        self._lock = threading.Lock()

    def slices(self, key: str) -> Column | None:
        """Return the salt bucket count for each value of `key`, or None if no salting is needed."""
        with self._lock:
            if key not in self.known:
                unprofiled_keys = sorted({key, *self._keys} - self.known.keys())
                self.known |= _find_frequent_values(self._rows, unprofiled_keys)
        bucket_counts = _get_salt_bucket_counts(
            self._rows.sparkSession, self.known[key]
        )
        if not bucket_counts:
            return None
        value = _key_as_string(key)
        return F.when(
            value.isin(*bucket_counts), map_labels(value, bucket_counts)
        ).otherwise(1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_salt_bucket_counts(
    spark: SparkSession, frequencies: Mapping[str, float]
) -> dict[str, int]:
    loads = {
        value: freq * get_shuffle_partitions(spark)
        for value, freq in frequencies.items()
    }
    # Size each salt bucket at a quarter of a task's load, since several may hash to the same task.
    return {value: math.ceil(4 * load) for value, load in loads.items() if load > 0.5}


def _find_frequent_values(df: DataFrame, keys: Sequence[str]) -> KeyFrequencies:
    """Estimate the relative frequencies of the most common values in each key column.

    Only sketches are shuffled. They are merged in two stages to limit the fan-in of any one task.
    """

    def build_key_exprs(template: str) -> list[Column]:
        return [
            F.expr(template.format(key, 4 * _SAMPLE_ONE_IN)).alias(key) for key in keys
        ]

    # Project the keys as strings before sampling so that the scan can prune all other columns.
    sample_df = df.select([_key_as_string(key).alias(key) for key in keys]).sample(
        SAMPLE_SHARE, seed=0
    )
    sample_size, *top_values = (
        sample_df.groupBy(F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)))
        .agg(
            F.count("*").alias("_rows"),
            *build_key_exprs("approx_top_k_accumulate({}, {})"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("_rows").alias("_rows"),
            *build_key_exprs("approx_top_k_combine({}, {})"),
        )
        .filter(F.col("_rows") >= MIN_ROWS * SAMPLE_SHARE)
        .select(
            "_rows", *build_key_exprs(f"approx_top_k_estimate({{}}, {_SAMPLE_ONE_IN})")
        )
        .first()
    ) or (0, *([] for _ in keys))
    min_count = max(2, sample_size / _SAMPLE_ONE_IN)
    return {
        key: {
            value: count / sample_size for value, count in counts if count >= min_count
        }
        for key, counts in zip(keys, top_values)
    }


def _key_as_string(key: str) -> Column:
    return null_to_empty(F.col(key).cast("string"))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table that would benefit from parallelism but is too small for Spark to split.

    Use this before expensive per-row operations. Any other table is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        _MIN_SPLIT_BYTES // 4 < _estimate_size_bytes(df) < _MIN_SPLIT_BYTES * cores // 2
    )
    return df.repartition(cores) if needs_repartition else df


def repartition_for_aggregation(
    df: DataFrame, key: str, salt_by: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Repartition for a high-cardinality aggregation by `key`, `_lane` and other columns.

    When nearby rows rarely share a group, partial aggregation holds almost an entire file split in
    memory. Large inputs are therefore hash-partitioned by key into enough partitions to bound
    memory use. Hot keys are salted in `_lane` using a hash of `salt_by`.
    """
    num_partitions = math.ceil(_get_file_size_bytes(df) / GROUPING_TASK_BYTES)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.withColumn("_lane", F.lit(0))
    num_salts = hot.slices(key) if hot else None
    if num_salts is None:
        return df.repartition(num_partitions, key).withColumn("_lane", F.lit(0))
    salted_df = df.withColumn("_lane", F.pmod(F.xxhash64(salt_by), num_salts))
    return salted_df.repartition(num_partitions, key, "_lane")


def _get_file_size_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return sum(
        r.sizeInBytes()
        for r in relations
        if r.getClass().getSimpleName() == "HadoopFsRelation"
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether `df` has a broadcast hint or is estimated to fit the auto-broadcast threshold.

    PySpark exposes neither, so this inspects the JVM query plan.
    """
    if df._jdf.queryExecution().analyzed().nodeName() == "ResolvedHint":
        return True
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(df) <= threshold


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
