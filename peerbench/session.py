"""Spark session setup with the recommended settings for these jobs."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These settings only improve performance and reliability; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows that share a key compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 partitions Spark records only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Lets a task write all monthly partitions at once instead of sorting its rows by month.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every Column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Arguments override `spark-submit` settings, which in turn override `RECOMMENDED_SETTINGS`.
    """
    # A `SparkConf` sees the submitted settings only once Python is connected to the JVM.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((settings or {}).items()))
    )
    conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    builder = SparkSession.builder.config(conf=conf).config(map=dict(settings or {}))
    return (
        (builder.master(master) if master else builder)
        .appName("peerbench")
        .getOrCreate()
    )
