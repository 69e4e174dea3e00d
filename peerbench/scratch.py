"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import re
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from peerbench.sources.files import FileSystem, allocate_owned_folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder configured for intermediate results.

    If none is set, a local session falls back to a temporary folder that is removed when the
    process exits. Any other session raises `RuntimeError`.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return allocate_owned_folder(f"{get_scratch_root(spark)}/{prefix}-")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch root so that later reads see the same data."""
    spark = rows.sparkSession
    folder = get_scratch_root(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir is None or re.sub("^file:/*", "/", folder) not in checkpoint_dir:
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use instead of `checkpoint` for loop state.

    A checkpoint inherits the size estimate of its plan, and a join multiplies estimates. In a loop
    the estimate's digit count doubles each iteration, until planning takes longer than execution.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "table")
    rows.write.parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[table] = folder
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a table returned by `materialize`. Call only after its last read."""
    if folder := _materialized_folders.pop(table, None):
        FileSystem(table.sparkSession, folder).remove_if_own(folder)


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="peerbench-", ignore_cleanup_errors=True)
