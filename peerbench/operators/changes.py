"""Handle late, duplicate and out-of-order change records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.operators.entities import latest_per_key
from peerbench.operators.joins import drop_null_keys, lookup


def get_newer_changes(
    changes_df: DataFrame, target_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change per key by `order_by`, if it is newer than the target row.

    Each target row holds the `order_by` values of the last change applied to it. These are null for
    rows that were never changed, and the columns may be missing if no change has been applied yet.
    Changes with a null key are dropped.
    """
    latest_df = latest_per_key(drop_null_keys(changes_df, key), [key], order_by)
    if not set(order_by) <= set(target_df.columns):
        return latest_df
    applied_df = drop_null_keys(target_df, *order_by).select(
        key, F.struct(*order_by).alias("_applied")
    )
    is_newer = F.col("_applied").isNull() | (F.struct(*order_by) > F.col("_applied"))
    return lookup(latest_df, applied_df, [key]).filter(is_newer).drop("_applied")
