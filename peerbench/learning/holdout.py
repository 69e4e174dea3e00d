"""Train/test split helpers for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def assign_split(key_col: str) -> Column:
    """Assign ids ending in 0 or 1 (about 20%) to `test` and the rest to `train`."""
    return F.when(F.right(key_col, F.lit(1)).isin("0", "1"), TEST).otherwise(TRAIN)


def is_train() -> Column:
    """Return a predicate matching rows in the train split."""
    return F.col("split") == TRAIN


def is_test() -> Column:
    """Return a predicate matching rows in the test split."""
    return F.col("split") == TEST
