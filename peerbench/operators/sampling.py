"""Random samples of an exact size that depend on the rows' content, not on their order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    rows: DataFrame,
    stratum: str,
    content: Sequence[str],
    copies: str,
    size: int,
    seed: int,
) -> DataFrame:
    """Draw `size` copies from every stratum without replacement, numbered by `sample_number`.

    `rows` are distinct by `content`, and each stands for `copies` equal candidates. All candidates
    run a race with exponentially distributed times, taken from a hash, and the fastest are drawn.
    The times of a row's copies can be produced in ascending order, so only rows whose first copy is
    among the winners are expanded, and by no more than `size` copies each.
    """
    # The hash skips nulls, so which fields are null is hashed as well.
    identity = F.xxhash64(F.lit(seed), *content, *(F.isnull(name) for name in content))

    def wait_for(copy: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(identity, copy), 12) + 0.5) / 2.0**52
        return -F.log(uniform) / (F.col(copies) - copy + 1)

    def winners(runners: DataFrame, time: Column) -> DataFrame:
        finish = F.row_number().over(
            Window.partitionBy(stratum).orderBy("_time", *content)
        )
        timed = runners.withColumn("_time", time)
        return timed.withColumn("sample_number", finish).filter(
            F.col("sample_number") <= size
        )

    contenders = winners(rows, wait_for(F.lit(1))).withColumn(
        "_copy",
        F.explode(F.sequence(F.lit(1), F.least(copies, F.lit(size)).cast("int"))),
    )
    so_far = Window.partitionBy(stratum, *content).orderBy("_copy")
    drawn = winners(contenders, F.sum(wait_for(F.col("_copy"))).over(so_far))
    return drawn.drop("_time", "_copy", copies)
