"""Replay a stored table as successive batches of files to backfill an incremental job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.scratch import new_scratch_path
from peerbench.sources.files import FileSystem

DEFAULT_DELIVERY_COUNT = 3


class Deliveries:
    """Split a table into `count` batches, delivering every row unchanged and exactly once.

    Each iteration moves the next batch into the `inbox` folder and yields it as a DataFrame.
    """

    def __init__(self, df: DataFrame, count: int = DEFAULT_DELIVERY_COUNT):
        self._rows = df
        self._count = count
        self._folder = new_scratch_path(df.sparkSession, "deliveries")
        self.inbox = f"{self._folder}/inbox"

    def __iter__(self) -> Iterator[DataFrame]:
        spark = self._rows.sparkSession
        batch_col = F.pmod(F.monotonically_increasing_id(), F.lit(self._count))
        self._rows.withColumn("turn", batch_col).write.parquet(
            self._folder, partitionBy="turn"
        )

        fs = FileSystem(spark, self._folder)
        fs.make_folder(self.inbox)
        for batch_id in range(self._count):
            staged_path = f"{self._folder}/turn={batch_id}"
            inbox_path = f"{self.inbox}/{batch_id}"
            fs.make_folder(staged_path)
            fs.move(staged_path, inbox_path)
            yield spark.read.schema(self._rows.schema).parquet(inbox_path)
