"""Shared streaming infrastructure: a file source, a restartable query and exactly-once commits."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerbench.operators.frames import create_empty_df
from peerbench.scratch import checkpoint
from peerbench.sources.csv_files import escape_glob_path, read_csv
from peerbench.sources.deliveries import Deliveries
from peerbench.sources.schemas import SCHEMAS
from peerbench.sources.store import DraftVersion, Store, Version

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Inbox:
    """A landing directory that complete Parquet files or CSV files with headers are moved into.

    CSV files are parsed the same way as the exports. A malformed file fails the job before any of
    its batch is stored; fix the file in place and restart to reprocess that batch.
    """

    folder: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def watch(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame of incoming rows, or of incoming file paths for CSV."""
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.format == "csv":
            return reader.load(self.folder, "binaryFile", _FILE_LISTING_SCHEMA).select(
                "path"
            )
        return reader.load(self.folder, self.format, SCHEMAS[table_name])

    def rows(self, batch_df: DataFrame, table_name: str) -> DataFrame:
        """Return the rows of a micro-batch from `watch`, using the source's declared schema."""
        if self.format != "csv":
            return batch_df
        # Safe to collect: Spark has just listed these files on the driver to plan the batch.
        paths = [escape_glob_path(uri) for (uri,) in batch_df.collect()]
        if not paths:
            return create_empty_df(batch_df.sparkSession, SCHEMAS[table_name])
        return checkpoint(read_csv(batch_df.sparkSession, paths, SCHEMAS[table_name]))


class StreamJob(ABC):
    """Base class for jobs that commit each micro-batch of the `source` table as a store version.

    Each version records its batch id, so if Spark replays the last batch after a restart, it is
    skipped. All state is kept in the store's tables, so a single commit covers it.
    """

    source: str

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has committed so far."""

    @abstractmethod
    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        """Apply a micro-batch to the tables of `draft`."""

    def start(self, inbox: Inbox, **trigger: object) -> StreamingQuery:
        """Start or resume the query. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            inbox.watch(self.store.spark, self.source)
            .writeStream.foreachBatch(
                lambda df, batch_id: self._commit(inbox, df, batch_id)
            )
            .option("checkpointLocation", f"{self.store.root}/_stream_progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: Inbox) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(inbox, availableNow=True).awaitTermination()

    def replay(self, source_df: DataFrame) -> DataFrame:
        """Replay a stored table through the job in several deliveries, stopping after each."""
        deliveries = Deliveries(source_df)
        for _ in deliveries:
            self.catch_up(Inbox(deliveries.inbox))
        return self.result()

    def stored(self) -> Version:
        """Return the current store version, initializing it from an empty batch if none exists."""
        current = self.store.current()
        if current.number:
            return current
        draft = self.store.draft(current)
        self._take_in(create_empty_df(self.store.spark, SCHEMAS[self.source]), draft)
        return draft.commit(batch=-1)

    def _commit(self, inbox: Inbox, batch_df: DataFrame, batch_id: int) -> None:
        current = self.store.current()
        query_id = self.store.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        metadata = current.notes if current.number else {"batch": -1}
        if "batch" not in metadata or metadata.get("stream", query_id) != query_id:
            # Batch ids are specific to a query, so continuing could skip or duplicate rows.
            raise ValueError(
                f"{self.store.root} belongs to another job, or its progress was lost"
            )
        if batch_id > metadata["batch"]:
            draft = self.store.draft(current)
            self._take_in(inbox.rows(batch_df, self.source), draft)
            draft.commit(stream=query_id, batch=batch_id)
