"""End-to-end queries that replay a stored source through each streaming job, with restarts."""

from pyspark.sql import DataFrame, SparkSession

from peerbench.plans.model import Model
from peerbench.sources.store import Store
from peerbench.sources.tables import ParquetSources
from peerbench.streaming.corrections import LatestCorrectionsStream
from peerbench.streaming.events import (
    EventFactStream,
    ProgressionMartStream,
    WeeklyQualityStream,
)
from peerbench.streaming.job import StreamJob
from peerbench.streaming.uploads import UploadLedgerStream


def stream_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table incrementally, appending results as they arrive."""
    return _replay(
        EventFactStream(Model.read(spark, data_dir), Store.scratch(spark)), data_dir
    )


def stream_progression_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the progression mart, republishing it after every batch of results."""
    return _replay(
        ProgressionMartStream(Model.read(spark, data_dir), Store.scratch(spark)),
        data_dir,
    )


def stream_weekly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly result counts, quality issue counts and mean scores, updated per batch."""
    return _replay(
        WeeklyQualityStream(Model.read(spark, data_dir), Store.scratch(spark)), data_dir
    )


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous score of each corrected result."""
    return _replay(LatestCorrectionsStream(Store.scratch(spark)), data_dir)


def stream_upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each uploaded file."""
    return _replay(UploadLedgerStream(Store.scratch(spark)), data_dir)


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    return job.replay(ParquetSources(job.store.spark, data_dir)[job.source])
