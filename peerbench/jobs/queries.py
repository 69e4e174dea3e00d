"""Entry points that run each batch job end to end, from Parquet sources into a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.jobs import dashboard, profile, refresh
from peerbench.jobs import quality_gate as gate
from peerbench.operators.frames import union_with_labels, table_row_counts
from peerbench.parallel import map_concurrently
from peerbench.plans.model import Model
from peerbench.scratch import new_scratch_path
from peerbench.sources.deliveries import Deliveries
from peerbench.sources.store import Store, Version
from peerbench.sources.tables import CsvSources, ParquetSources


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model, publish the seven dashboard reports and return their metrics."""
    reports = dashboard.refresh_dashboard(
        ParquetSources(spark, folder), Store.scratch(spark), Store.scratch(spark)
    )
    return dashboard.dashboard_metrics(reports)


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the sources, persist the findings and return summary counts."""
    findings = profile.profile_sources(Model.read(spark, folder), Store.scratch(spark))
    return profile.profile_metrics(findings)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality tests, persist the failing rows and return each test's result."""
    result = gate.run_quality_gate(Model.read(spark, folder), Store.scratch(spark))
    return result.version[gate.RESULTS_TABLE]


def refresh_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the model, apply all changes and return the mart with its previous statuses."""
    return refresh.read_refreshed_mart(_store_and_refresh_mart(spark, folder))


def mart_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Persist and refresh the model; return pairs that were added, removed or changed status."""
    return refresh.read_status_changes(_store_and_refresh_mart(spark, folder))


def _store_and_refresh_mart(spark: SparkSession, folder: str) -> Version:
    model = Model.read(spark, folder)
    store = Store.scratch(spark)
    refresh.store_fact_and_mart(model, store)
    return refresh.refresh_mart(
        store, model.tables["assessment_corrections"], model.tables["roster_updates"]
    )


def _export_csv_sources(spark: SparkSession, folder: str) -> CsvSources:
    return CsvSources.export(
        ParquetSources(spark, folder), new_scratch_path(spark, "csv")
    )
