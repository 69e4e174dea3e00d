"""Data quality and cohort benchmarking of learner assessments on Apache Spark."""

from peerbench.plans.model import Model
from peerbench.rules import Rules
from peerbench.sources.store import Store
from peerbench.sources.tables import CsvSources, ParquetSources

__all__ = ["CsvSources", "Model", "ParquetSources", "Rules", "Store"]
