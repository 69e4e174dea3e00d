"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each Column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference, so a value would be parsed several times. Emitting the values through a generator
    blocks that predicate pushdown.
    """
    temp_columns = [column.alias(f"_{name}") for name, column in columns.items()]
    result_struct = F.struct(*(F.col(f"_{name}").alias(name) for name in columns))
    other_columns = df.drop(*columns).columns
    return df.select("*", *temp_columns).select(
        *other_columns, F.inline(F.array(result_struct))
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that identifies each row's source."""
    return stack(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, sorted by name."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name").orderBy("table_name")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values are Columns or literals."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_records(records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the column names and types of `schema`."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns)
