"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerbench.definitions import load_sql_definition
from peerbench.plans.model import Model
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.sources.schemas import RAW_SCHEMAS, SCHEMAS


def make_arrow_table(records: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples."""
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, records: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples. `schema` is a DDL string or the name of a source table."""
    struct_type = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(records, struct_type), struct_type)


def learner(
    learner_id, cohort="2026", status="Active", email=None, first=None, last=None
) -> tuple:
    """Build a roster row."""
    return (learner_id, first, last, cohort, "2022", email, status)


def event(
    learner_id, score, max_score="100", session="S1", day="2024-09-05", event_id=None
) -> tuple:
    """Build an assessment event row."""
    return (event_id, learner_id, session, "Quiz", str(score), max_score, day)


def make_model(
    spark: SparkSession,
    learners: Iterable[Sequence] = (),
    events: Iterable[Sequence] = (),
    links: Iterable[Sequence] = (("S1", "PC"),),
    sessions: Iterable[Sequence] = (("S1", "Title", "Block", "2024-09-01", "Lecture"),),
    rules: Rules = DEFAULT_RULES,
) -> Model:
    """Build a model from the given rows. Defaults to one session, mapped to Patient Care."""
    sources = zip(RAW_SCHEMAS, (learners, sessions, links, events))
    return Model(
        {name: make_df(spark, records, name) for name, records in sources}, rules
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def write_sources(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the source tables to `source_dir` as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB statement against a directory of Parquet sources and return the result."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, source_dir: str) -> pa.Table:
    """Run the SQL definition `name` and return the result."""
    return run_sql(load_sql_definition(name), source_dir)


def rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a table as a list of tuples, preserving row order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(record) for record in table]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to nine decimal places."""
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def _sort_key(record: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else value for value in record]
    return repr(exact_values), [
        round(value, 7) for value in record if isinstance(value, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1.1e-9)
    return one == other
