"""Synthetic corpora and helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "line",
    "size",
    "point",
    "scores",
    "_range",
    "odd.name",
)


def make_text(seed: int, n_words: int) -> str:
    """Generate random words, deterministic per seed. Different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, all set to the string `mine`."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def clashing_columns_preserved(result: DataFrame) -> bool:
    """Return whether the default columns added by `with_clashing_columns` are unchanged."""
    table = result.toArrow()
    return all(
        set(table[name].to_pylist()) == {"mine"} for name in INTERNAL_COLUMN_NAMES
    )


def read_sample_rows(
    data_dir: str, table_name: str, columns: Sequence[str]
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))
