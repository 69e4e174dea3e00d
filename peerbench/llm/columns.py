"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.operators.frames import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the `words` in `text`."""
    return F.size(words(text)).cast("long")


def hex64(value: Column) -> Column:
    """Format a 64-bit value as 16 lowercase hex digits, treating it as unsigned."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every element wherever a lambda references it.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def pack_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack each row into a `row` struct and add working columns, avoiding name collisions."""
    return df.select(F.struct("*").alias("row"), *alias_columns(working_columns))


def unpack_rows(
    packed: DataFrame, results: dict[str, Column] | None = None
) -> DataFrame:
    """Restore the packed columns and add `results`, replacing columns with the same name."""
    row = F.col("row")
    for name, result in (results or {}).items():
        row = row.withField(f"`{name}`", result)
    return packed.select(row.alias("row")).select("row.*")


def document_key(id_column: str, *content: str) -> Column:
    """Build a key that distinguishes documents even when ids are duplicated or null.

    The key sorts by id, nulls last.
    """
    # Keep every field nullable to match the schema after a Parquet round trip. Otherwise a join
    # with stored keys would cast this key and reshuffle rows that are already partitioned by it.
    return F.struct(
        F.when(F.isnull(id_column), True).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.try_add(F.xxhash64(*content, *map(F.isnull, content)), F.lit(0)).alias(
            "content"
        ),
    )


def deduplicate_by_key(packed: DataFrame) -> DataFrame:
    """Keep one packed row per `key`, chosen deterministically regardless of row order.

    Spark drops duplicates within each task before the shuffle.
    """
    window = Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    ranked = packed.withColumn("repeat", F.row_number().over(window))
    return ranked.filter("repeat = 1").drop("repeat")
