"""Source key profiling: format variants, duplicate keys and orphan keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import stack, union_with_labels
from peerbench.plans.staging import normalize_learner_id
from peerbench.rules import DEFAULT_RULES, Rules


def dataset_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of `rows` and `columns` in each `dataset`."""
    sizes = {
        name: df.agg(
            F.count("*").alias("rows"), F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    }
    return union_with_labels(sizes, "dataset")


def count_keys(df: DataFrame, key: str, weight: str | None = None) -> DataFrame:
    """Return the `row_count` per `normalized_id`, the input to most checks in this module."""
    return count_rows(
        df, null_to_empty(F.col(key)).alias("normalized_id"), weight=weight
    )


def key_cardinality(key_counts: DataFrame) -> DataFrame:
    """Summarize a table's key counts in one row: `rows`, `distinct_keys` and `repeated_keys`."""
    return key_counts.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("row_count") > 1).alias("repeated_keys"),
    )


def duplicate_keys(learner_counts: DataFrame, session_counts: DataFrame) -> DataFrame:
    """Return IDs that are duplicated in the roster or the sessions table."""
    key_counts = union_with_labels(
        {"learner": learner_counts, "session": session_counts}, "entity"
    )
    return key_counts.filter("row_count > 1")


def find_duplicate_attributes(roster: DataFrame, column: str) -> DataFrame:
    """Return exact duplicate values in a roster column and how many learner IDs share each."""
    return (
        count_rows(roster, null_to_empty(F.col(column)).alias(column), "learner_id")
        .groupBy(column)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("learner_id_count"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(key_counts: DataFrame, reference_counts: DataFrame) -> DataFrame:
    """Return the key counts for IDs that are missing from `reference_counts`.

    Uses a union and aggregation because Spark would push an anti-join below the count, sending all
    rows for an ID to a single task.
    """
    reference_keys = reference_counts.select(
        "normalized_id", F.lit(True).alias("is_known")
    )
    return (
        stack([key_counts, reference_keys])
        .groupBy("normalized_id")
        .agg(F.sum("row_count").alias("row_count"), F.max("is_known").alias("is_known"))
        .filter("is_known IS NULL")
        .drop("is_known")
    )


def orphan_keys(orphan_learners: DataFrame, orphan_sessions: DataFrame) -> DataFrame:
    """Union the events' orphan learner and session IDs, sorted by entity and ID."""
    return (
        union_with_labels(
            {"learner": orphan_learners, "session": orphan_sessions}, "entity"
        )
        .withColumnRenamed("row_count", "event_count")
        .orderBy("entity", "normalized_id")
    )


def unmapped_sessions(session_counts: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return IDs from the sessions table that have no crosswalk link, in sorted order."""
    unmapped = find_orphan_keys(session_counts, link_counts)
    return unmapped.select(F.col("normalized_id").alias("session_id")).orderBy(
        "session_id"
    )


def multi_domain_sessions(links: DataFrame) -> DataFrame:
    """Return sessions with multiple links, sorted by ID. Their events are counted once per link."""
    session_id = null_to_empty(F.col("session_id")).alias("session_id")
    return (
        count_rows(links, session_id, "competency_domain")
        .groupBy("session_id")
        .agg(F.sum("row_count").alias("link_count"), F.count("*").alias("domain_count"))
        .filter("link_count > 1")
        .orderBy("session_id")
    )


def learner_id_spellings(
    raw_roster: DataFrame, raw_events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each raw learner ID variant with its normalized ID and row count in each table."""
    raw_id = F.col("learner_id").alias("raw_learner_id")
    tables = {
        "roster_rows": raw_roster.select(raw_id),
        "event_rows": raw_events.select(raw_id),
    }
    return (
        union_with_labels(tables, "source")
        .groupBy("raw_learner_id")
        .agg(*(F.count_if(F.col("source") == name).alias(name) for name in tables))
        .select(
            "raw_learner_id", normalize_learner_id("raw_learner_id", rules), *tables
        )
    )
