"""Roster quality checks: conflicting rows, inconsistent cohorts and people with multiple IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.text import normalize_text
from peerbench.operators.components import connected_components, link_to_first
from peerbench.operators.entities import collect_variants, count_rows
from peerbench.operators.frames import explode_records
from peerbench.operators.joins import drop_null_keys, lookup
from peerbench.operators.skew import HotKeys
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.scratch import checkpoint
from peerbench.sources.schemas import PERSONAL_FIELDS

_NON_PII_FIELDS = ("cohort_year", "matriculation_year", "status")


def learner_conflicts(roster_df: DataFrame) -> DataFrame:
    """Find the fields with conflicting values across the staged rows of each learner ID.

    Names and emails are compared ignoring case and padding, and their values are not reported.
    """
    counts_df = count_rows(
        drop_null_keys(roster_df, "learner_id"),
        "learner_id",
        name="source_record_count",
    )
    duplicate_ids_df = counts_df.filter("source_record_count > 1")
    fields = [
        {"field": name, "value": normalize_text(F.col(name))}
        for name in PERSONAL_FIELDS
    ] + [
        {"field": name, "value": F.col(name).cast("string")} for name in _NON_PII_FIELDS
    ]
    non_pii_value = F.when(F.col("field").isin(*_NON_PII_FIELDS), F.col("value"))
    return (
        lookup(roster_df, duplicate_ids_df, ["learner_id"], "inner", HotKeys(roster_df))
        .select("learner_id", "source_record_count", explode_records(fields))
        .distinct()
        .groupBy("learner_id", "field")
        .agg(
            F.count("value").alias("value_count"),
            F.max("source_record_count").alias("source_record_count"),
            collect_variants(non_pii_value).alias("values_seen"),
        )
        .filter("value_count > 1")
    )


def cohort_matriculation_check(
    learners_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each cohort's distribution of matriculation years. Sentinel years count as unknown."""
    entry_year = F.col("matriculation_year")
    learner_count = F.col("learner_count")
    valid_year = F.when(
        ~entry_year.cast("string").isin(*rules.year_sentinels), entry_year
    )
    year_counts_df = count_rows(
        drop_null_keys(learners_df, "learner_id", "cohort_year"),
        "cohort_year",
        valid_year.alias("matriculation_year"),
        name="learner_count",
    )
    cohorts_df = year_counts_df.groupBy("cohort_year").agg(
        F.sum(learner_count).alias("cohort_size"),
        F.max(
            F.when(entry_year.isNotNull(), F.struct(learner_count, entry_year))
        ).alias("usual"),
    )
    # Safe to broadcast: cohort years fall in this century, so there are at most 100 cohorts.
    return year_counts_df.join(F.broadcast(cohorts_df), "cohort_year").select(
        *year_counts_df.columns,
        (learner_count / F.col("cohort_size")).alias("cohort_share"),
        (F.col("cohort_year").cast("long") - entry_year).alias("years_between"),
        F.coalesce(entry_year == F.col("usual.matriculation_year"), F.lit(False)).alias(
            "is_usual"
        ),
    )


def learner_identity_clusters(roster_df: DataFrame) -> DataFrame:
    """Resolve each learner ID to a person using connected components over shared emails.

    `person_id` is the smallest learner ID in the cluster and `cluster_size` is its number of IDs.
    """
    emails_df = checkpoint(
        drop_null_keys(roster_df, "learner_id").select(
            "learner_id", normalize_text(F.col("email")).alias("email")
        )
    )
    valid_emails_df = emails_df.filter(F.col("email").contains("@"))
    edges_df = link_to_first(valid_emails_df, "learner_id", "email", "first_id")
    components_df = connected_components(edges_df, "learner_id", "first_id").toDF(
        "learner_id", "person_id"
    )
    other_id_counts_df = count_rows(components_df, "person_id", name="other_ids")

    resolved_df = lookup(
        emails_df.select("learner_id").distinct(), components_df, ["learner_id"]
    ).select("learner_id", F.coalesce("person_id", "learner_id").alias("person_id"))
    return lookup(
        resolved_df, other_id_counts_df, ["person_id"], hot=HotKeys(components_df)
    ).select(
        *resolved_df.columns,
        (F.coalesce("other_ids", F.lit(0)) + 1).alias("cluster_size"),
    )
