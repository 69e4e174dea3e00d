"""Mart reports: status distributions and learner follow-up lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions.display import percent, point_gap
from peerbench.functions.text import map_labels
from peerbench.labels import STATUS_LABELS, Status
from peerbench.operators.entities import count_rows
from peerbench.operators.frames import explode_records, stack
from peerbench.operators.joins import drop_null_keys, lookup
from peerbench.operators.quantiles import exact_quantiles
from peerbench.operators.ranking import number_rows
from peerbench.plans.fact import is_active, is_scorable
from peerbench.plans.mart import (
    PAIR_KEYS,
    has_status,
    pair_totals,
    left_join_domain_weights,
)
from peerbench.plans.model import FACT, Model
from peerbench.scratch import checkpoint
from peerbench.sources.store import Store, Version

FOLLOW_UP_EXPORT = "follow_up_export"


def count_pairs_with_status(status: Status) -> Column:
    """Return an aggregate counting mart rows with `status`, aliased as `<status>_pairs`."""
    return F.count_if(has_status(status)).alias(f"{status}_pairs")


def monitor_learners() -> Column:
    """Return an aggregate for the exact distinct count of learners with a review signal."""
    monitored_id = F.when(has_status(Status.MONITOR), F.col("learner_id"))
    return F.count_distinct(monitored_id).alias("monitor_learners")


def headline_kpis(model: Model) -> DataFrame:
    """Return one row of headline KPIs. Events of unknown eligibility do not count as unused."""
    if FACT in model.tables:
        pairs = model.scored_pairs
        unused_count = model.fact.agg(F.count_if(~F.col("use_in_indicator")))
    else:
        pairs, unused_count = _pairs_and_unused_results(model)
    kpis = stack(
        [
            model.dim_learner.agg(
                F.count_if(is_active(model.rules)).alias("active_learners")
            ),
            pairs.agg(
                count_pairs_with_status(Status.MONITOR),
                monitor_learners(),
                count_pairs_with_status(Status.STRENGTH),
                count_pairs_with_status(Status.LIMITED_EVIDENCE),
            ),
            unused_count.toDF("not_indicator_events").fillna(0),
        ]
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def _pairs_and_unused_results(model: Model) -> tuple[DataFrame, DataFrame]:
    """Compute scored pairs and the unused count in one scan by also totalling unusable events."""
    weighted_events = left_join_domain_weights(
        model.stg_assessment_events, model.evidence_links, model.hot_keys
    )
    totals = checkpoint(
        pair_totals(
            weighted_events.withColumn(
                "weight", F.when(is_scorable(), F.col("weight"))
            ),
            results=F.count_if("is_first"),
            usable=F.count_if(F.col("is_first") & F.isnotnull("weight")),
        )
    )
    eligibility = drop_null_keys(model.learner_lookup, "learner_id").select(
        "learner_id", F.expr("int(is_benchmarked IS NOT FALSE)").alias("may_use")
    )
    unused_count = F.col("results") - F.col("usable") * F.coalesce("may_use", F.lit(0))
    return (
        model.scored_pairs_from(
            totals.filter("valid_event_count > 0").drop("results", "usable")
        ),
        lookup(totals, eligibility, ["learner_id"]).agg(F.sum(unused_count)),
    )


def status_distribution(model: Model) -> DataFrame:
    """Count learner-domain pairs and distinct learners for each status that occurs.

    Avoids a cross join: a member's `not_scored` count is the domain count minus their scored pairs.
    """
    not_scored = F.lit(Status.NOT_SCORED).alias("monitor_status")
    domain_count = F.lit(model.dim_competency.count()).alias("pairs")
    deltas = [(F.col("monitor_status"), 1), (not_scored, -1)]
    exploded_deltas = explode_records(
        {"monitor_status": status, "pairs": delta} for status, delta in deltas
    )
    pair_counts = stack(
        [
            model.cohort_members.select("learner_id", not_scored, domain_count),
            model.scored_pairs.select("learner_id", exploded_deltas),
        ]
    )
    return (
        count_rows(pair_counts, "monitor_status", "learner_id", weight="pairs")
        .filter("row_count > 0")
        .groupBy("monitor_status")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("learner_id").alias("learner_count"),
        )
    )


def add_status_labels(distribution: DataFrame) -> DataFrame:
    """Add each status's label and fixed display order, and sort by that order."""
    status = F.col("monitor_status")
    display_order = {
        member: position for position, member in enumerate(Status, start=1)
    }
    return distribution.select(
        status,
        map_labels(status, STATUS_LABELS).alias("status_label"),
        map_labels(status, display_order).alias("display_order"),
        "row_count",
        "learner_count",
    ).orderBy("display_order")


def domain_status_counts(mart: DataFrame) -> DataFrame:
    """Count learner-domain pairs by domain and status."""
    return count_rows(mart, "competency_domain", "monitor_status")


def domain_status_matrix(counts: DataFrame) -> DataFrame:
    """Pivot status counts to one numbered row per domain, always with a column for every status."""
    status_columns = [
        F.sum(F.when(has_status(status), F.col("row_count")).otherwise(0)).alias(status)
        for status in Status
    ]
    matrix = counts.groupBy("competency_domain").agg(*status_columns)
    numbered = number_rows(matrix, F.asc_nulls_last("competency_domain"))
    return numbered.withColumn("position", F.col("position").cast("int"))


def filter_follow_up_rows(mart: DataFrame) -> DataFrame:
    """Return learner-domain pairs with a review or strength signal, unordered."""
    signals = mart.filter(has_status(Status.MONITOR, Status.STRENGTH))
    return signals.drop("cohort_benchmark_learner_count")


def follow_up_list(mart: DataFrame) -> DataFrame:
    """Rank signals by ascending gap from the cohort median.

    Review signals have negative gaps, so they all come before the strength signals.
    """
    return number_rows(
        filter_follow_up_rows(mart), "gap_from_cohort_median_pct", *PAIR_KEYS
    )


def follow_up_export(mart: DataFrame) -> DataFrame:
    """Return the sorted follow-up list with display labels and formatted values."""
    return (
        filter_follow_up_rows(mart)
        .orderBy("gap_from_cohort_median_pct", *PAIR_KEYS)
        .select(
            "learner_id",
            "cohort_year",
            "competency_domain",
            map_labels(F.col("monitor_status"), STATUS_LABELS).alias("status"),
            F.col("valid_event_count").alias("valid_events"),
            percent(F.col("learner_avg_score_pct")).alias("learner_avg"),
            percent(F.col("cohort_median_score_pct")).alias("cohort_median"),
            point_gap(F.col("gap_from_cohort_median_pct")).alias("gap"),
        )
    )


def publish_follow_up_export(mart: DataFrame, store: Store) -> Version:
    """Write the export as CSV files whose file name order preserves the row order."""
    draft = store.draft()
    draft.write(FOLLOW_UP_EXPORT, follow_up_export(mart), format="csv")
    return draft.commit()


def cohort_medians(peers: DataFrame) -> DataFrame:
    """Compute each cohort's exact median of peer average scores, pooled across domains."""
    medians = exact_quantiles(
        peers,
        ["cohort_year"],
        "learner_avg_score_pct",
        {"median_score_pct": 0.5},
        count="learner_domain_pairs",
    )
    return medians.select(
        "cohort_year", "learner_domain_pairs", "median_score_pct"
    ).orderBy("cohort_year")
