"""Approximate aggregates from mergeable sketches: one pass, fixed memory per group, known error."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.operators.joins import drop_null_keys
from peerbench.plans.mart import PEER_GROUP_KEYS, QUARTILES

# 2 ** 14 registers: a standard error of 0.8% in 16 KB.
_HLL_PRECISION = 14


def approx_peer_benchmarks(
    peers: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate each peer group's quartiles, within `relative_error` * group size in rank."""
    quartiles = F.percentile_approx(
        "learner_avg_score_pct", list(QUARTILES.values()), int(1 / relative_error)
    )
    return peers.groupBy(*PEER_GROUP_KEYS).agg(
        F.count("*").alias("peer_count"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def approx_learner_reach(evidence: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct learner counts for each domain."""
    monthly_sketches = (
        drop_null_keys(evidence, "competency_domain")
        .groupBy(
            "competency_domain",
            F.trunc("assessment_date", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("evidence_rows"),
            F.hll_sketch_agg("learner_id", _HLL_PRECISION).alias("in_month"),
        )
    )
    cumulative_window = Window.partitionBy("competency_domain").orderBy("month_start")
    return monthly_sketches.withColumn(
        "to_date", F.hll_union_agg("in_month").over(cumulative_window)
    ).select(
        "competency_domain",
        "month_start",
        "evidence_rows",
        _estimate_cardinality("in_month").alias("approx_learners"),
        _estimate_cardinality("to_date").alias("approx_learners_to_date"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    # Union the sketch with itself: an unmerged sketch uses an estimator that depends on row order.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))
