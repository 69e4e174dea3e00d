"""Entry points that run each analysis on a folder of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from peerbench.insights import curriculum, history, learners, policy, previews
from peerbench.plans import mart
from peerbench.plans.model import Model
from peerbench.sources.store import Store


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how signals vary with the gap threshold and the minimum evidence count."""
    return policy.threshold_sensitivity(Model.read(spark, folder))


def score_policy_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure status changes when above-maximum scores are capped or accepted as extra credit."""
    return policy.score_policy_impact(Model.read(spark, folder))


def strict_evidence_impact(spark: SparkSession, folder: str) -> DataFrame:
    """The statuses that would change without repeats and without unlisted sessions."""
    return policy.strict_evidence_impact(Model.read(spark, folder))


def benchmark_mean_vs_median(spark: SparkSession, folder: str) -> DataFrame:
    """Count the signals that change when the benchmark is the mean instead of the median."""
    return policy.benchmark_mean_vs_median(Model.read(spark, folder).scored_pairs)


def pass_fail_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each learner's review signals and pass/fail results (which the indicator omits)."""
    return learners.pass_fail_summary(Model.read(spark, folder))


def learner_review_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return one record per learner with a review signal, including its evidence."""
    version = learners.publish_review_packets(
        Model.read(spark, folder), Store.scratch(spark)
    )
    return version[learners.REVIEW_PACKETS_TABLE]


def review_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the evidence for every review signal, one row per evidence item."""
    return learners.review_evidence(Model.read(spark, folder))


def signal_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the review and strength signals that depend on a single score."""
    return learners.signal_robustness(Model.read(spark, folder))


def cohort_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each learner's exact rank and percentile among their peers, per domain."""
    return learners.cohort_percentile_ranks(Model.read(spark, folder).peers)


def evidence_coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up evidence coverage by cohort and domain, with totals."""
    return curriculum.evidence_coverage_rollup(Model.read(spark, folder).mart)


def block_modality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scores across teaching blocks and modalities."""
    model = Model.read(spark, folder)
    return curriculum.block_modality_score_rollup(
        model.eligible_events, model.dim_session, model.hot_keys
    )


def monthly_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill month-end snapshots of the mart and count status transitions."""
    version = history.backfill_snapshots(
        Model.read(spark, folder), Store.scratch(spark)
    )
    return history.status_transitions(version[history.SNAPSHOTS_TABLE])


def learner_score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each learner's score trend over the year, per domain."""
    return history.learner_score_trends(Model.read(spark, folder))


def approx_peer_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the peer benchmarks and their quartiles in a single pass."""
    model = Model.read(spark, folder)
    scores = mart.pair_scores(model.pair_totals, model.cohort_members)
    return previews.approx_peer_benchmarks(scores.filter(mart.is_peer()))


def approx_learner_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and year-to-date distinct learner counts for each domain."""
    return previews.approx_learner_reach(Model.read(spark, folder).evidence)
