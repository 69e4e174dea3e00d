"""Scoring quality checks: per-session score distributions, scales and likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.functions.numbers import settle
from peerbench.functions.text import normalize_text
from peerbench.operators.entities import count_rows
from peerbench.operators.joins import drop_null_keys, lookup, checkpoint_lookup
from peerbench.operators.quantiles import exact_quantiles
from peerbench.operators.ranking import number_rows
from peerbench.operators.skew import HotKeys
from peerbench.plans.fact import has_valid_score
from peerbench.plans.mart import QUARTILES
from peerbench.scratch import checkpoint

# Number of pseudo-observations that shrink session and learner means toward the global mean.
_PRIOR_WEIGHT = 2
# Floor for the standard deviation: scales are assumed to be no finer than one point in a hundred.
_MIN_STDDEV = 0.01

_RESULT_COLUMNS = ("event_id", "learner_id", "session_id", "score_raw", "max_score_raw")


def session_score_profile(events: DataFrame) -> DataFrame:
    """Return the mean, quartiles and modal max score of valid scores per session and instrument."""
    group_keys = ("session_id", "instrument")
    valid_events = drop_null_keys(events.filter(has_valid_score()), "session_id")
    score_counts = checkpoint(
        count_rows(
            valid_events.withColumn("instrument", normalize_text(F.col("instrument"))),
            *group_keys,
            "max_score_numeric",
            "score_pct",
            name="results",
        )
    )
    quartiles = exact_quantiles(
        score_counts,
        group_keys,
        "score_pct",
        QUARTILES,
        count="event_count",
        weight="results",
    )
    n_results = F.col("results")
    max_score = F.col("max_score_numeric")
    scale_stats = (
        score_counts.groupBy(*group_keys, max_score)
        .agg(
            F.sum(n_results).alias("results"),
            F.sum(n_results * F.col("score_pct")).alias("total"),
        )
        .groupBy(*group_keys)
        .agg(
            (F.sum("total") / F.sum(n_results)).alias("avg_score_pct"),
            F.max_by(max_score, F.struct(n_results, max_score)).alias(
                "usual_max_score"
            ),
            (F.sum(n_results) - F.max(n_results)).alias("off_scale_count"),
        )
    )
    return lookup(quartiles, scale_stats, group_keys, "inner").select(
        *group_keys,
        "event_count",
        "avg_score_pct",
        *QUARTILES,
        "usual_max_score",
        "off_scale_count",
    )


def score_anomaly_ranking(events: DataFrame, min_surprise: float = 4.0) -> DataFrame:
    """Return the outliers among valid scores, ranked by descending `surprise`.

    The expected score is the session mean plus the learner's average offset from their session
    means, both estimated leave-one-out. `surprise` is the absolute residual in standard errors,
    which are larger for small groups. Results are deduplicated first so that duplicates cannot
    mask an outlier. `likely_cause` is a hint for manual review of the marked script.
    """
    score = F.col("score_pct")
    expected = F.col("expected_score_pct")
    distinct_results = checkpoint(
        count_rows(
            events.filter(has_valid_score()),
            *_RESULT_COLUMNS,
            "score_pct",
            name="row_count",
        )
    )
    global_mean = distinct_results.agg(F.avg(score)).first()[0] or 0.0

    centred = distinct_results.withColumn("rest", score - global_mean)
    session_residuals = checkpoint(_subtract_leave_one_out_mean(centred, "session_id"))
    residuals = _subtract_leave_one_out_mean(session_residuals, "learner_id")
    std_error = _pooled_within_learner_stddev(session_residuals) * F.sqrt(
        1 + F.col("session_id_doubt") + F.col("learner_id_doubt")
    )
    likely_cause = (
        F.when(score > expected, "unusually high")
        .when(score == 0, "zero entered")
        .when(
            F.abs(10 * score - expected) < min_surprise * std_error,
            "off by a factor of ten",
        )
        .otherwise("unusually low")
    )
    anomalies = (
        residuals.withColumn("expected_score_pct", score - F.col("rest"))
        .select(
            *_RESULT_COLUMNS,
            "row_count",
            score,
            expected,
            settle(F.abs("rest") / std_error).alias("surprise"),
            likely_cause.alias("likely_cause"),
        )
        .filter(F.col("surprise") >= min_surprise)
    )
    # Checkpoint first: sorting reads its input twice, and anomalies are a small subset of results.
    return number_rows(checkpoint(anomalies), F.desc("surprise"), *_RESULT_COLUMNS)


def _subtract_leave_one_out_mean(df: DataFrame, key: str) -> DataFrame:
    """Subtract the shrunken leave-one-out mean of each `key` group from the `rest` column.

    Adds `<key>_doubt`, the variance of that mean relative to the variance of a single result.
    """
    group_stats = checkpoint_lookup(
        drop_null_keys(df, key)
        .groupBy(key)
        .agg(F.count("*").alias("n"), F.sum("rest").alias("sum"))
    )
    variance_ratio = 1 / (F.coalesce(F.col("n") - 1, F.lit(0)) + _PRIOR_WEIGHT)
    leave_one_out_mean = (
        F.coalesce(F.col("sum") - F.col("rest"), F.lit(0.0)) * variance_ratio
    )
    return (
        lookup(df, group_stats, [key], hot=HotKeys(df))
        .withColumns(
            {"rest": F.col("rest") - leave_one_out_mean, f"{key}_doubt": variance_ratio}
        )
        .drop("n", "sum")
    )


def _pooled_within_learner_stddev(session_residuals: DataFrame) -> float:
    learner_stats = session_residuals.groupBy("learner_id").agg(
        (F.count("*") - 1).alias("freedom"), F.var_samp("rest").alias("variance")
    )
    pooled_variance = F.try_divide(
        F.sum(F.col("freedom") * F.col("variance")), F.sum("freedom")
    )
    return max(
        learner_stats.agg(F.sqrt(pooled_variance)).first()[0] or 0.0, _MIN_STDDEV
    )
