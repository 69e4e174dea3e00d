"""Estimate a learner's score in a domain from their other domains, to cover missing evidence."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.learning.holdout import is_test, is_train, assign_split
from peerbench.operators.joins import drop_null_keys
from peerbench.plans import mart
from peerbench.plans.model import Model
from peerbench.scratch import checkpoint
from peerbench.sources.store import Store, Version

ESTIMATES_TABLE = "pair_score_estimates"
QUALITY = "pair_score_estimate_quality"

# Pseudo-count of learners used to shrink each cohort's mean toward the overall domain mean.
_PRIOR_LEARNERS = 20
# Fallback score for a domain with no training data.
_DEFAULT_SCORE = 0.5


def publish_pair_estimates(model: Model, store: Store) -> Version:
    """Publish score estimates separately from the mart, with their error on held-out learners."""
    grid = drop_null_keys(model.coverage_grid, "learner_id")
    canonical_grid = grid.filter(F.col("competency_domain").isin(*model.rules.domains))
    pairs = mart.join_scores_to_grid(canonical_grid, model.pair_scores).fillna(
        {"valid_event_count": 0}
    )
    draft = store.draft()
    draft.write(ESTIMATES_TABLE, estimate_pair_scores(pairs, model.rules.domains))
    draft.write(QUALITY, evaluate_estimates(draft[ESTIMATES_TABLE]))
    return draft.commit()


def estimate_pair_scores(pairs: DataFrame, domains: tuple[str, ...]) -> DataFrame:
    """Add `estimated_score_pct` to a dense grid over `domains`, without using the pair's own score.

    The estimate is the smoothed cohort mean for the domain plus a predicted residual. The residual
    is regressed on the learner's residuals in the other domains, with per-domain coefficients.
    """
    pairs = checkpoint(pairs.withColumn("split", assign_split("learner_id")))
    residual = F.col("learner_avg_score_pct") - F.col("level")
    with_means = _with_cohort_mean(pairs)
    with_residuals = checkpoint(
        with_means.withColumn("elsewhere", _other_domain_features(residual, domains))
    )
    features = array_to_vector(
        _domain_interaction_features(F.col("elsewhere"), domains)
    )
    features_df = with_residuals.withColumns({"features": features, "label": residual})

    train_df = drop_null_keys(features_df.filter(is_train()), "label")
    if train_df.filter("label != 0").isEmpty():
        predictions = features_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(regParam=0.002, solver="normal")
        predictions = regression.fit(train_df).transform(features_df)

    estimate = F.least(
        F.greatest(F.col("level") + F.col("prediction"), F.lit(0.0)), F.lit(1.0)
    )
    return predictions.select(
        *mart.PAIR_KEYS,
        "split",
        "valid_event_count",
        "learner_avg_score_pct",
        estimate.alias("estimated_score_pct"),
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the model's and a domain-mean baseline's RMSE on scored test rows."""
    actual = F.col("learner_avg_score_pct")
    test_score = F.when(is_test(), actual)
    domain_errors = estimates.groupBy("competency_domain").agg(
        F.count(test_score).alias("rows"),
        F.avg((test_score - F.col("estimated_score_pct")) ** 2).alias("error"),
        (
            F.var_pop(test_score)
            + (F.avg(test_score) - F.avg(F.when(is_train(), actual))) ** 2
        ).alias("baseline"),
    )

    def pooled_rmse(mse_col: str) -> Column:
        return F.sqrt(
            F.try_divide(F.sum(F.col("rows") * F.col(mse_col)), F.sum("rows"))
        )

    return domain_errors.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("test_rows"),
        pooled_rmse("error").alias("root_mean_squared_error"),
        pooled_rmse("baseline").alias("baseline_error"),
    )


def _with_cohort_mean(pairs: DataFrame) -> DataFrame:
    """Add `level`: the smoothed leave-one-out mean of training scores per cohort and domain."""
    train_score = F.when(is_train(), F.col("learner_avg_score_pct"))
    own_count = train_score.isNotNull().cast("int")
    own_score = F.coalesce(train_score, F.lit(0.0))
    domain_window = Window.partitionBy("competency_domain")
    domain_mean = F.try_divide(
        F.sum("total").over(domain_window), F.sum("n").over(domain_window)
    )
    cohort_stats = (
        pairs.groupBy(*mart.PEER_GROUP_KEYS)
        .agg(F.sum(own_count).alias("n"), F.sum(own_score).alias("total"))
        .withColumn("overall", F.coalesce(domain_mean, F.lit(_DEFAULT_SCORE)))
    )
    smoothed_mean = (
        F.col("total") - own_score + _PRIOR_LEARNERS * F.col("overall")
    ) / (F.col("n") - own_count + _PRIOR_LEARNERS)
    # Safe to broadcast: at most 100 cohorts per configured domain.
    return pairs.join(F.broadcast(cohort_stats), list(mart.PEER_GROUP_KEYS)).select(
        *pairs.columns, smoothed_mean.alias("level")
    )


def _other_domain_features(residual: Column, domains: tuple[str, ...]) -> Column:
    """Return each domain's share of the learner's weighted mean residual (0 for the row's own)."""
    learner_window = Window.partitionBy("learner_id")
    domain = F.col("competency_domain")
    count = F.col("valid_event_count")
    weight = count / (count + 1)

    def other_domain_value(name: str, value: Column) -> Column:
        domain_value = F.max(F.when(domain == name, value)).over(learner_window)
        return F.coalesce(F.when(domain != name, domain_value), F.lit(0.0))

    normalizer = F.sum(weight).over(learner_window) - weight + 1
    return F.array(
        *(other_domain_value(name, weight * residual) / normalizer for name in domains)
    )


def _domain_interaction_features(features: Column, domains: tuple[str, ...]) -> Column:
    """Build one feature block per domain, all zeros except the block for the row's domain."""
    zeros = F.array_repeat(F.lit(0.0), len(domains))
    domain = F.col("competency_domain")
    return F.concat(
        *(F.when(domain == name, features).otherwise(zeros) for name in domains)
    )
