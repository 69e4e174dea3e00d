"""Predict from first-term data which pairs will end the year with a review signal."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerbench.functions.dates import date_literal
from peerbench.labels import Status
from peerbench.learning.holdout import is_test, is_train, assign_split
from peerbench.operators.frames import alias_columns
from peerbench.operators.joins import drop_null_keys, lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys
from peerbench.plans import mart
from peerbench.plans.model import Model
from peerbench.scratch import checkpoint
from peerbench.sources.store import Store, Version

RISKS_TABLE = "early_warning_risks"
QUALITY_TABLE = "early_warning_quality"

_EARLY_EVIDENCE_COLUMNS = ("early_event_count", "early_avg_score_pct")


def publish_early_warnings(
    model: Model, store: Store, cutoff: date | None = None
) -> Version:
    """Publish each pair's predicted risk and the evaluation metrics for held-out learners."""
    draft = store.draft()
    draft.write(RISKS_TABLE, predict_risks(build_early_pairs(model, cutoff)))
    draft.write(QUALITY_TABLE, evaluate_risk_predictions(draft[RISKS_TABLE]))
    return draft.commit()


def build_early_pairs(model: Model, cutoff: date | None = None) -> DataFrame:
    """Return pairs with evidence before `cutoff` (default January 1) and their year-end label."""
    cutoff = cutoff or date(model.rules.window_start.year + 1, 1, 1)
    early_weight = F.when(
        F.col("assessment_date") < date_literal(cutoff), F.col("weight")
    )
    totals = mart.pair_totals(
        model.weighed_events,
        early_event_count=F.sum(early_weight),
        early_avg_score_pct=F.sum(early_weight * F.col("score_pct"))
        / F.sum(early_weight),
    )
    return drop_null_keys(model.scored_pairs_from(totals), "early_event_count").select(
        *mart.PAIR_KEYS,
        "cohort_year",
        assign_split("learner_id").alias("split"),
        *_EARLY_EVIDENCE_COLUMNS,
        mart.has_status(Status.MONITOR).alias("ends_in_monitor"),
    )


def predict_risks(pairs: DataFrame) -> DataFrame:
    """Add `risk` to `build_early_pairs` rows using a logistic regression fit on the train split."""
    features_df, feature_cols = _add_features(pairs)
    features_df = checkpoint(features_df)
    label = F.col("ends_in_monitor").cast("double").alias("label")
    train_df = features_df.filter(is_train()).select(
        array_to_vector(F.array(*feature_cols)).alias("features"), label
    )
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    risk = F.lit(base_rate)
    if 0 < base_rate < 1:
        lr_model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
        terms = (
            float(coef) * F.col(name)
            for coef, name in zip(lr_model.coefficients, feature_cols)
        )
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))
    return features_df.select(
        *mart.PAIR_KEYS,
        "split",
        *_EARLY_EVIDENCE_COLUMNS,
        "ends_in_monitor",
        risk.alias("risk"),
    )


def evaluate_risk_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of test metrics: ROC AUC, MSE and the MSE of a constant baseline."""
    labeled_df = predictions.withColumn(
        "label", F.col("ends_in_monitor").cast("double")
    )
    label = F.col("label")
    train_rate, test_rate = labeled_df.agg(
        F.avg(F.when(is_train(), label)), F.avg(F.when(is_test(), label))
    ).first()
    test_df = labeled_df.filter(is_test())
    auc = None
    if test_rate and test_rate < 1:
        # Bin risks to four decimal places to limit the number of thresholds to sort.
        binned = test_df.select(
            label, F.rint(F.col("risk") * 10_000).alias("rawPrediction")
        )
        auc = BinaryClassificationEvaluator(numBins=0).evaluate(binned)
    return test_df.agg(
        F.count("*").alias("test_rows"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((F.col("risk") - label) ** 2).alias("mean_squared_error"),
        F.avg(((train_rate or 0.0) - label) ** 2).alias("baseline_squared_error"),
    )


def _add_features(pairs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add features based only on early evidence and cohort years, and also return their names."""
    count = F.col("early_event_count")
    average = F.col("early_avg_score_pct")
    group_stats = checkpoint_lookup(
        pairs.groupBy(*mart.PEER_GROUP_KEYS).agg(
            F.count("*").alias("group_pairs"),
            F.avg(count).alias("group_count"),
            F.avg(average).alias("group_average"),
        )
    )
    gap = average - F.col("group_average")

    def sum_other_domains(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("learner_id")) - value

    features = {
        "gap": gap,
        "gap_by_evidence": gap * count / (count + 2),
        "gap_elsewhere": sum_other_domains(gap * count)
        / (sum_other_domains(count) + 2),
        "thinness": 1 / count,
        "evidence": F.log(count),
        "evidence_elsewhere": F.log1p(sum_other_domains(count)),
        "group_evidence": F.log("group_count") / count,
        "group_smallness": 1 / F.col("group_pairs"),
    }
    joined = lookup(pairs, group_stats, mart.PEER_GROUP_KEYS, "inner", HotKeys(pairs))
    return joined.select(*pairs.columns, *alias_columns(features)), list(features)
