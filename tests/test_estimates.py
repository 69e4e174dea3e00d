"""Test that sketches and samples stay within their documented bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from peerbench import Model
from peerbench.insights import previews
from peerbench.insights import queries as insights
from peerbench.stewardship import events
from peerbench.stewardship import queries as stewardship
from tests.support import assert_same_rows, run_reference_query, rows


@pytest.fixture(params=["small", "messy", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quartile_rank_error_is_within_half_a_percent(spark, folder):
    peers = defaultdict(list)
    for _, cohort, domain, count, average in rows(
        run_reference_query("pair_scores", folder)
    ):
        if count >= 2:
            peers[cohort, domain].append(average)

    actual = rows(insights.approx_peer_benchmarks(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in peers.items()
    }
    for cohort, domain, n, *quartiles in actual:
        sorted_scores = sorted(peers[cohort, domain])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            lower_bound = sorted_scores[max(math.floor((quantile - 0.005) * n), 1) - 1]
            upper_bound = sorted_scores[min(math.ceil((quantile + 0.005) * n), n - 1)]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_approx_learner_reach_is_within_five_percent(spark, folder):
    learners = defaultdict(list)
    for row in run_reference_query("evidence", folder).to_pylist():
        if row["competency_domain"]:
            month = row["assessment_date"].replace(day=1)
            learners[row["competency_domain"], month].append(row["learner_id"])

    actual = rows(insights.approx_learner_reach(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(ids) for key, ids in learners.items()
    }
    for domain, month, _, monthly_reach, cumulative_reach in actual:
        cumulative_ids = set().union(
            *(ids for (d, m), ids in learners.items() if d == domain and m <= month)
        )
        assert monthly_reach == pytest.approx(
            len(set(learners[domain, month])), rel=0.05, abs=2
        )
        assert cumulative_reach == pytest.approx(len(cumulative_ids), rel=0.05, abs=2)


def test_high_cardinality_reach_ignores_row_order_and_duplicates(spark):
    evidence = spark.range(60_000, numPartitions=1).selectExpr(
        "concat('LR', id) AS learner_id",
        "'Patient Care' AS competency_domain",
        "DATE '2024-09-05' AS assessment_date",
    )
    baseline, with_duplicates = (
        rows(previews.approx_learner_reach(df))[0][3:]
        for df in (evidence, evidence.union(evidence).repartition(5))
    )
    assert baseline == with_duplicates == pytest.approx((60_000, 60_000), rel=0.05)


def assert_frequent_keys(actual, exact_counts):
    total = sum(exact_counts.values()) / 2
    estimates = {(entity, key): estimate for entity, key, estimate, _ in actual}
    assert all(row[3] == total for row in actual)
    assert {key for key, count in exact_counts.items() if count >= total / 1000} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= total / 2000
            and abs(estimate - exact_counts[key]) <= total / 2000
        )


def test_frequent_key_counts_are_within_error_bounds(spark, folder):
    exact_counts = {
        (entity, key): n
        for entity, key, n in rows(run_reference_query("event_key_counts", folder))
    }
    assert_frequent_keys(
        rows(stewardship.frequent_event_keys(spark, folder)), exact_counts
    )


def test_key_at_frequency_threshold_is_not_evicted_by_later_rare_keys(spark):
    events_df = spark.range(200_000, numPartitions=3).select(
        F.greatest("id", F.lit(199)).cast("string").alias("learner_id"),
        F.lit(None).cast("string").alias("session_id"),
    )
    exact_counts = Counter(("learner", str(max(i, 199))) for i in range(200_000))
    exact_counts["session", ""] = 200_000
    assert_frequent_keys(rows(events.frequent_event_keys(events_df)), exact_counts)


def test_audit_sample_draws_up_to_fifty_source_rows_per_reason(spark, folder):
    sample = stewardship.audit_sample(spark, folder)
    source_columns = ["reason", *sample.columns[3:]]
    source_rows = rows(
        run_reference_query("explained_events", folder).select(source_columns)
    )
    strata = Counter(row[0] for row in source_rows)

    sampled_rows = rows(sample)
    assert sorted(row[:3] for row in sampled_rows) == sorted(
        (reason, i + 1, size)
        for reason, size in strata.items()
        for i in range(min(size, 50))
    )
    assert Counter((row[0], *row[3:]) for row in sampled_rows) <= Counter(source_rows)


def test_audit_sample_depends_on_seed_not_row_order(spark, messy):
    model = Model.read(spark, messy)
    reordered = model.tables["raw_assessment_events"].repartition(5)
    sample = rows(events.audit_sample(model))
    assert_same_rows(
        events.audit_sample(model.given(raw_assessment_events=reordered)), sample
    )
    assert set(rows(events.audit_sample(model, seed=1))) != set(sample)
