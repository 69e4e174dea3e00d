"""Tests that physical plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from peerbench import Model
from peerbench.insights import queries as insights
from peerbench.jobs.profile import profile_metrics, profile_sources
from peerbench.learning import session_domains
from peerbench.operators import joins, quantiles, ranking, skew
from peerbench.plans import mart
from peerbench.plans import queries as plans
from peerbench.plans.model import FACT
from peerbench.profiling import queries as profiling
from peerbench.reports import coverage, signals
from peerbench.reports import queries as reports
from peerbench.stewardship import queries as stewardship
from peerbench.stewardship.events import audit_sample
from peerbench.streaming.events import EventFactStream
from peerbench.streaming.job import Inbox
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_final_plan,
    learner,
    make_model,
    rows,
)

# Lower Spark's thresholds so that a small table is planned like a very large one.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skewed(spark, set_conf):
    """Build a model where one learner has a third of the events and one session another third."""
    set_conf({**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "32"})
    events_df = spark.range(60_000, numPartitions=12).selectExpr(
        "string(id) AS event_id",
        "string(if(id % 3 = 0, 0, pmod(hash(id), 500))) AS learner_id",
        "concat('S', if(id % 3 = 1, 0, pmod(hash(-id), 500))) AS session_id",
        "'Quiz' AS instrument",
        "string(id % 97) AS score",
        "'100' AS max_score",
        "'2024-09-05' AS assessment_date",
    )
    ids = [str(i) for i in range(500)]
    base_model = make_model(
        spark, map(learner, ids), links=[(f"S{n}", "PC") for n in ids]
    )
    return base_model.given(raw_assessment_events=events_df)


def assert_balanced_partitions(df):
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    assert max(sizes) < sum(sizes) / 7


@pytest.fixture
def unaided(set_conf, monkeypatch):
    """Force shuffle joins and disable adaptive query execution (AQE)."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    set_conf(
        {
            **LARGE_TABLE_SETTINGS,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def test_stream_salts_hot_keys(spark, skewed, unaided, store, tmp_path):
    skewed.source_events.write.parquet(f"{tmp_path}/inbox")
    EventFactStream(skewed, store).catch_up(Inbox(f"{tmp_path}/inbox"))
    rows_per_file_df = store.current()[FACT].groupBy(F.input_file_name()).count()
    assert max(size for _, size in rows(rows_per_file_df)) < 60_000 / 7


def test_coverage_grid_balances_partitions_with_many_domains(spark, unaided):
    members_df = spark.range(400).selectExpr(
        "string(id) AS learner_id", "'2026' AS cohort_year"
    )
    domains_df = spark.range(1001).selectExpr("string(id) AS competency_domain")
    assert_balanced_partitions(mart.coverage_grid(members_df, domains_df))


def test_ranking_balances_partitions_with_many_tied_values(spark, unaided):
    peers_df = spark.range(30_000, numPartitions=12).selectExpr(
        "'2026' AS cohort_year", "double(if(id % 3 = 0, 1, id / 30000)) AS average"
    )
    assert_balanced_partitions(
        ranking.rank_fractions(peers_df, ["cohort_year"], "average")
    )


def test_term_lookup_balances_partitions_with_frequent_terms(
    spark, unaided, monkeypatch
):
    lookup_results = []

    def lookup_spy(*args):
        lookup_results.append(joins.lookup(*args))
        return lookup_results[-1]

    monkeypatch.setattr(session_domains, "lookup", lookup_spy)
    sessions = spark.range(12_000).selectExpr(
        "string(id) AS session_id",
        "'' AS session_title",
        "'A' AS block",
        "string(id % 2) AS modality",
    )
    domain_sql = (
        "if(modality = '0', 'Patient Care', 'Professionalism') AS competency_domain"
    )
    session_domains.suggest_session_domains(
        sessions, sessions.selectExpr("session_id", domain_sql)
    )
    assert_balanced_partitions(*lookup_results)


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        pytest.param(lambda model, _: model.fact, 2, id="fact"),
        pytest.param(lambda model, _: signals.headline_kpis(model), 2, id="headline"),
        pytest.param(
            lambda model, _: coverage.dashboard_notes(model.fact), 2, id="notes"
        ),
        pytest.param(
            lambda *args: profile_metrics(profile_sources(*args)), 1, id="profile"
        ),
        pytest.param(lambda model, _: audit_sample(model), 3, id="sample"),
    ],
)
def test_event_scan_count_across_spark_jobs(spark, set_conf, messy, store, job, scans):
    set_conf(LARGE_TABLE_SETTINGS)
    model = Model.read(spark, messy)
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        return batches

    events_df = model.source_events.coalesce(1)
    instrumented_df = events_df.mapInArrow(count_scan, events_df.schema)
    job(model.given(raw_assessment_events=instrumented_df), store).collect()
    assert scan_count.value == scans


@pytest.mark.parametrize("table", ["fact", "evidence", "weighed_events"])
def test_hot_keys_are_salted_without_aqe(skewed, set_conf, table):
    set_conf({"spark.sql.adaptive.enabled": "false"})
    salted_df = getattr(skewed, table)
    assert_balanced_partitions(salted_df)

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    broadcast_df = getattr(skewed.given(), table)
    assert "_salt" not in get_final_plan(broadcast_df)
    assert_same_rows(salted_df, broadcast_df)


@pytest.mark.parametrize(
    ("table", "splits"), [("fact", 2), ("evidence", 2), ("pair_totals", 1)]
)
def test_aqe_skew_join_handles_undetected_hot_keys(skewed, monkeypatch, table, splits):
    monkeypatch.setattr(skew.HotKeys, "slices", lambda *_: None)
    plan = get_final_plan(getattr(skewed, table))
    assert (
        plan.count("SortMergeJoin") == plan.count("SortMergeJoin(skew=true)") == splits
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.progression_mart,
        reports.cohort_medians,
        insights.score_policy_impact,
        insights.block_modality_scores,
        stewardship.session_score_profile,
        stewardship.learner_identity_clusters,
    ],
)
def test_large_table_code_paths_match_reference(
    spark, set_conf, monkeypatch, messy, query
):
    set_conf(LARGE_TABLE_SETTINGS)
    monkeypatch.setattr(quantiles, "TASK_LIMIT", 6)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "INLINE_LIMIT", 2)
    monkeypatch.setattr(skew, "MIN_ROWS", 1)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    assert_same_rows(query(spark, messy), run_reference_query(query.__name__, messy))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (plans.pair_scores, "learner_id session_id score max_score assessment_date"),
        (reports.score_quality_counts, "score max_score"),
        (profiling.date_format_profile, "assessment_date"),
        (profiling.exclusion_funnel, "learner_id session_id score max_score"),
        (stewardship.frequent_event_keys, "learner_id session_id"),
    ],
)
def test_events_are_scanned_once_with_column_pruning(
    spark, set_conf, tiny, query, columns
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(query(spark, tiny))
    (read_schema,) = re.findall(
        r"raw_assessment_events.*ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_filter_on_staged_events_does_not_repeat_parsing(spark, tiny):
    staged_df = Model.read(spark, tiny).stg_assessment_events
    filtered_df = staged_df.filter(
        (F.col("score_pct") > 0.5) & F.col("assessment_date").isNotNull()
    )
    assert get_final_plan(filtered_df).count("RLIKE") == get_final_plan(
        staged_df
    ).count("RLIKE")
