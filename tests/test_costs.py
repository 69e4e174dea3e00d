"""Test the shuffle, spill and memory costs of jobs. All IDs and emails are synthetic."""

import uuid
from contextlib import contextmanager

from pyspark.sql import functions as F

from peerbench.insights import history
from peerbench.learning import session_effects
from peerbench.operators import edits, joins, skew
from peerbench.operators.sieves import semi_join
from peerbench.plans import mart
from peerbench.plans.model import EVENTS
from peerbench.profiling import feasibility
from peerbench.profiling.profile import PreparedProfile, Profile
from peerbench.sources.csv_files import read_csv
from peerbench.sources.schemas import SCHEMAS
from peerbench.stewardship import linkage
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    learner,
    make_model,
    rows,
)


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for every stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def get_shuffle_record_counts(stages):
    return [stage.shuffleWriteRecords() for stage in stages]


def make_skewed_model(spark, events=20_000, num_learners=200):
    """Build a model with a third of its events in session 0 and some null or orphan keys."""
    events_df = spark.range(events, numPartitions=1).selectExpr(
        "string(id) AS event_id",
        f"string(nullif(pmod(hash(id), {num_learners + 3}), 1)) AS learner_id",
        "concat('S', nullif(if(id % 3 = 0, 0, pmod(hash(-id), 103)), 1)) AS session_id",
        "'Quiz' AS instrument",
        "string(id % 97) AS score",
        "'100' AS max_score",
        "string(date_add('2024-08-05', int(id % 299))) AS assessment_date",
    )
    statuses = ("Active", "Active", "On leave", None)
    roster = [learner(str(n), status=statuses[n % 4]) for n in range(num_learners)]
    sessions = [(f"S{n}", "Title", "A", "2024-09-01", "Lab") for n in range(100)]
    crosswalk = [
        (f"S{n}", "PC") for n in range(101) for _ in range(n if 1 < n < 9 else 1)
    ]
    return make_model(spark, roster, (), crosswalk, sessions).given(
        raw_assessment_events=events_df
    )


def test_orphan_keys_aggregates_events_before_key_lookup(spark):
    model = make_skewed_model(spark)
    orphans = Profile(model).orphan_keys()
    with recorded_stages(spark) as stages:
        plan = get_final_plan(orphans)
    assert "Join" not in plan and max(get_shuffle_record_counts(stages)) < 1000
    expected_keys = [("learner", key) for key in ("", "LR0200", "LR0201", "LR0202")]
    expected_keys += [("session", key) for key in ("", "S100", "S101", "S102")]
    assert rows(orphans.drop("event_count")) == expected_keys
    count = model.source_events.filter(F.col("session_id") == "S101").count()
    expected_df = make_df(spark, [(count,)], "event_count long")
    assert_same_rows(
        orphans.filter("normalized_id = 'S101'").select("event_count"), expected_df
    )


def test_session_adjustment_does_not_reshuffle_scores_each_iteration(
    spark, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    scores_df = spark.range(6000).selectExpr(
        "string(id % 101) AS learner_id",
        "string(id % 67) AS session_id",
        "id / 6000 AS score_pct",
    )
    with recorded_stages(spark) as stages:
        assert session_effects.session_adjusted_scores(scores_df).count() == 101 + 67
    assert get_shuffle_record_counts(stages).count(6000) == 3


def test_partitioned_table_joins_hot_null_and_empty_keys(spark):
    key_expr = "element_at(array('a', 'a', 'a', '', NULL, 'b'), int(id % 6) + 1) AS key"
    table = joins.PartitionedTable(
        spark.range(30_000).selectExpr("id", key_expr), "key"
    )
    lookup_df = make_df(
        spark, [("a", 1), ("", 2), (None, 3), ("c", 4)], "key string, value int"
    )
    counts = table.join(lookup_df).groupBy("key", "value").count()
    assert_same_rows(counts, [("a", 1, 15_000), ("", 2, 5000), (None, 3, 5000)])
    table.close()


def test_snapshots_are_written_month_by_month(spark, store):
    model = make_skewed_model(spark, events=2000)
    with recorded_stages(spark) as stages:
        stored = history.backfill_snapshots(model, store)[history.SNAPSHOTS_TABLE]
    assert max(stage.outputRecords() for stage in stages) == 100
    assert_same_rows(
        stored.groupBy("month_end").count(),
        [(end, 100) for end in history.month_ends(model.rules)],
    )


def test_stored_events_are_smaller_than_default_parquet(spark, store, tmp_path):
    events = make_skewed_model(spark).source_events
    events.write.parquet(f"{tmp_path}/plain")
    stored = store.publish({"events": events})
    assert store.files.size(*stored.folders("events")) < 0.7 * store.files.size(
        f"{tmp_path}/plain"
    )
    assert_same_rows(stored["events"], events)


def test_fact_build_shuffles_few_stored_events(spark, set_conf, monkeypatch, store):
    model = make_skewed_model(spark)
    expected = model.fact.toArrow()
    stored_model = model.given(**store.publish({EVENTS: model.stg_assessment_events}))
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 4000)
    with recorded_stages(spark) as stages:
        fact = stored_model.fact.toArrow()
    assert max(get_shuffle_record_counts(stages)) < 4000
    assert_same_rows(fact, expected)


def test_single_line_csv_records_are_not_shuffled(spark, tmp_path):
    schema = SCHEMAS["raw_competency_crosswalk"]
    records = [(f"S{n}", "PC") for n in range(2000)]
    multiline = "a\n\nS1,PC\nb"
    lines = map(
        ",".join,
        [schema.names, *records, ("S", f'"{multiline}"'), schema.names, *records],
    )
    (tmp_path / "links.csv").write_text("\n".join(lines))
    with recorded_stages(spark) as stages:
        loaded = read_csv(spark, str(tmp_path), schema).toArrow()
    assert max(get_shuffle_record_counts(stages)) < 10
    assert_same_rows(loaded, [*records, *records, ("S", multiline), schema.names])


def test_fuzzy_linkage_generates_keys_once_for_unmatched_values(spark):
    emails = [
        f"{uuid.uuid5(uuid.NAMESPACE_DNS, str(n)).hex}@example.org" for n in range(300)
    ]
    model = make_model(
        spark, [learner(str(n), email=email) for n, email in enumerate(emails)]
    )
    with recorded_stages(spark) as stages:
        assert rows(linkage.fuzzy_learner_linkage(model.stg_learners)) == []
    assert sum(get_shuffle_record_counts(stages)) < 2 * sum(map(len, emails))


def test_fuzzy_match_candidates_include_all_near_duplicates(spark):
    prefix = "z" * edits.MAX_GAPS
    expected = [
        "",
        "é",
        "anna",
        "ana",
        "lee",
        "ele",
        "cole",
        "colt",
        "😀kim",
        "kim",
        prefix[1:],
        prefix,
    ]
    expected += [prefix + "pq", prefix + "qp"]
    df = make_df(
        spark, [(text,) for text in [*expected, "mississippi", "otto"]], "text string"
    )
    assert_same_rows(
        edits.find_fuzzy_match_candidates(df), [(text,) for text in expected]
    )


def test_large_upsert_does_not_broadcast_join_keys(spark, set_conf, store):
    events = make_skewed_model(spark).source_events.withColumn(
        "event_id", F.expr("nullif(event_id, '0')")
    )
    is_updated = F.expr("coalesce(int(event_id), 0) % 10 = 0")
    updates = events.filter(is_updated).withColumn("score", F.lit("regraded"))
    draft = store.draft()
    draft.write("events", events)
    draft.upsert("events", updates.union(updates), ["event_id"])
    # The updates exceed this threshold, but Spark's size estimate for their key column does not.
    threshold = store.files.size(draft.folders("events")[-1]) // 2
    set_conf({"spark.sql.autoBroadcastJoinThreshold": str(threshold)})
    broadcasts = [
        line
        for line in get_final_plan(draft["events"]).splitlines()
        if "HashedRel" in line
    ]
    assert broadcasts and not any("string" in line for line in broadcasts)
    assert_same_rows(
        draft["events"], events.filter(~is_updated).union(updates).union(updates)
    )

    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(
        semi_join(events, updates.union(updates), ["event_id"]),
        events.filter(is_updated),
    )


def make_large_file_model(spark, store, monkeypatch):
    """Build a model whose staged events file needs many tasks. One learner has half the events."""
    model = make_skewed_model(spark)
    skewed_learner_id = F.expr("if(int(event_id) % 2 = 0, 'LR0000', learner_id)")
    staged = model.stg_assessment_events.withColumn("learner_id", skewed_learner_id)
    stored = store.publish({EVENTS: staged})
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    task_bytes = store.files.size(*stored.folders(EVENTS)) // num_tasks
    monkeypatch.setattr(skew, "GROUPING_TASK_BYTES", task_bytes)
    return model.given(**stored)


def assert_no_reshuffle_before_aggregation(df):
    """Assert that the only shuffle on the salt (`_lane`) is a repartition before aggregation."""
    plan_lines = get_final_plan(df).splitlines()
    (index,) = [
        i for i, line in enumerate(plan_lines) if "_lane" in line and "Exchange" in line
    ]
    assert (
        "REPARTITION_BY_NUM" in plan_lines[index]
        and "Aggregate" not in plan_lines[index + 1]
    )


def test_profile_aggregates_large_file_in_parallel(spark, store, monkeypatch):
    model = make_large_file_model(spark, store, monkeypatch)
    tables = (
        model.stg_assessment_events,
        model.stg_learners,
        model.stg_competency_crosswalk,
    )
    assert_no_reshuffle_before_aggregation(
        feasibility.count_screened_events(*tables, hot=model.hot_keys)
    )
    prepared = PreparedProfile(model)
    baseline = Profile(model)
    assert_same_rows(prepared.exclusion_funnel(), baseline.exclusion_funnel())
    assert_same_rows(prepared.feasibility_summary(), baseline.feasibility_summary())


def test_trends_compute_daily_totals_of_large_file_in_parallel(
    spark, store, monkeypatch
):
    with monkeypatch.context() as scoped_patch:
        model = make_large_file_model(spark, store, scoped_patch)
        captured_totals = []
        original_pair_totals = mart.pair_totals

        def spy_pair_totals(*args):
            captured_totals.append(original_pair_totals(*args))
            return captured_totals[-1]

        scoped_patch.setattr(mart, "pair_totals", spy_pair_totals)
        trends = history.learner_score_trends(model)
    assert_no_reshuffle_before_aggregation(*captured_totals)
    assert_same_rows(trends, history.learner_score_trends(model))
