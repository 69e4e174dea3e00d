"""Test export, profiling, quality gate and backfill jobs. All names and emails are synthetic."""

import csv
from pathlib import Path

import pytest

from peerbench import Model, ParquetSources
from peerbench.insights import history
from peerbench.jobs import profile, quality_gate
from peerbench.profiling.profile import Profile
from peerbench.reports import signals
from tests.support import (
    assert_same_rows,
    event,
    run_reference_query,
    learner,
    make_model,
    rows,
    write_sources,
)

PII_COLUMNS = {"first_name", "last_name", "email"}


def make_small_sources(spark, source_dir, num_learners=2, delivered="2024-09-01"):
    tables = {
        "raw_learners": [
            learner(str(n), email="a@example.org") for n in range(num_learners)
        ],
        "raw_curricular_experiences": [("S1", "Title", "A", delivered, "Lab")],
        "raw_competency_crosswalk": [("S1", "PC")],
        "raw_assessment_events": [event("1", 50), event("1", 50)],
    }
    return ParquetSources(spark, write_sources(source_dir, tables))


def test_follow_up_export_preserves_sort_order_across_files(
    spark, set_conf, tiny, store
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    version = signals.publish_follow_up_export(
        Model.read(spark, tiny).scored_pairs, store
    )
    files = sorted(Path(*version.folders(signals.FOLLOW_UP_EXPORT)).glob("*.csv"))
    exported = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    expected = sorted(rows(run_reference_query("follow_up_list", tiny)))
    assert len(files) > 1
    assert [(row["learner_id"], row["competency_domain"]) for row in exported] == [
        (learner_id, domain) for _, learner_id, _, domain, *_ in expected
    ]


def test_profile_stores_all_findings_despite_malformed_date(spark, store, tmp_path):
    sources = make_small_sources(spark, tmp_path / "sources", delivered="soon")
    findings = profile.profile_sources(Model(sources), store)
    assert len(findings) == len(profile.FINDINGS)
    assert rows(findings["duplicate_emails"]) == [("a@example.org", 2, 2)]
    assert rows(findings["feasibility_summary"]) == [(2, 1, 1, 0)]


def test_stored_findings_match_individual_profile_queries(spark, messy, store):
    findings = profile.profile_sources(Model.read(spark, messy), store)
    for name, stored in findings.items():
        assert_same_rows(stored, getattr(Profile.read(spark, messy), name)())


def test_orphan_key_and_session_findings_are_sorted(spark, messy):
    source_profile = Profile.read(spark, messy)
    for query in (
        Profile.orphan_keys,
        Profile.unmapped_sessions,
        Profile.multi_domain_sessions,
    ):
        actual = rows(query(source_profile))
        assert actual == sorted(actual)


def test_quality_gate_passes_clean_sources(spark, store):
    result = quality_gate.run_quality_gate(
        make_model(spark, [learner("1")], [event("1", 5)]), store
    )
    assert result.passed


def test_quality_gate_records_row_once_per_failed_check(spark, store):
    sessions = [("s2", "One", "A", None, "Lab"), ("S2", "Two", "A", None, "Lab")]
    model = make_model(
        spark, [learner("1")], [event("1", 5), event(" 9", 101)], sessions=sessions
    )
    passed, version = quality_gate.run_quality_gate(model, store)
    assert not passed
    assert_same_rows(
        version[quality_gate.FAILED_EVENTS_TABLE].select(
            "test_name", "raw_learner_id", "score_raw"
        ),
        [("orphan_learners", " 9", "101"), ("out_of_range_scores", " 9", "101")],
    )
    assert_same_rows(
        version[quality_gate.FAILED_SESSIONS_TABLE].select(
            "test_name", "raw_session_ids_seen"
        ),
        [("missing_crosswalks", "S2; s2"), ("duplicate_session_metadata", "S2; s2")],
    )


def test_snapshot_backfill_is_idempotent(spark, messy, store):
    model = Model.read(spark, messy)
    history.backfill_snapshots(model, store)
    snapshots = history.backfill_snapshots(model, store)[history.SNAPSHOTS_TABLE]
    assert snapshots.count() == 11 * model.mart.count()
    latest_snapshot = snapshots.filter("month_end = '2025-06-30'").select(
        model.mart.columns
    )
    assert_same_rows(latest_snapshot, model.mart)
