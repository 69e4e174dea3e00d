"""Test merging corrections and roster updates. All names and emails are synthetic."""

from datetime import datetime

import pytest

from peerbench import Model, Rules
from peerbench.jobs import refresh
from peerbench.plans.model import FACT
from tests.support import (
    assert_same_rows,
    event,
    make_df,
    learner,
    make_model,
    rows,
)


def make_correction(change_id, day, event_id, score=None, learner_id="1"):
    event_row = event(learner_id, score, event_id=event_id)
    return (change_id, datetime(2025, 1, day), score is None, *event_row)


def update(update_id, day, learner_id, **fields):
    return (update_id, datetime(2025, 1, day), *learner(learner_id, **fields))


def corrections(spark, *records):
    return make_df(spark, records, "assessment_corrections")


def updates(spark, *records):
    return make_df(spark, records, "roster_updates")


def raise_interrupted(*_, **__):
    raise InterruptedError


def test_correction_reassigns_event_to_another_learner_using_stored_rules(spark, store):
    events = [event("1", 10, event_id="A"), event("2", 99, session="S9")]
    links = [("S1", "PC"), ("S9", "PC")]
    rules = Rules(require_known_session=True)
    initial_model = make_model(spark, map(learner, "12"), events, links, rules=rules)
    refresh.store_fact_and_mart(initial_model, store)
    corrections_df = corrections(spark, make_correction(1, 1, "A", 10, learner_id="2"))
    model = Model.stored(refresh.refresh_mart(store, corrections_df, updates(spark)))
    assert_same_rows(
        model.mart.select("learner_id", "learner_avg_score_pct"),
        [("LR0001", None), ("LR0002", 0.1)],
    )
    assert_same_rows(model.source_events, [event("2", 10, event_id="A"), events[1]])


def test_refresh_logs_added_removed_and_changed_learner_domain_pairs(spark, store):
    scores = {"1": 60, "2": 68, "3": 75, "4": 76, "5": 30}
    events = [
        event(n, score, event_id=f"E{n}{c}")
        for n, score in scores.items()
        for c in "ab"
    ]
    refresh.store_fact_and_mart(make_model(spark, map(learner, "1234"), events), store)

    # The median drops from 0.715 to 0.64, so learner 1 changes status without being updated.
    version = refresh.refresh_mart(
        store,
        corrections(spark, make_correction(1, 1, "E3a", 85, "3")),
        updates(spark, update(1, 1, "4", status="On leave"), update(2, 1, "5")),
    )
    assert_same_rows(
        refresh.read_status_changes(version).drop("competency_domain"),
        [
            ("LR0001", "status_changed", "2026", "2026", "monitor", "on_track"),
            ("LR0003", "status_changed", "2026", "2026", "on_track", "strength"),
            ("LR0004", "removed", "2026", None, "on_track", None),
            ("LR0005", "added", None, "2026", None, "monitor"),
        ],
    )


def test_refresh_writes_only_affected_fact_rows(spark, store):
    events = [event(n, 50, event_id=f"E{n}{suffix}") for n in "1234" for suffix in "ab"]
    events += [event("2", 50)] * 2
    initial_version = refresh.store_fact_and_mart(
        make_model(spark, map(learner, "1234"), events), store
    )
    version = refresh.refresh_mart(
        store,
        corrections(spark, make_correction(1, 1, "E1a", 85)),
        updates(
            spark,
            update(1, 1, "2", status="On leave"),
            update(2, 1, "3", cohort="2027"),
        ),
    )
    *base_dirs, patch_dir = version.folders(FACT)
    assert base_dirs == initial_version.folders(FACT)
    assert_same_rows(
        spark.read.parquet(patch_dir)
        .filter("is_void IS NULL")
        .select("event_id", "use_in_indicator"),
        [("E1a", True), ("E2a", False), ("E2b", False), (None, False), (None, False)],
    )
    assert version[FACT].count() == len(events)
