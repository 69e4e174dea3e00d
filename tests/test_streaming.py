"""Tests that streaming jobs process each record exactly once across failures and restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from peerbench.sources.schemas import EVENT_FIELDS
from peerbench.streaming.corrections import LatestCorrectionsStream
from peerbench.streaming.events import (
    EventFactStream,
    ProgressionMartStream,
    WeeklyQualityStream,
)
from peerbench.streaming.job import Inbox
from peerbench.streaming.uploads import UploadLedgerStream
from tests.support import assert_same_rows, event, make_df, learner, make_model, rows

JOBS = {
    "event_fact": EventFactStream,
    "progression_mart": ProgressionMartStream,
    "weekly_quality": WeeklyQualityStream,
    "latest_corrections": lambda _, store: LatestCorrectionsStream(store),
    "upload_ledger": lambda _, store: UploadLedgerStream(store),
}


def deliver_batch(job, base_dir, *records):
    make_df(job.store.spark, records, job.source).write.mode("append").parquet(
        f"{base_dir}/inbox"
    )
    job.catch_up(Inbox(f"{base_dir}/inbox"))
    return job.result()


def test_fact_stream_skips_replayed_batch(spark, store, tmp_path):
    job = EventFactStream(make_model(spark, [learner("1")]), store)
    deliver_batch(job, tmp_path, event("1", 50), event("1", 50))
    # Clear the commit log to simulate a crash between the write and the checkpoint commit.
    for commit_file in Path(store.root, "_stream_progress", "commits").iterdir():
        commit_file.unlink()
    fact_df = deliver_batch(job, tmp_path, event("2", 70))
    assert sorted(rows(fact_df.select("score_raw"))) == [("50",), ("50",), ("70",)]


@pytest.mark.parametrize("notes", [{}, {"stream": "an earlier stream", "batch": 0}])
def test_job_rejects_store_written_by_another_job(spark, store, tmp_path, notes):
    store.publish({}, **notes)
    with pytest.raises(StreamingQueryException, match="belongs to another job"):
        deliver_batch(
            WeeklyQualityStream(make_model(spark), store), tmp_path, event("1", 50)
        )


def test_ingests_one_csv_file_per_batch(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in "ab":
        content = (
            ",".join(EVENT_FIELDS) + f'\r\n{name},001,S1,"Quiz,\nresit",5,10,9/5/24\r\n'
        )
        (tmp_path / "inbox" / f"{name}.csv").write_bytes(content.encode())
    job = WeeklyQualityStream(make_model(spark, [learner("1")]), store)
    job.catch_up(Inbox(f"{tmp_path}/inbox", "csv", files_per_batch=1))
    assert rows(job.result()) == [(date(2024, 9, 2), 2, 2, 0, 0, 0, 0, 0.5)]
    assert store.current().number == 2
    assert store.current().notes["stream"]


@pytest.mark.parametrize(
    ("stream", "counted"),
    [
        (EventFactStream, "count_if(use_in_indicator)"),
        (ProgressionMartStream, "sum(valid_event_count)"),
        (WeeklyQualityStream, "sum(eligible_events)"),
    ],
)
def test_malformed_csv_fails_job_until_file_is_fixed(
    spark, store, tmp_path, stream, counted
):
    # The first version of this synthetic file deliberately lacks a closing quote.
    content = ",".join(EVENT_FIELDS) + '\r\nA,1,"S\r\n1",Quiz,5,10,9/5/24\r\n'
    content += 'B,1,S2,Quiz,5,10,"9/5/24{}\r\nC,1,S2,Quiz,5,10,9/5/24\r\n'
    (csv_path := tmp_path / "inbox" / "marks [1].csv").parent.mkdir()
    # The first event is counted only if the CRLF embedded in its session id is preserved.
    job = stream(
        make_model(spark, [learner("1")], links=[("S\r\n1", "PC"), ("S2", "PC")]), store
    )

    csv_path.write_bytes(content.format("").encode())
    with pytest.raises(StreamingQueryException, match="never closed"):
        job.catch_up(Inbox(str(csv_path.parent), "csv"))
    assert store.current().number == 0

    csv_path.write_bytes(content.format('"').encode())
    job.catch_up(Inbox(str(csv_path.parent), "csv"))
    assert rows(job.result().selectExpr(counted)) == [(3,)]


def test_corrections_stream_reads_csv(store, tmp_path):
    (tmp_path / "inbox").mkdir()
    header = ",".join(["change_id", "changed_at", "is_void", *EVENT_FIELDS])
    (tmp_path / "inbox" / "a.csv").write_text(
        f"{header}\n7,2025-01-02 00:00,false,E,1,S1,,9,10,"
    )
    job = LatestCorrectionsStream(store)
    job.catch_up(Inbox(f"{tmp_path}/inbox", "csv"))
    changed_at = datetime(2025, 1, 2)
    assert rows(job.result()) == [("E", 1, changed_at, changed_at, 7, False, "9", None)]


def test_benchmark_change_updates_status_without_new_learner_event(
    spark, store, tmp_path
):
    job = ProgressionMartStream(make_model(spark, map(learner, "123")), store)

    def ingest_and_get_first_status(*events):
        return min(rows(deliver_batch(job, tmp_path, *events)))[-1]

    assert ingest_and_get_first_status(*(event(n, 60) for n in "112233")) == "on_track"
    assert ingest_and_get_first_status(event("2", 90), event("3", 90)) == "monitor"


def test_late_event_is_counted_after_far_future_event(spark, store, tmp_path):
    job = WeeklyQualityStream(make_model(spark, [learner("1")]), store)
    deliver_batch(job, tmp_path, event("1", 40), event("1", 40, day="9999-12-31"))
    weekly_df = deliver_batch(
        job, tmp_path, event("1", 80, day="9/8/24"), event("1", 80, day="soon")
    )
    assert_same_rows(
        weekly_df.select("week_start", "event_count", "avg_score_pct"),
        [(date(2024, 9, 2), 2, 0.6), (date(9999, 12, 27), 1, None), (None, 1, None)],
    )


def test_corrections_stream_merges_late_changes_and_ignores_duplicates(store, tmp_path):
    def make_change(change_id, day, score):
        return (
            change_id,
            datetime(2025, 1, day),
            False,
            *event("1", score, event_id="E"),
        )

    job = LatestCorrectionsStream(store)
    deliver_batch(
        job,
        tmp_path,
        make_change(1, 2, 20),
        make_change(2, 3, 30),
        make_change(3, 9, 90),
    )
    latest_df = deliver_batch(
        job,
        tmp_path,
        make_change(4, 5, 50),
        make_change(5, 1, 10),
        make_change(1, 2, 20),
    )
    first_changed_at = datetime(2025, 1, 1)
    last_changed_at = datetime(2025, 1, 9)
    assert rows(latest_df) == [
        ("E", 5, first_changed_at, last_changed_at, 3, False, "90", "50")
    ]
