"""Automated data quality tests that record failing rows without dropping any data."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.labels import OUT_OF_RANGE
from peerbench.operators.entities import collect_variants, count_rows
from peerbench.operators.frames import stack
from peerbench.operators.joins import attach_link_counts, flag_orphans
from peerbench.plans.model import Model
from peerbench.plans.staging import RAW_EVENT_NAMES
from peerbench.sources.store import Store, Version

RESULTS_TABLE = "test_results"
FAILED_EVENTS_TABLE = "failed_events"
FAILED_SESSIONS_TABLE = "failed_sessions"


class QualityGateResult(NamedTuple):
    """Whether every test passed, and the store version holding the results and failing rows."""

    passed: bool
    version: Version


class _QualitySuite(NamedTuple):
    """Tests on one dataset: their failure conditions and the raw columns kept for failing rows."""

    checked: DataFrame
    examined: DataFrame
    fails: dict[str, Column]
    kept: tuple[str, ...]

    def failures(self) -> DataFrame:
        failed_tests = F.array(
            *(F.when(condition, name) for name, condition in self.fails.items())
        )
        exploded = self.examined.select(
            F.explode(failed_tests).alias("test_name"), *self.kept
        )
        return exploded.filter("test_name IS NOT NULL")

    def sizes(self) -> DataFrame:
        row_count = self.checked.agg(F.count("*").alias("checked_rows"))
        return row_count.withColumn("test_name", F.explode(F.lit(list(self.fails))))


def run_quality_gate(model: Model, store: Store) -> QualityGateResult:
    """Run all tests and persist their results and failing rows. Test failures do not raise."""
    suites = {
        FAILED_EVENTS_TABLE: _build_event_suite(model),
        FAILED_SESSIONS_TABLE: _build_session_suite(model),
    }
    draft = store.draft()
    draft.write_all({name: suite.failures() for name, suite in suites.items()})

    counts = [suite.sizes() for suite in suites.values()]
    counts += [
        count_rows(draft[name], "test_name", name="failed_rows") for name in suites
    ]
    checked_count = F.sum("checked_rows")
    failed_count = F.coalesce(F.sum("failed_rows"), F.lit(0))
    results = (
        stack(counts)
        .groupBy("test_name")
        .agg(
            checked_count.alias("checked_rows"),
            failed_count.alias("failed_rows"),
            F.try_divide(failed_count, checked_count).alias("failed_share"),
            (failed_count == 0).alias("passed"),
        )
    )
    draft.write(RESULTS_TABLE, results)
    passed = draft[RESULTS_TABLE].filter("NOT passed").isEmpty()
    return QualityGateResult(passed, draft.commit(passed=passed))


def _build_event_suite(model: Model) -> _QualitySuite:
    enrolled_ids = model.stg_learners.select("learner_id").distinct()
    return _QualitySuite(
        checked=model.raw_events,
        examined=flag_orphans(
            model.scored_events, enrolled_ids, "learner_id", "is_orphan", model.hot_keys
        ),
        fails={
            "orphan_learners": F.col("is_orphan"),
            "out_of_range_scores": F.col("score_quality_status").isin(*OUT_OF_RANGE),
        },
        kept=("event_id", "instrument", *RAW_EVENT_NAMES.values()),
    )


def _build_session_suite(model: Model) -> _QualitySuite:
    raw_id_variants = model.stg_curricular_experiences.groupBy("session_id").agg(
        collect_variants(F.col("raw_session_id")).alias("raw_session_ids_seen")
    )
    sessions = model.dim_session.join(raw_id_variants, "session_id")
    return _QualitySuite(
        checked=model.dim_session,
        examined=attach_link_counts(
            sessions, model.stg_competency_crosswalk, "session_id", "links"
        ),
        fails={
            "missing_crosswalks": F.col("links") == 0,
            "duplicate_session_metadata": F.col("has_metadata_conflict"),
        },
        kept=(
            "session_id",
            "raw_session_ids_seen",
            "raw_session_titles_seen",
            "raw_delivery_dates_seen",
            "block",
            "modality",
        ),
    )
