"""Profiling reports for a set of source tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.labels import ScreeningResult
from peerbench.operators.frames import union_with_labels
from peerbench.plans.model import Model
from peerbench.plans.staging import unstage_events
from peerbench.profiling import feasibility, keys, values
from peerbench.reports.coverage import score_quality_counts
from peerbench.scratch import checkpoint, release, materialize
from peerbench.sources.schemas import RAW_SCHEMAS


class Profile:
    """Builds profiling reports on the sources of `model`. Invalid values never fail a report."""

    def __init__(self, model: Model):
        self.model = model
        self.rules = model.rules

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Profile":
        """Create a profile from a folder of Parquet sources."""
        return cls(Model.read(spark, folder))

    def dataset_inventory(self) -> DataFrame:
        """Return the row and column counts of each source."""
        return keys.dataset_inventory(
            {name: self.model.tables[name] for name in RAW_SCHEMAS}
        )

    def key_cardinality(self) -> DataFrame:
        """Count the rows, distinct keys and duplicate keys in each source."""
        event_id_counts = keys.count_keys(self.model.raw_events, "event_id")
        key_counts = (
            self._roster_ids,
            self._listed_ids,
            self._linked_ids,
            event_id_counts,
        )
        return union_with_labels(
            dict(zip(RAW_SCHEMAS, map(keys.key_cardinality, key_counts))), "dataset"
        )

    def duplicate_keys(self) -> DataFrame:
        """Return duplicate learner and session IDs."""
        return keys.duplicate_keys(self._roster_ids, self._listed_ids)

    def duplicate_emails(self) -> DataFrame:
        """Return duplicate emails in the roster."""
        return keys.find_duplicate_attributes(self._roster, "email")

    def orphan_keys(self) -> DataFrame:
        """Return IDs referenced by events but missing from the roster or the sessions table."""
        session_counts = keys.count_keys(self.model.keyed_events, "session_id")
        orphan_sessions = keys.find_orphan_keys(session_counts, self._listed_ids)
        return keys.orphan_keys(self._unknown_learners(), orphan_sessions)

    def unmapped_sessions(self) -> DataFrame:
        """Return IDs from the sessions table that have no crosswalk link."""
        return keys.unmapped_sessions(self._listed_ids, self._linked_ids)

    def multi_domain_sessions(self) -> DataFrame:
        """Return sessions with multiple crosswalk links."""
        return keys.multi_domain_sessions(self._links)

    def value_frequencies(self) -> DataFrame:
        """Return value frequencies for the categorical roster and crosswalk columns."""
        return values.value_frequencies(self._roster, self._links)

    def date_format_profile(self) -> DataFrame:
        """Return the date formats in use and the date range."""
        return values.date_format_profile(
            values.profile_raw_dates(self.model.raw_events, self.rules)
        )

    def score_class_counts(self) -> DataFrame:
        """Count events by score quality status."""
        return score_quality_counts(self.model.scored_events)

    def out_of_window_events(self) -> DataFrame:
        """Return events dated outside the academic year."""
        return values.out_of_window_events(self.model.dated_events)

    def score_outliers(self) -> DataFrame:
        """Return scores that are negative or above the maximum."""
        return values.score_outliers(self.model.scored_events)

    def exclusion_funnel(self) -> DataFrame:
        """Count the events excluded by each screening check."""
        screened_events = feasibility.screen_events(
            self.model.scored_events,
            self._roster,
            self._links,
            self.rules,
            self.model.hot_keys,
        )
        return feasibility.exclusion_funnel(screened_events)

    def feasible_rows(self) -> DataFrame:
        """Return the evidence rows that pass screening."""
        return feasibility.feasible_rows(
            self.model.scored_events,
            self._roster,
            self._links,
            self.rules,
            self.model.hot_keys,
        )

    def feasibility_summary(self) -> DataFrame:
        """Summarize the volume and distribution of the evidence that passes screening."""
        return feasibility.feasibility_summary(self.feasible_rows())

    def reconciliation(self) -> DataFrame:
        """Reconcile screening outcomes against the model's eligibility rules."""
        return feasibility.reconcile(
            self.model.fact, self._roster, self._links, self.rules
        )

    def _unknown_learners(self) -> DataFrame:
        learner_counts = keys.count_keys(self.model.keyed_events, "learner_id")
        return keys.find_orphan_keys(learner_counts, self._roster_ids)

    @property
    def _roster(self) -> DataFrame:
        return self.model.stg_learners

    @property
    def _links(self) -> DataFrame:
        return self.model.stg_competency_crosswalk

    @cached_property
    def _roster_ids(self) -> DataFrame:
        return keys.count_keys(self._roster, "learner_id")

    @cached_property
    def _listed_ids(self) -> DataFrame:
        return keys.count_keys(self.model.stg_curricular_experiences, "session_id")

    @cached_property
    def _linked_ids(self) -> DataFrame:
        return keys.count_keys(self._links, "session_id")


class PreparedProfile(Profile):
    """A profile optimized for running all reports: events are staged and screened only once."""

    def __init__(self, model: Model):
        self._staged = materialize(model.stg_assessment_events)
        raw_events = unstage_events(self._staged)
        super().__init__(
            model.given(
                raw_assessment_events=raw_events, stg_assessment_events=self._staged
            )
        )
        self._tally = checkpoint(
            feasibility.count_screened_events(
                self._staged, self._roster, self._links, self.rules, self.model.hot_keys
            )
        )

    def close(self) -> None:
        """Release the materialized staged events. Call only after all reports have been written."""
        release(self._staged)

    def score_class_counts(self) -> DataFrame:
        return score_quality_counts(self._tally, "events")

    def exclusion_funnel(self) -> DataFrame:
        return feasibility.exclusion_funnel(self._tally, "events")

    def feasibility_summary(self) -> DataFrame:
        return feasibility.feasibility_summary(
            self._with_outcome(ScreeningResult.KEPT), "row_count"
        )

    def _unknown_learners(self) -> DataFrame:
        return keys.count_keys(
            self._with_outcome(ScreeningResult.ORPHAN_LEARNER), "learner_id", "events"
        )

    def _with_outcome(self, outcome: ScreeningResult) -> DataFrame:
        return self._tally.filter(F.col("profile_outcome") == outcome)
