"""How the model's tables derive from each other."""

import threading
from collections import ChainMap
from collections.abc import Callable, Mapping
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from peerbench.operators.joins import attach_link_counts, drop_null_keys, lookup
from peerbench.operators.skew import HotKeys, KeyFrequencies, repartition_small_table
from peerbench.plans import dimensions, fact, mart, staging
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.scratch import checkpoint
from peerbench.sources.store import Version
from peerbench.sources.tables import ParquetSources

EVENTS = "stg_assessment_events"
LEARNERS = "dim_learner"
FACT = "fact_assessment_event"
MART = "mart_learner_competency_progression"

# The note under which a stored model remembers its hot learners and sessions.
HOT_KEYS = "hot_keys"


def _table(derive: Callable[["Model"], DataFrame]) -> cached_property:
    """A table that is read if the model was given one of that name, and else derived, once."""

    @wraps(derive)
    def read_or_derive(model: "Model") -> DataFrame:
        name = derive.__name__
        return model.tables[name] if name in model.tables else derive(model)

    return cached_property(read_or_derive)


class Model:
    """Every table of the model, on top of whichever ones exist already.

    `tables` may be a folder of sources, a stored version or a plain dictionary. Whatever it lacks
    is derived on first use, so a report runs the same on raw sources and on a stored model. Most
    tables stay lazy; the pair scores and the benchmarks, read repeatedly, are checkpointed.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        rules: Rules = DEFAULT_RULES,
        known_hot_keys: KeyFrequencies | None = None,
    ):
        self.tables = tables
        self.rules = rules
        self._known_hot_keys = known_hot_keys
        self._hot_keys: HotKeys | None = None
        self._lock = threading.Lock()

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> "Model":
        """The model over a folder of Parquet sources."""
        return cls(ParquetSources(spark, folder), rules)

    @classmethod
    def stored(cls, version: Version) -> "Model":
        """The model in a version of a store, under the rules that it was built with."""
        if "rules" not in version.notes:
            raise FileNotFoundError(f"No model is stored in {version.store.root}")
        return cls(
            version,
            Rules.from_json(version.notes["rules"]),
            version.notes.get(HOT_KEYS),
        )

    def given(self, **tables: DataFrame) -> "Model":
        """A model in which `tables` stand in for the tables of those names."""
        return Model(ChainMap(tables, self.tables), self.rules)

    @cached_property
    def source_events(self) -> DataFrame:
        """The events' source fields. Stored staged events come first: they hold any corrections."""
        if EVENTS in self.tables:
            return staging.unstage_events(self.stg_assessment_events)
        return self.tables["raw_assessment_events"]

    @cached_property
    def raw_events(self) -> DataFrame:
        """The source events, under the names that staging keeps raw values by."""
        return staging.rename_to_raw_columns(self.source_events)

    @cached_property
    def keyed_events(self) -> DataFrame:
        """The events with only their ids staged, for jobs that need neither scores nor dates."""
        if EVENTS in self.tables:
            return self.stg_assessment_events
        return staging.add_normalized_keys(self.raw_events, self.rules)

    @cached_property
    def scored_events(self) -> DataFrame:
        """The events with their ids and scores staged, for jobs that need no dates."""
        if EVENTS in self.tables:
            return self.stg_assessment_events
        return staging.parse_event_scores(self.keyed_events, self.rules)

    @cached_property
    def dated_events(self) -> DataFrame:
        """The events with their ids and dates staged, for jobs that need no scores."""
        if EVENTS in self.tables:
            return self.stg_assessment_events
        return staging.parse_event_dates(self.keyed_events, self.rules)

    @property
    def hot_keys(self) -> HotKeys:
        """The ids with so many results that joins must spread them. All jobs share one search."""
        with self._lock:
            if self._hot_keys is None:
                events = (
                    self.stg_assessment_events
                    if EVENTS in self.tables
                    else self.keyed_events
                )
                self._hot_keys = HotKeys(
                    events, ["learner_id", "session_id"], self._known_hot_keys
                )
            return self._hot_keys

    @_table
    def stg_learners(self) -> DataFrame:
        """The staged roster."""
        return staging.stage_learners(self.tables["raw_learners"], self.rules)

    @_table
    def stg_curricular_experiences(self) -> DataFrame:
        """The staged session list."""
        return staging.stage_sessions(self.tables["raw_curricular_experiences"])

    @_table
    def stg_competency_crosswalk(self) -> DataFrame:
        """The staged links from sessions to domains."""
        return staging.stage_crosswalk(
            self.tables["raw_competency_crosswalk"], self.rules
        )

    @_table
    def stg_assessment_events(self) -> DataFrame:
        """The staged assessment results."""
        return staging.stage_events(
            repartition_small_table(self.tables["raw_assessment_events"]), self.rules
        )

    @_table
    def dim_learner(self) -> DataFrame:
        """One row per learner."""
        return dimensions.build_learner_dimension(self.stg_learners)

    @_table
    def dim_session(self) -> DataFrame:
        """One row per session."""
        return dimensions.session_dimension(self.stg_curricular_experiences)

    @_table
    def dim_competency(self) -> DataFrame:
        """One row per domain."""
        return dimensions.build_competency_dimension(self.stg_competency_crosswalk)

    @_table
    def learner_lookup(self) -> DataFrame:
        """What flagging a result needs to know about each learner."""
        return fact.learner_lookup(self.dim_learner, self.rules)

    @_table
    def session_lookup(self) -> DataFrame:
        """What flagging a result needs to know about each session."""
        return fact.session_lookup(
            self.stg_curricular_experiences, self.stg_competency_crosswalk
        )

    def flag_events(self, staged: DataFrame) -> DataFrame:
        """Add all of the fact's flags to some of the model's staged events."""
        return fact.flag_events(
            staged, self.learner_lookup, self.session_lookup, self.rules, self.hot_keys
        )

    def flag_eligible(self, staged: DataFrame) -> DataFrame:
        """Add `use_in_indicator` to staged events; by default the session list is not needed."""
        linked = attach_link_counts(
            staged,
            self.evidence_links,
            "session_id",
            "competency_crosswalk_count",
            self.hot_keys,
        )
        return fact.flag_eligible(linked, self.learner_lookup, hot=self.hot_keys)

    @_table
    def fact_assessment_event(self) -> DataFrame:
        """One row per assessment result."""
        staged = self.stg_assessment_events
        if EVENTS not in self.tables:
            return self.flag_events(staged).select(*fact.FACT_COLUMNS)
        return fact.flag_stored_events(
            staged, self.learner_lookup, self.session_lookup, self.rules, self.hot_keys
        ).select(*fact.FACT_COLUMNS)

    @_table
    def cohort_members(self) -> DataFrame:
        """The learners whom the mart covers."""
        return mart.cohort_members(self.dim_learner, self.rules)

    @_table
    def evidence_links(self) -> DataFrame:
        """The links through which results become evidence."""
        links = self.stg_competency_crosswalk.select("session_id", "competency_domain")
        if self.rules.require_known_session:
            return lookup(links, self.dim_session, ["session_id"], "left_semi")
        return links

    @_table
    def eligible_events(self) -> DataFrame:
        """The results that the indicator uses, each once."""
        if FACT in self.tables:
            return self.fact.filter("use_in_indicator")
        return self.flag_eligible(self.stg_assessment_events).filter("use_in_indicator")

    @_table
    def evidence(self) -> DataFrame:
        """One row per eligible result and link."""
        return mart.expand_events(
            self.stg_assessment_events,
            self.cohort_members,
            self.evidence_links,
            self.hot_keys,
        )

    @_table
    def weighed_events(self) -> DataFrame:
        """One row per scorable result and domain, on the roster or not, with its links' number."""
        scorable = self.stg_assessment_events.filter(fact.is_scorable())
        return mart.join_domain_weights(scorable, self.evidence_links, self.hot_keys)

    @_table
    def pair_totals(self) -> DataFrame:
        """The count and sum of the scorable results of every pair, on the roster or not."""
        return mart.pair_totals(self.weighed_events)

    @_table
    def pair_scores(self) -> DataFrame:
        """One row per pair with evidence."""
        return checkpoint(mart.pair_scores(self.pair_totals, self.cohort_members))

    @_table
    def peer_benchmarks(self) -> DataFrame:
        """One row per cohort and domain with a peer."""
        return checkpoint(
            mart.peer_benchmarks(self.pair_scores.filter(mart.is_peer(self.rules)))
        )

    @_table
    def coverage_grid(self) -> DataFrame:
        """One row per cohort member and domain."""
        return mart.coverage_grid(self.cohort_members, self.dim_competency)

    @_table
    def mart_learner_competency_progression(self) -> DataFrame:
        """The status of every cohort member in every domain."""
        filled = mart.join_scores_to_grid(self.coverage_grid, self.pair_scores)
        return mart.assign_statuses(filled, self.peer_benchmarks, self.rules)

    @cached_property
    def scored_pairs(self) -> DataFrame:
        """The rows of the mart that have evidence, found without building the grid."""
        if MART in self.tables:
            return self.mart.filter("valid_event_count > 0")
        scores = drop_null_keys(self.pair_scores, "competency_domain")
        return mart.assign_statuses(scores, self.peer_benchmarks, self.rules)

    def scored_pairs_from(self, totals: DataFrame) -> DataFrame:
        """`scored_pairs` from totals that carry further figures, which saves a pass for those."""
        tables = {"pair_totals": totals, "cohort_members": self.cohort_members}
        return Model(tables, self.rules).scored_pairs

    @cached_property
    def peers(self) -> DataFrame:
        """The scores of the mart's pairs that count towards a benchmark."""
        scores = self.mart if MART in self.tables else self.pair_scores
        peers = drop_null_keys(scores, "competency_domain").filter(
            mart.is_peer(self.rules)
        )
        return peers.select(*mart.PAIR_SCORE_COLUMNS)

    @property
    def fact(self) -> DataFrame:
        """Short for `fact_assessment_event`."""
        return self.fact_assessment_event

    @property
    def mart(self) -> DataFrame:
        """Short for `mart_learner_competency_progression`."""
        return self.mart_learner_competency_progression
