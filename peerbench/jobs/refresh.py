"""Incrementally refresh a stored mart with assessment corrections and roster updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.jobs import merges
from peerbench.jobs.build import store_part
from peerbench.operators.frames import stack
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.sieves import semi_join
from peerbench.parallel import map_concurrently, run_concurrently
from peerbench.plans import mart
from peerbench.plans.fact import FACT_COLUMNS, is_scorable, learner_lookup
from peerbench.plans.model import EVENTS, FACT, HOT_KEYS, LEARNERS, MART, Model
from peerbench.scratch import checkpoint
from peerbench.sources.store import Store, Version

STATUS_CHANGES_TABLE = "mart_status_changes"

# A correction affects all rows for an event id; a roster update affects all rows for a learner.
_FACT_KEY = ("event_id", "learner_id")


def store_fact_and_mart(model: Model, store: Store) -> Version:
    """Persist the tables `refresh_mart` reads and maintains. A fully stored model also works."""
    inputs = [EVENTS, "stg_competency_crosswalk", LEARNERS, "session_lookup"]
    if model.rules.require_known_session:
        inputs.append("dim_session")
    return store_part(model, store, inputs, [FACT, MART])


def refresh_mart(
    store: Store, corrections: DataFrame, roster_updates: DataFrame
) -> Version:
    """Apply corrections and roster updates, and publish a mart identical to a full rebuild.

    Averages are recomputed only for affected learners, from events that are already staged.
    All statuses are recomputed, because benchmarks can shift. Pairs that were added, removed or
    changed status are appended to a change log under the new version number. Only the affected
    fact rows are written. Applying a change is idempotent.
    """
    spark, base_version = store.spark, store.current()
    changesets = (
        merges.corrected_events(base_version, EVENTS, corrections),
        merges.updated_learners(base_version, roster_updates),
    )
    corrected_events, updated_learners = map_concurrently(spark, checkpoint, changesets)
    draft = store.draft(base_version)
    run_concurrently(
        spark,
        lambda: draft.upsert(
            EVENTS, corrected_events, ["event_id"], deleted_flag="is_void"
        ),
        lambda: draft.upsert(LEARNERS, updated_learners, ["learner_id"]),
        lambda: merges.quarantine_corrections(draft, corrections),
        lambda: merges.quarantine_updates(draft, roster_updates),
    )

    old_model = Model.stored(base_version)
    inputs = {name: draft[name] for name in draft if name not in (FACT, MART)}
    new_model = Model(inputs, old_model.rules, base_version.notes.get(HOT_KEYS))
    replaced_events = _find_replaced_events(old_model, corrected_events)

    def write_mart() -> None:
        affected_learners = stack(
            df.select("learner_id")
            for df in (replaced_events, corrected_events, updated_learners)
        )
        scores = _recompute_pair_scores(
            old_model, new_model, checkpoint_lookup(affected_learners.distinct())
        )
        draft.write(MART, new_model.given(pair_scores=scores).mart)
        status_changes = _compare_marts(old_model.mart, draft[MART])
        draft.append(
            STATUS_CHANGES_TABLE,
            status_changes.withColumn("version", F.lit(draft.number)),
        )

    def upsert_fact() -> None:
        affected_rows = _build_affected_fact_rows(
            new_model,
            corrected_events,
            _find_learners_with_eligibility_changes(old_model, updated_learners),
        )
        fact_changes = stack(
            [affected_rows, replaced_events.withColumn("is_void", F.lit(True))]
        )
        draft.upsert(FACT, fact_changes, _FACT_KEY, deleted_flag="is_void")

    run_concurrently(spark, write_mart, upsert_fact)
    return draft.commit()


def read_status_changes(version: Version) -> DataFrame:
    """Read the pairs logged as `added`, `removed` or `status_changed` by this version's refresh."""
    return (
        version[STATUS_CHANGES_TABLE]
        .filter(F.col("version") == version.number)
        .drop("version")
    )


def read_refreshed_mart(version: Version) -> DataFrame:
    """Read the refreshed mart with each pair's `previous_status`, which is null for new pairs."""
    status_changes = read_status_changes(version).select(
        *mart.PAIR_KEYS, "change_kind", "previous_status"
    )
    joined = lookup(version[MART], status_changes, mart.PAIR_KEYS)
    previous_status = F.nvl2("change_kind", "previous_status", "monitor_status")
    return joined.select(*mart.MART_COLUMNS, previous_status.alias("previous_status"))


def _find_replaced_events(old_model: Model, corrected_events: DataFrame) -> DataFrame:
    """Return the event and learner ids of the stored events that the corrections replace."""
    replaced_events = semi_join(
        old_model.stg_assessment_events, corrected_events, ["event_id"]
    )
    return checkpoint(replaced_events.select(*_FACT_KEY).distinct())


def _find_learners_with_eligibility_changes(
    old_model: Model, updated_learners: DataFrame
) -> DataFrame:
    """Return the ids of updated learners who are new or whose eligibility for the mart changed."""
    new_lookup = learner_lookup(updated_learners, old_model.rules)
    changed = lookup(
        new_lookup,
        old_model.learner_lookup,
        new_lookup.columns,
        "left_anti",
        shuffled=True,
    )
    return checkpoint_lookup(changed.select("learner_id"))


def _build_affected_fact_rows(
    new_model: Model, corrected_events: DataFrame, learners: DataFrame
) -> DataFrame:
    """Build fact rows for all events of `learners` and for other learners' corrected events."""
    learner_events = lookup(
        new_model.stg_assessment_events,
        learners,
        ["learner_id"],
        "left_semi",
        new_model.hot_keys,
    )
    non_void_events = corrected_events.filter("NOT is_void")
    other_events = lookup(
        non_void_events, learners, ["learner_id"], "left_anti", new_model.hot_keys
    )
    return new_model.flag_events(stack([learner_events, other_events])).select(
        *FACT_COLUMNS
    )


def _recompute_pair_scores(
    old_model: Model, new_model: Model, affected_learners: DataFrame
) -> DataFrame:
    """Recompute pair scores for affected learners and reuse the old mart's scores for the rest."""
    scorable_events = new_model.stg_assessment_events.filter(is_scorable())
    affected_events = lookup(
        scorable_events,
        affected_learners,
        ["learner_id"],
        "left_semi",
        old_model.hot_keys,
    )
    weighted_events = mart.join_domain_weights(
        affected_events, new_model.evidence_links, old_model.hot_keys
    )
    recomputed_scores = mart.pair_scores(
        mart.pair_totals(weighted_events), new_model.cohort_members
    )
    unchanged_scores = lookup(
        old_model.scored_pairs.select(recomputed_scores.columns),
        affected_learners,
        ["learner_id"],
        "left_anti",
    )
    return checkpoint(unchanged_scores.union(recomputed_scores))


def _compare_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    previous_status = F.col("previous_status")
    status = F.col("monitor_status")
    # Wrap the join keys in a struct so the join is null-safe on id and domain.
    compare_cols = (F.struct(*mart.PAIR_KEYS).alias("pair"), "cohort_year", status)
    old_statuses = old_mart.select(*compare_cols).toDF(
        "pair", "previous_cohort_year", "previous_status"
    )
    change_kind = (
        F.when(previous_status.isNull(), "added")
        .when(status.isNull(), "removed")
        .otherwise("status_changed")
        .alias("change_kind")
    )
    return (
        old_statuses.join(new_mart.select(*compare_cols), "pair", "full")
        .filter(~previous_status.eqNullSafe(status))
        .select(
            "pair.*",
            change_kind,
            "previous_cohort_year",
            "cohort_year",
            previous_status,
            status,
        )
    )
