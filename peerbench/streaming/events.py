"""Streaming jobs over assessment results. Roster, sessions and links are fixed at job creation.

Each micro-batch uses the regular batch joins, so hot learner and session keys are found and salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import alias_columns
from peerbench.parallel import map_concurrently
from peerbench.plans import mart
from peerbench.plans.fact import has_valid_score
from peerbench.plans.model import FACT, MART, Model
from peerbench.scratch import checkpoint
from peerbench.sources.store import DraftVersion, Store
from peerbench.streaming.job import StreamJob

PAIR_TOTALS = "pair_totals"
WEEKLY_QUALITY = "weekly_quality"

_SOURCE_TABLE = "raw_assessment_events"


class EventFactStream(StreamJob):
    """Stages and flags each result, and appends it to the fact table exactly once."""

    source = _SOURCE_TABLE

    def __init__(self, model: Model, store: Store):
        super().__init__(store)
        self._static = _materialize_static_tables(
            model, "learner_lookup", "session_lookup"
        )

    def result(self) -> DataFrame:
        return self.stored()[FACT]

    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.append(FACT, self._static.given(raw_assessment_events=batch_df).fact)


class ProgressionMartStream(StreamJob):
    """Merges each batch into the pair totals and republishes the mart with updated benchmarks."""

    source = _SOURCE_TABLE

    def __init__(self, model: Model, store: Store):
        super().__init__(store)
        self._static = _materialize_static_tables(
            model, "cohort_members", "evidence_links", "dim_competency"
        )

    def result(self) -> DataFrame:
        return self.stored()[MART]

    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        totals = self._static.given(raw_assessment_events=batch_df).pair_totals
        if PAIR_TOTALS in draft:
            totals = mart.merge_pair_totals(totals.unionByName(draft[PAIR_TOTALS]))
        draft.write(PAIR_TOTALS, totals)
        draft.write(MART, self._static.given(pair_totals=draft[PAIR_TOTALS]).mart)


class WeeklyQualityStream(StreamJob):
    """Counts results and data quality issues by assessment week, including late-arriving rows."""

    source = _SOURCE_TABLE

    def __init__(self, model: Model, store: Store):
        super().__init__(store)
        self._static = _materialize_static_tables(
            model, "learner_lookup", "session_lookup"
        )

    def result(self) -> DataFrame:
        return self.stored()[WEEKLY_QUALITY].drop("score_sum")

    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        event_date = F.col("assessment_date")
        is_eligible = F.col("use_in_indicator")
        metrics = {
            "event_count": F.count("*"),
            "eligible_events": F.count_if(is_eligible),
            "orphan_learner_events": F.count_if("has_orphan_learner"),
            "orphan_session_events": F.count_if("has_orphan_session"),
            "unmapped_events": F.count_if(F.col("competency_crosswalk_count") == 0),
            "invalid_score_events": F.count_if(~has_valid_score()),
            "score_sum": F.sum(F.when(is_eligible, F.col("score_pct"))),
        }
        weekly = (
            self._static.given(raw_assessment_events=batch_df)
            .fact.groupBy(
                F.date_sub(event_date, F.weekday(event_date)).alias("week_start")
            )
            .agg(*alias_columns(metrics))
        )
        if WEEKLY_QUALITY in draft:
            combined = weekly.unionByName(draft[WEEKLY_QUALITY].select(weekly.columns))
            weekly = combined.groupBy("week_start").agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
        avg_score = F.try_divide("score_sum", "eligible_events")
        draft.write(WEEKLY_QUALITY, weekly.withColumn("avg_score_pct", avg_score))


def _materialize_static_tables(model: Model, *table_names: str) -> Model:
    """Return a model of only the named tables, checkpointed to avoid recomputing them per batch."""
    tables = [getattr(model, name) for name in table_names]
    checkpointed = map_concurrently(tables[0].sparkSession, checkpoint, tables)
    return Model(dict(zip(table_names, checkpointed)), model.rules)
