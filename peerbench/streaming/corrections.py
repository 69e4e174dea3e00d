"""Track the latest correction per result from a change feed with duplicates and no ordering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerbench.operators.frames import explode_records
from peerbench.scratch import checkpoint
from peerbench.sources.store import DraftVersion
from peerbench.streaming.job import StreamJob

LATEST_CORRECTIONS = "latest_corrections"
SEEN_CHANGES = "seen_changes"

_CHANGE_COLUMNS = ("changed_at", "change_id", "is_void", "score")


class LatestCorrectionsStream(StreamJob):
    """Maintains one row per corrected event with its change count and two latest changes.

    All change ids are retained for deduplication, because a change can be redelivered at any time.
    Each batch upserts only the events it affects.
    """

    source = "assessment_corrections"

    def result(self) -> DataFrame:
        return self.stored()[LATEST_CORRECTIONS].select(
            "event_id",
            "change_count",
            "first_changed_at",
            F.col("last.changed_at").alias("last_changed_at"),
            "last.change_id",
            "last.is_void",
            F.col("last.score").alias("score_raw"),
            F.col("previous.score").alias("previous_score_raw"),
        )

    def _take_in(self, batch_df: DataFrame, draft: DraftVersion) -> None:
        new_df = (
            batch_df.filter("event_id IS NOT NULL")
            .select("event_id", *_CHANGE_COLUMNS)
            .distinct()
        )
        if SEEN_CHANGES in draft:
            new_df = new_df.join(draft[SEEN_CHANGES], "change_id", "left_anti")
        changes = checkpoint(
            new_df.select(
                "event_id",
                F.col("changed_at").alias("first_changed_at"),
                F.lit(1).cast("long").alias("change_count"),
                F.struct(*_CHANGE_COLUMNS).alias("change"),
            )
        )
        draft.append(SEEN_CHANGES, changes.select("change.change_id"))
        if LATEST_CORRECTIONS in draft:
            existing = draft[LATEST_CORRECTIONS].join(changes, "event_id", "left_semi")
            stored_changes = explode_records(
                [
                    {"change_count": F.col("change_count"), "change": F.col("last")},
                    {
                        "change_count": F.lit(0).cast("long"),
                        "change": F.col("previous"),
                    },
                ]
            )
            changes = existing.select(
                "event_id", "first_changed_at", stored_changes
            ).union(changes)
        draft.upsert(LATEST_CORRECTIONS, _summarize_changes(changes), ["event_id"])


def _summarize_changes(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy("event_id").agg(
        F.sum("change_count").alias("change_count"),
        F.min("first_changed_at").alias("first_changed_at"),
    )
    # Spark also applies the rank limit before the shuffle, so a hot key shuffles two rows per task.
    recency_rank = F.row_number().over(
        Window.partitionBy("event_id").orderBy(F.desc("change"))
    )
    latest_two = (
        changes.select("event_id", "change", recency_rank.alias("recency"))
        .filter("recency <= 2")
        .groupBy("event_id")
        .agg(
            F.max("change").alias("last"),
            F.max(F.when(F.col("recency") == 2, F.col("change"))).alias("previous"),
        )
    )
    return totals.join(latest_two, "event_id")
