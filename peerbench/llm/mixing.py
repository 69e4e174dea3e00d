"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
queue's cumulative word count including that document, divided by the source's target. Sorting by
finish time interleaves the sources proportionally, so any slice of the mix has the target ratios.
The mix is truncated at the budget. Only keys and sizes are sorted; texts are joined back afterwards.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.llm.columns import (
    document_key,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
    word_count,
)
from peerbench.llm.running import with_running_totals
from peerbench.operators.joins import broadcast_if_small, lookup
from peerbench.operators.ranking import number_rows
from peerbench.operators.skew import HotKeys
from peerbench.scratch import checkpoint, materialize


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the packed input, its sizes and targets, and one row per use of a document."""

    keyed: DataFrame
    sizes: DataFrame
    schedule: DataFrame
    id_column: str

    def documents(self) -> DataFrame:
        """Return each input row once per use, with zero-based `epoch` and `position` in the mix.

        Existing columns with those names are overwritten.
        """
        scheduled_docs = deduplicate_by_key(self.keyed).join(self.schedule, "key")
        return unpack_rows(
            scheduled_docs, {"epoch": F.col("epoch"), "position": F.col("position")}
        )

    def accounts(self) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and the words `taken`."""
        usage_counts = self.schedule.groupBy("key").agg(F.count("*").alias("uses"))
        doc_stats = self.sizes.join(usage_counts, "key", "left").fillna({"uses": 0})
        return doc_stats.select(
            F.col("key.id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            (F.col("uses") * F.col("size")).alias("taken"),
            "source",
            "uses",
        )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source_column).alias("source")).distinct()
    cycle_index = ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    return number_rows(sources, F.asc_nulls_last("source")).select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[cycle_index].alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of at most `budget_share` times the corpus word count.

    `weights` has the columns `source` and `weight`. The budget is allocated by weight, but each
    target is capped at `max_epochs` times the source's size and the excess is redistributed. Null
    is treated as a regular source. Sources without a positive weight are excluded, and multiple
    weights for the same source are summed.

    The mix is deterministic for the same documents and `seed`, regardless of row order; ties in
    finish time are broken by id. Rows are deduplicated on id, source and text, and ids may be null.
    Texts are never truncated. Null and blank texts have size 0 and are never selected. Empty input
    gives an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("A mix needs at least one epoch, and no negative budget")
    key = document_key(id_column, text_column, source_column)
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            F.col(source_column).alias("source"),
            word_count(F.col(text_column)).alias("size"),
        ).distinct()
    )
    sources = checkpoint(
        lookup(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").alias("weight")),
            ["source"],
        ).withColumn("weight", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = broadcast_if_small(_allocate_source_targets(sources, budget, max_epochs))
    doc_sizes = lookup(doc_sizes, targets, ["source"], "inner", HotKeys(doc_sizes))
    return MixPlan(
        pack_rows(docs, key=key),
        doc_sizes,
        _build_schedule(doc_sizes, budget, max_epochs, seed),
        id_column,
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing excess from capped sources."""
    capacity = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    target = F.least(capacity, F.col("weight") * words_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def _build_schedule(
    doc_sizes: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    doc_epochs = (
        doc_sizes.filter("size > 0 AND target > 0")
        .select("key", "source", "size", "target", epochs.alias("epoch"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    )
    source_queues = with_running_totals(
        doc_epochs, ["source"], ["epoch", "draw", "key"], served=F.col("size")
    )
    finish_times = source_queues.select(
        "key", "epoch", "size", F.expr("served / target").alias("finish")
    )
    merged_queue = with_running_totals(
        finish_times, [], ["finish", "key"], spent=F.col("size"), number=F.lit(1)
    )
    return merged_queue.filter(F.col("spent") <= budget).select(
        "key", "epoch", (F.col("number") - 1).alias("position")
    )
