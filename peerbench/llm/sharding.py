"""Assign rows to shards using consistent hashing with bounded loads.

Implements Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on a hash ring. Keys are assigned in ring order, each to the first node
clockwise whose shard has spare capacity. No shard exceeds its capacity, and adding a shard
reassigns few keys.

All keys in the arc between two adjacent nodes probe the same sequence of nodes. The driver only
needs per-arc counts and a single pass over the ring, so the rows stay on the executors.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.llm.columns import pack_rows, unpack_rows
from peerbench.operators.ranking import number_rows


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with a fixed number of virtual nodes per shard.

    `slack` is the fraction by which a shard may exceed the mean load. With zero slack, shard row
    counts differ by at most one. With more slack, fewer keys overflow to another shard.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs shards and virtual nodes, and no negative slack"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return the (hash, shard) pair of every virtual node, in ring order."""
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}:{node}".encode()) - 2**63, shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count of each shard."""
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous 0-based index within the shard.

    The result is independent of row order and partitioning. Null is treated as a regular key. Rows
    with duplicate keys each get a slot, ordered deterministically by content, and overflow like any
    other row. Empty input gives empty output. Existing `shard` or `slot` columns are overwritten.
    """
    nodes = ring.nodes()
    node_hashes = np.array([node_hash for node_hash, _ in nodes])
    # Also sort by source partition so that a run of identical rows can span multiple tasks.
    hashed_df = pack_rows(df, point=F.xxhash64(key), origin=F.spark_partition_id())
    numbered_df = number_rows(
        hashed_df, "point", F.xxhash64(F.col("row").cast("string")), "origin"
    )

    @F.arrow_udf("long")
    def find_arc(key_hashes: pa.Array) -> pa.Array:
        return pa.array(node_hashes.searchsorted(key_hashes.to_numpy()))

    arc_sizes = dict(numbered_df.groupBy(find_arc("point")).count().collect())
    capacities = ring.capacities(sum(arc_sizes.values()))
    runs = _walk_ring(arc_sizes, [shard for _, shard in nodes], capacities)
    run_starts, shards, first_slots = np.array(list(runs), np.int64).reshape(-1, 3).T

    @F.arrow_udf("shard int, slot long")
    def get_shard_and_slot(positions: pa.Array) -> pa.Array:
        run = run_starts.searchsorted(positions.to_numpy(), "right") - 1
        slots = first_slots[run] + positions.to_numpy() - run_starts[run]
        return pa.StructArray.from_arrays(
            [shards[run].astype(np.int32), slots], ["shard", "slot"]
        )

    assigned_df = numbered_df.withColumn("place", get_shard_and_slot("position"))
    return unpack_rows(
        assigned_df, {"shard": F.col("place.shard"), "slot": F.col("place.slot")}
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Each file contains consecutive slots in order. No additional shuffle is needed.
    """
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _walk_ring(
    arc_sizes: Mapping[int, int], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start position, shard, first slot) for each run of keys assigned to the same shard.

    A run ends when its arc is exhausted or its shard is full, so the number of runs is bounded by
    the ring size regardless of the row count.
    """
    loads = [0] * len(capacities)
    position = 1
    for node, remaining in sorted(arc_sizes.items()):
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if run_length := min(remaining, capacities[shard] - loads[shard]):
                yield position, shard, loads[shard]
                loads[shard] += run_length
                position += run_length
                remaining -= run_length
            node += 1
