"""Test consistent hashing with bounded loads against a sequential reference implementation."""

from bisect import bisect_left
from collections import Counter
from itertools import count

import pytest
import xxhash

from peerbench.definitions import load_sql_definition
from peerbench.llm import queries
from peerbench.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    clashing_columns_preserved,
    make_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, rows, run_sql


def reference_shard_assignments(keys, ring):
    def hash_key(key):
        return int.from_bytes(
            xxhash.xxh64_digest(key.to_bytes(8, "little"), 42), signed=True
        )

    nodes = ring.nodes()
    capacities = ring.capacities(len(keys))
    loads = Counter()
    for key in sorted(keys, key=hash_key):
        candidates = (
            nodes[i % len(nodes)][1]
            for i in count(bisect_left(nodes, (hash_key(key),)))
        )
        shard = next(shard for shard in candidates if loads[shard] < capacities[shard])
        yield key, shard, loads[shard]
        loads[shard] += 1


def assert_balanced_without_gaps(sharded_df, n_shards):
    assignments = rows(sharded_df.select("shard", "slot"))
    loads = Counter(shard for shard, _ in assignments)
    assert max(loads.values()) - min(loads[shard] for shard in range(n_shards)) <= 1
    assert sorted(assignments) == [
        (n, slot) for n in range(n_shards) for slot in range(loads[n])
    ]


@pytest.mark.parametrize(
    "ring", [HashRing(40), HashRing(7, 1), HashRing(9, 4, slack=0.1), HashRing(1)]
)
def test_shard_assignments_match_reference_implementation(spark, as_if_large, ring):
    keys = spark.range(3001, numPartitions=5)
    assert_same_rows(
        assign_shards(keys, ring, "id"), reference_shard_assignments(range(3001), ring)
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    before, after = (
        set(
            rows(
                assign_shards(spark.range(40_000), HashRing(n_shards), "id").select(
                    "id", "shard"
                )
            )
        )
        for n_shards in (40, 41)
    )
    assert len(after - before) < 0.08 * 40_000


def test_assignments_are_balanced_and_deterministic_with_a_skewed_key(
    spark, as_if_large
):
    skewed_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "id % 2 AS extra"
    )
    sharded_df = assign_shards(skewed_df, HashRing(10))
    assert_balanced_without_gaps(sharded_df, 10)
    assert_same_rows(assign_shards(skewed_df.repartition(3), HashRing(10)), sharded_df)


def test_handles_edge_case_rows(spark):
    edge_cases = [(1, None), (1, None), (None, ""), (2, make_text(1, 100_000))]
    docs = with_clashing_columns(
        make_df(spark, edge_cases, DOCUMENT_SCHEMA), "shard", "position"
    )
    sharded_df = assign_shards(docs, HashRing(40))
    assert_same_rows(sharded_df.select("doc_id", "text"), edge_cases)
    assert_balanced_without_gaps(sharded_df, 40)
    assert clashing_columns_preserved(sharded_df)
    assert rows(assign_shards(docs.limit(0), HashRing(40))) == []


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [make_text(n, 5) for n in range(50)]), HashRing(4)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(reloaded_df.select(sharded_df.columns), sharded_df)


def test_sample_manifest_is_balanced_and_matches_reference_sizes(spark, small):
    manifest = queries.shard_manifest(spark, small)
    assert_balanced_without_gaps(manifest, 40)
    expected = run_sql(load_sql_definition("stored_sizes"), small)
    assert_same_rows(manifest.select("doc_id", "size"), expected)
