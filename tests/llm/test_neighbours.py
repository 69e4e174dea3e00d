"""Test collision-counting nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from peerbench.llm import queries
from peerbench.llm.neighbours import (
    CollisionIndex,
    TopKResults,
    SearchSettings,
    find_nearest_neighbours,
)
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import make_df, rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.argsort(-scores, kind="stable") if i != query_id][:k]
        yield from ((query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1))


def recall(actual, vectors, k):
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(vectors, range(0, len(vectors), 20), k)
    }
    assert len(actual) == len(expected)
    assert all(
        math.isclose(score, vectors[i] @ vectors[j]) for i, _, j, score in actual
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    return len(expected & {(row[0], row[2]) for row in actual}) / len(expected)


def search(spark, vectors, k, **settings):
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    return rows(
        find_nearest_neighbours(
            vectors_df, queries_df, k, settings=SearchSettings(**settings)
        )
    )


def test_recall_on_sample_embeddings(spark, small):
    records = sorted(read_sample_rows(small, "embeddings", ["vec_id", "embedding"]))
    vectors = np.array([vector for _, vector in records])
    assert recall(rows(queries.embedding_neighbours(spark, small)), vectors, 20) >= 0.97


@pytest.mark.parametrize("dimension", [1, 3, 48, 300])
def test_recall_with_unequal_norms_across_shards_and_blocks(spark, dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_normal((1500, dimension)) * rng.lognormal(0, 1, (1500, 1))
    actual = search(spark, vectors, 10, shard_rows=400, block_queries=30)
    assert recall(actual, vectors, 10) >= 0.95


def test_verifies_only_a_small_fraction_of_vectors():
    vectors = np.random.default_rng(0).standard_normal((4000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), vectors, SearchSettings())
    results = [TopKResults(query_id, vectors[query_id], 10) for query_id in range(50)]
    for top_k in results:
        index.search(top_k)
    assert np.mean([top_k.verified for top_k in results]) < 0.15 * len(vectors)


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    vectors = np.random.default_rng(0).standard_normal((900, 16))
    vectors[::3] = 2 * vectors[0]
    actual = [
        row for row in search(spark, vectors, 5, shard_rows=250) if row[0] % 3 == 0
    ]
    expected = brute_force_neighbours(vectors, range(0, 900, 60), 5)
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    records = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [0.5, 1.0]),
        (3, [0.5, 1.0]),
        (3, [0.2, 0.0]),
    ]
    records += [
        (None, [9.0, 9.0]),
        (4, [5.0, 5.0, 5.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, records, VECTOR_SCHEMA), "score", "shard", "vector"
    )
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    assert sorted(rows(find_nearest_neighbours(vectors_df, queries_df))) == [
        (1, 1, 3, 0.5),
        (1, 2, 2, -3.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
