"""Approximate maximum inner product search using LSH collision counting.

The index follows Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Each random
projection is stored as a sorted array. A vector collides with a query when it falls in a window
around the query's projection, and is scored exactly once it reaches the collision threshold.
Widening the windows replaces rehashing at a larger radius ("virtual rehashing").

Vectors are hash-partitioned by id into bounded-size shards, and queries likewise into blocks, so
duplicate vectors do not cause skew. Each task indexes one shard and searches it for one block.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Window half-width, in radii. At this width, collision probability barely depends on the dimension.
_HALF_WINDOW = 1.6
# Vectors per index segment, sized so that its arrays fit in a CPU core's cache.
_SEGMENT_ROWS = 4096
# Windows cover whole pages of an array, so a vector's position can be stored in one byte.
_PAGES = 255


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters. Radii are distances between unit vectors, from 0 to 2."""

    projections: int = 192
    # Probability of missing a neighbour exactly at the search radius; it is lower for closer ones.
    miss_rate: float = 0.05
    first_radius: float = 0.7
    radius_growth: float = 1.3
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if self.first_radius <= 0 or self.radius_growth <= 1:
            raise ValueError("The radius must start above 0 and grow")

    @property
    def collision_threshold(self) -> int:
        """The collision count a vector in the radius reaches with probability 1 - `miss_rate`."""
        collision_prob = 2 * NormalDist().cdf(_HALF_WINDOW) - 1
        expected_count = self.projections * collision_prob
        count_dist = NormalDist(
            expected_count, math.sqrt(expected_count * (1 - collision_prob))
        )
        return math.floor(count_dist.inv_cdf(self.miss_rate))

    def directions(self, dimension: int) -> np.ndarray:
        """Generate random directions in orthogonal sets to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        set_size = min(dimension, self.projections)
        orthogonal_sets = [
            np.linalg.qr(rng.standard_normal((dimension, set_size)))[0].T
            for _ in range(math.ceil(self.projections / set_size))
        ]
        return np.vstack(orthogonal_sets)[: self.projections] * math.sqrt(dimension)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, one-based `rank`, id and exact `score`.

    Both inputs need an integer id and a numeric array; other columns are ignored. Scores are
    double-precision inner products, with ties broken by the smaller id. A query's candidates are
    all vectors with the same dimension and a different id; if fewer than `k`, all are returned.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate ids keep the vector that sorts last. Empty input gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors, valid_queries = (
        _prepare_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    n_shards = max(1, math.ceil(vectors.count() / settings.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")

    def replicate_to_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_for_search(df: DataFrame, shard: Column, block: Column):
        bucketed = df.select("*", shard.alias("shard"), block.alias("block"))
        return bucketed.withColumn("length", F.size("vector")).groupBy(
            "shard", "block", "length"
        )

    shard_results = (
        group_for_search(
            valid_vectors, hash_to_bucket(n_shards), replicate_to_buckets(n_blocks)
        )
        .cogroup(
            group_for_search(
                valid_queries, replicate_to_buckets(n_shards), hash_to_bucket(n_blocks)
            )
        )
        .applyInArrow(
            lambda shard, query_block: _search_shard(shard, query_block, k, settings),
            "query_id long, id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = shard_results.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    valid_vectors = vectors.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy("id").agg(F.max("vector").alias("vector"))


class TopKResults:
    """The running top-k verified candidates for one query."""

    def __init__(self, query_id: int, query: np.ndarray, k: int):
        self.query_id = query_id
        self.query = query
        self.k = k
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.verified = 0

    @property
    def score_to_beat(self) -> float:
        """The k-th best score, or negative infinity if there are fewer than k results."""
        return self.scores[-1] if len(self.scores) == self.k else -math.inf

    def verify(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates exactly and update the top k."""
        self.verified += len(ids)
        # Unlike a matrix product, this sums every row in the same order, so duplicates tie exactly.
        scores = (vectors * self.query).sum(axis=1)
        is_eligible = (scores >= self.score_to_beat) & (ids != self.query_id)
        if is_eligible.any():
            ids = np.append(self.ids, ids[is_eligible])
            scores = np.append(self.scores, scores[is_eligible])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]


class CollisionIndex:
    """An LSH index over the sorted projections of a few thousand vectors.

    Vectors are scaled by the largest norm and augmented with one component that makes them unit
    length. A larger inner product with a query then corresponds to a smaller distance from it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._threshold = settings.collision_threshold
        norms = np.linalg.norm(vectors, axis=1)
        self._largest_norm = norms.max()
        extra_component = np.sqrt(1 - (norms / self._largest_norm) ** 2)
        unit_vectors = np.column_stack([vectors / self._largest_norm, extra_component])

        self._directions = settings.directions(unit_vectors.shape[1])
        projected = self._directions @ unit_vectors.T
        order = projected.argsort(axis=1)
        page_size = math.ceil(len(ids) / _PAGES)
        self._pages = (order.argsort(axis=1) // page_size).astype(np.uint8)
        self._scratch = np.empty_like(self._pages)
        page_minima = np.take_along_axis(projected, order[:, ::page_size], axis=1)
        # Shift the arrays into disjoint ranges and concatenate, so one binary search covers all.
        projection_indices = np.arange(settings.projections)
        self._starts = projection_indices * page_minima.shape[1]
        self._shifts = (
            projection_indices
            * 2
            * (math.sqrt(unit_vectors.shape[1]) + 2 * _HALF_WINDOW)
        )
        self._page_lows = (page_minima + self._shifts[:, None]).ravel()

    def search(self, top_k: TopKResults) -> None:
        """Update `top_k`, expanding the radius until it covers every vector that could qualify."""
        query_norm = np.linalg.norm(top_k.query)
        centres = self._directions[:, :-1] @ (top_k.query / query_norm) + self._shifts
        unverified = np.ones(len(self._ids), bool)

        def get_required_radius() -> float:
            cosine = top_k.score_to_beat / (query_norm * self._largest_norm)
            # The lower bound keeps identical vectors inside the windows despite rounding error.
            return math.sqrt(max(2 - 2 * cosine, 1e-12))

        radius = 0.0
        next_radius = (
            self._settings.first_radius
            if math.isinf(get_required_radius())
            else math.inf
        )
        while radius < get_required_radius() and unverified.any():
            radius = min(next_radius, get_required_radius())
            next_radius = radius * self._settings.radius_growth
            candidates = np.flatnonzero(
                unverified & self._collide_often(centres, radius)
            )
            unverified[candidates] = False
            top_k.verify(self._ids[candidates], self._vectors[candidates])

    def _collide_often(self, centres: np.ndarray, radius: float) -> np.ndarray:
        if radius >= 2:
            return np.ones(len(self._ids), bool)
        insertion_point, end_page = (
            self._page_lows.searchsorted(centres + sign * _HALF_WINDOW * radius)
            - self._starts
            for sign in (-1, 1)
        )
        start_page = np.maximum(insertion_point - 1, 0)
        # Page numbers are unsigned, so pages before the window wrap around to large offsets.
        in_window = np.subtract(
            self._pages, start_page.astype(np.uint8)[:, None], out=self._scratch
        )
        np.less(
            in_window,
            (end_page - start_page).astype(np.uint8)[:, None],
            out=in_window.view(bool),
        )
        return (
            in_window.sum(axis=0, dtype=np.min_scalar_type(len(centres)))
            >= self._threshold
        )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    if not (shard.num_rows and query_block.num_rows):
        empty_ids = np.empty(0, np.int64)
        return pa.table({"query_id": empty_ids, "id": empty_ids, "score": np.empty(0)})

    ids, vectors = _to_numpy_arrays(shard)
    results = [
        TopKResults(query_id, query, k)
        for query_id, query in zip(*_to_numpy_arrays(query_block))
    ]
    # Search high-norm vectors first: they raise the k-th best score, narrowing all later windows.
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    for segment in np.array_split(order, math.ceil(len(order) / _SEGMENT_ROWS)):
        index = CollisionIndex(ids[segment], vectors[segment], settings)
        for top_k in results:
            index.search(top_k)
    return pa.table(
        {
            "query_id": np.repeat(
                query_block["id"].to_numpy(), [len(top_k.ids) for top_k in results]
            ),
            "id": np.concatenate([top_k.ids for top_k in results]),
            "score": np.concatenate([top_k.scores for top_k in results]),
        }
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return table["id"].to_numpy(), components.reshape(table.num_rows, -1)
