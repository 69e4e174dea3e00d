"""Cluster learners by their per-domain strengths and weaknesses to plan group support."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import explode_records
from peerbench.operators.ranking import number_rows
from peerbench.plans.mart import is_peer
from peerbench.plans.model import Model
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.scratch import checkpoint
from peerbench.sources.store import Store, Version

MEMBERS_TABLE = "learner_segments"
CENTROIDS_TABLE = "segment_centres"


def publish_segments(model: Model, store: Store, segments: int = 4) -> Version:
    """Publish each learner's segment, and each segment's size and per-domain centroid."""
    vectors = build_gap_vectors(model.scored_pairs, model.rules)
    members, centroids = segment_learners(vectors, model.rules.domains, segments)
    return store.publish({MEMBERS_TABLE: members, CENTROIDS_TABLE: centroids})


def build_gap_vectors(
    scored_pairs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each learner's `gaps` over the canonical domains, using 0 for insufficient data."""
    domain = F.col("competency_domain")
    gap = F.col("gap_from_cohort_median_pct")
    gaps = [F.sum(F.when(domain == name, gap).otherwise(0.0)) for name in rules.domains]
    return (
        scored_pairs.filter(is_peer(rules) & domain.isin(*rules.domains))
        .groupBy("learner_id")
        .agg(
            F.count("*").cast("int").alias("compared_domains"),
            F.array(*gaps).alias("gaps"),
        )
    )


def segment_learners(
    vectors: DataFrame, domains: tuple[str, ...], segments: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the output of `build_gap_vectors`, numbering segments by descending size.

    Returns:
        The learners with their `segment` and `distance` from its centroid, and one row per
        segment and domain with the segment's `learner_count` and `centre_gap`.
    """
    clustered = _assign_clusters(checkpoint(vectors), segments, seed)
    dimensions = range(len(domains))
    centroid = F.array(*(F.avg(F.col("gaps")[dim]) for dim in dimensions))
    clusters = clustered.groupBy("cluster").agg(
        F.count("*").alias("learner_count"),
        F.min("learner_id").alias("first_member"),
        centroid.alias("centre"),
    )
    ranked_clusters = number_rows(
        clusters, F.desc("learner_count"), "first_member"
    ).withColumn("segment", F.col("position").cast("int"))

    squared_diffs = (
        (F.col("gaps")[dim] - F.col("centre")[dim]) ** 2 for dim in dimensions
    )
    # Safe to broadcast: there is only one row per segment.
    members = clustered.join(F.broadcast(ranked_clusters), "cluster").select(
        "learner_id",
        "compared_domains",
        "segment",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )
    centroid_by_domain = explode_records(
        {"competency_domain": name, "centre_gap": F.col("centre")[dim]}
        for dim, name in enumerate(domains)
    )
    return members, ranked_clusters.select(
        "segment", "learner_count", centroid_by_domain
    )


def _assign_clusters(vectors: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add a `cluster` column with `segments` clusters, capped at the number of distinct vectors."""
    # `KMeans` fails if initialized with fewer than k distinct points. Cap k at the distinct count
    # and run k initialization steps, each of which almost certainly finds a new point.
    k = vectors.select("gaps").distinct().limit(segments).count()
    if k < 2:
        return vectors.withColumn("cluster", F.lit(0))
    points = vectors.withColumn("features", array_to_vector("gaps"))
    kmeans = KMeans(
        k=k, initSteps=k, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster"
    )
    model = kmeans.fit(points)
    clustered = model.transform(points).drop("features")

    # k-means can leave clusters empty. Fill each from a cluster with multiple distinct vectors.
    for empty_id in (
        index for index, size in enumerate(model.summary.clusterSizes) if not size
    ):
        splittable_clusters = (
            clustered.groupBy("cluster")
            .agg(F.min("gaps").alias("low"), F.max("gaps").alias("high"))
            .filter("low != high")
        )
        outlier = splittable_clusters.agg(F.max("high")).first()[0]
        reassigned = F.when(F.col("gaps") == F.lit(outlier), empty_id).otherwise(
            F.col("cluster")
        )
        clustered = clustered.withColumn("cluster", reassigned)
    return clustered
