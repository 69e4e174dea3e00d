"""Near-duplicate detection using SimHash and a segment index with single-bit wildcards.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. Each segment is therefore indexed as is and once per bit with
that bit wildcarded, and an equi-join on these variants finds all candidate pairs. Fewer, longer
segments produce far fewer false positives than the `d + 1` segments exact matching would need.

To limit shuffle volume, exact duplicates collapse to one fingerprint, fingerprints that share a
segment are grouped into bounded posting lists, and each task emits only the edges needed to
preserve connectivity.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.llm.columns import (
    document_key,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from peerbench.operators.components import connected_components
from peerbench.operators.frames import explode_records
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys
from peerbench.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
POSTING_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_EDGES_PER_BATCH = 500_000
# Posting lists that form at most this many pairs are compared in the join itself, which is cheaper
# than serializing them to Python. This filters out nearly all false-positive candidates.
_PAIRS_TESTED_IN_JOIN = 256


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text: the bits set in over half its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Each shingle is joined with
    spaces and hashed with XXH64; repeated shingles count each time. A text with fewer than
    `shingle_words` words forms one shingle. Null or blank text yields 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprint_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. The fingerprint
    of null and blank texts gets no special treatment. Duplicate rows are preserved. A row with a
    null id is still grouped by its text, and `component_id` is null only if all ids in the group
    are null. Empty input gives empty output, and other columns are ignored.
    """
    hashed_df = materialize(
        docs_df.select(
            F.col(id_column).alias("id"),
            simhash(F.col(text_column), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_distance), "one", "other"
    )
    components_df = distinct_df.join(
        roots_df, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    min_ids_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = lookup(components_df, min_ids_df, ["root"], "inner", HotKeys(roots_df))
    return lookup(
        hashed_df, groups_df, ["fingerprint"], "inner", HotKeys(hashed_df)
    ).select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the minimum id is kept (nulls last). Ties are broken by row content.
    """
    keyed_df = pack_rows(docs_df, key=document_key(id_column, text_column))
    texts_df = keyed_df.select("key", F.col("row")[text_column].alias("text"))
    groups_df = find_near_duplicate_groups(texts_df, max_distance, shingle_words, "key")
    canonical_keys_df = groups_df.filter("key = component_id").select("key").distinct()
    return unpack_rows(deduplicate_by_key(keyed_df).join(canonical_keys_df, "key"))


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    posting_size: int = POSTING_SIZE,
) -> DataFrame:
    """Build (`one`, `other`) edges with the same connectivity as all pairs within `max_distance`.

    `fingerprints_df` must be unique on `fingerprint`. It is read twice and should be materialized.
    A segment value shared by more than `posting_size` fingerprints is split into slices. Each pair
    of slices has its own join key, so no pair is missed and each key has at most one row per side.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"The distance must lie from 0 to {_FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    bounds = list(
        pairwise(_FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1))
    )
    segments_df = fingerprints_df.select(
        "fingerprint",
        explode_records(
            {"segment": i, "value": _extract_bits(F.col("fingerprint"), start, end)}
            for i, (start, end) in enumerate(bounds)
        ),
    )
    hot_segments_df = checkpoint_lookup(
        segments_df.groupBy("value", "segment")
        .agg(F.ceil(F.count("*") / posting_size).alias("slices"))
        .filter("slices > 1")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    postings_df = materialize(
        lookup(
            segments_df, hot_segments_df, ["value", "segment"], hot=HotKeys(segments_df)
        )
        .groupBy(
            "segment",
            "value",
            F.pmod(F.xxhash64("fingerprint"), num_slices).alias("slice"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    # A wildcard is a single-bit mask, or 0 for an exact match on the segment.
    width = F.lit([end - start for start, end in bounds])[F.col("segment")]
    masks = F.expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), bit -> shiftleft(1L, bit))"
    )
    wildcards = F.array_prepend(F.slice(masks, 1, width), 0)
    variants_df = postings_df.withColumn("wildcard", F.explode(wildcards))
    value = F.col("value")
    wildcard = F.col("wildcard")

    def build_join_side(
        side: str, other_side: str, masked_bit: Column | int
    ) -> DataFrame:
        side_df = variants_df.filter(value.bitwiseAND(wildcard) == masked_bit).select(
            "segment",
            "wildcard",
            value.bitwiseOR(wildcard).alias("variant"),
            value.bitwiseXOR(wildcard).alias("partner"),
            F.col("slice").alias(f"{side}_slice"),
            F.col("members").alias(side),
        )
        partner_slices_df = hot_segments_df.withColumnRenamed("value", "partner")
        return (
            lookup(side_df, partner_slices_df, ["partner", "segment"])
            .withColumn(
                f"{other_side}_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
            )
            .drop("partner", "slices")
        )

    def has_near_duplicate(fingerprint: Column) -> Column:
        return F.exists(
            "high",
            lambda other: F.bit_count(fingerprint.bitwiseXOR(other)).between(
                1, max_distance
            ),
        )

    exceeds_pair_limit = (
        F.size("low").cast("long") * F.size("high") > _PAIRS_TESTED_IN_JOIN
    )
    join_keys = ["variant", "wildcard", "segment", "low_slice", "high_slice"]
    candidates_df = (
        build_join_side("low", "high", 0)
        .join(build_join_side("high", "low", wildcard), join_keys)
        .filter((wildcard != 0) | (F.col("low_slice") <= F.col("high_slice")))
        .filter(exceeds_pair_limit | F.exists("low", has_near_duplicate))
    )
    return candidates_df.select("low", "high").mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "one long, other long",
    )


def _extract_bits(value: Column, start: int, end: int) -> Column:
    return F.shiftrightunsigned(
        F.shiftleft(value, _FINGERPRINT_BITS - end), _FINGERPRINT_BITS - end + start
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only handle ASCII letters and whitespace.
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare joined posting lists and reduce pairs within `max_distance` to a spanning forest."""
    edges, buffer_size = [], 0
    for batch in batches:
        for postings in zip(batch["low"], batch["high"]):
            low, high = (posting.values.to_numpy() for posting in postings)
            distances = np.bitwise_count((low[:, None] ^ high).view(np.uint64))
            low_indices, high_indices = np.nonzero(distances <= max_distance)
            edges.append(np.stack([low[low_indices], high[high_indices]]))
            buffer_size += len(low_indices) + 1
            if buffer_size >= _EDGES_PER_BATCH:
                yield _build_spanning_forest(np.hstack(edges))
                edges, buffer_size = [], 0
    if edges:
        yield _build_spanning_forest(np.hstack(edges))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Given a (2, n) edge array, link each non-root node to the minimum node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        {"one": nodes[is_non_root], "other": nodes[parent][is_non_root]}
    )
