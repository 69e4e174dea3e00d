"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from peerbench.llm import queries
from peerbench.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    clashing_columns_preserved,
    make_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_components(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return label_connected_components(fingerprints, edges)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a B c",
        "a b c d e",
        "É é\xa0x\x1cy\x0bz Z İ",
        "a " * 9,
    ]
    texts.append(make_text(1, 70_000))
    actual = find_near_duplicate_groups(documents(spark, texts)).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        actual,
        enumerate(to_signed_int64(reference_fingerprint(text)) for text in texts),
    )


def test_sample_components_match_pairwise_comparison(spark, small):
    records = read_sample_rows(small, "documents", ["doc_id", "text"])
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in records}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_simhash_components(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_components(spark, small), expected)


@pytest.mark.parametrize(
    "distance, posting_size", [(0, 64), (1, 64), (4, 1024), (4, 3), (7, 20)]
)
def test_edges_yield_same_components_as_pairwise_hamming_distance(
    spark, as_if_large, distance, posting_size
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for i in range(700):
        # Flip only high bits in every other value to force collisions on the lowest segment.
        bits = rng.sample(range(30 * (i % 2), 64), rng.randint(1, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits))
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = rows(build_fingerprint_edges(fingerprints_df, distance, posting_size))
    assert label_connected_components(
        fingerprints, edges
    ) == reference_simhash_components(fingerprints, distance)


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    values = [to_signed_int64(1 << i | 1 << j) for i, j in combinations(range(64), 2)]
    edges = rows(
        build_fingerprint_edges(make_df(spark, zip(values), "fingerprint long"))
    )
    assert len(set(label_connected_components(values, edges).values())) == 1
    assert len(edges) < 20 * len(values)


def test_keeps_one_document_per_near_duplicate_group(spark, as_if_large):
    article = make_text(1, 3000)
    texts = [make_text(n, 30) for n in range(100, 300)] + [article] * 100
    texts += [f"{article} {suffix}" for suffix in ("Thanks", "The end")] + [
        article.upper()
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert_same_rows(deduplicated_df, enumerate(texts[:201]))
    assert "hashpartitioning(cast(key" not in get_final_plan(deduplicated_df)


def test_handles_edge_case_rows(spark):
    text_a, text_b, text_c = (make_text(seed, 40) for seed in range(3))
    edge_cases = [
        (1, None),
        (2, ""),
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (3, text_b),
        (None, text_c),
    ]
    docs = with_clashing_columns(
        make_df(spark, edge_cases, DOCUMENT_SCHEMA), "fingerprint", "component_id"
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_same_rows(
        groups, [(1, 1), (2, 1), (None, 3), (3, 3), (3, 3), (3, 3), (None, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(1, None), (3, text_a), (3, text_b), (None, text_c)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert deduplicated_df.columns == docs.columns and clashing_columns_preserved(
        deduplicated_df
    )
    assert rows(drop_near_duplicates(docs.limit(0))) == []
