"""Test scaled MinHash sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from peerbench.llm import fingerprints as sketches
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    clashing_columns_preserved,
    make_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, rows


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def compare_sketches(spark, left, right, sketch_op, scale=sketches.SCALE):
    df = make_df(spark, [(left, right)], "one string, other string")
    return df.select(
        sketch_op(*(sketches.sketch(df[c], scale) for c in df.columns))
    ).first()[0]


def test_similarity_metrics_are_exact_at_scale_one(spark):
    left = f"{make_text(1, 60)} {make_text(2, 40)}"
    right = f"{make_text(2, 40)} {make_text(3, 200)}"
    overlap = len(shingles(left) & shingles(right))
    union_size = len(shingles(left) | shingles(right))
    assert (
        compare_sketches(spark, left, right, sketches.resemblance, 1)
        == overlap / union_size
    )
    assert compare_sketches(
        spark, left, right, sketches.containment, 1
    ) == overlap / len(shingles(left))


def test_sketch_contains_every_hash_below_threshold(spark):
    text = F.col("text")
    full, scaled, downsampled = (
        documents(spark, [make_text(1, 4000)])
        .select(
            sketches.sketch(text, 1),
            sketches.sketch(text, 16),
            sketches.downsample_sketch(sketches.sketch(text, 4), 16),
        )
        .first()
    )
    assert scaled == downsampled == [value for value in full if value < 2**63 / 16]
    assert len(scaled) == pytest.approx(4000 / 16, rel=0.2)


def test_containment_detects_passage_at_end_of_long_text(spark):
    passage = make_text(1, 400)
    long_text = f"{make_text(2, 150_000)} {passage}"
    assert compare_sketches(spark, passage, long_text, sketches.containment) == 1
    assert compare_sketches(spark, passage, long_text, sketches.resemblance) < 0.01
    partial_containment = compare_sketches(
        spark, f"{passage} {make_text(3, 400)}", long_text, sketches.containment
    )
    assert partial_containment == pytest.approx(0.5, abs=0.12)


def test_merge_returns_union_of_sketches(spark):
    left, right = make_text(1, 300), make_text(2, 300)
    merged = compare_sketches(spark, left, right, sketches.merge)
    sketched = sketches.fingerprint_documents(documents(spark, [left, right, left]))
    assert merged == sorted(
        value for (value,) in rows(sketches.merge_group_sketches(sketched))
    )


def test_computes_corpus_containment(spark, as_if_large):
    corpus_docs = documents(spark, [make_text(1, 54), make_text(2, 50)])
    corpus_sketches = sketches.fingerprint_documents(corpus_docs, scale=1)
    texts = [
        make_text(1, 54),
        f"{make_text(1, 54)} {make_text(9, 50)}",
        make_text(8, 54),
        None,
    ]
    query_sketches = sketches.fingerprint_documents(documents(spark, texts), scale=1)
    assert_same_rows(
        sketches.compute_corpus_containment(
            query_sketches, sketches.merge_group_sketches(corpus_sketches)
        ),
        [(0, 50, 50, 1.0), (1, 100, 50, 0.5), (2, 50, 0, 0.0), (3, 0, 0, None)],
    )


def test_resemblance_falls_back_to_text_equality_for_empty_sketches(spark):
    pairs = make_df(
        spark, [("yes", "yes"), ("yes", "no"), ("", "no")], "one string, other string"
    )
    left, right = (sketches.sketch(pairs[name], 2**40) for name in pairs.columns)
    similarity = sketches.resemblance(left, right, pairs.one == pairs.other)
    assert rows(pairs.select(F.size(left) + F.size(right), similarity)) == [
        (0, 1),
        (0, 0),
        (0, 0),
    ]


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "Two  Words"),
        *[(5, "two\twords")] * 2,
    ]
    docs = with_clashing_columns(make_df(spark, edge_cases, DOCUMENT_SCHEMA), "sketch")
    sketched = sketches.fingerprint_documents(docs, scale=1)
    hex_strings = [
        text for (text,) in rows(sketched.select(sketches.to_hex(F.col("sketch"))))
    ]
    assert (
        hex_strings == ["", "", ""] + [hex_strings[-1]] * 3
        and len(hex_strings[-1]) == 16
    )
    assert clashing_columns_preserved(sketched)
    assert sketches.fingerprint_documents(docs.limit(0)).isEmpty()
    assert compare_sketches(spark, None, "", sketches.resemblance) == 1
    assert compare_sketches(spark, None, make_text(1, 200), sketches.resemblance) == 0
    assert (
        compare_sketches(spark, None, make_text(1, 200), sketches.containment) is None
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    plan = get_final_plan(sketches.fingerprint_documents(docs))
    assert "Python" not in plan and "Exchange" not in plan
