"""Tests for the generic operators, checked against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerbench.operators import joins, quantiles, skew
from peerbench.operators.components import connected_components
from peerbench.operators.edits import find_single_edit_pairs, find_transposition_pairs
from peerbench.operators.ranking import number_rows, rank_fractions
from peerbench.operators.sampling import stratified_sample
from peerbench.scratch import checkpoint
from tests.support import assert_same_rows, get_final_plan, make_df, rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("task_limit", [7, 10**6])
@pytest.mark.parametrize("weight", [None, "copies"])
def test_exact_quantiles_match_numpy(spark, monkeypatch, task_limit, weight):
    monkeypatch.setattr(quantiles, "TASK_LIMIT", task_limit)
    monkeypatch.setattr(quantiles, "HISTOGRAM_CELLS", 16)
    rng = random.Random(2)
    groups = {
        "spread": [rng.random() for _ in range(1000)],
        "tied": [rng.choice([0.25, 0.5]) for _ in range(301)],
        "equal": [0.7] * 50,
        "huddled": [0.5 + step * 1e-15 for step in range(200)] + [-3.0, 1e6],
        "split": [0.0] * 20 + [1.0] * 20,
        "single": [0.3],
        None: [rng.gauss(0, 1) for _ in range(40)],
    }
    records = [
        (key, value, rng.randint(1, 4)) for key in groups for value in groups[key]
    ]
    expanded_values = defaultdict(list)
    for key, value, copies in records:
        expanded_values[key] += [value] * (copies if weight else 1)
    probs = {"lowest": 0.0, "p25": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}

    df = make_df(spark, records, "key string, value double, copies long")
    result_df = quantiles.exact_quantiles(df, ["key"], "value", probs, "n", weight)
    assert {key: stats for key, *stats in rows(result_df)} == {
        key: pytest.approx(
            [*np.quantile(values, [*probs.values()]), len(values)], 1e-15, 1e-15
        )
        for key, values in expanded_values.items()
    }


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_follow_sort_order_across_partitions(spark, set_conf, size):
    set_conf(NO_COALESCE_SETTINGS)
    records = [(min(i % 9, 3), f"{i:05d}") for i in range(size)]
    df = make_df(spark, records, "grade int, name string").repartition(5)
    sorted_records = sorted(records, key=lambda record: (-record[0], record[1]))
    assert rows(number_rows(df, F.desc("grade"), "name")) == [
        (position, *record) for position, record in enumerate(sorted_records, start=1)
    ]


def test_rank_fractions_counts_lower_and_higher_values(spark):
    rng = random.Random(3)
    choices = [0.0, 1.0, 0.1 + 0.2, 0.3, 0.30000001, 0.29999999, 0.30002]
    records = [(rng.choice(["a", None]), rng.choice(choices)) for _ in range(200)]

    def count_peers(key, fraction):
        diffs = [other - fraction for group, other in records if group == key]
        return len(diffs), sum(d < -1e-10 for d in diffs), sum(d > 1e-10 for d in diffs)

    ranked_df = rank_fractions(
        make_df(spark, records, "key string, share double"), ["key"], "share"
    )
    assert_same_rows(
        ranked_df, [(*record, *count_peers(*record)) for record in records]
    )


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 500)),
        *((999, leaf) for leaf in range(600, 900)),
        *((rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)),
        (5000, 5000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        make_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    roots = [(node, min(members)) for node, members in component_by_node.items()]
    assert_same_rows(result_df, [(node, root) for node, root in roots if node != root])


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(100_000).select("id", (F.col("id") + 1).alias("next"))
    result_df = connected_components(edges_df, "id", "next")
    assert rows(result_df.groupBy("root").count()) == [(0, 100_000)]


def test_single_edit_search_compares_long_strings_in_full(spark):
    base = "ab" * 10_000
    variants = [base + "c", base[:9000] + base[9001:], "c" + base[1:]]
    right_df = make_df(
        spark, zip([*variants, base, "c" + base[1:-1] + "c"]), "theirs string"
    )
    result_df = find_single_edit_pairs(
        make_df(spark, [(base,)], "ours string"), right_df
    )
    assert_same_rows(result_df, [(base, text) for text in variants])


@pytest.mark.parametrize("max_gaps", [2, 128])
def test_single_edit_and_transposition_pairs_match_brute_force(
    spark, monkeypatch, max_gaps
):
    monkeypatch.setattr("peerbench.operators.edits.MAX_GAPS", max_gaps)
    alphabet = "ab😀"
    words = [
        "".join(word)
        for length in range(5)
        for word in product(alphabet, repeat=length)
    ]

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        variants = {
            prefix + char + suffix[num_deleted:]
            for (prefix, suffix), char, num_deleted in product(
                splits, ["", *alphabet], (0, 1)
            )
        }
        return variants - {word}

    words_df = make_df(spark, [(word,) for word in [*words, None]], "ours string")
    assert_same_rows(
        find_single_edit_pairs(words_df, words_df.toDF("theirs")),
        [
            (word, other)
            for word in words
            for other in generate_edits(word).intersection(words)
        ],
    )
    transpositions = [
        (word, word[:i] + word[i + 1] + word[i] + word[i + 2 :])
        for word in words
        for i in range(len(word) - 1)
        if word[i] != word[i + 1]
    ]
    assert_same_rows(find_transposition_pairs(words_df, "theirs"), transpositions)


def draw(spark, records, size):
    df = make_df(spark, records, "stratum int, name string, copies long")
    return set(rows(stratified_sample(df, "stratum", ["name"], "copies", size, seed=0)))


def test_stratified_sample_keeps_small_strata_and_handles_large_weights(spark):
    sample = draw(
        spark, [(1, "a", 2), (1, None, 1), (2, "b", 10**12), (2, "c", 1)], size=4
    )
    assert Counter(record[:2] for record in sample if record[0] == 2) == {(2, "b"): 4}
    assert Counter(record[1] for record in sample if record[0] == 1) == {
        "a": 2,
        None: 1,
    }


def test_stratified_sample_is_uniform_over_copies(spark):
    strata = range(3000)
    copies = {"single": 1, "triple": 3, "many": 6}
    records = [(s, f"{kind} {s}", n) for s in strata for kind, n in copies.items()]
    sample = draw(spark, records, size=4)
    counts = Counter(name.split()[0] for _, name, _ in sample)
    assert {
        kind: counts[kind] / n / len(strata) for kind, n in copies.items()
    } == pytest.approx(dict.fromkeys(copies, 0.4), abs=0.03)
    assert draw(spark, records[::-1], size=4) == sample


@pytest.mark.parametrize("inline_limit", [2, 100])
def test_cross_join_values_returns_cartesian_product(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(joins, "INLINE_LIMIT", inline_limit)
    names = ["x", "x", None]
    values = [*"abcdefg", None]
    joined_df = joins.cross_join_values(
        make_df(spark, zip(names), "name string"),
        make_df(spark, zip(values), "value string"),
    )
    assert_same_rows(joined_df, product(names, values))


@pytest.mark.parametrize(
    ("width", "join"), [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_limit(
    spark, set_conf, monkeypatch, width, join
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 400)
    lookup_df = checkpoint(
        make_df(spark, [(1, ["x" * width])], "id long, notes array<string>")
    )
    joined_df = joins.lookup(
        spark.range(9), joins.broadcast_if_small(lookup_df), ["id"]
    )
    assert join in get_final_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, set_conf, monkeypatch, how):
    monkeypatch.setattr(skew, "MIN_ROWS", 1)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = ["hot", "hot", None, "unknown"] * 50 + ["cold", "", "rare"]
    left_df = make_df(
        spark, zip(keys, range(len(keys))), "key string, number int"
    ).repartition(6)
    lookup_keys = ["hot", "hot", None, "cold", "unused"]
    right_df = make_df(
        spark, zip(lookup_keys, range(len(lookup_keys))), "key string, value int"
    )
    salted_df = joins.lookup(left_df, right_df, ["key"], how, skew.HotKeys(left_df))
    assert "_salt" in get_final_plan(salted_df)
    assert_same_rows(salted_df, joins.lookup(left_df, right_df, ["key"], how))


def test_null_key_is_orphan_with_zero_links(spark):
    keys_df = make_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = make_df(spark, [("a",), (None,)], "key string")
    flagged_df = joins.flag_orphans(keys_df, lookup_df, "key", "is_orphan")
    assert_same_rows(
        joins.attach_link_counts(
            flagged_df, lookup_df.union(lookup_df), "key", "links"
        ),
        [("a", False, 2), ("b", True, 0), (None, True, 0)],
    )
