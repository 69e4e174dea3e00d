"""Test the hash-prefix join against brute-force URL rule matching. All URLs are synthetic."""

import random
import re

import pytest

from peerbench.definitions import load_sql_definition
from peerbench.llm import queries, recipe
from peerbench.llm.url_filter import classify_urls, build_rule_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, make_df, rows, run_sql

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "rule string, verdict string"


def reference_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [(0, 0, "allow", None)]
    for rule, verdict in rules:
        rule_host, rule_path = re.match("([^/]*)(.*)", rule).groups()
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path):
            matches.append((len(rule), len(rule_host), verdict, rule))
    *_, verdict, rule = max(matches)
    return host, path, rule, verdict


def test_urls_match_hand_computed_verdicts(spark):
    cases = {
        "https://M.Example.NET/en/1?x#y": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.org?to=http://b.net/": ("a.org", "", None, "allow"),
        "http://É.Org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(
        make_df(spark, enumerate(cases), PAGE_SCHEMA),
        build_rule_table(spark, recipe.URL_RULES),
    )
    assert_same_rows(
        result,
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_verdicts_match_reference_with_prefix_collisions_and_shuffle_joins(
    spark, as_if_large
):
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "net"], k=rng.randint(1, 4)))
        return host + ("/" + "".join(rng.choices("xy/", k=6)))[: rng.randint(0, 7)]

    rules = [(make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(600)]
    urls = [f"https://{make_host_and_path()}" for _ in range(800)] + [
        "https://a.net/x"
    ] * 400
    pages = make_df(spark, enumerate(urls), PAGE_SCHEMA)
    result = classify_urls(pages, make_df(spark, rules, RULE_SCHEMA), prefix_bytes=1)
    assert_same_rows(
        result, [(n, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)]
    )


def test_handles_edge_case_rows(spark):
    long_url = "http://" + "a." * 50_000 + "net" + "/b" * 50_000
    edge_cases = [
        (1, long_url),
        (None, "http://a.net/"),
        *[(2, "http://a.net/")] * 2,
        (2, None),
    ]
    pages = with_clashing_columns(
        make_df(spark, edge_cases, PAGE_SCHEMA), "host", "rule", "prefix"
    )
    rules = make_df(
        spark, [("NET/", "block"), (None, "allow"), ("/b", "allow")], RULE_SCHEMA
    )
    verdicts = classify_urls(pages, with_clashing_columns(rules, "host")).select(
        "page_id", "verdict"
    )
    assert_same_rows(
        verdicts,
        [(page_id, "block" if url else "allow") for page_id, url in edge_cases],
    )
    assert (
        rows(classify_urls(pages, rules.limit(0), "block").select("verdict"))
        == [("block",)] * 5
    )
    assert rows(classify_urls(pages.limit(0), rules)) == []


def test_unknown_verdict_raises_value_error(spark):
    with pytest.raises(ValueError, match="deny"):
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA), build_rule_table(spark, {"net/": "deny"})
        )


def test_sample_verdicts_match_sql_definition(spark, small):
    expected = run_sql(load_sql_definition("url_verdicts"), small)
    assert_same_rows(queries.url_verdicts(spark, small), expected)
