"""Classify URLs against allowlists and blocklists of any size.

A rule such as `example.net/en/` matches URLs on that host or any subdomain whose path starts with
the rule's path. To avoid testing every rule against every URL, each URL is expanded into the few
lookup expressions (host suffix plus path prefix) that a matching rule could equal. These are
equi-joined to the rules on a short SHA-256 prefix, and matches are verified on the full digest.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.llm.columns import bind_once
from peerbench.operators.frames import create_literal_df
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A short list such as `{"example.net/en/": "allow"}` as a table of `rule` and `verdict`."""
    return create_literal_df(
        spark,
        [{"rule": rule, "verdict": verdict} for rule, verdict in verdicts.items()],
    )


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's id, `host`, `path`, best matching `rule` (null if none) and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to the next `?` or `#`. Nothing else is normalized or stripped. A URL that is
    null or lacks `://` has an empty host and path, matches no rule and gets the `default` verdict.

    `rules_df` has the columns `rule` and `verdict`. A rule without a slash matches every path. The
    longest matching rule takes precedence, with ties going to the longer host and then to `block`.
    Rules without a host are ignored. A verdict other than `allow` or `block` raises `ValueError`.

    Duplicate rows and null ids are preserved. Empty input gives empty output, and other columns
    are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A digest prefix has from 1 to 7 bytes")

    def get_prefix(column: str) -> Column:
        return (
            F.conv(F.substring(column, 1, 2 * prefix_bytes), 16, 10)
            .cast("long")
            .alias("prefix")
        )

    rule_index_df = checkpoint_lookup(
        _parse_rules(rules_df)
        .groupBy(get_prefix("digest"))
        .agg(
            F.collect_list(F.struct("digest", "host", "path", "verdict")).alias(
                "listed"
            )
        )
    )
    url = null_to_empty(F.col(url_column))
    parsed_df = pages_df.select(
        F.col(id_column).alias("id"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = _build_lookup_expressions(rule_index_df.select(F.inline("listed")))
    digests = F.transform(expressions, lambda expression: F.sha2(expression, 256))
    probes_df = parsed_df.select(
        "*", F.posexplode_outer(digests).alias("number", "digest")
    )
    probes_df = probes_df.select("*", get_prefix("digest"))

    matched_rule = F.get(
        F.filter("listed", lambda rule: rule["digest"] == F.col("digest")), 0
    )
    best_matches_df = (
        lookup(probes_df, rule_index_df, ["prefix"], hot=HotKeys(probes_df))
        .groupBy("id", "host", "path")
        .agg(
            F.max(bind_once(matched_rule, _precedence_key)).alias("best"),
            F.count_if(F.coalesce("number", F.lit(0)) == 0).alias("copies"),
        )
    )
    return best_matches_df.select(
        "*", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_rules(rules_df: DataFrame) -> DataFrame:
    """Validate and deduplicate rules, returning their `host`, `path`, `verdict` and `digest`."""
    if invalid := rules_df.filter(
        ~null_to_empty(F.col("verdict")).isin(ALLOW, BLOCK)
    ).first():
        raise ValueError(
            f"The rule {invalid['rule']} has the unknown verdict {invalid['verdict']}"
        )
    host = _lower_ascii(F.substring_index("rule", "/", 1)).alias("host")
    return (
        rules_df.groupBy(host, F.regexp_extract("rule", "(?s)/.*", 0).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .filter("host != ''")
        .withColumn("digest", F.sha2(F.concat("host", "path"), 256))
    )


def _build_lookup_expressions(rules_df: DataFrame) -> Column:
    """Combine a URL's host suffixes and path prefixes, using only lengths that occur in the rules.

    The fan-out is therefore bounded by the rules regardless of URL length. Only distinct lengths
    are collected to the driver, so their number is bounded by the length of the longest rule.
    """
    label_counts, path_lengths, no_trailing_slash_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules_df.agg(
            F.collect_set(F.size(F.split("host", r"\."))),
            F.collect_set(F.length("path")),
            F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path"))),
        ).first()
    )
    host, path = F.col("host"), F.col("path")
    host_suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    path_prefixes = F.filter(
        F.array_distinct(
            F.transform(path_lengths, lambda length: F.left(path, length))
        ),
        lambda prefix: prefix.endswith("/")
        | F.array_contains(no_trailing_slash_lengths, F.length(prefix)),
    )

    def prepend_host_suffixes(prefixes: Column) -> Column:
        return F.transform(
            F.array_distinct(host_suffixes),
            lambda suffix: F.transform(
                prefixes, lambda prefix: F.concat(suffix, prefix)
            ),
        )

    return F.flatten(bind_once(path_prefixes, prepend_host_suffixes))


def _precedence_key(rule: Column) -> Column:
    """Return a struct that sorts rules by ascending precedence, or null if `rule` is null."""
    text = F.concat(rule["host"], rule["path"])
    sort_key = F.struct(
        F.length(text),
        F.length(rule["host"]),
        rule["verdict"].alias("verdict"),
        text.alias("rule"),
    )
    return F.when(rule.isNotNull(), sort_key)
