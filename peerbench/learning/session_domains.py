"""Suggest a competency domain for unmapped sessions from their titles, for faculty to confirm.

The classifier is naive Bayes with chi-squared feature selection. The model is stored as a table
with one row per term, so the vocabulary size is not limited.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty, trim
from peerbench.learning.holdout import is_test, is_train, assign_split
from peerbench.operators.joins import lookup, checkpoint_lookup
from peerbench.operators.skew import HotKeys
from peerbench.plans.model import Model
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.scratch import checkpoint
from peerbench.sources.store import Store, Version

SUGGESTIONS_TABLE = "session_domain_suggestions"
TO_CONFIRM_TABLE = "suggestions_to_confirm"
QUALITY = "suggestion_quality"

UNMAPPED = "unmapped"

# Smoothing pseudo-count: sessions added to each term, distributed according to the domain priors.
_PRIOR_SESSIONS = 3


def publish_suggestions(model: Model, store: Store) -> Version:
    """Publish all suggestions, the subset for unmapped sessions, and the test set hit rate."""
    draft = store.draft()
    draft.write(
        SUGGESTIONS_TABLE,
        suggest_session_domains(
            model.dim_session, model.stg_competency_crosswalk, model.rules
        ),
    )
    suggestions = draft[SUGGESTIONS_TABLE]
    unmapped = suggestions.filter(F.col("split") == UNMAPPED).drop(
        "split", "known_domains"
    )
    draft.write_all(
        {TO_CONFIRM_TABLE: unmapped, QUALITY: suggestion_quality(suggestions)}
    )
    return draft.commit()


def suggest_session_domains(
    sessions: DataFrame, links: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each session's most likely domain and its probability; null without training data."""
    labels = (
        links.filter(F.col("competency_domain").isin(*rules.domains))
        .groupBy("session_id")
        .agg(F.sort_array(F.collect_set("competency_domain")).alias("known"))
    )
    split = F.when(F.col("known").isNull(), UNMAPPED).otherwise(
        assign_split("session_id")
    )
    features = checkpoint(
        sessions.join(labels, "session_id", "left").select(
            "session_id",
            "session_title",
            split.alias("split"),
            F.coalesce("known", F.array()).alias("known_domains"),
            _extract_terms().alias("terms"),
        )
    )
    all_sessions = features.drop("terms")
    train = features.filter(is_train())

    shares = train.agg(
        *(F.avg(_domain_weight(domain)) for domain in rules.domains)
    ).first()
    priors = {domain: share for domain, share in zip(rules.domains, shares) if share}
    if not priors:
        null = F.lit(None)
        return all_sessions.withColumns(
            {"suggested_domain": null.cast("string"), "confidence": null.cast("double")}
        )

    terms = features.select("session_id", F.explode("terms").alias("term"))
    session_scores = (
        lookup(
            terms,
            checkpoint_lookup(_compute_term_log_odds(train, priors)),
            ["term"],
            "inner",
            HotKeys(terms),
        )
        .groupBy("session_id")
        .agg(
            F.array(*(F.sum(F.col("hints")[i]) for i in range(len(priors)))).alias(
                "hints"
            )
        )
    )
    log_odds = [
        math.log(prior) + F.coalesce(F.col("hints")[index], F.lit(0.0))
        for index, prior in enumerate(priors.values())
    ]
    max_log_odds = F.array_max(F.array(*log_odds))
    best_position = F.array_position(F.array(*log_odds), max_log_odds).cast("int")
    return all_sessions.join(session_scores, "session_id", "left").select(
        *all_sessions.columns,
        F.element_at(F.lit(list(priors)), best_position).alias("suggested_domain"),
        (1 / sum(F.exp(score - max_log_odds) for score in log_odds)).alias(
            "confidence"
        ),
    )


def suggestion_quality(suggestions: DataFrame) -> DataFrame:
    """Return one row with the test set size and the share of its suggestions that match a label."""
    is_hit = F.array_contains("known_domains", F.col("suggested_domain"))
    return suggestions.filter(is_test()).agg(
        F.count("*").alias("test_sessions"),
        F.avg(is_hit.cast("double")).alias("hit_rate"),
    )


def _extract_terms() -> Column:
    """Extract a session's distinct title words, block and modality as uppercase terms."""
    title = F.upper(null_to_empty(F.col("session_title")))
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}]+"), 0)
    attribute_terms = [
        F.concat(F.lit(f"{name}="), F.upper(trim(null_to_empty(F.col(name)))))
        for name in ("block", "modality")
    ]
    return F.array_union(words, F.array(*attribute_terms))


def _domain_weight(domain: str) -> Column:
    """Return a mapped session's weight for `domain`, split equally among its known domains."""
    return F.array_contains("known_domains", domain).cast("double") / F.size(
        "known_domains"
    )


def _compute_term_log_odds(train: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute each significant term's log-odds contribution per domain, in `priors` order."""
    total = F.count("*")
    observed = [
        (F.sum(_domain_weight(domain)), prior) for domain, prior in priors.items()
    ]
    chi_squared = sum(
        (count - total * prior) ** 2 / (total * prior) for count, prior in observed
    )
    log_odds = [
        F.log((count / prior + _PRIOR_SESSIONS) / (total + _PRIOR_SESSIONS))
        for count, prior in observed
    ]
    degrees_of_freedom = len(priors) - 1
    critical_value = degrees_of_freedom + 2 * math.sqrt(2 * degrees_of_freedom)
    return (
        train.select("known_domains", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.array(*log_odds).alias("hints"), chi_squared.alias("chi_squared"))
        .filter(F.col("chi_squared") > critical_value)
    )
