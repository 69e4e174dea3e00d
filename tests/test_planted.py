"""Tests that fitted models recover known structure from synthetic data that includes dirty rows."""

import random
from collections import Counter

import numpy as np
import pytest

from peerbench.learning import queries
from peerbench.rules import DOMAINS
from tests.support import event, learner, rows, write_sources

LEARNERS = range(1000, 1240)
SESSIONS = range(140)
TOPICS = ["enzymes", "triage", "huddles", "honesty", "listening", "budgets", "logbooks"]


def ability(learner_number):
    return random.Random(learner_number).uniform(-8, 8)


def weak_domain(learner_number):
    return learner_number // 10 % 4


def difficulty(session_number):
    return 6 * (session_number % 3 - 1)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write sources with known learner abilities, weak domains, session difficulties and topics."""
    rng = random.Random(10)
    events = [
        event(
            str(n),
            75
            + ability(n)
            - difficulty(s)
            - 25 * (s % 7 == weak_domain(n))
            + rng.gauss(0, 2),
            session=f"S{s}",
            day=rng.choice(["2024-10-01", "3/1/25"]),
        )
        for n in LEARNERS
        for s in rng.sample(SESSIONS, 50)
    ]
    tables = {
        "raw_learners": [learner(str(n)) for n in LEARNERS]
        + [learner("7"), learner(None)],
        "raw_curricular_experiences": [
            (f"S{s}", f"Case {s}: {TOPICS[s % 7]} in practice", "A", None, "Lab")
            for s in SESSIONS
        ]
        + [("S900", "More TRIAGE", None, None, None), ("S902", None, None, None, None)],
        "raw_competency_crosswalk": [(f"S{s}", DOMAINS[s % 7]) for s in SESSIONS]
        + [("S900", "Elective"), (None, "PC"), ("S3", None)],
        "raw_assessment_events": events
        + events[:9]
        + [event(None, 50), event("7", "P")],
    }
    for records in tables.values():
        records.append((None,) * len(records[0]))
    return write_sources(tmp_path_factory.mktemp("planted"), tables)


def test_adjusted_scores_recover_ability_and_difficulty(spark, planted):
    scores = {
        row[1]: row[-1] for row in rows(queries.session_adjusted_scores(spark, planted))
    }
    assert (
        np.corrcoef([(scores[f"LR{n}"], ability(n)) for n in LEARNERS], rowvar=False)[
            0, 1
        ]
        > 0.95
    )
    easy, hard = (
        [scores[f"S{s}"] for s in SESSIONS if difficulty(s) == d] for d in (-6, 6)
    )
    assert np.mean(easy) - np.mean(hard) == pytest.approx(0.12, abs=0.015)


def test_early_warning_model_predicts_held_out_signals(spark, planted):
    predictions = rows(
        queries.early_warning_model(spark, planted).filter("split = 'test'")
    )
    assert np.mean([(risk > 0.5) == label for *_, label, risk in predictions]) > 0.97


def test_estimates_correlate_with_ability_and_handle_cold_start(spark, planted):
    estimates_df = queries.estimate_pair_scores(spark, planted)
    scores = {row[0]: row[-1] for row in rows(estimates_df) if row[1] == DOMAINS[6]}
    held_out = [(scores[f"LR{n}"], ability(n)) for n in LEARNERS if n % 10 < 2]
    assert np.corrcoef(held_out, rowvar=False)[0, 1] > 0.9
    assert scores["LR0007"] == pytest.approx(0.75, abs=0.02)


def test_segments_cluster_learners_by_weak_domain(spark, planted):
    members = rows(queries.learner_segments(spark, planted))
    pair_counts = Counter(
        (segment, weak_domain(int(key[2:]))) for key, _, segment, _ in members
    )
    top_pairs = dict(pair_counts.most_common(4))
    assert [len(set(labels)) for labels in zip(*top_pairs)] == [4, 4]
    assert sum(top_pairs.values()) >= 0.97 * len(LEARNERS)


def test_domain_suggestions_match_title_keywords(spark, planted):
    actual = {
        row[0]: row[1:4]
        for row in rows(queries.suggest_session_domains(spark, planted))
    }
    assert all(actual[f"S{s}"][2] == DOMAINS[s % 7] for s in SESSIONS)
    assert actual["S900"] == ("unmapped", [], "Patient Care")
    assert actual["S902"][2] in DOMAINS
