"""Tests for record linkage and anomaly ranking. All names and emails are synthetic."""

import functools
import math
import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from peerbench.stewardship import linkage, scoring
from peerbench.stewardship import queries as stewardship
from tests.support import event, run_reference_query, make_df, learner, make_model, rows


def make_unrelated_learners(count):
    rng = random.Random(7)

    def make_word():
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    return [
        learner(
            str(1000 + n),
            first=make_word(),
            last=make_word(),
            email=f"{make_word()}@example.org",
        )
        for n in range(count)
    ]


def collect_linkage_candidates(spark, roster):
    return rows(linkage.fuzzy_learner_linkage(make_model(spark, roster).stg_learners))


def test_normalize_name_strips_accents_punctuation_and_suffixes(spark):
    cases = {
        ' Zoë "Zo"': "zoe",
        "D'ARC-ÉVA, Jr.": "darceva",
        "李": "李",
        " - ": None,
        None: None,
    }
    names_df = make_df(spark, zip(cases), "name string")
    assert (
        dict(rows(names_df.select("name", linkage.normalize_name(F.col("name")))))
        == cases
    )


def test_linkage_finds_injected_duplicates_without_false_positives(spark):
    injected_learners = [
        learner("1", first="Ottilie", last="Brandvold", email="ob@example.org"),
        learner("2", first="OTTILIE", last="Brandvol", email="changed@example.org"),
        learner("3", first="Imre", last="Szábo", email="is@example.org"),
        learner("4", first="Imre", last="Married", email=" IS@example.org"),
        learner("5", first="Thandeka", last="Quill", email="none"),
        learner("6", first="Tandeka", last="Quill, Jr.", email="none"),
        learner("10", first="Wendeline", last="Achterberg"),
        learner("11", first="Wendeline", last="Achterbreg"),
        # These must not add pairs: shared mailbox, placeholder email, duplicate id and null id.
        learner("7", first="Rune", last="Askeland", email="office@example.org"),
        learner("8", first="Pia", last="Marchetti", email="office@example.org"),
        learner("9", email="none"),
        learner("lr-1", first="Ottilie", last="Brandvold"),
        learner(None, first="Rune", last="Askeland"),
    ]
    matches = collect_linkage_candidates(
        spark, injected_learners + make_unrelated_learners(3000)
    )
    assert {
        (left_id, right_id): tuple(fields) for left_id, right_id, _, *fields in matches
    } == {
        # Of learner 1's two records, the one without an email is the better match.
        ("LR0002", "LR0001"): ("same", "similar", "missing"),
        ("LR0004", "LR0003"): ("same", "different", "same"),
        ("LR0006", "LR0005"): ("similar", "same", "missing"),
        ("LR0011", "LR0010"): ("same", "similar", "missing"),
    }


def test_common_name_alone_does_not_match(spark):
    unrelated = make_unrelated_learners(600)
    many_anns = [(row[0], "Ann", *row[2:]) for row in unrelated[:100]]
    many_lees = [(*row[:2], "Lee", *row[3:]) for row in unrelated[100:200]]
    ann_lees = [learner(learner_id, first="Ann", last="Lee") for learner_id in "12"]
    assert (
        collect_linkage_candidates(
            spark, ann_lees + many_anns + many_lees + unrelated[200:]
        )
        == []
    )


@pytest.mark.parametrize("stranger_id", ["1", "9"])
def test_name_collision_does_not_mask_true_match(spark, stranger_id):
    unrelated = make_unrelated_learners(3000)
    many_anns = [(row[0], "Ann", *row[2:]) for row in unrelated[:200]]
    many_lees = [(*row[:2], "Lee", *row[3:]) for row in unrelated[200:400]]
    emails = {
        "5": "annlee@example.org",
        "6": "anlee@example.org",
        stranger_id: "al@example.org",
    }
    ann_lees = [
        learner(n, first="Ann", last="Lee", email=email) for n, email in emails.items()
    ]
    matches = collect_linkage_candidates(
        spark, ann_lees + many_anns + many_lees + unrelated[400:]
    )
    assert [row[:2] for row in matches] == [("LR0006", "LR0005")]


@functools.cache
def agreement(left, right):
    if None in (left, right) or left == right:
        return "missing" if None in (left, right) else "same"
    while left[:1] == right[:1]:
        left, right = left[1:], right[1:]
    transposed = left[1::-1] + left[2:]
    edits = [
        (left[1:], right[1:]),
        (left[1:], right),
        (left, right[1:]),
        (transposed, right),
    ]
    return "similar" if any(a == b for a, b in edits) else "different"


def brute_force_match_probabilities(records):
    """Yield the match probability of every id pair, based on first name, last name and email."""
    contacts_by_name = defaultdict(set)
    frequencies = [Counter(), Counter(), Counter()]
    for learner_id, (*name, email) in records.items():
        contacts_by_name[tuple(name)].add(email or learner_id)
    for name, contacts in contacts_by_name.items():
        for counts, part in zip(frequencies, name):
            counts[part] += math.ceil(len(contacts) / linkage.ADDRESSES_PER_PERSON)
    frequencies[2].update(email for *_, email in set(records.values()))

    for (left_id, left), (right_id, right) in combinations(sorted(records.items()), 2):
        odds = linkage.REENROLMENT_RATE / len(records)
        for field, counts, a, b in zip(
            linkage.AGREEMENT_RATES, frequencies, left, right
        ):
            level = agreement(a, b)
            odds *= linkage.AGREEMENT_RATES[field].get(level, 1)
            if level in ("same", "similar"):
                count = max(counts[a], counts[b]) - (
                    level == "same" and left[:2] != right[:2]
                )
                odds *= (
                    len(records)
                    / count
                    / {"email": linkage.SHARED_MAILBOX_RATE}.get(field, 1)
                )
        yield (right_id, left_id), odds / (1 + odds)


def people(pairs):
    clusters = {}
    for left, right in pairs:
        merged = clusters.get(left, frozenset([left])) | clusters.get(
            right, frozenset([right])
        )
        clusters.update(dict.fromkeys(merged, merged))
    return set(clusters.values())


@pytest.mark.parametrize(("numbering", "threshold"), [(0, 0.5), (1, 0.5), (1, 0.02)])
def test_linkage_matches_brute_force_regardless_of_id_order(
    spark, numbering, threshold
):
    rng = random.Random(12)

    def make_word(length):
        return "".join(rng.choices("abcde", [9, 4, 2, 1, 1], k=length))

    def perturb(value, suffix):
        stem = (value or make_word(3)).removesuffix(suffix)
        stem = rng.choice(
            [stem] * 4 + [stem + "e", stem[1::-1] + stem[2:], make_word(4), None]
        )
        return stem and stem + suffix

    profiles = [
        (make_word(3), make_word(4), make_word(5) + "@example.org") for _ in range(250)
    ]
    for _ in range(250):
        profiles.append(
            tuple(map(perturb, rng.choice(profiles), ("", "", "@example.org")))
        )
    numbers = random.Random(numbering).sample(range(1000, 1500), 500)
    records = {f"LR{number}": record for number, record in zip(numbers, profiles)}
    roster = [
        learner(n, first=a, last=b, email=email) for n, (a, b, email) in records.items()
    ]

    expected = {
        pair: prob
        for pair, prob in brute_force_match_probabilities(records)
        if prob >= threshold
    }
    actual = rows(
        linkage.fuzzy_learner_linkage(make_model(spark, roster).stg_learners, threshold)
    )
    assert all(row[2] == pytest.approx(expected[row[:2]]) for row in actual)
    assert people(row[:2] for row in actual) == people(expected)
    profile_pairs = [
        {frozenset(map(records.get, row[:2])) for row in side}
        for side in (actual, expected)
    ]
    assert profile_pairs[0] == profile_pairs[1] and len(actual) > 100


def test_placeholder_name_is_not_matched_or_used_as_blocking_key(spark, monkeypatch):
    candidate_dfs = []
    find_candidates = linkage._candidates

    def candidates_spy(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(linkage, "_candidates", candidates_spy)
    unrelated = make_unrelated_learners(3000)
    placeholders = [(row[0], "Not", "Known", *row[3:]) for row in unrelated[:1000]]
    assert collect_linkage_candidates(spark, placeholders + unrelated[1000:]) == []
    assert candidate_dfs[0].count() < 3 * len(unrelated)


def test_identical_profiles_link_only_to_lowest_id(spark):
    duplicates = [
        learner(str(n), first="Ann", last="Lee", email="al@example.org")
        for n in range(500)
    ]
    matches = collect_linkage_candidates(
        spark, duplicates + make_unrelated_learners(1000)
    )
    assert sorted(row[:2] for row in matches) == [
        (f"LR{n:04d}", "LR0000") for n in range(1, 500)
    ]


def test_name_only_linkage_recovers_email_based_clusters(spark, small):
    roster = rows(spark.read.parquet(f"{small}/raw_learners.parquet"))
    matches = collect_linkage_candidates(
        spark, [(*row[:5], None, row[6]) for row in roster]
    )
    clusters = rows(run_reference_query("learner_identity_clusters", small))
    person_ids = {learner_id: person_id for learner_id, person_id, _ in clusters}
    linked_ids = {learner_id for learner_id, _, size in clusters if size > 1}
    true_positives = [
        row[:2] for row in matches if person_ids[row[0]] == person_ids[row[1]]
    ]
    assert len(true_positives) >= 0.8 * len(matches)
    assert len(set(sum(true_positives, ()))) >= 0.9 * len(linked_ids)


def test_anomaly_ranking_adjusts_for_learner_and_session(spark):
    rng = random.Random(8)
    # Learner 0 has low ability and session 0 is difficult, so their low scores are not anomalies.
    scores = {
        (n, s): (80 - 35 * (n == 0) - 35 * (s == 0) + rng.randint(-4, 4), "100")
        for n in range(40)
        for s in range(30)
    }
    anomalies = {
        (5, 5): ((0, "100"), "zero entered"),
        (6, 6): ((80, "1000"), "off by a factor of ten"),
        (7, 7): ((38, "100"), "unusually low"),
        (0, 8): ((99, "100"), "unusually high"),
    }
    scores.update({key: score for key, (score, _) in anomalies.items()})
    records = [
        event(str(n), *score, session=f"S{s}") for (n, s), score in scores.items()
    ]
    dirty = [event("5", 0, session="S5")] * 50 + [
        event(None, 78, session=None),
        event("1", 888),
    ]

    ranked_df = scoring.score_anomaly_ranking(
        make_model(spark, events=records + dirty).scored_events
    )
    assert rows(
        ranked_df.select("position", "session_id", "row_count", "likely_cause")
    ) == [
        (1, "S5", 51, "zero entered"),
        (2, "S6", 1, "off by a factor of ten"),
        (3, "S8", 1, "unusually high"),
        (4, "S7", 1, "unusually low"),
    ]


def test_identical_scores_produce_no_anomalies(spark):
    events = [event(str(n), 70, event_id=str(i)) for n in range(5) for i in range(3)]
    assert scoring.score_anomaly_ranking(
        make_model(spark, events=events).scored_events
    ).isEmpty()


def test_linkage_and_anomaly_ranking_handle_dirty_and_empty_input(spark, messy, empty):
    for query in (stewardship.fuzzy_learner_linkage, stewardship.score_anomaly_ranking):
        assert rows(query(spark, empty)) == []
        actual = rows(query(spark, messy))
        assert len({row[:2] for row in actual}) == len(actual)
