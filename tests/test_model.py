"""Test the dimension, fact and mart tables against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from peerbench import Model, Rules
from peerbench.sources.schemas import RAW_SCHEMAS
from tests.support import assert_same_rows, event, learner, make_model, rows

COHORTS = {"2026": "123456", "2027": "78"}
SCORES = [[60, 60], [65, 65], [70, 80], [80, 80], [95], [], [50, 50], [90, 90]]
ROSTER = [
    learner(number, cohort) for cohort, numbers in COHORTS.items() for number in numbers
]
RESULTS = [
    event(str(n), score) for n, scores in enumerate(SCORES, start=1) for score in scores
]


def collect_statuses(model):
    return [status for *_, status in sorted(rows(model.mart))]


def test_mart_computes_scores_benchmarks_and_statuses(spark):
    assert_same_rows(
        make_model(spark, ROSTER, RESULTS).mart.drop("competency_domain"),
        [
            ("LR0001", "2026", 2, 0.60, 0.7, 4, -0.10, "monitor"),
            ("LR0002", "2026", 2, 0.65, 0.7, 4, -0.05, "on_track"),
            ("LR0003", "2026", 2, 0.75, 0.7, 4, 0.05, "on_track"),
            ("LR0004", "2026", 2, 0.80, 0.7, 4, 0.10, "strength"),
            ("LR0005", "2026", 1, 0.95, 0.7, 4, 0.25, "limited_evidence"),
            ("LR0006", "2026", 0, None, 0.7, 4, None, "not_scored"),
            ("LR0007", "2027", 2, 0.50, 0.7, 2, -0.20, "limited_benchmark"),
            ("LR0008", "2027", 2, 0.90, 0.7, 2, 0.20, "limited_benchmark"),
        ],
    )


def test_three_peers_meet_benchmark_minimum(spark):
    assert collect_statuses(make_model(spark, ROSTER[:3], RESULTS)) == [
        "on_track",
        "on_track",
        "strength",
    ]


def test_status_thresholds_are_configurable(spark):
    rules = Rules(min_events=1, min_peers=2, gap_threshold=0.2)
    assert collect_statuses(make_model(spark, ROSTER, RESULTS, rules=rules)) == [
        *["on_track"] * 4,
        *["strength", "not_scored", "monitor", "strength"],
    ]


def test_rules_round_trip_through_json_and_reject_invalid_values():
    rules = Rules(id_prefix="AB", domains=("Surgery",), window_end=date(2026, 1, 1))
    assert Rules.from_json(rules.to_json()) == rules
    assert Rules.from_json('{"min_peers": 5}') == Rules(min_peers=5)
    for invalid_args in (
        {"id_prefix": "a."},
        {"min_events": 0},
        {"window_end": date(2020, 1, 1)},
    ):
        with pytest.raises(ValueError):
            Rules(**invalid_args)


def test_pair_scores_average_ratios_and_count_duplicate_crosswalk_rows(spark):
    model = make_model(
        spark,
        [learner("1")],
        [event("1", 5, "10"), event("1", 90, session="S2")],
        [("S1", "PC"), ("S2", "PC"), ("S1", "KP"), ("s1", "kp"), ("S2", None)],
    )
    assert_same_rows(
        model.pair_scores.drop("learner_id", "cohort_year"),
        [("Patient Care", 2, 0.7), ("Knowledge for Practice", 2, 0.5), (None, 1, 0.9)],
    )


def test_mart_keeps_null_id_or_domain_rows_as_not_scored(spark):
    events = [event(learner_id, 50) for learner_id in ("1", "1", None, None)]
    model = make_model(
        spark, [learner("1"), learner(None)], events, [("S1", "PC"), ("S1", " ")]
    )
    assert_same_rows(
        model.mart.select(
            "learner_id",
            "competency_domain",
            "cohort_median_score_pct",
            "monitor_status",
        ),
        [
            ("LR0001", "Patient Care", 0.5, "limited_benchmark"),
            ("LR0001", None, None, "not_scored"),
            (None, "Patient Care", 0.5, "not_scored"),
            (None, None, None, "not_scored"),
        ],
    )


def test_dim_learner_merges_duplicates_using_max_of_each_attribute(spark):
    roster = [
        ("7", None, None, "C2027", "2023", None, "Active"),
        ("lr-7", None, None, "2026", "9999", None, "On leave"),
    ]
    merged = ("LR0007", "2027", 9999, "provided", "On leave", 2, True, False)
    assert rows(make_model(spark, roster).dim_learner) == [
        (*merged, "7; lr-7", "2026; C2027")
    ]


def test_dim_session_deduplicates_to_latest_record(spark):
    sessions = [
        ("S1", "Zoology", "Z", None, "Lab"),
        ("s1", "Anatomy", "A", "2024-9-2", "Tutorial"),
        ("S1", "Anatomy", "B", "2024-09-02", None),
        ("S2", None, None, None, None),
        (" ", "No id", "A", "2024-09-02", "Lab"),
    ]
    latest = ("S1", "Anatomy", "B", date(2024, 9, 2), None)
    assert_same_rows(
        make_model(spark, sessions=sessions).dim_session,
        [
            (*latest, 3, True, True, "Anatomy; Zoology", "2024-09-02"),
            ("S2", None, None, None, None, 1, False, False, None, None),
        ],
    )


def test_malformed_delivery_date_raises_even_with_null_session_id(spark):
    with pytest.raises(PySparkException, match="Malformed delivery date: soon"):
        make_model(
            spark, sessions=[(None, "Title", "A", "soon", "Lab")]
        ).dim_session.collect()


def test_eligibility_is_null_only_when_status_is_null(spark):
    roster = [learner("1"), learner("2", status=None), learner("3", None, status=None)]
    cases = {
        "fine": (event("1", 50), True),
        "unlisted session": (event("1", 50, session="S9"), True),
        "unknown status": (event("2", 50), None),
        "unknown status, bad score": (event("2", "P"), False),
        "unknown status, no cohort": (event("3", 50), False),
        "orphan": (event("4", 50), False),
    }
    events = [(name, *event_row[1:]) for name, (event_row, _) in cases.items()]
    fact = make_model(spark, roster, events, [("S1", "PC"), ("S9", "PC")]).fact
    assert dict(rows(fact.select("event_id", "use_in_indicator"))) == {
        name: is_eligible for name, (_, is_eligible) in cases.items()
    }


def test_require_known_session_excludes_unknown_sessions(spark):
    model = make_model(
        spark,
        [learner("1")],
        [event("1", 50), event("1", 90, session="S9")],
        [("S1", "PC"), ("S9", "PC")],
        rules=Rules(require_known_session=True),
    )
    assert rows(model.fact.filter("use_in_indicator").select("session_id")) == [("S1",)]
    assert rows(model.eligible_events.select("session_id")) == [("S1",)]
    assert rows(model.mart.select("learner_avg_score_pct")) == [(0.5,)]


def test_mart_is_independent_of_row_order(spark, messy):
    model = Model.read(spark, messy)
    shuffled = Model({name: model.tables[name].repartition(7) for name in RAW_SCHEMAS})
    assert_same_rows(shuffled.mart, model.mart)
    assert_same_rows(shuffled.scored_pairs, model.mart.filter("valid_event_count > 0"))
