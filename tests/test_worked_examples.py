"""Tests for analysis and stewardship queries on small synthetic inputs with hand-computed results."""

from datetime import date, datetime
from itertools import product

import pytest

from peerbench.insights import queries as insights
from peerbench.profiling import queries as profiling
from peerbench.reports import queries as reports
from peerbench.stewardship import queries as stewardship
from tests.support import assert_same_rows, event, learner, write_sources

# The learner averages are 50, 68, 70, 76 and 85. Against the median of 70, learner 1 has a review
# signal and learner 5 a strength signal.
SCORES = {"1": (40, 60), "2": (68, 68), "3": (70, 70), "4": (76, 76), "5": (100, 70)}
RESULTS = [
    event(learner_id, score, event_id=f"E{learner_id}{suffix}")
    for learner_id, scores in SCORES.items()
    for suffix, score in zip("ab", scores)
]
PATIENT_CARE = "Patient Care"

# Most of these cases fail two data quality checks at once. S2 has no crosswalk entry, S8 is
# unknown, and S9 is in the crosswalk but missing from the sessions table.
DIRTY_TABLES = {
    "raw_learners": [
        learner("1"),
        learner("2", status="On leave"),
        learner("3", cohort="undecided"),
        learner("4", status=None),
    ],
    "raw_assessment_events": [
        event("1", 50, session="S9"),
        event("7", 50, session="S8"),
        event("1", "P", session="S8"),
        event("2", 50, session="S2", day="1/1/20"),
        event("1", "P", day="soon"),
        event("1", 50, day="1/1/20"),
        event("3", -1),
        event("3", 50),
        event("4", 50),
        *[event("2", "P")] * 1200,
    ],
}


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the five-learner dataset, with optional overrides."""
    defaults = {
        "raw_learners": list(map(learner, SCORES)),
        "raw_curricular_experiences": [
            (f"S{n}", "Title", "A", "2024-09-01", "Lab") for n in "12"
        ],
        "raw_competency_crosswalk": [("S1", "PC"), ("S9", "PC")],
        "raw_assessment_events": RESULTS,
    }
    return lambda query, **overrides: query(
        spark, write_sources(tmp_path, defaults | overrides)
    )


def test_coverage_reasons(run):
    assert_same_rows(
        run(reports.coverage_reasons, **DIRTY_TABLES),
        [
            (1, "pass fail", 1200),
            (2, "Other not indicator-eligible event", 2),
            (3, "Outside expected date window", 2),
            (4, "No competency crosswalk", 1),
            (5, "Orphan learner reference", 1),
            (6, "Orphan session reference", 1),
            (7, "Used in progression indicator", 1),
            (8, "negative score", 1),
        ],
    )


def test_dashboard_notes(run):
    quality_summary = "1,202 pass fail, 6 valid numeric in range, 1 negative score"
    assert_same_rows(
        run(reports.dashboard_notes, **DIRTY_TABLES),
        [
            ("score_quality", 1, quality_summary, None),
            ("coverage", 1, "Pass fail", "1,200"),
            ("coverage", 2, "Other not indicator-eligible event", "2"),
            ("coverage", 3, "Outside expected date window", "2"),
            ("coverage", 4, "No competency crosswalk", "1"),
            ("coverage", 5, "Orphan learner reference", "1"),
            ("coverage", 6, "Orphan session reference", "1"),
        ],
    )


def test_headline_kpis_exclude_events_with_unknown_eligibility(run):
    assert_same_rows(
        run(reports.headline_kpis, **DIRTY_TABLES), [(2, 0, 0, 0, 1, 1207)]
    )


def test_exclusion_funnel(run):
    assert_same_rows(
        run(profiling.exclusion_funnel, **DIRTY_TABLES),
        [
            (1, "non-active learner", 1202),
            (2, "not valid numeric in [0, max]", 2),
            (3, "missing cohort", 1),
            (4, "no competency crosswalk", 1),
            (5, "orphan learner", 1),
        ],
    )


def test_signal_robustness(run):
    assert_same_rows(
        run(insights.signal_robustness),
        [
            ("LR0001", "2026", PATIENT_CARE, "monitor", 2, -0.2, 0.4, -0.1, True),
            ("LR0005", "2026", PATIENT_CARE, "strength", 2, 0.15, 1.0, 0.0, False),
        ],
    )


def test_review_evidence(run):
    duplicate_links = [("S1", "PC")] * 2
    assert_same_rows(
        run(insights.review_evidence, raw_competency_crosswalk=duplicate_links),
        [
            ("LR0001", PATIENT_CARE, date(2024, 9, 5), "E1a", "S1", "40", "100", 2),
            ("LR0001", PATIENT_CARE, date(2024, 9, 5), "E1b", "S1", "60", "100", 2),
        ],
    )


def test_threshold_sensitivity(run):
    limited_evidence = [
        (*params, 0, 0, 0, 5, 0, 0, 5) for params in product((5, 10, 15, 20), (3, 5))
    ]
    assert_same_rows(
        run(insights.threshold_sensitivity),
        [
            (5, 2, 1, 2, 2, 0, 0, 1, 1),
            (10, 2, 1, 1, 3, 0, 0, 1, 0),
            (15, 2, 1, 1, 3, 0, 0, 1, 0),
            (20, 2, 1, 0, 4, 0, 0, 1, 1),
            *limited_evidence,
        ],
    )


def test_score_policy_impact(run):
    # Capping raises the median to 76. Extra credit accepts only the 105; the median is unchanged.
    events = [*RESULTS, event("1", 105), event("2", 150), event("3", 105, day="1/1/20")]
    assert_same_rows(
        run(insights.score_policy_impact, raw_assessment_events=events),
        [
            ("cap", "monitor", "on_track", 1),
            ("cap", "on_track", "on_track", 3),
            ("cap", "strength", "on_track", 1),
            ("extra_credit", "monitor", "on_track", 1),
            ("extra_credit", "on_track", "on_track", 3),
            ("extra_credit", "strength", "strength", 1),
        ],
    )


def test_strict_evidence_impact(run):
    other_events = [record for record in RESULTS if record[1] in "235"]
    events = [
        event("1", 40, session="S9"),
        event("1", 60),
        *[event("4", 76)] * 2,
        *other_events,
    ]
    assert_same_rows(
        run(insights.strict_evidence_impact, raw_assessment_events=events),
        [
            (
                "LR0001",
                "2026",
                PATIENT_CARE,
                "monitor",
                "limited_evidence",
                2,
                1,
                -0.2,
                -0.1,
            ),
            (
                "LR0004",
                "2026",
                PATIENT_CARE,
                "on_track",
                "limited_evidence",
                2,
                1,
                0.06,
                0.06,
            ),
        ],
    )


def test_learner_score_trends(run):
    # For days 0, 10, 20 and 20, the least-squares slope is Sxy / Sxx = 2.75 / 275 per day.
    rising = [
        (50, "2024-10-01"),
        (60, "10/11/24"),
        (65, "10/21/2024"),
        (75, "2024-10-21"),
    ]
    events = [
        event("1", score, day=raw_date) for score, raw_date in [*rising, (0, "1/1/20")]
    ]
    events += [event("2", score, day=raw_date) for score, raw_date in rising[1:]]
    assert_same_rows(
        run(insights.learner_score_trends, raw_assessment_events=events),
        [
            (
                "LR0001",
                PATIENT_CARE,
                4,
                date(2024, 10, 1),
                date(2024, 10, 21),
                0.3,
                0.7,
                "limited_benchmark",
            )
        ],
    )


def test_pass_fail_summary(run):
    events = [
        event("1", " p", session=None, day="1/5/25"),
        event("1", "F", day="2025-01-05"),
    ]
    events += [
        event("2", "f"),
        *[event("2", "P", day="2/1/25")] * 2,
        event("2", "F", day="7/1/25"),
    ]
    events += [event("9", "P"), event(None, "F")]
    assert_same_rows(
        run(insights.pass_fail_summary, raw_assessment_events=RESULTS + events),
        [
            ("LR0001", "2026", 1, 1, date(2025, 1, 5), "F", 1),
            ("LR0002", "2026", 2, 1, date(2025, 2, 1), "P", 0),
        ],
    )


def test_assessment_timing_check(run):
    dates = [
        "2024-08-31",
        "2024-09-01",
        "2024-10-01",
        "2024-10-02",
        "2024-10-02",
        "2026-01-01",
    ]
    events = [event("1", 50, day=raw_date) for raw_date in dates] + [
        event("1", 50, session="S2")
    ]
    assert_same_rows(
        run(stewardship.assessment_timing_check, raw_assessment_events=events),
        [("S1", date(2024, 9, 1), 5, 1, 2, -1, 31)],
    )


def test_regrade_summary(run):
    corrections = [
        (1, day(5), False, *event("1", 70, event_id="E1a")),
        (2, day(2), True, *event("1", 0, event_id="E1a")),
        (3, day(1), False, *event("5", 90, event_id="E5a")),
        (4, day(1), False, *event("2", "P", event_id="E2a")),
        (5, day(1), True, *event(None, 0, session=None, event_id="E3a")),
        (6, day(1), False, *event("3", 80, session="S2", event_id="new")),
        (7, day(1), True, *event("3", 80, event_id="never exported")),
    ]
    assert_same_rows(
        run(stewardship.regrade_summary, assessment_corrections=corrections),
        [("S1", 3, 1, 0, 1, 1, 0.1), ("S2", 0, 0, 1, 0, 0, None)],
    )


def test_resent_uploads(run):
    uploads = [
        (1, day(3), "a.csv", "x"),
        (2, day(1), "b.csv", "x"),
        (3, day(1), "b.csv", "x"),
    ]
    uploads += [
        (4, day(2), "a.csv", "x\n"),
        (5, day(1), "c.csv", ""),
        (6, day(2), "c.csv", ""),
    ]
    assert_same_rows(
        run(stewardship.resent_uploads, assessment_uploads=uploads),
        [(1, day(3), "a.csv", 2, day(1)), (3, day(1), "b.csv", 2, day(1))],
    )


STATUS_CHANGE_TABLES = {
    "raw_learners": [learner("1"), learner("2", status="active ")],
    "roster_updates": [
        (1, day(10), *learner("1", status="Left program")),
        (2, day(10), *learner("lr-1", status="On leave")),
        (3, day(20), *learner("1", cohort="2027")),
        (4, day(15), *learner("1", status="On leave")),
        (5, day(2), *learner("6")),
    ],
}


def test_learner_status_history(run):
    assert_same_rows(
        run(stewardship.learner_status_history, **STATUS_CHANGE_TABLES),
        [
            ("LR0001", None, date(2025, 1, 10), "Active", "2026", None),
            ("LR0001", date(2025, 1, 10), date(2025, 1, 20), "On leave", "2026", 2),
            ("LR0001", date(2025, 1, 20), None, "Active", "2027", 3),
            ("LR0002", None, None, "active ", "2026", None),
            ("LR0006", date(2025, 1, 2), None, "Active", "2026", 5),
        ],
    )


def test_results_while_inactive(run):
    events = [
        event("1", 50, day=f"1/{day_of_month}/25")
        for day_of_month in (9, 10, 19, 19, 20)
    ]
    leave_start = date(2025, 1, 10)
    leave_end = date(2025, 1, 20)
    default_date = date(2024, 9, 5)
    tables = {
        **STATUS_CHANGE_TABLES,
        "raw_assessment_events": [*events, event("2", "P")],
    }
    assert_same_rows(
        run(stewardship.results_while_inactive, **tables),
        [
            (
                "LR0001",
                leave_start,
                leave_end,
                "On leave",
                3,
                leave_start,
                date(2025, 1, 19),
                False,
            ),
            ("LR0002", None, None, "active ", 1, default_date, default_date, True),
        ],
    )
