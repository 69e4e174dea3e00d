"""Test ML models for holdout accuracy, data leakage and handling of minimal or empty input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peerbench import Model
from peerbench.learning import (
    early_warning,
    pair_estimates,
    queries,
    segments,
    session_domains,
    session_effects,
)
from peerbench.rules import DOMAINS
from tests.support import (
    assert_same_rows,
    event,
    run_reference_query,
    make_df,
    learner,
    rows,
    write_sources,
)

SCORE_SCHEMA = "learner_id string, session_id string, score_pct double"


def to_pandas(df):
    return df.toArrow().to_pandas()


def ridge_solution(score_rows, reg_param):
    """Compute reference adjusted scores using the closed-form ridge regression solution."""
    pdf = pd.DataFrame(score_rows, columns=["learner", "session", "score"])
    design_matrix = pd.get_dummies(pdf[["learner", "session"]], dtype=float)
    x = design_matrix.to_numpy()
    mean = pdf.score.mean()
    effects = np.linalg.solve(
        x.T @ x + reg_param * np.eye(x.shape[1]), x.T @ (pdf.score - mean)
    )
    return dict(zip(design_matrix.columns, mean + effects))


def collect_adjusted_scores(df):
    return {f"{entity}_{key}": score for entity, key, _, _, score in rows(df)}


@pytest.mark.parametrize("sources", ["tiny", "messy"])
def test_adjusted_scores_converge_to_ridge_solution(spark, request, sources):
    source_dir = request.getfixturevalue(sources)
    fact = run_reference_query("event_fact", source_dir)
    eligible = fact.filter(fact["use_in_indicator"]).select(
        ["learner_id", "session_id", "score_pct"]
    )
    assert collect_adjusted_scores(
        queries.session_adjusted_scores(spark, source_dir)
    ) == pytest.approx(ridge_solution(rows(eligible), 5), rel=1e-4)


def test_adjusted_scores_converge_on_sparse_chain_graph(spark):
    chain = [
        (f"L{n}", f"S{n + step}", n * step / 40) for n in range(40) for step in (0, 1)
    ] * 200
    actual = session_effects.session_adjusted_scores(
        make_df(spark, chain, SCORE_SCHEMA)
    )
    assert collect_adjusted_scores(actual) == pytest.approx(
        ridge_solution(chain, 5), rel=1e-4
    )


@pytest.mark.parametrize("score", [0.0, 0.7])
def test_constant_scores_are_not_adjusted(spark, score):
    score_rows = [(f"L{n}", f"S{n // 2}", score) for n in range(7)]
    actual = session_effects.session_adjusted_scores(
        make_df(spark, score_rows, SCORE_SCHEMA)
    )
    assert list(collect_adjusted_scores(actual).values()) == pytest.approx([score] * 11)


def test_early_warnings_meet_auc_and_brier_targets_on_holdout(spark, small, store):
    stored = early_warning.publish_early_warnings(Model.read(spark, small), store)
    risks = to_pandas(stored[early_warning.RISKS_TABLE])
    test, train = (risks[risks.split == split] for split in ("test", "train"))
    label = test.ends_in_monitor
    concordance = (
        np.sign(np.subtract.outer(test.risk[label].values, test.risk[~label].values))
        + 1
    ) / 2
    brier_score = ((test.risk - label) ** 2).mean()
    baseline_brier = ((train.ends_in_monitor.mean() - label) ** 2).mean()

    assert risks.risk.between(0, 1).all()
    assert concordance.mean() >= 0.87 and brier_score <= 0.8 * baseline_brier
    assert rows(stored[early_warning.QUALITY_TABLE]) == [
        pytest.approx(
            (len(test), concordance.mean(), brier_score, baseline_brier), abs=1e-3
        )
    ]


def test_early_pairs_match_reference_evidence_and_mart(spark, messy):
    evidence = run_reference_query("evidence", messy).to_pandas()
    early = evidence[evidence.assessment_date.astype(str) < "2025"]
    scores = early.groupby(["learner_id", "competency_domain"]).score_pct.agg(
        ["size", "mean"]
    )
    status = {
        (row[0], row[2]): row[-1]
        for row in rows(run_reference_query("progression_mart", messy))
    }
    assert_same_rows(
        queries.early_warning_model(spark, messy).drop("risk"),
        [
            (
                *pair,
                "test" if pair[0][-1] in "01" else "train",
                n,
                mean,
                status[pair] == "monitor",
            )
            for pair, n, mean in scores.itertuples()
        ],
    )


def test_holdout_labels_do_not_leak_into_risk_predictions(spark, tiny):
    pairs = early_warning.build_early_pairs(Model.read(spark, tiny))
    flipped = pairs.withColumn(
        "ends_in_monitor", F.expr("ends_in_monitor != (split = 'test')")
    )
    expected, actual = (
        early_warning.predict_risks(df).drop("ends_in_monitor")
        for df in (pairs, flipped)
    )
    assert_same_rows(expected, actual)


def test_estimates_beat_domain_mean_baseline_on_holdout(spark, small, store):
    stored = pair_estimates.publish_pair_estimates(Model.read(spark, small), store)
    estimates = to_pandas(stored[pair_estimates.ESTIMATES_TABLE])
    test, train = (
        estimates[estimates.split == split].dropna() for split in ("test", "train")
    )
    domain_means = test.competency_domain.map(
        train.groupby("competency_domain").learner_avg_score_pct.mean()
    )
    rmse, baseline_rmse = (
        np.sqrt(((predictions - test.learner_avg_score_pct) ** 2).mean())
        for predictions in (test.estimated_score_pct, domain_means)
    )
    assert estimates.estimated_score_pct.between(0, 1).all()
    assert rmse <= 0.9 * baseline_rmse
    assert_same_rows(
        stored[pair_estimates.QUALITY], [(len(test), float(rmse), float(baseline_rmse))]
    )


def test_estimates_cover_canonical_mart_pairs(spark, messy):
    mart = rows(run_reference_query("progression_mart", messy))
    assert_same_rows(
        queries.estimate_pair_scores(spark, messy).drop("split", "estimated_score_pct"),
        [
            (learner_id, domain, count, average)
            for learner_id, _, domain, count, average, *_ in mart
            if learner_id and domain in DOMAINS
        ],
    )


def test_target_pair_and_other_holdout_learners_do_not_leak_into_estimate(spark, tiny):
    pairs = Model.read(spark, tiny).mart.where(
        F.col("competency_domain").isin(*DOMAINS)
    )
    pairs = pairs.where("learner_id IS NOT NULL")
    is_holdout = F.expr("learner_id LIKE '%0'")
    in_domain = F.col("competency_domain") == DOMAINS[0]
    perturbed = pairs.withColumns(
        {
            name: F.when(is_holdout & in_domain, value).otherwise(F.col(name))
            for name, value in (
                ("learner_avg_score_pct", 0.01),
                ("valid_event_count", 40),
            )
        }
    )
    expected, actual = (
        pair_estimates.estimate_pair_scores(df, DOMAINS)
        .where(in_domain | ~is_holdout)
        .select("learner_id", "competency_domain", "estimated_score_pct")
        for df in (pairs, perturbed)
    )
    assert_same_rows(expected, actual)


def test_segments_have_low_inertia_and_are_numbered_by_size(spark, small, store):
    stored = segments.publish_segments(Model.read(spark, small), store)
    members = (
        to_pandas(stored[segments.MEMBERS_TABLE]).set_index("learner_id").sort_index()
    )
    mart = run_reference_query("progression_mart", small).to_pandas()
    gaps = mart[
        (mart.valid_event_count >= 2) & mart.competency_domain.isin(DOMAINS)
    ].pivot(
        index="learner_id",
        columns="competency_domain",
        values="gap_from_cohort_median_pct",
    )
    assert members.compared_domains.to_dict() == gaps.count(axis=1).to_dict()

    vectors = gaps.fillna(0)
    centroids = vectors.groupby(members.segment).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    sizes = members.segment.value_counts()
    assert list(sizes.index) == [1, 2, 3, 4]
    assert np.allclose(
        members.distance, distances[range(len(members)), members.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == members.segment).mean() >= 0.95
    assert (members.distance**2).sum() <= 0.64 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()
    assert_same_rows(
        stored[segments.CENTROIDS_TABLE],
        [
            (n, int(sizes[n]), domain, gap)
            for (n, domain), gap in centroids.stack().items()
        ],
    )


@pytest.mark.parametrize(
    "offsets", [[], [1e-9], [0.3], [-0.3, 0.3], [1e-9, 2e-9, 3e-9], [0.4, 1e-4, 1e-8]]
)
def test_outlier_vectors_form_singleton_segments(spark, offsets):
    num_outliers = len(offsets)
    gaps = [0.5] * 300 + [0.5 + offset for offset in offsets]
    vectors = make_df(
        spark,
        [(f"L{n:03d}", 1, [gap]) for n, gap in enumerate(gaps)],
        "learner_id string, compared_domains int, gaps array<double>",
    )
    members, _ = segments.segment_learners(vectors, ("Patient Care",))
    assert [row[2] for row in sorted(rows(members))] == [1] * 300 + list(
        range(2, num_outliers + 2)
    )


def test_suggestions_meet_accuracy_target_on_holdout(spark, small, store):
    stored = session_domains.publish_suggestions(Model.read(spark, small), store)
    actual = to_pandas(stored[session_domains.SUGGESTIONS_TABLE])
    test = actual[actual.split == "test"]
    hits = [
        domain in known
        for domain, known in zip(test.suggested_domain, test.known_domains)
    ]
    assert sorted(actual.session_id) == sorted(
        run_reference_query("session_dimension", small)[0].to_pylist()
    )
    assert (
        actual.suggested_domain.isin(DOMAINS).all()
        and actual.confidence.between(0, 1).all()
    )
    assert np.mean(hits) >= 0.65
    assert_same_rows(
        stored[session_domains.QUALITY], [(len(hits), float(np.mean(hits)))]
    )
    assert (
        stored[session_domains.TO_CONFIRM_TABLE].count()
        == (actual.split == "unmapped").sum()
    )


def test_suggestions_ignore_case_and_holdout_labels(spark, tiny):
    model = Model.read(spark, tiny)
    sessions = model.dim_session
    crosswalk = model.stg_competency_crosswalk
    uppercased = sessions.withColumns(
        {c: F.upper(c) for c in ("session_title", "block", "modality")}
    )
    perturbed_domain = F.expr(
        "if(session_id RLIKE '[01]$', 'Patient Care', competency_domain)"
    )
    perturbed_crosswalk = crosswalk.withColumn("competency_domain", perturbed_domain)
    expected, actual = (
        session_domains.suggest_session_domains(*tables).select(
            "session_id", "suggested_domain", "confidence"
        )
        for tables in ((sessions, crosswalk), (uppercased, perturbed_crosswalk))
    )
    assert_same_rows(expected, actual)


@pytest.mark.parametrize(
    ("number", "suggested"), [("1", (None, None)), ("2", (DOMAINS[1], 1.0))]
)
def test_models_handle_single_test_or_train_learner(spark, tmp_path, number, suggested):
    session_id = f"S{number}"
    tables = {
        "raw_learners": [learner(number)],
        "raw_curricular_experiences": [(session_id, None, None, None, None)],
        "raw_competency_crosswalk": [(session_id, "PC")],
        "raw_assessment_events": [event(number, 50, session=session_id)] * 2,
    }
    source_dir = write_sources(tmp_path, tables)
    assert rows(queries.early_warning_model(spark, source_dir))[0][-1] == 0.0
    assert rows(queries.estimate_pair_scores(spark, source_dir))[0][-1] == 0.5
    assert rows(queries.learner_segments(spark, source_dir))[0][1:] == (1, 1, 0.0)
    assert rows(queries.suggest_session_domains(spark, source_dir))[0][-2:] == suggested


@pytest.mark.parametrize(
    "query",
    [
        queries.session_adjusted_scores,
        queries.early_warning_model,
        queries.estimate_pair_scores,
        queries.learner_segments,
        queries.suggest_session_domains,
    ],
)
def test_models_handle_empty_input(spark, empty, query):
    assert rows(query(spark, empty)) == []
