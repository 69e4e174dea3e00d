"""Test the toxicity classifier chain on held-out rows. The insults defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from peerbench.llm import recipe, toxicity
from peerbench.llm.logistic import fit_linear_model
from peerbench.llm.toxicity import TrainingConfig, fit_classifier_chain, score_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    clashing_columns_preserved,
    make_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

LABEL_SCHEMA = "doc_id long, insult int, abuse int"
INSULTS = ["grumblewit", "snorkface", "dribblenose"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 240 documents and their labels. Every fourth has an insult, also labelled as abuse."""
    rng = random.Random(0)
    texts = [
        f"{make_text(n, 20)} {'' if n % 4 else rng.choice(INSULTS)}!"
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0), int(n % 4 == 0)) for n in range(240)]
    return documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def chain(corpus):
    return fit_classifier_chain(*corpus, ["insult", "abuse"])


@pytest.fixture
def fits(monkeypatch):
    """Record each `fit_linear_model` call as (texts, inputs, labels, fitted model)."""
    calls = []

    def fit_and_record(*args):
        calls.append((*args, fit_linear_model(*args)))
        return calls[-1][-1]

    monkeypatch.setattr(toxicity, "fit_linear_model", fit_and_record)
    return calls


def test_held_out_accuracy_on_sample_documents(spark, medium):
    docs, labels = (
        recipe.read_table(spark, medium, name) for name in ("documents", "labels")
    )
    scored = recipe.moderate_documents(docs, labels.filter("doc_id % 4 != 0"))
    held_out = scored.join(labels.filter("doc_id % 4 = 0"), "doc_id").select(
        "rejected", "toxic"
    )
    rejected, toxic = np.array(rows(held_out), bool).T
    assert rejected[toxic].mean() >= 0.95
    assert rejected[~toxic].mean() <= 0.005


def test_later_models_use_earlier_probabilities(chain):
    first, second = chain
    assert len(first.model.input_weights) == 0 and second.model.input_weights[0] > 0
    assert second.precision == second.recall == 1


def test_chain_trains_on_out_of_fold_probabilities(corpus, fits):
    fit_classifier_chain(*corpus, ["insult", "abuse"], TrainingConfig(folds=2))
    (texts, inputs, _, _), fold_fits = fits[-1], fits[:2]
    for train_texts, _, _, model in fold_fits:
        held_out = np.array(
            [row not in train_texts.to_pylist() for row in texts.to_pylist()[:20]]
        )
        predicted = model.probabilities(texts[:20], np.empty((20, 0)))
        assert held_out.sum() == 10 and np.allclose(
            inputs[:20, 0][held_out], predicted[held_out], 0, 1e-12
        )


def test_training_sample_respects_limits_and_ignores_row_order(corpus, fits):
    docs, labels = corpus
    for df in (docs, docs.repartition(7)):
        fit_classifier_chain(
            df, labels, ["insult"], TrainingConfig(max_documents=90, folds=2)
        )
    assert len(fits[2][0]) == 90 and fits[2][0] == fits[5][0]
    padded = docs.selectExpr("doc_id", "rpad(text, 200) AS text")
    fit_classifier_chain(
        padded, labels, ["insult"], TrainingConfig(max_bytes=2100, folds=2)
    )
    assert len(fits[-1][0]) == 10


def test_detects_toxic_passage_in_long_text(spark, chain):
    clean_words = make_text(999, 20_050).split()
    passage = (INSULTS * 4)[:10]
    texts = [
        " ".join(clean_words[:i] + passage + clean_words[i:])
        for i in (0, 195, 10_000, len(clean_words))
    ]
    texts += [make_text(999, 100_000) + " SNORKFACE", " ".join(clean_words)]
    scored = score_documents(
        documents(spark, texts), chain, {"abuse": 0.5}, whole_text=["insult"]
    )
    assert rows(scored.select("doc_id", "rejected")) == [(n, n < 5) for n in range(6)]
    assert scored.filter("insult_probability >= 0.5").isEmpty()


def test_scoring_handles_edge_case_rows(spark, chain):
    toxic_at_end = make_text(999, 100_000) + " SNORKFACE" * 1000
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "you grumblewit"),
        (4, toxic_at_end),
        (4, toxic_at_end),
    ]
    docs = with_clashing_columns(
        make_df(spark, edge_cases, DOCUMENT_SCHEMA), "rejected"
    )
    scored = score_documents(docs, chain, {"abuse": 0.5})
    assert rows(scored.select("doc_id", "rejected")) == [
        (n, bool(text)) for n, text in edge_cases
    ]
    assert clashing_columns_preserved(scored)
    assert score_documents(docs.limit(0), chain, {"abuse": 0.5}).isEmpty()


def test_training_handles_edge_case_rows(spark, corpus):
    docs, labels = corpus
    edge_case_docs = make_df(
        spark, [(900, None), (901, ""), (None, "snorkface")], DOCUMENT_SCHEMA
    )
    edge_case_labels = [
        (900, 0, None),
        (901, None, 0),
        (None, 0, 0),
        (0, 0, 0),
        (555, 1, 1),
    ]
    docs = with_clashing_columns(
        docs.union(docs).union(edge_case_docs), "insult", "features", "label_0"
    )
    labels = with_clashing_columns(
        labels.union(make_df(spark, edge_case_labels, LABEL_SCHEMA)), "text"
    )
    assert [
        stage.recall
        for stage in fit_classifier_chain(docs, labels, ["insult", "abuse"])
    ] == [1, 1]


@pytest.mark.parametrize("kept", ["false", "insult = 0"])
def test_rejects_nothing_when_trained_without_positive_examples(corpus, kept):
    docs, labels = corpus
    chain = fit_classifier_chain(docs, labels.filter(kept), ["insult", "abuse"])
    assert (
        score_documents(docs, chain, {"insult": 0.5, "abuse": 0.5})
        .filter("rejected")
        .isEmpty()
    )


def test_linear_model_learns_positive_rate_with_and_without_a_feature():
    features = pa.array([[{"feature": 7, "value": 1.0}]] * 1000 + [[]] * 1000)
    labels = np.array([True] * 800 + [False] * 1100 + [True] * 100)
    empty_inputs = np.empty((2000, 0))
    probabilities = fit_linear_model(features, empty_inputs, labels).probabilities(
        features, empty_inputs
    )
    assert probabilities[[0, -1]] == pytest.approx([0.8, 0.1], abs=0.01)
