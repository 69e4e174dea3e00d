"""Test the pipeline stages in sequence on a synthetic corpus with injected quality issues."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from peerbench.scratch import materialize
from tests.llm.support import (
    clashing_columns_preserved,
    make_text,
    with_clashing_columns,
)
from tests.support import make_df, rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is unset"
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

CLEAN_DOCS = {doc_id: make_text(doc_id, 40) for doc_id in range(150)}
# "snorkface" is an invented stand-in for a toxic term.
TOXIC_DOCS = {
    doc_id: f"{make_text(doc_id, 40)} snorkface" for doc_id in range(200, 250)
}
DOCS_WITH_FOOTER = {
    n: f"{make_text(n, 40)}\nPage {n} of our newsletter" for n in range(300, 310)
}
EDGE_CASE_DOCS = {
    400: "Page 9 of our newsletter",
    401: None,
    402: "",
    None: make_text(403, 40),
}
DUPLICATE_DOCS = {
    500: make_text(500, 20_000),
    501: make_text(500, 20_000),
    502: f"{make_text(500, 20_000)} again",
}


def write_corpus(spark, data_dir, texts_by_id):
    records = [
        (n, text, [None, "a", "b"][(n or 0) % 3]) for n, text in texts_by_id.items()
    ]
    docs = make_df(spark, records + records[:3], DOCUMENT_SCHEMA)
    docs = with_clashing_columns(docs, "rejected", "n_dropped", "position", "others")
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = [
        (n, 1, int(n in TOXIC_DOCS)) for n in texts_by_id if n is not None and n % 2
    ]
    make_df(spark, labels, LABEL_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts_by_id = (
        CLEAN_DOCS | TOXIC_DOCS | DOCS_WITH_FOOTER | EDGE_CASE_DOCS | DUPLICATE_DOCS
    )
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts_by_id)
    tables = {
        "documents": (docs := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = docs = materialize(stage(spark, docs, data_dir))
    return tables


def collect_texts_by_id(df):
    return dict(rows(df.select("doc_id", "text")))


def test_removes_labelled_and_unlabelled_toxic_documents(outputs):
    assert (
        collect_texts_by_id(outputs["toxicity"])
        == CLEAN_DOCS | DOCS_WITH_FOOTER | EDGE_CASE_DOCS | DUPLICATE_DOCS
    )


def test_removes_footers_and_footer_only_documents(outputs):
    bodies = {doc_id: make_text(doc_id, 40) for doc_id in DOCS_WITH_FOOTER}
    edge_cases = {
        doc_id: text for doc_id, text in EDGE_CASE_DOCS.items() if doc_id != 400
    }
    assert (
        collect_texts_by_id(outputs["line_dedup"])
        == CLEAN_DOCS | bodies | edge_cases | DUPLICATE_DOCS
    )


def test_keeps_one_document_per_duplicate_group(outputs):
    id_counts = Counter(
        doc_id for (doc_id,) in rows(outputs["simhash_near_dedup"].select("doc_id"))
    )
    assert id_counts == Counter([*CLEAN_DOCS, *DOCS_WITH_FOOTER, 401, None, 500])


def test_keeps_one_intact_copy_of_article_with_many_near_duplicates(spark):
    article = "\n".join(make_text(600 + line, 25) for line in range(8))
    reprints = [(n, f"{article}\nReprinted in issue {n}", "a") for n in range(12)]
    cleaned = corpus_pipeline.remove_boilerplate(
        spark, make_df(spark, reprints, DOCUMENT_SCHEMA), ""
    )
    deduplicated = corpus_pipeline.remove_near_duplicates(
        spark, materialize(cleaned), ""
    )
    assert rows(deduplicated) == reprints[:1]


def test_source_mixing_upsamples_documents_and_every_copy_is_encoded(outputs):
    id_counts = Counter(
        doc_id for (doc_id,) in rows(outputs["source_mixing"].select("doc_id"))
    )
    assert (
        max(id_counts.values()) == 2
        and id_counts.keys()
        <= collect_texts_by_id(outputs["simhash_near_dedup"]).keys()
    )
    encoded = rows(outputs["bpe"].select("doc_id", "n_tokens", "token_ids"))
    assert Counter(doc_id for doc_id, _, _ in encoded) == id_counts
    assert all(
        len(token_ids) == 4 * n_tokens >= 160 for _, n_tokens, token_ids in encoded
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(outputs, name):
    assert outputs[name].dtypes == outputs["documents"].dtypes
    assert clashing_columns_preserved(outputs[name])


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}))) == []
