"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its result is materialized as Parquet in the shared directory, so losing an executor never
recomputes an earlier stage. All stages except the last preserve their input columns.

    python corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.llm import recipe
from peerbench.llm.bpe import encode_documents
from peerbench.llm.columns import WORD_PATTERN
from peerbench.llm.line_templates import drop_recurring_lines
from peerbench.llm.simhash import drop_near_duplicates
from peerbench.llm.vocabulary import Vocabulary
from peerbench.scratch import release, materialize
from peerbench.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier chain trained on the `labels` table.

    If there are no toxic training examples, no documents are rejected.
    """
    scored = recipe.moderate_documents(
        _pack_other_columns(docs), recipe.read_table(spark, sf_dir, "labels")
    )
    return _restore_columns(scored.filter(~F.col("rejected")), docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match a recurring template, and drop documents left without words.

    Long passages are kept in the first document that contains them, so an article with many
    near-duplicates is not lost. Texts that were already null or blank pass through unchanged.
    """
    cleaned = drop_recurring_lines(
        _pack_other_columns(docs), passage_tokens=recipe.PASSAGE_TOKENS
    )
    return _restore_columns(
        cleaned.filter((F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)),
        docs,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, ordered by position.

    Texts without words are excluded.
    """
    mixed = recipe.build_training_mix(_pack_other_columns(docs, "source")).documents()
    return _restore_columns(mixed.orderBy("position"), docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and the SHA-256 hash of the decoded text."""
    vocabulary = Vocabulary.load(recipe.TOKENIZER_FILE)
    return encode_documents(docs, vocabulary, and_decode=True).select(
        "doc_id",
        "source",
        "n_tokens",
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces an empty result."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _pack_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and pack non-text columns in a struct to avoid name collisions."""
    return docs.select(
        "doc_id",
        "text",
        *required_cols,
        F.struct("*").dropFields("text").alias("others"),
    )


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select("others.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise documents."
    )
    parser.add_argument("folder", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("target", help="new folder for the tokenised mix")
    options = parser.parse_args()
    run(get_session(), options.folder).write.parquet(options.target)
