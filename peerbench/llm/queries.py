"""Queries that run the corpus operators on a folder of Parquet tables, using `recipe` settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.llm import recipe
from peerbench.llm.bpe import encode_documents
from peerbench.llm.columns import hex64
from peerbench.llm.line_templates import drop_recurring_lines
from peerbench.llm.neighbours import find_nearest_neighbours
from peerbench.llm.recipe import read_table
from peerbench.llm.sharding import assign_shards
from peerbench.llm.simhash import find_near_duplicate_groups
from peerbench.llm.url_filter import classify_urls, build_rule_table
from peerbench.llm.vocabulary import Vocabulary


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest embeddings by inner product, querying every twentieth id against the rest."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % recipe.QUERY_ID_STEP == 0)
    return find_nearest_neighbours(vectors, queries, recipe.NUM_NEIGHBOURS)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the lines whose template recurs across documents."""
    return drop_recurring_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its toxicity rejection flag."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return recipe.moderate_documents(docs, labels).select(
        "doc_id", "toxic_probability", "rejected", "spam_probability"
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stored size, checksum, shard and slot.

    The balancing policy (`law`) is `rows`: shard row counts differ by at most one. With bounded
    loads, a key alone does not determine its shard on a larger ring, so `grown_shard` is null.
    """
    text_bytes = null_to_empty(F.col("text")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + recipe.RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records, recipe.HASH_RING).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the URL rule applied to it, and the verdict."""
    return classify_urls(
        read_table(spark, folder, "pages"), build_rule_table(spark, recipe.URL_RULES)
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", hex64(F.col("fingerprint")))


def mix_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    return recipe.build_training_mix(read_table(spark, folder, "documents")).accounts()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(recipe.TOKENIZER_FILE)
    docs = read_table(spark, folder, "documents")
    return encode_documents(docs, vocabulary, and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
