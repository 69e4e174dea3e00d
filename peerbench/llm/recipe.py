"""Corpus preparation settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerbench.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from peerbench.llm.sharding import HashRing
from peerbench.llm.toxicity import fit_classifier_chain, score_documents
from peerbench.llm.url_filter import ALLOW, BLOCK

TOKENIZER_FILE = "word_bpe_49k.json"

NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20

HASH_RING = HashRing(shards=40)
# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 16

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# The spam classifier runs first and feeds the toxicity model, but only toxicity causes rejection.
REJECTION_THRESHOLDS = {"toxic": 0.5}

# Recurring text with at least this many tokens is content, not boilerplate, so one copy is kept.
PASSAGE_TOKENS = 50

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table such as `documents.parquet`, a file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def moderate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a classifier chain fitted on `labels`, where `quality` 0 means spam."""
    category_labels = labels.select(
        "doc_id", (F.col("quality") == 0).alias("spam"), "toxic"
    )
    chain = fit_classifier_chain(docs, category_labels, ["spam", "toxic"])
    return score_documents(docs, chain, REJECTION_THRESHOLDS, whole_text=["spam"])


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan the training mix using the configured source weights and budget."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), BUDGET_SHARE, MAX_EPOCHS
    )
