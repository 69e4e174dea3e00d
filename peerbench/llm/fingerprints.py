"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

This is the scaled sketch of Irber et al., "Lightweight compositional analysis of metagenomes with
FracMinHash" (2022). Whether a shingle is kept depends only on that shingle. As a result, a sketch
grows with its text, the sketch of a collection is the union of its members' sketches, and a
paragraph can be searched for in a book or a whole corpus. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.llm.columns import hex64, bind_once, words
from peerbench.operators.joins import lookup
from peerbench.operators.skew import HotKeys

SCALE = 8
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's sorted, distinct shingle hashes in the lowest `1 / scale` of the hash range.

    Case and whitespace differences are ignored. A text with fewer than `shingle_words` words forms
    one shingle. Null or blank text gives an empty sketch, and short text may too.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_shingles(tokens: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.slice(tokens, start, shingle_words)), 1
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - shingle_words + 1, F.lit(1))
        )
        return F.when(F.size(tokens) > 0, F.transform(starts, hash_at)).otherwise(
            F.array()
        )

    return F.sort_array(
        F.array_distinct(
            downsample_sketch(bind_once(words(F.lower(text)), hash_shingles), scale)
        )
    )


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger `scale`. Only sketches with the same scale are comparable."""
    if scale < 1:
        raise ValueError("The scale must be at least 1")
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def merge(one: Column, other: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(one, other))


def resemblance(one: Column, other: Column, same_text: Column | None = None) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their sketches.

    Two empty sketches carry no information, so the result is 1 if `same_text` is true and 0 if it
    is false. Pass it whenever texts can be short; without it, two empty sketches count as equal.
    """
    total = F.size(one) + F.size(other)
    fallback = F.lit(1.0) if same_text is None else same_text.cast("double")
    return bind_once(
        F.size(F.array_intersect(one, other)),
        lambda n_shared: F.when(total == 0, fallback).otherwise(
            n_shared / (total - n_shared)
        ),
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if `query` is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hex digits per hash."""
    return F.array_join(F.transform(hashes, hex64), "")


def fingerprint_documents(
    docs: DataFrame,
    text_column: str = "text",
    sketch_column: str = "sketch",
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the `sketch` of each full text, regardless of length, without a shuffle.

    All rows are preserved, including duplicates, and empty input gives empty output. Null text
    gives an empty sketch. An existing `sketch_column` is replaced.
    """
    return docs.withColumn(
        sketch_column, sketch(F.col(text_column), scale, shingle_words)
    )


def merge_group_sketches(
    sketches: DataFrame, *group_columns: str, sketch_column: str = "sketch"
) -> DataFrame:
    """Merge sketches per group, or across the whole table, into one row per `shingle_hash`.

    A merged sketch grows with its group, so it is never collected into an array. Null keys form
    their own group.
    """
    return sketches.select(
        *group_columns, F.explode(sketch_column).alias("shingle_hash")
    ).distinct()


def compute_corpus_containment(
    sketches: DataFrame,
    corpus: DataFrame,
    id_column: str = "doc_id",
    sketch_column: str = "sketch",
) -> DataFrame:
    """Estimate each document's containment in `corpus`, the output of `merge_group_sketches`.

    Returns one row per id, including null, with `n_hashes`, `n_shared` and their ratio
    `containment`, which is null for an empty sketch. Counts are summed across rows with the same
    id. `sketches` may be read twice, so persist it first.
    """
    hashes = sketches.select(
        F.col(id_column).alias("id"),
        F.explode_outer(sketch_column).alias("shingle_hash"),
    )
    corpus_hashes = (
        corpus.select("shingle_hash").distinct().withColumn("is_shared", F.lit(True))
    )
    return (
        lookup(hashes, corpus_hashes, ["shingle_hash"], hot=HotKeys(hashes))
        .groupBy(F.col("id").alias(id_column))
        .agg(
            F.count("shingle_hash").alias("n_hashes"),
            F.count("is_shared").alias("n_shared"),
        )
        .withColumn("containment", F.try_divide("n_shared", "n_hashes"))
    )
