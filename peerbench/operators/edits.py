"""Find strings at edit distance 1 using an equi-join instead of an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAPS = 128


def find_fuzzy_match_candidates(df: DataFrame) -> DataFrame:
    """Return the strings that may be one edit or adjacent transposition away from another.

    `df` must have a single column of distinct strings. Matching strings are equal after deleting at
    most one character from each. Checking this takes one shuffle of hashes only, so it is a cheap
    prefilter for finding the pairs. There may be a few false positives but no false negatives.
    Strings with at least `MAX_GAPS` characters are always kept.
    """
    text = F.col(df.columns[0])
    start = F.col("_start")
    deletion_variant = F.concat(F.left(text, start), F.substr(text, start + 2))
    # Deleting any character in a run of repeats gives the same variant, so only count it once.
    is_run_start = (start == 0) | (
        text.substr(start, F.lit(1)) != text.substr(start + 1, F.lit(1))
    )
    candidate_hashes_df = (
        df.filter(F.length(text) <= MAX_GAPS)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), F.length(text))))
        .filter(is_run_start)
        .select(
            F.xxhash64(deletion_variant).alias("_key"), F.hash(text).alias("_owner")
        )
        .withColumn("_texts", F.count("*").over(Window.partitionBy("_key")))
        .filter("_texts > 1")
        .select("_owner")
        .distinct()
    )
    return (
        df.join(
            candidate_hashes_df.hint("merge"), F.hash(text) == F.col("_owner"), "left"
        )
        .filter(F.isnotnull("_owner") | (F.length(text) >= MAX_GAPS))
        .drop("_owner")
    )


def find_single_edit_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the string pairs that differ by exactly one insertion, deletion or substitution.

    Such strings share the prefix and suffix around a gap that covers the edit. Each string gets a
    join key for every possible gap, so no pair is missed. Gaps are one character wide to keep keys
    selective, and only widen for strings longer than `MAX_GAPS` to keep the cost linear. The left
    side generates three times as many keys, so it should be the smaller DataFrame.

    Args:
        left_df: A single column of distinct strings.
        right_df: A single column of distinct strings, with a different column name.
    """
    left_text, right_text = map(F.col, (*left_df.columns, *right_df.columns))
    is_one_edit = F.when(
        left_text != right_text, F.levenshtein(left_text, right_text, 1) == 1
    )
    # Spark's size estimate ignores the explode fan-out, so force a sort-merge join over a broadcast.
    right_keyed_df = _generate_gap_keys(right_df, length_changes=(0,)).hint("merge")
    left_keyed_df = _generate_gap_keys(left_df, length_changes=(-1, 0, 1))
    return (
        left_keyed_df.join(right_keyed_df, "_key")
        .filter(is_one_edit)
        .drop("_key")
        .distinct()
    )


def find_transposition_pairs(df: DataFrame, match_column: str) -> DataFrame:
    """Return the string pairs that differ by one transposition of adjacent characters.

    `df` holds distinct strings, and each match is returned in `match_column`. As for single edits,
    the join key is the prefix and suffix around each gap, here with the gap's sorted characters.
    """
    text = F.col(df.columns[0])
    start = F.col("_start")
    step = F.ceil(F.length(text) / MAX_GAPS).cast("int")
    gap_chars = F.split(text.substr(start + 1, step + 1), "")
    join_key = F.xxhash64(
        start,
        F.left(text, start),
        F.sort_array(gap_chars),
        F.substr(text, start + step + 2),
    )
    keyed_df = (
        df.filter(F.length(text) > 1)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), F.length(text) - 2, step)))
        .select(join_key.alias("_key"), text)
    )
    diff_mask = F.zip_with(
        F.split(text, ""),
        F.split(match_column, ""),
        lambda a, b: F.when(a == b, "=").otherwise("x"),
    )
    is_transposition = F.when(
        text != F.col(match_column), F.array_join(diff_mask, "").rlike("^=*xx=*$")
    )
    right_keyed_df = keyed_df.toDF("_key", match_column).hint("merge")
    return (
        keyed_df.join(right_keyed_df, "_key")
        .filter(is_transposition)
        .drop("_key")
        .distinct()
    )


def _generate_gap_keys(df: DataFrame, length_changes: tuple[int, ...]) -> DataFrame:
    """Explode each string into one join key per gap, for each length offset in `length_changes`."""
    text = F.col(df.columns[0])
    length = F.col("_length")
    start = F.col("_start")
    target_lengths = F.array(*(F.length(text) + delta for delta in length_changes))
    width = F.greatest(F.ceil(length / MAX_GAPS), F.lit(1)).cast("int")
    gap_starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), width)
    join_key = F.xxhash64(
        length, start, F.left(text, start), F.right(text, length - start - width)
    )
    return (
        df.withColumn("_length", F.explode(target_lengths))
        .filter(length >= 0)
        .withColumn("_start", F.explode(gap_starts))
        .select(text, join_key.alias("_key"))
    )
