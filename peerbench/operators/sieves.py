"""Exact joins that avoid shuffling most rows when the lookup table is too large to broadcast.

A bitmap with a few bits per key is broadcast instead of the table. It resolves most rows exactly,
and only the rest are shuffled. The bitmap is capped at the broadcast limit, so it becomes less
effective beyond roughly ten million keys. The input is read more than once and should be stored.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.operators import joins
from peerbench.operators.entities import count_rows
from peerbench.operators.skew import HotKeys, will_be_broadcast
from peerbench.scratch import materialize

_BYTES_PER_WORD = 32
_KEYS_PER_WORD = 6
# Each code has two of four bits set, so the bitwise OR of different codes is never a valid code.
_CODES = (0b0011, 0b0101, 0b0110, 0b1001, 0b1010, 0b1100)
_NO_CODE = 0b1111


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are in `lookup_df`, using null-safe equality."""
    if will_be_broadcast(lookup_df):
        return joins.lookup(df, lookup_df.select(*keys), keys, "left_semi")
    _, joined_df = _split_by_bloom_filter(df, lookup_df, keys)
    return joined_df.filter("_is_found").drop("_is_found")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` are not in `lookup_df`, using null-safe equality."""
    if will_be_broadcast(lookup_df):
        return joins.lookup(df, lookup_df.select(*keys), keys, "left_anti")
    unmatched_df, joined_df = _split_by_bloom_filter(df, lookup_df, keys)
    return unmatched_df.unionByName(
        joined_df.filter("_is_found IS NULL").drop("_is_found")
    )


def lookup_flags(
    df: DataFrame, lookups_by_key: Mapping[str, DataFrame], hot: HotKeys | None = None
) -> DataFrame:
    """Left-join each lookup table on its key in the mapping, using null-safe equality.

    Each table must have one row per key. Its other columns should be dominated by a few value
    combinations.
    """
    flagged_df = df
    for key, lookup_df in lookups_by_key.items():
        flags_df = materialize(
            joins.lookup(df.select(key).distinct(), lookup_df, [key], shuffled=True)
        )
        flagged_df = _attach(flagged_df, flags_df, key, hot)
    return flagged_df


def _attach(
    df: DataFrame, flags_df: DataFrame, key: str, hot: HotKeys | None
) -> DataFrame:
    """Join `flags_df`, which has exactly one row for every key in `df`.

    Each key's flag combination is encoded and ORed into a bitmap slot chosen by the key's hash. If
    a slot holds a valid code, all its keys share that combination. Other rows fall back to a
    shuffle join.
    """
    flag_schema = flags_df.drop(key).schema
    combination_counts = count_rows(flags_df, *flag_schema.names, name="_keys")
    codebook = dict(
        zip(_CODES, combination_counts.orderBy(F.desc("_keys")).take(len(_CODES)))
    )
    flag_code = F.lit(_NO_CODE)
    decoded = {flag.name: F.lit(None) for flag in flag_schema}
    for code, combination in codebook.items():
        is_match = F.lit(True)
        for flag in flag_schema:
            value = F.lit(combination[flag.name]).cast(flag.dataType)
            is_match &= F.col(flag.name).eqNullSafe(value)
            decoded[flag.name] = F.when(F.col("_code") == code, value).otherwise(
                decoded[flag.name]
            )
        flag_code = F.when(is_match, code).otherwise(flag_code)

    key_hash = F.xxhash64(key)
    word_index = _word(
        key_hash, sum(combination["_keys"] for combination in codebook.values())
    )
    bit_offset = (4 * F.pmod(key_hash, F.lit(16))).cast("int")
    slot = F.call_function("shiftright", F.col("_marks"), bit_offset).bitwiseAND(
        _NO_CODE
    )
    encoded_df = (
        _with_bitmask(df, flags_df, word_index, _shift_left(flag_code, bit_offset))
        .withColumn("_code", F.coalesce(slot, F.lit(_NO_CODE)))
        .drop("_marks")
    )
    is_resolved = F.col("_code").isin(*_CODES)
    resolved_df = encoded_df.filter(is_resolved).withColumns(decoded).drop("_code")
    unresolved_df = encoded_df.filter(~is_resolved).drop("_code")
    return resolved_df.unionByName(
        joins.lookup(unresolved_df, flags_df, [key], hot=hot, shuffled=True)
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and candidates using a Bloom filter of `lookup_df`.

    Candidates are verified by a join that sets `_is_found` to true, or null for false positives.
    """
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    word_index = _word(key_hash, lookup_df.count() // _KEYS_PER_WORD)
    offsets = (F.pmod(F.shiftright(key_hash, shift), F.lit(64)) for shift in (0, 6, 12))
    bits = reduce(
        lambda a, b: a.bitwiseOR(b),
        (_shift_left(F.lit(1), offset) for offset in offsets),
    )
    bitmask_df = _with_bitmask(df, lookup_df, word_index, bits)
    may_match = F.col("_marks").bitwiseAND(bits).eqNullSafe(bits)
    unmatched_df, candidates_df = (
        bitmask_df.filter(cond).drop("_marks") for cond in (~may_match, may_match)
    )
    # Use a left join, because Spark would push a semi-join or anti-join below the filter.
    keys_df = lookup_df.select(*keys).distinct().withColumn("_is_found", F.lit(True))
    return unmatched_df, joins.lookup(
        candidates_df, keys_df, keys, hot=HotKeys(candidates_df), shuffled=True
    )


def _word(key_hash: Column, num_words: int) -> Column:
    """Return a key's word index in the bitmap. The low hash bits are reserved for bit offsets."""
    capped_num_words = max(
        min(num_words, joins.BROADCAST_LIMIT_BYTES // _BYTES_PER_WORD), 1
    )
    return F.pmod(F.shiftright(key_hash, 18), F.lit(capped_num_words))


def _shift_left(bits: Column, offset: Column) -> Column:
    return F.call_function("shiftleft", bits.cast("long"), offset.cast("int"))


def _with_bitmask(
    df: DataFrame, lookup_df: DataFrame, word_index: Column, bits: Column
) -> DataFrame:
    """Add `_marks`, the OR of `bits` over lookup rows with the same `word_index` (null if none)."""
    bitmap_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_marks")
    )
    return df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left").drop(
        "_word"
    )
