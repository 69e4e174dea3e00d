"""Probabilistic record linkage to find learner IDs that likely belong to the same person.

Candidates are scored as in Fellegi and Sunter, "A Theory for Record Linkage" (1969): each field
multiplies the match odds by the likelihood ratio of its agreement level (match versus non-match),
so a rare name carries more weight than a common one.

The same weights drive blocking. A record is blocked on one field, and on a second and third
whenever that field alone could not reach the threshold. A common value therefore never forms a
block by itself, and no qualifying pair is missed.
"""

import math
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions.numbers import settle
from peerbench.functions.text import empty_to_null, normalize_text, map_labels
from peerbench.operators.edits import (
    find_fuzzy_match_candidates,
    find_single_edit_pairs,
    find_transposition_pairs,
)
from peerbench.operators.entities import latest_per_key
from peerbench.operators.frames import explode_records, union_with_labels
from peerbench.operators.joins import drop_null_keys, lookup
from peerbench.operators.skew import HotKeys
from peerbench.scratch import checkpoint, materialize

# Assumed fraction of learners who have enrolled under a second ID.
REENROLMENT_RATE = 0.02

# Assumed m-probabilities: how often one person's records agree, differ by a typo or fully differ.
AGREEMENT_RATES = {
    "first_name": {"same": 0.95, "similar": 0.04, "different": 0.01},
    "last_name": {"same": 0.85, "similar": 0.05, "different": 0.10},
    "email": {"same": 0.49, "similar": 0.01, "different": 0.50},
}
# Most selective field first, since it most often makes blocking on the others unnecessary.
FIELDS = ("email", "last_name", "first_name")

# Assumed fraction of email addresses shared by more than one person.
SHARED_MAILBOX_RATE = 0.001

# Assumed maximum number of email addresses per person. A name with more counts as several people.
ADDRESSES_PER_PERSON = 25

# Maps accented Latin letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def fuzzy_learner_linkage(
    roster_df: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return likely duplicate ID pairs, with each field's agreement level but not its values.

    Records with identical names and email form one profile. When two profiles match, or one matches
    itself, each ID in either is paired with the smallest ID in the other. This links the same
    people as emitting all pairs, regardless of ID order. `match_probability` is based on the
    assumed rates above; it is intended for ranking and has not been calibrated.
    """
    if not 0 < min_probability < 1:
        raise ValueError("min_probability must lie between 0 and 1")
    records_df = checkpoint(
        drop_null_keys(roster_df, "learner_id")
        .select(
            "learner_id",
            normalize_name(F.col("first_name")).alias("first_name"),
            normalize_name(F.col("last_name")).alias("last_name"),
            F.when(F.col("email").contains("@"), normalize_text(F.col("email"))).alias(
                "email"
            ),
        )
        .distinct()
    )
    population = max(records_df.count(), 1)
    # Replace values with their hashes so that very long names are not shuffled with every key.
    ids = records_df.select(
        "learner_id", *(_code(F.col(field)).alias(field) for field in FIELDS)
    )
    ids = ids.withColumn("profile", _block([F.col(field) for field in FIELDS]))
    profiles_df = materialize(
        _build_profiles(ids, materialize(_compute_value_stats(records_df)))
    )

    agreements = {
        f"{field}_match": _agreement_level(field) for field in AGREEMENT_RATES
    }
    ratios = (_likelihood_ratio(field, population) for field in FIELDS)
    odds = REENROLMENT_RATE / population * math.prod(ratios)
    symmetric_pairs = explode_records(
        {
            "profile": F.col(f"{side}.profile"),
            "partner_id": F.col(f"{other_side}.first_id"),
        }
        for side, other_side in (("one", "other"), ("other", "one"))
    )
    matches_df = (
        _candidates(profiles_df, population, min_probability)
        .withColumns(agreements)
        .select(
            symmetric_pairs,
            settle(odds / (1 + odds)).alias("match_probability"),
            *agreements,
        )
        .filter(F.col("match_probability") >= min_probability)
    )
    id_cols = ("learner_id", "partner_id")
    id_pairs_df = (
        lookup(ids, matches_df, ["profile"], "inner", HotKeys(ids))
        .filter("learner_id != partner_id")
        .select(
            F.greatest(*id_cols).alias("learner_id"),
            F.least(*id_cols).alias("matched_learner_id"),
            "match_probability",
            *agreements,
        )
    )
    return latest_per_key(
        id_pairs_df, ["learner_id", "matched_learner_id"], ["match_probability"]
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, quoted nicknames, suffixes and non-letters."""
    letters = F.regexp_replace(F.lower(name), r'(?s)"[^"]*+"|,.*|\P{L}', "")
    unaccented = F.translate(
        letters, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return empty_to_null(unaccented)


def _code(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def _block(hashes: list[Column]) -> Column:
    """Combine field hashes into one key, adding null indicators because xxhash64 skips nulls."""
    return F.xxhash64(*hashes, *map(F.isnull, hashes))


def _compute_value_stats(records_df: DataFrame) -> DataFrame:
    """Return the estimated person count (`bearers`) and similar values (`near`) per field value.

    Values are keyed by `field` and `code`. People are counted by full name rather than ID, so one
    person with many IDs does not inflate their name's frequency. Similar values are one edit or
    transposition away, so their number is bounded by the value's length and the alphabet size.
    """
    contact_count = F.count_distinct(F.coalesce("email", "learner_id"))
    names_df = records_df.groupBy("first_name", "last_name").agg(
        F.ceil(contact_count / ADDRESSES_PER_PERSON).alias("people")
    )
    emails_df = records_df.drop("learner_id").distinct().withColumn("people", F.lit(1))
    counts_by_field = {
        field: df.groupBy(F.col(field).alias("value")).agg(
            F.sum("people").alias("bearers")
        )
        for field, df in (
            ("first_name", names_df),
            ("last_name", names_df),
            ("email", emails_df),
        )
    }
    counts_df = checkpoint(
        drop_null_keys(union_with_labels(counts_by_field, "field"), "value")
    )
    hashed_df = counts_df.select(
        "field", _code(F.col("value")).alias("code"), "bearers"
    )

    candidates_df = checkpoint(
        find_fuzzy_match_candidates(counts_df.select("value").distinct())
    )
    typos_df = find_single_edit_pairs(candidates_df, candidates_df.toDF("other")).union(
        find_transposition_pairs(candidates_df, "other")
    )
    similar_df = (
        typos_df.select(
            _code(F.col("value")).alias("own"), _code(F.col("other")).alias("code")
        )
        .join(hashed_df, "code")
        .groupBy("field", "own")
        .agg(F.collect_list(F.struct("code", "bearers")).alias("near"))
        .withColumnRenamed("own", "code")
    )
    stats_df = hashed_df.join(similar_df, ["field", "code"], "left")
    return stats_df.withColumn("near", F.coalesce("near", F.array()))


def _build_profiles(ids: DataFrame, values: DataFrame) -> DataFrame:
    """Return each `profile`, its `first_id` and a nullable `_compute_value_stats` row per field."""
    hash_cols = {field: f"{field}_code" for field in FIELDS}
    hashed_df = ids.withColumnsRenamed(hash_cols)
    profiles_df = hashed_df.groupBy("profile", *hash_cols.values()).agg(
        F.min("learner_id").alias("first_id")
    )
    hot_keys = HotKeys(hashed_df, list(hash_cols.values()))
    for field, hash_col in hash_cols.items():
        stats_df = values.filter(F.col("field") == field).select(
            F.col("code").alias(hash_col),
            F.struct("code", "bearers", "near").alias(field),
        )
        profiles_df = lookup(profiles_df, stats_df, [hash_col], hot=hot_keys)
    return profiles_df.drop(*hash_cols.values())


def _candidates(
    profiles_df: DataFrame, population: int, min_probability: float
) -> DataFrame:
    """Generate a superset of the profile pairs (`one`, `other`) that reach `min_probability`.

    Blocking keys are built field by field from the exact value, a similar value or a wildcard. Keys
    that can no longer reach the threshold are pruned. Once a probe key could already reach it, the
    remaining fields are wildcards.
    """
    # The tolerance accounts for the rounding of probabilities.
    min_odds = (min_probability - 1e-9) / (1 - min_probability)
    min_ratio = max(min_odds * population / REENROLMENT_RATE, 1)

    def build_option(field: str, value: Column, agreement: str) -> Column:
        # In the best case the frequency includes the other record, as in `_likelihood_ratio`.
        frequency = F.greatest(value["bearers"], F.col(f"one.{field}.bearers"))
        min_frequency = F.greatest(frequency - int(agreement == "same"), F.lit(1))
        ratio = AGREEMENT_RATES[field][agreement] / _random_match_probability(
            field, min_frequency, population
        )
        return F.struct(value["code"].alias("code"), ratio.alias("ratio"))

    wildcard = F.struct(
        F.lit(None).cast("long").alias("code"), F.lit(1.0).alias("ratio")
    )
    exact = {
        field: build_option(field, F.col(f"one.{field}"), "same") for field in FIELDS
    }

    def build_probe_options(field: str) -> Column:
        similar = F.transform(
            f"one.{field}.near", lambda value: build_option(field, value, "similar")
        )
        return F.when(
            F.col("bound") <= min_ratio, F.array_append(similar, exact[field])
        )

    def build_blocks(options_by_field: dict[str, Column]) -> DataFrame:
        df = profiles_df.select(F.struct("*").alias("one"), F.lit(1.0).alias("bound"))
        for next_index, field in enumerate(FIELDS, 1):
            informative = F.filter(
                options_by_field[field], lambda option: option["ratio"] > 1
            )
            options = F.array_append(F.coalesce(informative, F.array()), wildcard)
            remaining_bound = math.prod(
                F.greatest(exact[later_field]["ratio"], F.lit(1.0))
                for later_field in FIELDS[next_index:]
            )
            df = (
                df.withColumn(field, F.explode(options))
                .withColumn("bound", F.col("bound") * F.col(f"{field}.ratio"))
                .filter(F.col("bound") * remaining_bound > min_ratio)
            )
        return df.select(_block([F.col(f"{field}.code") for field in FIELDS]), "one")

    probe_df = build_blocks(
        {field: build_probe_options(field) for field in FIELDS}
    ).toDF("block", "one")
    index_df = build_blocks({field: F.array(exact[field]) for field in FIELDS}).toDF(
        "block", "other"
    )
    # Prevent a broadcast join, because Spark's size estimate ignores the fan-out from blocking.
    return probe_df.join(index_df.hint("merge"), "block").filter(
        "one.profile <= other.profile"
    )


def _agreement_level(field: str) -> Column:
    left_hash = F.col(f"one.{field}.code")
    right_hash = F.col(f"other.{field}.code")
    return (
        F.when(left_hash == right_hash, "same")
        .when(F.array_contains(f"one.{field}.near.code", right_hash), "similar")
        .when(left_hash != right_hash, "different")
        .otherwise("missing")
    )


def _likelihood_ratio(field: str, population: int) -> Column:
    agreement = F.col(f"{field}_match")
    frequency = F.greatest(f"one.{field}.bearers", f"other.{field}.bearers")
    # If the two records spell the full name differently, the frequency counts them as two people.
    left_name, right_name = (
        F.array(f"{side}.first_name.code", f"{side}.last_name.code")
        for side in ("one", "other")
    )
    frequency -= ((agreement == "same") & (left_name != right_name)).cast("int")
    u_probability = F.when(agreement == "different", 1.0).otherwise(
        _random_match_probability(field, frequency, population)
    )
    return F.coalesce(
        map_labels(agreement, AGREEMENT_RATES[field]) / u_probability, F.lit(1.0)
    )


def _random_match_probability(field: str, frequency: Column, population: int) -> Column:
    """Return the u-probability: the chance an unrelated person has a value of this frequency."""
    return frequency * (SHARED_MAILBOX_RATE if field == "email" else 1.0) / population
