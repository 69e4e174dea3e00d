"""Score documents for categories of harmful content using a classifier chain.

Categories are predicted in sequence. Each linear model takes the text features and the
probabilities of the preceding categories (Read et al., "Classifier Chains for Multi-label
Classification", 2011). Training uses out-of-fold probabilities to avoid leakage, so later models
weight earlier ones by their performance on unseen text rather than on their training data.

The chain is fitted on a bounded sample of the labelled documents. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.functions.text import null_to_empty
from peerbench.llm.batches import iter_bounded_slices
from peerbench.llm.columns import pack_rows, unpack_rows, bind_once
from peerbench.llm.logistic import LinearModel, fit_linear_model
from peerbench.operators.frames import compute_once
from peerbench.scratch import release, materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Word prefixes act as stems to cover inflected forms, most of which are not in the training data.
_STEM_LENGTHS = (4, 6)
# BM25-style saturation: the count at which a feature reaches half its maximum grows with document
# length, so a single occurrence has more weight in a short document than in a long one.
_HALF_SATURATION_COUNT = 2
_HALF_SATURATION_COUNT_PER_WORD = 0.01
# Roughly a few paragraphs. With 50% overlap, any passage up to half this length fits in a window.
_WINDOW_WORDS = 200
_SLICE_HASHES = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and cross-validation settings for the in-memory training sample."""

    max_documents: int = 20_000
    # Total size of the sampled texts, which are never truncated. Their features take twice as much.
    max_bytes: int = 25_000_000
    folds: int = 3
    seed: int = 0


@dataclass(frozen=True)
class CategoryClassifier:
    """The model for one category, with its out-of-fold precision and recall at a 0.5 threshold."""

    category: str
    model: LinearModel
    precision: float | None
    recall: float | None


def fit_classifier_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[CategoryClassifier]:
    """Fit one model per category, in the order given.

    `labels_df` has the id and a Boolean or 0/1 column for each category. A null label excludes the
    row from that category's training set, and conflicting labels resolve to positive. Rows with a
    null id are ignored, and identical texts are deduplicated. A category with no positive examples
    (e.g. on empty input) is never predicted. The result is independent of row order.
    """
    if not categories or config.folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    *label_columns, features = _collect_training_sample(
        docs_df, labels_df, categories, config, id_column, text_column
    )
    fold_ids = np.arange(len(features)) % config.folds
    prev_probs = np.empty((len(features), 0))

    chain = []
    for category, column in zip(categories, label_columns):
        has_label = np.array(column.is_valid())
        y_true = np.array(column.fill_null(False))
        oof_probs = np.zeros(len(features))
        for fold in range(config.folds):
            val_mask = fold_ids == fold
            train_mask = has_label & (fold_ids != fold)
            model = fit_linear_model(
                features.filter(train_mask), prev_probs[train_mask], y_true[train_mask]
            )
            oof_probs[val_mask] = model.probabilities(
                features.filter(val_mask), prev_probs[val_mask]
            )

        model = fit_linear_model(
            features.filter(has_label), prev_probs[has_label], y_true[has_label]
        )
        y_pred = has_label & (oof_probs >= 0.5)
        chain.append(
            CategoryClassifier(
                category,
                model,
                _mean_or_none(y_true[y_pred]),
                _mean_or_none(y_pred[y_true]),
            )
        )
        prev_probs = np.column_stack([prev_probs, oof_probs])
        pa.default_memory_pool().release_unused()
    return chain


def score_documents(
    docs_df: DataFrame,
    chain: Sequence[CategoryClassifier],
    reject_thresholds: Mapping[str, float],
    text_column: str = "text",
    whole_text: Sequence[str] = (),
) -> DataFrame:
    """Add a `<category>_probability` column for each category and a `rejected` flag.

    A row is rejected if any probability is at or above its threshold in `reject_thresholds`. Each
    text is scored in full, without truncation, and in overlapping windows that cover every word.
    Each category takes the maximum probability, so a long text does not dilute a harmful passage.
    Categories in `whole_text` are document-level (e.g. quality) and use the full-text probability.

    Null text is scored as an empty string. All rows are preserved, including duplicates, and empty
    input gives empty output. Existing columns with the same names are overwritten.
    """
    categories = [classifier.category for classifier in chain]
    if unknown := {*reject_thresholds, *whole_text} - set(categories):
        raise ValueError(f"The chain has no categories named {sorted(unknown)}")
    is_doc_level = [category in whole_text for category in categories]

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in iter_bounded_slices(batches, pc.list_value_length, _SLICE_HASHES):
            windows, offsets = _add_window_bags(bags)
            features = _vectorize_bags(windows)
            probs = np.empty((len(features), 0))
            for classifier in chain:
                probs = np.column_stack(
                    [probs, classifier.model.probabilities(features, probs)]
                )
            doc_probs = np.where(
                is_doc_level, probs[offsets], np.maximum.reduceat(probs, offsets)
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(bags) + 1) * len(chain), doc_probs.ravel()
            )

    scored_df = compute_once(
        pack_rows(docs_df), scores=predict(_bag_of_hashes(F.col("row")[text_column]))
    )
    scores = {category: F.col("scores")[i] for i, category in enumerate(categories)}
    is_rejected = F.lit(False)
    for category, threshold in reject_thresholds.items():
        is_rejected |= scores[category] >= threshold
    probabilities = {
        f"{category}_probability": score for category, score in scores.items()
    }
    return unpack_rows(scored_df, probabilities | {"rejected": is_rejected})


def _collect_training_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
    id_column: str,
    text_column: str,
) -> list[pa.Array]:
    """Sample the labelled texts and return one label array per category, then the feature array."""
    aliases = {f"label_{i}": category for i, category in enumerate(categories)}
    doc_id = F.col(id_column).alias("id")
    seed = F.lit(config.seed)
    sampled_labels_df = (
        labels_df.groupBy(doc_id)
        .agg(
            *(
                F.max(F.col(category).cast("boolean")).alias(name)
                for name, category in aliases.items()
            )
        )
        .join(docs_df.select(doc_id).distinct(), "id", "left_semi")
        .orderBy(F.xxhash64(seed, "id"), "id")
        .limit(config.max_documents)
    )
    sample_df = materialize(
        docs_df.select(doc_id, null_to_empty(F.col(text_column)).alias("text"))
        .join(F.broadcast(sampled_labels_df), "id")
        .groupBy("text")
        .agg(*(F.max(name).alias(name) for name in aliases))
        .withColumns({"draw": F.xxhash64(seed, "text"), "size": F.octet_length("text")})
    )
    sizes_df = (
        sample_df.select("draw", "size").orderBy("draw").limit(config.max_documents)
    )
    sample_keys, byte_sizes = (
        column.to_numpy() for column in sizes_df.toArrow().columns
    )
    selected_keys = sample_keys[byte_sizes.cumsum() <= config.max_bytes]
    within_limits = (
        F.col("draw") <= int(selected_keys[-1]) if len(selected_keys) else F.lit(False)
    )

    vectorize_udf = F.arrow_udf(
        _vectorize_batches, "array<struct<feature int, value float>>"
    )
    features = vectorize_udf(_bag_of_hashes(F.col("text"))).alias("features")
    table = (
        sample_df.filter(within_limits)
        .orderBy("draw")
        .select(*aliases, features)
        .toArrow()
    )
    release(sample_df)
    return [column.combine_chunks() for column in table.columns]


def _bag_of_hashes(text: Column) -> Column:
    """Tokenize the full text and return the hashes of all lowercased words and their stems."""

    def hash_words(words: Column) -> Column:
        def hash_stems(length: int) -> Column:
            return F.transform(
                words, lambda word: F.hash(word.substr(1, length), F.lit(length))
            )

        return F.concat(
            F.transform(words, lambda word: F.hash(word)),
            *map(hash_stems, _STEM_LENGTHS),
        )

    return bind_once(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0),
        hash_words,
    )


def _add_window_bags(bags: pa.Array) -> tuple[pa.Array, list[int]]:
    """Return each document's bag followed by its sliding-window bags, and per-document offsets."""
    all_bags, doc_offsets = [], []
    for bag in bags:
        hashes = bag.values.to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
        doc_offsets.append(len(all_bags))
        all_bags.append(hashes.ravel())
        if (last_start := hashes.shape[1] - _WINDOW_WORDS) > 0:
            starts = [*range(0, last_start, _WINDOW_WORDS // 2), last_start]
            all_bags += [
                hashes[:, start : start + _WINDOW_WORDS].ravel() for start in starts
            ]
    return (
        pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, all_bags)]), np.concatenate(all_bags)
        ),
        doc_offsets,
    )


def _vectorize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return map(
        _vectorize_bags,
        iter_bounded_slices(batches, pc.list_value_length, _SLICE_HASHES),
    )


def _vectorize_bags(bags: pa.Array) -> pa.Array:
    """Convert bags to sparse vectors of `feature` (hash) and `value` (saturated count, 0 to 1)."""
    features = [np.empty(0, np.int32)]
    values = [np.empty(0, np.float32)]
    for bag in bags:
        unique_hashes, counts = np.unique(bag.values.to_numpy(), return_counts=True)
        word_count = len(bag) / (1 + len(_STEM_LENGTHS))
        half_saturation = (
            _HALF_SATURATION_COUNT + _HALF_SATURATION_COUNT_PER_WORD * word_count
        )
        features.append(unique_hashes)
        values.append((counts / (counts + half_saturation)).astype(np.float32))
    entries = pa.StructArray.from_arrays(
        [np.concatenate(features), np.concatenate(values)], ["feature", "value"]
    )
    return pa.ListArray.from_arrays(
        np.cumsum([len(hashes) for hashes in features]), entries
    )


def _mean_or_none(values: np.ndarray) -> float | None:
    return float(values.mean()) if len(values) else None
