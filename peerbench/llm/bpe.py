"""Byte-pair encoding and decoding, with words split at boundaries that no merge can cross.

A merge always yields a vocabulary token. Two bytes that are never adjacent in any token therefore
cannot be merged, and text can be split between them without changing its encoding. The resulting
fragments are short and repeat often. Each batch deduplicates its fragments and merges them in
vectorized passes, then concatenates the fragment ids in order for each text.

Ids are stored as one binary value of little-endian unsigned 32-bit integers per text, readable with
`numpy.frombuffer(value, TOKEN_ID_DTYPE)`. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerbench.functions.text import null_to_empty
from peerbench.llm.batches import iter_bounded_slices
from peerbench.llm.columns import pack_rows, unpack_rows
from peerbench.llm.vocabulary import Vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")

# Approximate input size that a task processes at once. A single larger value is processed whole.
_SLICE_BYTES = 2_000_000


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize texts of any length, adding `token_ids` and `n_tokens` columns.

    The ids match the `tokenizers` library without added special tokens, truncation or padding.
    Special token strings in a text are encoded as their ids. Null text is treated as empty and has
    no ids. `and_decode` also adds the output of `decode_documents`, without needing a second Python
    worker per task.

    All rows are preserved, including duplicates, and empty input gives empty output. Existing
    columns with the same names as the added ones are replaced.
    """
    schema = StructType.fromDDL(
        "token_ids binary, n_tokens long" + ", decoded string" * and_decode
    )

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_bounded_slices(batches, pc.binary_length, _SLICE_BYTES):
            ids = encode_texts(texts.to_pylist(), vocabulary)
            columns = [_id_lists_to_binary(ids), ids.value_lengths().cast(pa.int64())]
            if and_decode:
                columns.append(_decode(ids, vocabulary))
            yield pa.StructArray.from_arrays(columns, schema.names)

    text = F.make_valid_utf8(null_to_empty(F.col(text_column)))
    encoded = pack_rows(docs, encoded=encode(text))
    return unpack_rows(encoded, {name: F.col("encoded")[name] for name in schema.names})


def decode_documents(
    encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing one.

    As in the `tokenizers` library, tokens are joined by spaces if the vocabulary has no decoder,
    and unknown ids are skipped. Special tokens are kept. Null or empty ids give an empty string.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in iter_bounded_slices(batches, pc.binary_length, _SLICE_BYTES):
            yield _decode(_binary_to_id_lists(packed_ids), vocabulary)

    return encoded.withColumn("decoded", decode(F.coalesce(ids_column, F.lit(b""))))


def encode_texts(texts: Iterable[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    words, special_ids, text_offsets = [], [], [0]
    for text in texts:
        for plain_text, special_id in vocabulary.splitter.sections(text):
            words += vocabulary.splitter.words(plain_text)
            if special_id is not None:
                words.append(None)
                special_ids.append([special_id])
        text_offsets.append(len(words))

    indexed_words = pa.array(words, pa.string()).dictionary_encode()
    fragments, word_offsets = split_into_fragments(indexed_words.dictionary, vocabulary)
    fragments = _id_lists_to_binary(fragments).dictionary_encode()
    merged = _apply_merges(_binary_to_id_lists(fragments.dictionary), vocabulary)
    word_ids = _concat_list_groups(merged.take(fragments.indices), word_offsets)

    # Special tokens are null placeholders in `words`. Append their entries after the word entries.
    entries = pa.concat_arrays([word_ids, pa.array(special_ids, word_ids.type)])
    entry_indices = indexed_words.indices.fill_null(-1).to_numpy().copy()
    entry_indices[entry_indices < 0] = np.arange(len(word_ids), len(entries))
    return _concat_list_groups(entries.take(entry_indices), np.array(text_offsets))


def split_into_fragments(
    words: pa.StringArray, vocabulary: Vocabulary
) -> tuple[pa.ListArray, np.ndarray]:
    """Return fragments as lists of single-byte token ids, and each word's first fragment offset."""
    offsets, data = _get_offsets_and_data(words)
    last_byte_indices = offsets[1:] - 1
    symbols = vocabulary.byte_ids[data]
    symbols[last_byte_indices] = vocabulary.final_byte_ids[data[last_byte_indices]]

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(boundaries, symbols), boundaries.searchsorted(
        offsets
    )


def _apply_merges(fragments: pa.ListArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Repeatedly merge each fragment's best-ranked pair until no mergeable pairs remain."""
    offsets = fragments.offsets.to_numpy()
    ids = fragments.values.to_numpy().copy()
    keep_mask = np.ones(len(ids), bool)
    no_merge = len(vocabulary.merged_ids)

    # Symbol indices and lengths of the fragments that are still being merged.
    indices = np.arange(len(ids))
    lengths = np.diff(offsets)
    while len(indices):
        starts = lengths.cumsum() - lengths
        ranks = np.append(vocabulary.pair_ranks(ids[indices]), no_merge)
        ranks[starts + lengths - 1] = no_merge
        min_ranks = np.minimum.reduceat(ranks, starts)
        active = np.repeat(min_ranks < no_merge, lengths)
        left = _drop_overlapping_pairs(
            np.flatnonzero(active & (ranks == np.repeat(min_ranks, lengths)))
        )

        ids[indices[left]] = vocabulary.merged_ids[ranks[left]]
        keep_mask[indices[left + 1]] = active[left + 1] = False
        indices = indices[active]
        lengths = np.add.reduceat(active, starts)[min_ranks < no_merge]
    return pa.ListArray.from_arrays(
        np.append(0, keep_mask.cumsum())[offsets], ids[keep_mask]
    )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. `aaaa`), from the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) > 1, starts, 0)
    )
    return starts[(starts - run_start) % 2 == 0]


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.values.to_numpy()
    unknown_indices = np.flatnonzero(ids >= len(vocabulary.pieces))
    pieces = vocabulary.pieces.take(np.delete(ids, unknown_indices))
    text_pieces = pa.ListArray.from_arrays(
        offsets - unknown_indices.searchsorted(offsets), pieces
    )
    joined = pc.binary_join(text_pieces, vocabulary.separator)
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _concat_list_groups(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _id_lists_to_binary(id_lists: pa.ListArray) -> pa.BinaryArray:
    offsets = id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
    data = id_lists.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def _binary_to_id_lists(packed_ids: pa.Array) -> pa.ListArray:
    offsets, data = _get_offsets_and_data(packed_ids)
    return pa.ListArray.from_arrays(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE)
    )
