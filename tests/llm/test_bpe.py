"""Test BPE encoding, which splits at guaranteed token boundaries, against `tokenizers`."""

import functools
import hashlib
import json
import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerbench.llm import queries
from peerbench.llm.bpe import (
    TOKEN_ID_DTYPE,
    split_into_fragments,
    decode_documents,
    encode_documents,
    encode_texts,
)
from peerbench.llm.vocabulary import Vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    clashing_columns_preserved,
    make_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is unset"
)

WORD_FILE, BYTE_FILE = FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *"aaeé'sStT1٣½ \t\n\x00\x1c\x85\xa0\u2003\u0301\u0338İΣςß<|>!.🦉中ก",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "'ll", "the", "ing"),
]


@functools.cache
def both(name):
    return Vocabulary.load(name), Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )


def assert_same_token_ids(name, texts):
    vocabulary, reference = both(name)
    expected = [
        enc.ids for enc in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]
    actual = encode_texts(texts, vocabulary).to_pylist()
    for text, actual_ids, expected_ids in zip(texts, actual, expected, strict=True):
        assert actual_ids == expected_ids, ascii(text)


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_same_token_ids(name, texts)


def test_all_unicode_scripts_match_reference_tokenizer():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    samples = [
        f"a{chr(code)}\N{COMBINING DOT BELOW}!{chr(code)} " for code in code_points
    ]
    assert_same_token_ids(
        WORD_FILE, ["".join(samples[i : i + 4]) for i in range(0, len(samples), 4)]
    )


@pytest.mark.parametrize("name", FILES)
def test_encodes_long_runs_without_whitespace(name):
    assert_same_token_ids(
        name,
        ["a" * 50_001, "ab" * 9_000, "!" * 777, make_text(1, 3000).replace(" ", "")],
    )


def test_splits_words_only_at_boundaries_no_token_spans():
    vocabulary, _ = both(WORD_FILE)
    fragments, offsets = split_into_fragments(pa.array(["the", "theдthe"]), vocabulary)
    assert [len(fragment) for fragment in fragments] == [3, 3, 2, 3]
    assert offsets.tolist() == [0, 1, 4]


@pytest.mark.parametrize("name", FILES)
def test_handles_edge_case_rows(spark, name):
    vocabulary, reference = both(name)
    edge_cases = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "".join(EDGE_CASE_FRAGMENTS)),
        (3, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    edge_cases += [(4, f"{make_text(1, 2000)} " * 170), (5, "after a very long text")]
    docs = with_clashing_columns(
        make_df(spark, edge_cases, DOCUMENT_SCHEMA).coalesce(1), "token_ids", "decoded"
    )
    result = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    actual = rows(result.select("doc_id", "text", "token_ids", "n_tokens", "decoded"))
    assert [row[:2] for row in actual] == edge_cases
    for _, text, packed, n_tokens, decoded in actual:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(packed, TOKEN_ID_DTYPE).tolist(), n_tokens) == (
            ids,
            len(ids),
        )
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert name != BYTE_FILE or decoded == (text or "")
    assert clashing_columns_preserved(result.drop("token_ids", "n_tokens", "decoded"))
    assert (
        rows(decode_documents(encode_documents(docs.limit(0), vocabulary), vocabulary))
        == []
    )


def test_encode_with_decode_uses_single_python_step(spark):
    vocabulary, _ = both(WORD_FILE)
    docs = make_df(spark, enumerate([None, *EDGE_CASE_FRAGMENTS]), DOCUMENT_SCHEMA)
    single_pass = encode_documents(docs, vocabulary, and_decode=True)
    assert_same_rows(
        single_pass, decode_documents(encode_documents(docs, vocabulary), vocabulary)
    )
    assert get_final_plan(single_pass).count("encode(") == 1


def test_decode_skips_unknown_and_null_ids(spark):
    vocabulary, reference = both(WORD_FILE)
    packed = np.array([500, 9_999_999, 600], TOKEN_ID_DTYPE).tobytes()
    decoded = decode_documents(
        make_df(spark, [(packed,), (None,)], "token_ids binary"), vocabulary
    )
    assert rows(decoded.select("decoded")) == [(reference.decode([500, 600]),), ("",)]


def test_rejects_unsupported_tokenizer_spec():
    spec = json.loads(both(WORD_FILE)[1].to_str())
    with pytest.raises(ValueError, match="NFKD"):
        Vocabulary(spec | {"normalizer": {"type": "NFKD"}})
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="merges"):
        Vocabulary(spec)


def test_sample_document_digests_match_reference_tokenizer(spark, small):
    _, reference = both(WORD_FILE)
    expected = []
    for doc_id, text in read_sample_rows(small, "documents", ["doc_id", "text"]):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert_same_rows(queries.token_digests(spark, small), expected)
