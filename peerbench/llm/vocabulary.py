"""Load a byte-level BPE vocabulary from a `tokenizers` JSON file."""

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, zip_longest
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Split pattern used by the ByteLevel pre-tokenizer unless `use_regex` is disabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Vocabulary:
    """Lookup tables for encoding and decoding. They take a few MB and are serialized with tasks."""

    def __init__(self, spec: dict):
        model = spec["model"]
        _require_supported(model["type"] == "BPE", "a model other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = _bytes_to_unicode()
        _require_supported(
            all(char in vocab and char + suffix in vocab for char in alphabet),
            "bytes without a token",
        )
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}

        self.splitter = PreTokenizer(spec)
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.uint32)
        self.final_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.uint32
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merge_triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, self.merged_ids = (
            np.array(merge_triples, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        # Merging all occurrences of a pair in one pass must never create a higher-priority pair.
        ranks = np.arange(len(merges))
        token_ranks = np.full(max(vocab.values()) + 1, -1)
        token_ranks[self.merged_ids] = ranks
        is_ordered = (
            np.maximum(token_ranks[left_ids], token_ranks[right_ids]) < ranks
        ).all()
        _require_supported(
            is_ordered and self._pairs.is_unique,
            "merges that repeat or precede their parts",
        )

        # Whether two bytes are adjacent in any token. If not, a token boundary is guaranteed.
        self.joinable = np.zeros((256, 256), bool)
        merged_tokens = ((left + right).removesuffix(suffix) for left, right in merges)
        for first, second in {
            pair for token in merged_tokens for pair in pairwise(token)
        }:
            self.joinable[char_to_byte[first], char_to_byte[second]] = True

        decoder = (spec.get("decoder") or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")

        def decode_token(token: str) -> bytes:
            is_byte_level = decoder and all(char in char_to_byte for char in token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        id_to_token = {
            token_id: token
            for token, token_id in (vocab | self.splitter.special_ids).items()
        }
        _require_supported(
            len(id_to_token) == max(id_to_token) + 1, "gaps between its ids"
        )
        self.pieces = pa.array(
            [decode_token(id_to_token[i]) for i in range(len(id_to_token))]
        )
        self.separator = b"" if decoder else b" "

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file `name` from `folder`, which defaults to `$TOKENIZER_DIR`.

        Raises `ValueError` if the file uses options that this implementation would encode
        differently from the `tokenizers` library.
        """
        return cls(
            json.loads(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())
        )

    def pair_ranks(self, ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each adjacent id pair, or the merge count if it has no merge."""
        ranks = self._pairs.get_indexer(ids[:-1].astype(np.int64) << 32 | ids[1:])
        return np.where(ranks < 0, len(self._pairs), ranks)


class PreTokenizer:
    """Splits text into special tokens and normalized words according to the tokenizer spec."""

    def __init__(self, spec: dict):
        added_tokens = spec.get("added_tokens") or []
        for token in added_tokens:
            is_context_dependent = (
                token["single_word"] or token["lstrip"] or token["rstrip"]
            )
            _require_supported(
                not is_context_dependent,
                "added tokens that depend on their surroundings",
            )
            _require_supported(
                not (token["normalized"] and spec["normalizer"]),
                "normalised added tokens",
            )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        special_patterns = map(
            regex.escape, sorted(self.special_ids, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        self._normalizers = [
            _build_normalizer(step) for step in _get_stage_steps(spec["normalizer"])
        ]
        self._word = regex.compile(
            _get_word_pattern(_get_stage_steps(spec["pre_tokenizer"]))
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        pre_tokenizer_spec = spec | {"model": empty_model, "added_tokens": []}
        self._library = Tokenizer.from_str(json.dumps(pre_tokenizer_spec))

    def sections(self, text: str) -> Iterator[tuple[str, int | None]]:
        """Split on special tokens into (plain text, following special token id or None) pairs."""
        parts = self._special.split(text)
        return zip_longest(parts[::2], map(self.special_ids.get, parts[1::2]))

    def words(self, text: str) -> list[str]:
        """Normalize plain text and split it into words.

        Python and the `tokenizers` library use different Unicode versions. The library is several
        times slower, so it is only a fallback for texts with characters that may be affected.
        """
        if text.isascii() or all(map(_is_stable_across_unicode_versions, set(text))):
            for normalize in self._normalizers:
                text = normalize(text)
            return self._word.findall(text)
        if self._normalizers:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pre_tokens]


def _is_stable_across_unicode_versions(char: str) -> bool:
    """Check whether a character was already assigned to its current category in Unicode 3.2.

    Symbols such as emoji also count as stable, since no tokenizer rule refers to them.
    """
    category = unicodedata.category(char)
    return category == "So" or category == unicodedata.ucd_3_2_0.category(char) != "Cn"


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return stage.get("normalizers") or stage.get("pretokenizers") or []
    return [stage] if stage else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # `tokenizers` lowercases per character, so the word-final sigma rule must not apply.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise _unsupported_error(f"the normalizer {step['type']}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise _unsupported_error("this pre-tokenizer")


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, the rest to U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _unsupported_error(feature: str) -> ValueError:
    return ValueError(f"A tokenizer with {feature} is not supported")


def _require_supported(condition: bool, feature: str) -> None:
    if not condition:
        raise _unsupported_error(feature)
