"""Pre-tokenisation: splitting texts into the words that byte-level BPE encodes independently.

Texts are first split into chunks at boundaries that no word spans, so each distinct chunk is
processed once. Most chunks are a single run of Latin-1 letters and take a vectorised fast path. The
rest fall back to the tokenizer file's own normaliser and pre-tokeniser, whose Unicode tables are
part of the tokenizer's definition.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from closebook.llm.batches import from_utf8_buffers, to_utf8_buffers

# Byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to code points above U+00FF.
_NON_PRINTABLE_BYTES = [
    n for n in range(256) if not chr(n).isprintable() or n == ord(" ")
]
CHAR_TO_BYTE = {
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n): n
    for n in range(256)
}
# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# The split pattern of tokenizers that drop whitespace, and the supported normalisers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALIZERS = ({"type": "NFC"}, _COLLAPSE_WHITESPACE, _LOWERCASE)
_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")

_WHITE, _STOPS = b" \n", b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of chunks, and return it with each text's offsets into it.

    A chunk starts at whitespace after a visible character, or at ``_STOPS`` punctuation after an
    ASCII letter.
    """
    data, text_offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_pos, punct_pos = (
        np.flatnonzero(np.isin(data[2:], list(chars))) + 2 for chars in (_WHITE, _STOPS)
    )
    maybe_unicode_space = (data[space_pos - 1] > 127) & np.isin(
        data[space_pos - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary[space_pos] = (data[space_pos - 1] > ord(" ")) & ~maybe_unicode_space
    is_boundary[punct_pos] = (data[punct_pos - 1] | 32) - ord("a") < 26
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


def token_bytes(token: str) -> bytes:
    """Convert a token in the byte-level alphabet to raw bytes. Encode any other token as UTF-8."""
    try:
        return bytes(map(CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()


class PreTokenizer:
    """Splits text into words per a tokenizer file. Rejects files incompatible with chunking."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        normalizers = _get_pipeline_steps(spec["normalizer"], "normalizers")
        *split_steps, last_step = _get_pipeline_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        self._lowercases = _LOWERCASE in normalizers
        self._drops_space = bool(split_steps)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )[::-1]
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        if split_steps != ([] if last_step.get("use_regex", True) else [_SPLIT]):
            raise ValueError("The tokenizer's split pattern is not supported")
        if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
            raise ValueError(
                "Only byte-level tokenizers without a prefix space are supported"
            )
        if any(step not in _NORMALIZERS for step in normalizers):
            raise ValueError("The tokenizer's normaliser is not supported")
        for token in spec["added_tokens"]:
            delimiter_bytes = set(token["content"].encode()) & set(_WHITE + _STOPS)
            if delimiter_bytes or any(token[flag] for flag in _TOKEN_FLAGS):
                raise ValueError(
                    f"The special token {token['content']} is not supported"
                )

    def __call__(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, returned as bytes."""
        prefix = r"[ \n]" if self._drops_space else " "
        is_simple = pc.match_substring_regex(
            chunks, rf"\A{prefix}?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
        )
        simple = chunks.filter(is_simple)
        simple = pc.ascii_ltrim_whitespace(simple) if self._drops_space else simple
        simple = pc.utf8_lower(simple) if self._lowercases else simple
        simple_words = pa.ListArray.from_arrays(
            np.arange(len(simple) + 1), simple.cast(pa.binary())
        )
        fallback_words = map(
            self._words, chunks.filter(pc.invert(is_simple)).to_pylist()
        )
        all_words = pa.concat_arrays(
            [pa.array(fallback_words, simple_words.type), simple_words]
        )
        return all_words.take(pc.subtract(pc.rank(is_simple, tiebreaker="first"), 1))

    def _words(self, chunk: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            words += [
                token_bytes(word)
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            ]
        return words


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []
