"""Vectorized word tokenization.

A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closebook.llm.batches import lengths_to_offsets, from_utf8_buffers, to_utf8_buffers

SPACE = ord(" ")
# Table for bytes.translate that lowercases A-Z and maps every delimiter byte to a space.
NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else SPACE for n in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. Text n spans ``values[bounds[n]:bounds[n + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, with byte offsets into the ``to_utf8_buffers`` data. Nulls yield no words."""
    data, text_offsets = to_utf8_buffers(texts)
    normalized = data.tobytes().translate(NORMALIZATION_TABLE)
    in_word = np.concatenate(
        [[False], np.frombuffer(normalized, np.uint8) != SPACE, [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    values = from_utf8_buffers(
        np.frombuffer(normalized.translate(None, b" "), np.uint8),
        lengths_to_offsets(ends - starts),
    )
    return TokenizedTexts(values, np.searchsorted(starts, text_offsets), starts, ends)
