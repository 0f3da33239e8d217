"""Convert batches of text to sparse TF-IDF vectors of hashed character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.batches import SLICE_ROWS, lengths_to_offsets, to_utf8_buffers

LONGEST_NGRAM = 4
# The row index within a slice and the hash bucket are packed into one 32-bit key.
BUCKET_BITS = 32 - SLICE_ROWS.bit_length()
BUCKETS = 1 << BUCKET_BITS

_CHARACTERS_AT_ONCE = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    n if n > 127 or chr(n).isalpha() else ord(" ") for n in range(256)
)

CsrArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_ngrams(texts: pa.Array) -> CsrArrays:
    """Count each text's n-grams and return CSR arrays: row offsets, sorted buckets and counts.

    Texts are lowercased and padded with a space on each side, and ASCII digits and punctuation are
    replaced with spaces. Accepts up to ``SLICE_ROWS`` texts of any length.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).fill_null(""), " ", ""
    )
    normalized = to_utf8_buffers(padded)[0].tobytes().translate(_LETTERS_ONLY).decode()
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << BUCKET_BITS

    keys, counts = np.empty(0, np.uint32), np.empty(0)
    for start in range(0, len(normalized), _CHARACTERS_AT_ONCE):
        stop = start + _CHARACTERS_AT_ONCE + LONGEST_NGRAM - 1
        code_points = np.frombuffer(normalized[start:stop].encode("utf-32-le"), "<u4")
        char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets.clip(start, stop)))
        new_keys, new_counts = np.unique(
            _ngram_keys(code_points, char_row_keys), return_counts=True
        )
        if start:
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    return (
        np.searchsorted(keys, row_keys),
        (keys & (BUCKETS - 1)).astype(np.intp),
        counts,
    )


def _ngram_keys(code_points: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(min(LONGEST_NGRAM, len(code_points))):
        count = min(len(code_points) - offset, _CHARACTERS_AT_ONCE)
        hashes = (hashes[:count] + code_points[offset : offset + count]) * _MULTIPLIER
        within_text = row_keys[:count] == row_keys[offset : offset + count]
        keys.append((row_keys[:count] | hashes >> (32 - BUCKET_BITS))[within_text])
    return np.concatenate(keys)


@dataclass(frozen=True)
class Vectorizer:
    """Maps each hash bucket to a feature index and IDF weight. Unused buckets have an IDF of 0."""

    features: np.ndarray
    idf: np.ndarray

    @property
    def width(self) -> int:
        return int(self.features.max()) + 1

    def __call__(self, texts: pa.Array) -> CsrArrays:
        """Return CSR row offsets, feature indices and L2-normalized sublinear TF-IDF values."""
        offsets, buckets, counts = count_ngrams(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[buckets]
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        values /= np.repeat(np.maximum(norms, 1), np.diff(offsets))
        return offsets, self.features[buckets], values
