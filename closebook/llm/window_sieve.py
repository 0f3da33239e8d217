"""Bloom filter for extracting the passages that may match a large set of word n-grams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from closebook.llm.batches import offsets_to_segment_ids, to_utf8_buffers
from closebook.llm.words import TokenizedTexts, split_words

PASSAGES_TYPE = pa.list_(pa.struct({"first_word": pa.int64(), "passage": pa.string()}))

_ADDRESS_BITS = 28
_NUM_PROBES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramBloomFilter:
    """A 32 MB Bloom filter over all n-grams of ``window`` words; a shorter text is one n-gram.

    There are no false negatives. With ten million n-grams, the false positive rate is about 1 in
    50,000. More n-grams raise that rate and make the candidate passages longer.
    """

    def __init__(self, batches: Iterable[pa.Array], window: int):
        self._bits = np.zeros(1 << (_ADDRESS_BITS - 3), np.uint8)
        self._lengths: set[int] = set()
        for words in map(split_words, batches):
            target_lengths = np.minimum(np.diff(words.bounds), window)[
                offsets_to_segment_ids(words.bounds)
            ]
            lengths = set(np.unique(target_lengths).tolist())
            self._lengths |= lengths
            for length, starts, hashes in _hash_ngrams(words, lengths):
                hashes = hashes[target_lengths[starts] == length]
                for _ in range(_NUM_PROBES):
                    hashes = hashes * _HASH_MULTIPLIER
                    np.bitwise_or.at(self._bits, *_byte_and_bit(hashes))

    def __call__(self, texts: pa.Array) -> list[list]:
        """Return each text's candidate n-grams as ``PASSAGES_TYPE``, merging any that overlap."""
        words, (data, _) = split_words(texts), to_utf8_buffers(texts)
        ends = np.zeros(words.bounds[-1], np.int64)
        for length, starts, hashes in _hash_ngrams(words, self._lengths):
            match_starts = self._passing(starts, hashes)
            ends[match_starts] = match_starts + length
        positions = np.arange(len(ends))
        max_ends = np.maximum.accumulate(ends)
        first_words = np.flatnonzero(
            (ends > 0) & (np.append(0, max_ends)[:-1] <= positions)
        )
        last_words = np.flatnonzero(max_ends == positions + 1)

        passages = [[] for _ in range(len(texts))]
        for row, first, last in zip(
            offsets_to_segment_ids(words.bounds)[first_words], first_words, last_words
        ):
            passage = (
                data[words.first_bytes[first] : words.end_bytes[last]]
                .tobytes()
                .decode()
            )
            passages[row].append((first - words.bounds[row], passage))
        return [passages]

    def _passing(self, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        for _ in range(_NUM_PROBES):
            hashes = hashes * _HASH_MULTIPLIER
            byte_indices, bit_masks = _byte_and_bit(hashes)
            is_set = (self._bits[byte_indices] & bit_masks) > 0
            starts, hashes = starts[is_set], hashes[is_set]
        return starts


def _hash_ngrams(
    words: TokenizedTexts, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, starts, hashes)`` by ascending n-gram length. N-grams never span texts."""
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    hashes = word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    remaining_words = words.bounds[
        offsets_to_segment_ids(words.bounds) + 1
    ] - np.arange(len(word_hashes))
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            starts = np.flatnonzero(remaining_words >= length)
            yield length, starts, hashes[starts]
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


def _byte_and_bit(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    addresses = (hashes >> (64 - _ADDRESS_BITS)).astype(np.int64)
    return addresses >> 3, (1 << (addresses & 7)).astype(np.uint8)
