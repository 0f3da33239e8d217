"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Each task encodes its partition in multi-megabyte batches, encoding each distinct word once per
batch. An inverted index maps every adjacent symbol pair to its positions. Merges are applied in
ascending rank order, each to all its positions in one vectorised step, and only the pairs adjacent
to a merge are reindexed.
"""

import heapq
import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closebook.llm.batches import (
    annotate,
    lengths_to_offsets,
    column,
    from_utf8_buffers,
    text_column,
    to_utf8_buffers,
)
from closebook.llm.bpe_words import (
    CHAR_TO_BYTE,
    SPECIAL_TOKEN_MARKER,
    PreTokenizer,
    split_into_chunks,
    token_bytes,
)

BLOCK_BYTES = 4 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_SYMBOL = -1
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each text to ``n_tokens`` and ``ids``, without extra tokens, truncation or padding.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit
    integers. ``with_decoded`` adds the output of ``decode`` for those ids. A special token's string
    in a text is encoded as that token. Null and empty texts have no ids, texts of any length are
    encoded in full, duplicate rows are preserved, and empty input returns an empty result.
    """
    vocabulary = Vocabulary(tokenizer_file)
    fields = [
        ("n_tokens", pa.int64()),
        ("ids", pa.binary() if packed else _TOKEN_IDS_TYPE),
    ]
    if with_decoded:
        fields.append(("decoded", pa.string()))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        decoded = [vocabulary.decode(ids)] if with_decoded else []
        return [ids.value_lengths(), _pack(ids) if packed else ids, *decoded]

    return annotate(
        docs, [text_column(text)], keep, pa.schema(fields), encode_batch, BLOCK_BYTES
    )


def decode(
    encoded: DataFrame,
    tokenizer_file: str,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each array or packed value of ids to ``decoded`` text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and empty values decode
    to "", and null or unknown ids are skipped.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        return [
            vocabulary.decode(
                values if pa.types.is_list(values.type) else _unpack(values)
            )
        ]

    return annotate(
        encoded,
        [column(ids)],
        keep,
        pa.schema([("decoded", pa.string())]),
        decode_batch,
    )


class Vocabulary:
    """Array-backed form of a tokenizer file, loaded on the driver and serialised to the tasks."""

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._cutter = PreTokenizer(tokenizer_json)
        if unsupported := [setting for setting in _UNSUPPORTED if model.get(setting)]:
            raise ValueError(
                f"Tokenizers with {', '.join(unsupported)} are not supported"
            )
        if model["type"] != "BPE" or (
            spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
        ):
            raise ValueError(
                "Only BPE with a byte-level decoder, or with none, is supported"
            )

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.zeros((2, 256), np.int32)
        for char, byte in CHAR_TO_BYTE.items():
            self._byte_ids[:, byte] = ids[char], ids[char + suffix]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable([(ids[a], ids[b], ids[a + b]) for a, b in pairs])

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + s.encode() for s in special_tokens], pa.binary()
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], _TOKEN_IDS_TYPE
        )

        self._spaced = spec["decoder"] is None
        tokens = {token_id: token for token, token_id in (ids | special_tokens).items()}
        to_bytes = str.encode if self._spaced else token_bytes
        bytes_by_id = [
            to_bytes(tokens[n]) if n in tokens else None for n in range(max(tokens) + 1)
        ]
        self._spellings = pa.array([*bytes_by_id, None], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text by splitting it into chunks, then words, then token ids."""
        chunks, text_offsets = split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        chunk_words = self._cutter(chunks.dictionary)
        n_special = len(self._special_words)
        words = pa.concat_arrays(
            [self._special_words, chunk_words.values]
        ).dictionary_encode()
        regular_ids = self._encode_words(words.dictionary[n_special:])
        word_ids = pa.concat_arrays([self._special_ids, regular_ids])
        chunk_ids = _concatenate(
            word_ids, words.indices[n_special:], chunk_words.offsets
        )
        return _concatenate(chunk_ids, chunks.indices, text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._spaced:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in joined], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words)
        symbols = self._byte_ids[0, data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._byte_ids[1, data[last_positions]]
        symbols = self._merges.apply(symbols, offsets)
        has_symbol = symbols != _NO_SYMBOL
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_symbol)[offsets], symbols[has_symbol]
        )


class MergeTable:
    """A tokenizer's merge rules, stored as ``left, right, merged`` ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        for rank, (left, right, _) in enumerate(merges):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
                raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        self._merges = np.array(merges, np.int32).reshape(-1, 3)
        keys = _pair_keys(self._merges[:, 0], self._merges[:, 1])
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def apply(self, symbols: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Apply all merges to each word's symbols, leaving ``_NO_SYMBOL`` in vacated positions."""
        sentinel = len(symbols)
        symbols = np.append(symbols, np.int32(_NO_SYMBOL))
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos = np.minimum(prev_pos + 2, sentinel)
        prev_pos[word_offsets[:-1]] = next_pos[word_offsets[1:] - 1] = sentinel
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(pair_positions: np.ndarray) -> None:
            keys = _pair_keys(
                symbols[pair_positions], symbols[next_pos[pair_positions]]
            )
            for rank, matches in self._by_rank(keys, pair_positions):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(matches)

        index_pairs(np.arange(sentinel, dtype=np.int32))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[rank]
            positions = np.sort(np.concatenate(positions_by_rank.pop(rank)))
            # Drop stale index entries: a lower-rank merge may have consumed one of the symbols.
            positions = positions[
                (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _drop_overlapping_pairs(positions, next_pos)
            vacated = next_pos[positions]
            symbols[positions], symbols[vacated] = merged, _NO_SYMBOL
            next_pos[positions] = next_pos[vacated]
            prev_pos[next_pos[positions]] = positions
            predecessors = prev_pos[positions]
            is_new = (predecessors != sentinel) & (
                predecessors != np.append(sentinel, positions[:-1])
            )
            index_pairs(np.append(predecessors[is_new], positions))
        return symbols[:sentinel]

    def _by_rank(
        self, keys: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Group the positions of mergeable pairs by merge rank."""
        indices = np.searchsorted(self._keys, keys)
        is_mergeable = self._keys[indices] == keys
        ranks = self._ranks[indices[is_mergeable]]
        if not len(ranks):
            return []
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[is_mergeable][order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        runs = zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)])
        return [(rank, positions[start:end]) for rank, start, end in runs]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every second pair, starting from the left, in a run such as "aaaa"."""
    indices = np.arange(len(positions))
    is_run_start = np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _concatenate(
    lists: pa.ListArray, indices: pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    """Gather ``lists`` by ``indices`` and concatenate each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _pack(ids: pa.ListArray) -> pa.Array:
    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return from_utf8_buffers(data, 4 * ids.offsets.to_numpy().astype(np.int64)).view(
        pa.large_binary()
    )


def _unpack(values: pa.Array) -> pa.ListArray:
    data, offsets = to_utf8_buffers(values)
    if (offsets % 4).any():
        raise ValueError("Packed ids must take four bytes each")
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4").astype(np.int64))
