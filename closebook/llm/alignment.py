"""Compute the longest common subsequence (LCS) of two sequences in bounded memory."""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import accumulate

_TABLE_BITS = 1 << 26


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    common_values = set(a).intersection(b)
    if not common_values:
        return []
    indices = [i for i, value in enumerate(a) if value in common_values]
    aligned = _align(
        [a[i] for i in indices], [value for value in b if value in common_values]
    )
    return [indices[i] for i in aligned]


def _align(a: list[int], b: list[int]) -> list[int]:
    """Run bit-parallel LCS, splitting inputs too large for one table with Hirschberg's algorithm."""
    if len(a) * len(b) > _TABLE_BITS and len(a) > 1:
        mid = len(a) // 2
        forward = _prefix_lcs_lengths(a[:mid], b)
        backward = _prefix_lcs_lengths(a[mid:][::-1], b[::-1])
        split = max(range(len(b) + 1), key=lambda j: forward[j] + backward[len(b) - j])
        return _align(a[:mid], b[:split]) + [
            mid + i for i in _align(a[mid:], b[split:])
        ]

    rows = list(_iter_lcs_rows(a, b))
    indices = []
    end = len(b)
    for i in reversed(range(len(a))):
        # Skip trailing columns that do not extend the LCS in this row; no earlier row needs them.
        end = (~rows[i + 1] & ((1 << end) - 1)).bit_length()
        if end and rows[i] >> (end - 1) & 1:
            indices.append(i)
            end -= 1
    return indices[::-1]


def _iter_lcs_rows(a: list[int], b: list[int]) -> Iterator[int]:
    """Yield one bit vector per prefix of ``a``, where bit j is 0 if ``b[j]`` extends the LCS."""
    indices_by_value: dict[int, list[int]] = {}
    for j, value in enumerate(b):
        indices_by_value.setdefault(value, []).append(j)
    mask_cache: dict[int, int] = {}
    row = all_ones = (1 << len(b)) - 1
    yield row
    for value in a:
        match_indices = indices_by_value.get(value, ())
        mask = mask_cache.get(value) or sum(1 << j for j in match_indices)
        if len(match_indices) * _TABLE_BITS >= len(b) ** 2:
            mask_cache[value] = mask
        matches = row & mask
        row = ((row + matches) | (row - matches)) & all_ones
        yield row


def _prefix_lcs_lengths(a: list[int], b: list[int]) -> list[int]:
    """Return the LCS length between ``a`` and each prefix of ``b``."""
    (last_row,) = deque(_iter_lcs_rows(a, b), maxlen=1)
    return list(
        accumulate((bit == "0" for bit in f"{last_row:0{len(b)}b}"[::-1]), initial=0)
    )
