"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, CACM 1975)."""

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def find_lcs_positions(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in `left` of one longest common subsequence of `left` and `right`."""
    item_ids = {
        item: item_id for item_id, item in enumerate(set(left).intersection(right))
    }
    positions = [position for position, item in enumerate(left) if item in item_ids]
    a, b = (
        np.array([item_ids[item] for item in items if item in item_ids], np.int32)
        for items in (left, right)
    )
    return [positions[index] for index in _align(a, b, 0)]


def _align(a: np.ndarray, b: np.ndarray, offset: int) -> Iterator[int]:
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    yield from range(offset, offset + prefix_len)
    a = a[prefix_len : len(a) - suffix_len]
    b = b[prefix_len : len(b) - suffix_len]
    offset = offset + prefix_len
    if len(a) == 1:
        yield from [offset] * bool(a[0] in b)
    elif len(a) and len(b):
        mid = len(a) // 2
        split = int(
            np.argmax(_lengths(a[:mid], b) + _lengths(a[mid:][::-1], b[::-1])[::-1])
        )
        yield from _align(a[:mid], b[:split], offset)
        yield from _align(a[mid:], b[split:], offset + mid)
    yield from range(offset + len(a), offset + len(a) + suffix_len)


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_len = min(len(a), len(b))
    return min_len and int(np.logical_and.accumulate(a[:min_len] == b[:min_len]).sum())


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length of `a` and each prefix of `b`.

    Uses the bit-parallel algorithm of Crochemore et al. (IPL 2001): each row of the dynamic programming table is
    stored as one integer, with a 0 bit wherever the length increases.
    """
    row = mask = (1 << len(b)) - 1
    for item in a:
        matches = row & int.from_bytes(
            np.packbits(b == item, bitorder="little"), "little"
        )
        row = (row + matches | row - matches) & mask
    bits = np.frombuffer((row ^ mask).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.cumulative_sum(
        np.unpackbits(bits, count=len(b), bitorder="little"), include_initial=True
    )
