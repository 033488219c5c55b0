"""Find maximal repetitions (runs) in an integer sequence using its Lyndon arrays.

A Lyndon word is lexicographically smaller than all its other rotations. Under one of two opposite alphabet orders,
every Lyndon root of a run is also the longest Lyndon word at its position (Bannai et al., "The Runs Theorem", 2017).
The first phase of Baier's algorithm ("Linear-time Suffix Sorting", 2016) yields the longest Lyndon words,
so a full suffix sort is not needed.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 20


def compute_lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word at each position, using Baier's grouping phase.

    Each position has a context, initially its symbol, and positions with equal contexts form a group. Groups are
    processed from highest to lowest. The highest group's contexts cannot grow, so they are final. Each is appended
    to the preceding context, whose position moves to a new group just above its old one.
    """
    n = len(symbols)
    sorted_positions = np.argsort(symbols)
    group_starts = np.flatnonzero(
        np.diff(symbols[sorted_positions], prepend=symbols.min(initial=0) - 1)
    )
    initial_sizes = np.diff(group_starts, append=n)

    # A group is a slice of `order`, identified by its first slot. Entry -1 is a sentinel preceding the sequence.
    state = np.zeros((3, n + 1), np.int64)
    state[0, sorted_positions], state[1, sorted_positions], state[2, group_starts] = (
        np.arange(n),
        np.repeat(group_starts, initial_sizes),
        initial_sizes,
    )
    state[:, -1] = n, n, 1
    order, (slot, group, group_size) = [*sorted_positions.tolist(), -1], state.tolist()
    prev = list(range(-1, n))
    context_ends = list(range(1, n + 2))

    def move_to_new_groups(positions: Sequence[int]) -> None:
        for position in positions:
            old_group = group[position]
            group_size[old_group] -= 1
            old_slot = slot[position]
            new_slot = old_group + group_size[old_group]
            displaced = order[old_slot] = order[new_slot]
            order[new_slot], slot[displaced], slot[position] = (
                position,
                old_slot,
                new_slot,
            )
        for position in positions:
            group[position] += group_size[group[position]]
        for position in positions:
            group_size[group[position]] += 1

    last_slot = n - 1
    while last_slot >= 0:
        member = order[last_slot]
        first_slot = group[member]
        if first_slot == last_slot:
            parent = prev[context_ends[member]] = prev[member]
            context_ends[parent] = context_ends[member]
            if group_size[group[parent]] > 1:
                move_to_new_groups((parent,))
        else:
            child_counts = {}
            parents_by_count = defaultdict(list)
            for member in sorted(order[first_slot : last_slot + 1]):
                parent = prev[context_ends[member]] = prev[member]
                context_ends[parent] = context_ends[member]
                if group_size[group[parent]] > 1:
                    child_counts[parent] = child_counts.get(parent, 0) + 1
            for parent, n_children in child_counts.items():
                parents_by_count[n_children].append(parent)
            for n_children in sorted(parents_by_count, reverse=True):
                move_to_new_groups(parents_by_count[n_children])
        last_slot = first_slot - 1
    return np.array(context_ends[:n], np.int64) - np.arange(n)


def find_maximal_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_periods: int
) -> np.ndarray:
    """Return sorted (start, period, length) rows for the runs in concatenated sequences of non-negative integers.

    Sequence i is `symbols[offsets[i] : offsets[i + 1]]`. A run spans at least `min_length` symbols and `min_periods`
    times its smallest period, and cannot be extended in either direction with that period.
    """
    seq_lengths = np.diff(offsets)
    seq_starts = np.repeat(offsets[:-1], seq_lengths)
    seq_ends = np.repeat(offsets[1:], seq_lengths)
    # Shift each sequence's symbols below those of the previous one, so no Lyndon word crosses a sequence boundary.
    shift = -seq_starts * (int(symbols.max(initial=0)) + 1)
    roots = [
        _find_candidate_roots(
            compute_lyndon_array(shift + signed), seq_ends, min_periods - 1
        )
        for signed in (symbols, -symbols)
    ]
    positions, period = np.concatenate(roots, axis=1)

    left_extension = longest_common_extensions(
        symbols,
        positions - 1,
        period,
        np.minimum(period, positions - seq_starts[positions]),
        -1,
    )
    positions, period, left_extension = (
        values[left_extension < period]
        for values in (positions, period, left_extension)
    )
    length = (
        left_extension
        + period
        + longest_common_extensions(
            symbols, positions, period, seq_ends[positions] - positions - period, 1
        )
    )
    runs = np.stack([positions - left_extension, period, length], axis=1)
    return np.unique(
        runs[length >= np.maximum(min_length, min_periods * period)], axis=0
    )


def longest_common_extensions(
    symbols: np.ndarray,
    starts: np.ndarray,
    distances: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matches from each `start` and `start + distance`, advancing by `step`, up to each limit."""
    match_lengths = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(limits > 0)
    width = 1
    while len(active):
        offsets = match_lengths[active, None] + np.arange(width)
        limit = limits[active, None]
        positions = starts[active, None] + step * np.minimum(offsets, limit - 1)
        mismatches = (
            symbols[positions] != symbols[positions + distances[active, None]]
        ) | (offsets >= limit)
        finished = mismatches.any(axis=1)
        match_lengths[active] += np.where(finished, mismatches.argmax(axis=1), width)
        active = active[~finished]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (len(active) + 1))
    return match_lengths


def _find_candidate_roots(
    lengths: np.ndarray, seq_ends: np.ndarray, min_consecutive: int
) -> np.ndarray:
    """Return the positions and lengths of Lyndon words that start a series of equal-length ones, like a run's first root.

    For `min_consecutive` >= 2, their lengths sum to at most n log n, which bounds the cost of extending them.
    """
    positions = np.flatnonzero(
        np.arange(len(lengths)) + min_consecutive * lengths <= seq_ends
    )
    for i in range(1, min_consecutive):
        positions = positions[
            lengths[positions + i * lengths[positions]] == lengths[positions]
        ]
    return np.stack([positions, lengths[positions]])
