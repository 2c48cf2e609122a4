"""Task-local suffix sorting, using a merge sort that compares suffixes by prefix hashes."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderloom.llm.arrays import concat_ranges, find_runs

# Base of the polynomial hash, computed modulo 2 ** 64. Any large odd number works.
HASH_BASE = 0x9E3779B97F4A7C15

LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count``, modulo 2 ** 64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return an array whose entry i is the polynomial hash of the first i bytes.

    Subtracting two entries gives the hash of that byte range, scaled by the power at its start.
    """
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by group, then by their first ``depth`` bytes.

    Returns the sort order and, in that order, an equivalence class ID shared by suffixes with the
    same group and prefix. Adjacent suffixes are verified byte by byte; if a hash collision broke
    the order, the sort is retried with direct byte comparisons.
    """
    prefixes = sliding_window_view(data, depth)
    group_order = np.argsort(groups, kind="stable")
    ranks = concat_ranges(0, find_runs(groups[group_order])[1])
    same_group = ranks[1:] > 0
    for lcp in (_make_hashed_lcp(data, depth, base), _make_direct_lcp(prefixes)):

        def less_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            a, b = starts[left], starts[right]
            offset = np.minimum(lcp(a, b), depth - 1)
            return data[a + offset] <= data[b + offset]

        order = _merge_sort(group_order, ranks, less_equal)
        strings = prefixes[starts[order]].view(f"S{depth}").ravel()
        if not (same_group & (strings[:-1] > strings[1:])).any():
            break
    is_new_class = ~(same_group & (strings[:-1] == strings[1:]))
    return order, np.concatenate([[0], np.cumsum(is_new_class)])[: len(order)]


def _make_hashed_lcp(data: np.ndarray, depth: int, base: int) -> LcpFunction:
    """Build a longest common prefix (LCP) function: binary search in log(depth) hash checks."""
    powers = compute_powers(base, len(data))
    hashes = prefix_hashes(data, powers)

    def lcp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        start_hash_a = hashes[a]
        start_hash_b = hashes[b]
        scale_a = powers[a]
        scale_b = powers[b]
        length = np.zeros(len(a), np.int64)
        for bit in reversed(range(depth.bit_length())):
            probe = np.minimum(length + (1 << bit), depth)
            hash_a = hashes[a + probe] - start_hash_a
            hash_b = hashes[b + probe] - start_hash_b
            length = np.where(hash_a * scale_b == hash_b * scale_a, probe, length)
        return length

    return lcp


def _make_direct_lcp(prefixes: np.ndarray) -> LcpFunction:
    return lambda a, b: np.logical_and.accumulate(
        prefixes[a] == prefixes[b], axis=1
    ).sum(axis=1)


def _merge_sort(
    items: np.ndarray, ranks: np.ndarray, less_equal: LcpFunction
) -> np.ndarray:
    """Merge-sort many groups at once, bottom-up; ``ranks`` holds 0-based positions in each group.

    Each item of a right run is positioned by binary search in the left run, and the items of the
    left runs fill the remaining slots.
    """
    for level in range(int(ranks.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = (ranks & width) != 0
        right = np.flatnonzero(is_right)
        right_items = items[right]
        left_start = right - ranks[right] % (2 * width)
        offsets = np.zeros(len(right), np.int64)
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            offsets += step * less_equal(
                items[left_start + offsets + step - 1], right_items
            )
        is_occupied = np.zeros(len(items), bool)
        is_occupied[right - width + offsets] = True
        if is_occupied.sum() < len(right):
            # Only a hash collision can map two items to the same slot; verification catches it.
            break
        merged = np.empty_like(items)
        merged[is_occupied], merged[~is_occupied] = right_items, items[~is_right]
        items = merged
    return items
