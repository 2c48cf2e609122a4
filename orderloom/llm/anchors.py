"""Minimizers (Roberts et al., 2004): anchors shared by equal substrings regardless of position."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import concat_ranges, find_runs
from orderloom.llm.suffix_sort import HASH_BASE, compute_powers, prefix_hashes

# Number of windows processed per segment, chosen to keep the working set in the CPU cache.
_SEGMENT_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    start: np.ndarray
    windows: np.ndarray
    # The anchor's offset within the run's first window, and the anchor's hash.
    lead: np.ndarray
    key: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(*(column[mask] for column in self))


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Runs]:
    """Yield runs of windows that share an anchor, one segment of ``data`` at a time.

    Windows are ``window_size`` bytes long; those that cross a text boundary are skipped. A window's
    anchor (minimizer) is the substring of half its length with the smallest hash, with ties going
    to the leftmost. The anchor changes about four times per window length.
    """
    anchor_size = (window_size + 1) // 2
    buffer_size = _SEGMENT_BYTES + window_size
    powers = compute_powers(HASH_BASE, buffer_size)
    inverse_powers = compute_powers(pow(HASH_BASE, -1, 2**64), buffer_size)
    scales = inverse_powers * np.uint64(HASH_BASE)
    positions = np.arange(buffer_size, dtype=np.uint64)
    for segment_start in range(0, len(data) - window_size + 1, _SEGMENT_BYTES):
        segment = data[segment_start : segment_start + buffer_size - 1]
        prefixes = prefix_hashes(segment, powers)
        hashes = prefixes[anchor_size:] - prefixes[:-anchor_size]
        hashes *= scales[: len(hashes)]
        sort_keys = (hashes & ~_POSITION_MASK) | positions[: len(hashes)]
        anchor_positions = (
            _sliding_minimum(sort_keys, window_size - anchor_size + 1) & _POSITION_MASK
        ).view(np.int64)

        boundaries = offsets[
            slice(
                *np.searchsorted(
                    offsets, [segment_start + 1, segment_start + len(segment)]
                )
            )
        ]
        boundaries = np.unique(boundaries) - segment_start
        crossing = concat_ranges(
            boundaries - window_size + 1, np.full(len(boundaries), window_size - 1)
        )
        anchor_positions[
            crossing[(crossing >= 0) & (crossing < len(anchor_positions))]
        ] = -1

        starts, window_counts = find_runs(anchor_positions)
        run_anchors = anchor_positions[starts]
        yield Runs(
            starts + segment_start,
            window_counts,
            run_anchors - starts,
            _mix_hashes(hashes[run_anchors]),
        ).where(run_anchors >= 0)


def make_single_window_runs(
    starts: np.ndarray, data: np.ndarray, window_size: int
) -> Runs:
    """Build one run for each window at ``starts``, using the whole window as its anchor."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset, power in enumerate(
        compute_powers(HASH_BASE, window_size) if len(starts) else ()
    ):
        hashes += data[starts + offset] * power
    return Runs(
        starts, np.ones_like(starts), np.zeros_like(starts), _mix_hashes(hashes)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """XOR the high bits of each hash into its low bits.

    Without mixing, the low bits of a polynomial hash depend only on the low bits of the bytes.
    """
    return hashes ^ (hashes >> np.uint64(32))
