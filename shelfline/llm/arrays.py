"""NumPy routines for ragged arrays: many short segments concatenated into one flat array.

Segment ``i`` occupies ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Odd 64-bit multipliers: the rolling hash base and the bit-mixing constant.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xD6E8FEB86659FD93


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose size exceeds ``limit`` by at most the last item."""
    starts = np.flatnonzero(run_start_mask(lengths_to_bounds(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def window_counts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the number of sliding windows of ``width`` elements in each segment."""
    return np.maximum(np.diff(bounds) - width + 1, 0)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that each output bit depends on all input bits."""
    mixed = hashes ^ (hashes >> 32)
    mixed *= np.uint64(_MIX_MULTIPLIER)
    mixed ^= mixed >> 32
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit rolling hash of each full sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        np.full(len(values), _HASH_BASE, np.uint64).cumprod() * values,
        out=prefix_sums[1:],
    )
    inverse_powers = np.full(
        n_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    return mix_hashes((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_ranks(symbols: np.ndarray, width: int) -> np.ndarray:
    """Rank sliding windows of ``width`` symbols. Windows share a rank if and only if they are equal.

    Each pass ranks longer windows by packing as many shorter-window ranks as fit in one sort key.
    """
    ranks, current_width = symbols.astype(np.int64), 1
    while current_width < width:
        base = int(ranks.max(initial=0)) + 1
        next_width = min(current_width * (63 // base.bit_length()), width)
        keys = np.zeros(max(len(symbols) - next_width + 1, 0), np.int64)
        for offset in (
            *range(0, next_width - current_width, current_width),
            next_width - current_width,
        ):
            keys = keys * base + ranks[offset : offset + len(keys)]
        ranks = np.unique(keys, return_inverse=True)[1]
        current_width = next_width
    return ranks
