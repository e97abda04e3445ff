"""Bin packing using the bin completion algorithm.

Best-fit decreasing provides the initial incumbent. The search then fills one bin at a time,
starting from the largest remaining item and trying its undominated completions, fullest first. A
branch is pruned once it has wasted too much space to use fewer bins than the incumbent (Korf, "A
new algorithm for optimal bin packing", AAAI 2002).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total size plus unavoidable wasted space."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    gap_sizes = slice((capacity + 1) // 2)
    waste = np.cumsum(((counts[::-1] - counts) * sizes)[gap_sizes]).max()
    return -(-int(counts @ sizes + waste) // capacity)


class _RemainingItems:
    """A multiset of unpacked items. Suspended generators keep their yielded items reserved."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = Counter(lengths)
        self.total = sum(lengths)
        self.sizes = sum(1 << size for size in self.counts)

    def _add(self, size: int, delta: int) -> None:
        previous_count = self.counts[size]
        self.counts[size] = previous_count + delta
        self.total += size * delta
        if not previous_count or not previous_count + delta:
            self.sizes ^= 1 << size

    def _largest(self, max_size: int) -> int:
        """Return the largest remaining size up to ``max_size``, or a value below 1 if none fits."""
        return (self.sizes & ((2 << max(max_size, 0)) - 1)).bit_length() - 1

    def _subsets(
        self, total: int, max_size: int, failure_cache: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield subsets that sum to ``total`` using sizes up to ``max_size``, large items first."""
        if not total:
            yield ()
            return
        smallest = (self.sizes & -self.sizes).bit_length() - 1
        size = self._largest(min(total, max_size))
        found = False
        while size > failure_cache.get(total, 0) and self.steps > 0:
            for count in range(min(self.counts[size], total // size), 0, -1):
                self.steps -= 1
                self._add(size, -count)
                for rest in self._subsets(
                    total - size * count, size - 1, failure_cache
                ):
                    found = True
                    yield (size,) * count + rest
                self._add(size, count)
            size = self._largest(min(size - 1, total - smallest))
        if not found:
            failure_cache[total] = max(max_size, failure_cache.get(total, 0))

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if a remaining item could replace a possibly empty subset without adding waste."""
        subset_sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        larger_sizes = subset_sums << 1 if waste else 0
        span = 1
        while span < waste:
            shift = min(span, waste - span)
            larger_sizes = larger_sizes | larger_sizes << shift
            span = span + shift
        return bool(self.sizes & (larger_sizes | multi_item_sums))

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, by increasing waste up to ``max_waste``."""
        largest = self._largest(self.capacity)
        failure_cache = {}
        free_space = self.capacity - largest
        self._add(largest, -1)
        for waste in range(
            max(free_space - self.total, 0), min(free_space, max_waste) + 1
        ):
            for completion in self._subsets(free_space - waste, largest, failure_cache):
                if not self._is_dominated(completion, waste):
                    yield largest, *completion
        self._add(largest, 1)


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack lengths from 1 to ``capacity``, using no more bins than best-fit decreasing.

    The packing is optimal unless the ``steps`` budget runs out. Every length is packed either way.
    """
    best, lower_bound = best_fit_decreasing(lengths, capacity), bin_count_lower_bound(
        lengths, capacity
    )
    remaining = _RemainingItems(lengths, capacity, steps)
    path = []

    def get_waste_budget() -> int:
        return (len(best) - 1 - len(path)) * capacity - remaining.total

    branches = [remaining.completions(get_waste_budget())]
    while branches and len(best) > lower_bound and remaining.steps > 0:
        remaining.steps -= 1
        del path[len(branches) - 1 :]
        if (completed_bin := next(branches[-1], None)) is None:
            branches.pop()
            continue
        path.append(completed_bin)
        if get_waste_budget() < 0:
            continue
        if remaining.total:
            branches.append(remaining.completions(get_waste_budget()))
        else:
            best = list(path)
    return best
