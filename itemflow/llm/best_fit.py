"""Best-fit decreasing bin packing, batched by chunk length.

Chunks of equal length are interchangeable, as are bins with equal free space. The best-fit bin
receives chunks of one length until no more fit, so a range of chunks can be assigned to a range of
bins in one step. The result is the same as placing chunks individually, but the plan size depends
only on the bin capacity, not on the number of chunks.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of equal-length chunks with ranks in ``[first_rank, end_rank)`` to consecutive bins."""

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins, indexed by free space using a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range of bins with the least free space that fits ``length``, in logarithmic time."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit placements for ``counts[length]`` chunks of each length, longest first."""
    open_bins = OpenBins(capacity)
    num_bins = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while num_remaining := counts[length] - rank:
            if best_fit := open_bins.take_tightest(length):
                free_space, bins = best_fit
            else:
                num_new_bins = -(-num_remaining // (capacity // length))
                free_space = capacity
                bins = range(num_bins, num_bins + num_new_bins)
                num_bins += num_new_bins
            per_bin = free_space // length
            num_placed = min(num_remaining, per_bin * len(bins))
            yield Placement(
                length,
                rank,
                rank + num_placed,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            rank += num_placed

            num_filled_bins, remainder = divmod(num_placed, per_bin)
            num_used_bins = num_filled_bins + bool(remainder)
            open_bins.add(free_space - per_bin * length, bins[:num_filled_bins])
            open_bins.add(
                free_space - remainder * length, bins[num_filled_bins:num_used_bins]
            )
            open_bins.add(free_space, bins[num_used_bins:])
