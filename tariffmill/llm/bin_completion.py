"""Bin packing by bin completion (Korf, 2002), for the items within a single task.

The search fills one bin at a time, starting from the largest remaining item. It tries only
undominated completions, in order of increasing waste, and prunes those that waste too much to
improve on the incumbent's bin count. The initial incumbent is the best-fit decreasing solution.

Items of equal length are interchangeable, so the search tracks counts by length. Sets of lengths
are stored as integer bitmasks in which bit ``n`` represents length ``n``.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

Bin = list[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_residual: defaultdict[int, list[Bin]] = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + next(_iter_set_bits(feasible_mask))
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << (residual - length)
    return bins


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on the unavoidable waste next to long items."""
    counts = Counter(lengths)
    waste = carry = 0
    for residual in range((capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(length * n for length, n in counts.items()) + waste) // capacity)


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Pack lengths from 1 to ``capacity`` into the fewest bins found within ``max_steps`` steps.

    The result is optimal if the search finishes before the limit, and is never worse than
    :func:`best_fit_decreasing`.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    unpacked = _UnpackedItems(lengths, capacity, max_steps)
    filled_bins: list[Bin] = []
    search_stack: list[Iterator[Bin]] = []
    waste = 0
    has_backtracked = False
    while len(incumbent) > lower_bound:
        waste_budget = (len(incumbent) - 1) * capacity - total_length - waste
        if len(search_stack) == len(filled_bins):
            search_stack.append(unpacked.fillings(waste_budget))
        completion = next(search_stack[-1], None)
        if completion and capacity - sum(completion) <= waste_budget:
            unpacked.take(completion)
            filled_bins.append(completion)
            waste += capacity - sum(completion)
            continue
        # The first descent's bins are nearly full, so best fit on the rest is a strong candidate.
        if not unpacked.lengths or not has_backtracked:
            candidate = filled_bins + best_fit_decreasing(
                unpacked.counts.elements(), capacity
            )
            incumbent = min(incumbent, candidate, key=len)
            has_backtracked = True
        if not filled_bins or unpacked.steps_left <= 0:
            break
        search_stack.pop()
        waste -= capacity - sum(filled_bins[-1])
        unpacked.put_back(filled_bins.pop())
    return incumbent


class _UnpackedItems:
    """The items that are not yet in a bin."""

    def __init__(self, lengths: Iterable[int], capacity: int, max_steps: int) -> None:
        self.counts = Counter(lengths)
        self.lengths = sum(1 << length for length in self.counts)
        self.capacity = capacity
        self.steps_left = max_steps

    def take(self, items: Bin) -> None:
        for length in items:
            self.counts[length] -= 1
            if not self.counts[length]:
                self.lengths ^= 1 << length

    def put_back(self, items: Bin) -> None:
        for length in items:
            self.counts[length] += 1
            self.lengths |= 1 << length

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, by least waste, then fewest items."""
        if not self.lengths:
            return
        largest = self.lengths.bit_length() - 1
        residual = self.capacity - largest
        available = self._left_beside([largest])
        # Any completion that wastes more than the best single item does is dominated.
        best_single = ((available | 1) & _bitmask_up_to(residual)).bit_length() - 1
        gaps = 0 if best_single == residual else self._gaps(available, residual)
        for waste in _iter_set_bits(
            gaps
            & _bitmask_up_to(max_waste)
            & _bitmask_up_to(residual - best_single) >> 1
        ):
            if self.steps_left <= 0:
                return
            self.steps_left -= 1
            pairs = self._with_pairs(largest, available, residual - waste)
            for items in chain(
                pairs, self._with_more(largest, available, residual - waste, gaps)
            ):
                if not self._is_dominated(items, waste):
                    yield items
        if residual - best_single <= max_waste:
            self.steps_left -= 1
            yield [largest, best_single] if best_single else [largest]

    def _with_pairs(self, largest: int, available: int, target: int) -> Iterator[Bin]:
        """Yield completions that add two items summing to ``target``, most common lengths first."""

        def count_pairs(short: int) -> int:
            long = target - short
            n_long = self.counts[long] - (long == largest)
            return n_long * (n_long - 1 if long == short else self.counts[short])

        short_lengths = (
            n
            for n in _iter_set_bits(available & _bitmask_up_to(target // 2))
            if available >> (target - n) & 1
        )
        for short in sorted(
            filter(count_pairs, short_lengths), key=count_pairs, reverse=True
        ):
            self.steps_left -= 1
            yield [largest, target - short, short]

    def _with_more(
        self, largest: int, available: int, target: int, gaps: int
    ) -> Iterator[Bin]:
        """Yield completions that add three or more items summing to ``target``, longest first."""
        residual = self.capacity - largest
        stack = [([largest], available, target)]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            items, available, target = stack.pop()
            if not target and len(items) > 3:
                yield items
            # An item is feasible only if the rest of the target is a reachable subset sum.
            elif feasible := available & gaps >> (residual - target):
                length = feasible.bit_length() - 1
                shorter = available & _bitmask_up_to(length - 1)
                n_available = self.counts[length] - (length == largest)
                for copies in range(min(n_available, target // length) + 1):
                    stack.append(
                        (items + [length] * copies, shorter, target - copies * length)
                    )

    def _gaps(self, available: int, residual: int) -> int:
        """Return a bitmask of ``residual`` minus each subset sum of available items that fits."""
        gaps = 1 << residual
        for length in _iter_set_bits(available & _bitmask_up_to(residual)):
            for _ in range(min(self.counts[length], residual // length)):
                gaps |= gaps >> length
        return gaps

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an item outside the bin can replace some inside without adding waste."""
        single_sums = multi_sums = 0
        for length in items[1:]:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        replacements = multi_sums
        for increase in range(1, waste + 1):
            replacements |= (1 | single_sums | multi_sums) << increase
        return bool(replacements & self._left_beside(items))

    def _left_beside(self, items: Bin) -> int:
        exhausted = (
            length for length, n in Counter(items).items() if n == self.counts[length]
        )
        return self.lengths - sum(1 << length for length in exhausted)


def _bitmask_up_to(length: int) -> int:
    return (2 << length) - 1


def _iter_set_bits(mask: int) -> Iterator[int]:
    """Yield the positions of the set bits in ascending order."""
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit
