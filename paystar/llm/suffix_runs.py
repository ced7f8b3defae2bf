"""Runs of repeating words, found by an enhanced suffix array.

A run is a stretch of words with a smallest period that no neighbouring word extends.  The last square of a
run with period p begins at a place whose suffix shares exactly p words with the suffix p words on.  Both
then lie in the interval of the suffix array whose common prefix has p words, and in different children of
it.  So for each interval only the suffixes outside its largest child are tested for a partner p places
before or behind.  Turning such a square back to the left as far as it stays one gives the start of its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Suffixes that are tested for partners in one go.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Suffixes:
    """Sorted suffixes of a sequence whose last item occurs nowhere else.

    ``ranks[k]`` tells equal stretches of 2 ** k items apart from others; ``place`` is each suffix's place in the order.
    """

    ranks: list[np.ndarray]
    place: np.ndarray

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of items that the suffixes at ``a`` and ``b`` have in common from their starts on."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            n += (self.ranks[k][a + n] == self.ranks[k][b + n]).astype(np.int64) << k
        return n

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of items that stand alike right before ``a`` and right before ``b``, where a < b."""
        n = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            first = a - n - (1 << k)
            same = self.ranks[k][first] == self.ranks[k][b - n - (1 << k)]  # before the start, places count from the end
            n += (same & (first >= 0)).astype(np.int64) << k
        return n


def sort_suffixes(items: np.ndarray) -> Suffixes:
    """Sort by stretches of 1, 2, 4 ... items; only suffixes that are not told apart yet are sorted again."""
    order = np.argsort(items, kind="stable")
    first = np.flatnonzero(np.diff(items[order], prepend=-1))
    sizes = np.diff(first, append=len(items))
    rank = np.empty(len(items), np.int32)
    rank[order] = np.repeat(first, sizes)
    open_items, ranks, step = order[np.repeat(sizes > 1, sizes)], [], 1
    while len(open_items):
        ranks.append(rank)
        key = rank[open_items].astype(np.int64) * len(items) + rank[open_items + step]
        by = np.argsort(key, kind="stable")
        open_items, key = open_items[by], key[by]
        group, at = rank[open_items], np.arange(len(key))
        group_first = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, at, 0))
        new = np.diff(key, prepend=-1) != 0
        first = np.flatnonzero(new)
        sizes = np.diff(first, append=len(key))
        rank = rank.copy()
        rank[open_items] = group + np.repeat(first, sizes) - group_first
        open_items, step = open_items[np.repeat(sizes > 1, sizes)], 2 * step
    return Suffixes(ranks, rank)


def _nearest_smaller(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each place in ``wanted``, the nearest earlier place with a smaller value; the first value is the smallest."""
    jump = np.arange(len(values)) - 1
    waiting = wanted
    while len(waiting):
        waiting = waiting[values[jump[waiting]] >= values[waiting]]
        jump[waiting] = jump[jump[waiting]]
    return jump[wanted]


def _smaller_children(common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Places of all suffixes outside the largest child of each interval, with the interval's depth, first and last place.

    ``common[j]`` is what the suffixes at places j - 1 and j share; it begins and ends with -1.
    """
    inner = np.flatnonzero(common > 0)
    low = _nearest_smaller(common, inner)
    high = len(common) - 1 - _nearest_smaller(common[::-1], (len(common) - 1 - inner)[::-1])[::-1]
    by = np.lexsort((inner, high, low))
    inner, low, high = inner[by], low[by], high[by]
    fresh = np.ones(len(inner), bool)
    fresh[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    closing = np.append(fresh[1:], True)[: len(inner)]
    # a child ends before each inner boundary, and one more at the end of the interval
    starts = np.concatenate([np.where(fresh, low, np.append(0, inner[:-1])[: len(inner)]), inner[closing]])
    ends = np.concatenate([inner, high[closing]])
    interval = np.cumsum(fresh) - 1
    interval = np.concatenate([interval, interval[closing]])
    first, last, depth = low[fresh], high[fresh], common[inner[fresh]]
    by = np.lexsort((ends - starts, interval))
    largest = np.append(interval[by][1:] != interval[by][:-1], True)[: len(by)]
    small = by[~largest]
    sizes = (ends - starts)[small]
    cut = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK)) + 1
    for part in np.split(small, cut):
        sizes = (ends - starts)[part]
        places = np.arange(sizes.sum()) + np.repeat(starts[part] - np.cumsum(sizes) + sizes, sizes)
        of = np.repeat(interval[part], sizes)
        yield places, depth[of], first[of], last[of]


def find_runs(items: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` items and two periods, by start and period.

    ``items`` are whole numbers from 0 on; the last one must occur nowhere else.  Items that occur once separate
    sequences, as no run can hold them.
    """
    suffixes = sort_suffixes(items)
    place = suffixes.place
    at = np.empty(len(items), np.int64)
    at[place] = np.arange(len(items))
    common = np.full(len(items) + 1, -1, np.int64)
    common[1:-1] = suffixes.shared(at[:-1], at[1:])
    squares = [np.zeros((2, 0), np.int64)]
    for places, period, first, last in _smaller_children(common):
        here = at[places]
        ahead = place[here + period]
        found = (ahead >= first) & (ahead < last)
        squares.append(np.stack([here[found], period[found]]))
        behind = place[np.maximum(here - period, 0)]
        found = (here >= period) & (behind >= first) & (behind < last)
        squares.append(np.stack([(here - period)[found], period[found]]))
    begin, period = np.concatenate(squares, 1)
    end = begin + 2 * period
    last_one = items[end] != items[end - period]
    begin, period, end = begin[last_one], period[last_one], end[last_one]
    start = begin - suffixes.shared_before(begin, begin + period)
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # a multiple of the smallest period spans the same stretch
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    keep = smallest & (end - start >= least)
    start, length, period = start[keep], (end - start)[keep], period[keep]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]
