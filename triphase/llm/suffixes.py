"""Suffix arrays by induced sorting, and permuted common prefixes, for one shard of bytes.

Suffixes are smaller (S) or larger (L) than the one right after them. The
leftmost S suffixes of each stretch are sorted by the substrings between
them, recursively where substrings repeat; all others are then induced from
them in two linear scans.
"""

from __future__ import annotations

import numpy as np

#: How much of the order one step of a scan looks at, unless one symbol takes more: twice what the last one took.
LEAST_STEP, MOST_STEP = 256, 8192

def _induce(text: np.ndarray, smaller: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the order of the leftmost S suffixes (or of the substrings that start there).

    ``ends`` is where each symbol's part of the order ends. Both scans take as
    many symbols at once as don't receive a suffix from one another, and move
    all left neighbours of their suffixes into place together. A run of one
    symbol takes a step per repetition.
    """
    order = np.full(len(text), -1, np.int32)
    starts = np.r_[0, ends[:-1]]
    left_is_larger, left_is_smaller = np.r_[False, ~smaller[:-1]], np.r_[False, smaller[:-1]]

    def move(settled: np.ndarray, free: np.ndarray, step: int) -> np.ndarray:
        """Put the left neighbours of suffixes next to each other into their symbols' parts."""
        left = settled - 1
        symbols = text[left]
        at = symbols.argsort(kind="stable")
        symbols = symbols[at]
        fresh = np.empty(len(at), bool)
        fresh[0] = True
        np.not_equal(symbols[1:], symbols[:-1], out=fresh[1:])
        first = fresh.nonzero()[0]
        rank = np.arange(len(at)) - first[fresh.cumsum() - 1]
        place = free[symbols] + step * rank
        order[place] = left[at]
        free[symbols] = place + step  # the last of each symbol counts
        return place

    seeded = move(seeds[::-1] + 1, ends - 1, -1)  # at the end of their symbols' parts, in the given order

    head, symbol, width = starts.copy(), 0, LEAST_STEP
    while symbol < len(ends):
        stop = max(symbol + 1, int(np.searchsorted(ends, starts[symbol] + width)))
        new = order[starts[symbol]:ends[stop - 1]]
        new = new[new >= 0]
        new = new[left_is_larger[new]]
        if len(new):
            stop = min(stop, max(symbol + 1, int(text[new - 1].min())))
            new = new[text[new] < stop]
        if stop > symbol + 1:
            if len(new):
                move(new, head, 1)
        else:
            done = starts[symbol]
            while done < head[symbol]:
                new, done = order[done:head[symbol]], head[symbol]
                if len(new := new[left_is_larger[new]]):
                    move(new, head, 1)
            new = order[done:ends[symbol]]
            new = new[new >= 0]
            if len(new := new[left_is_larger[new]]):
                move(new, head, 1)
        width = min(max(2 * int(ends[stop - 1] - starts[symbol]), LEAST_STEP), MOST_STEP)
        symbol = stop

    order[seeded[order[seeded] < len(text) - 1]] = -1  # all S suffixes but the last are induced anew
    tail, symbol, width = ends - 1, len(ends), LEAST_STEP
    while symbol > 0:  # symbols from ``symbol`` on are done
        stop = min(symbol - 1, int(np.searchsorted(starts, ends[symbol - 1] - width)))
        new = order[starts[stop]:ends[symbol - 1]][::-1]
        new = new[new >= 0]
        new = new[left_is_smaller[new]]
        if len(new):
            stop = max(stop, min(symbol - 1, int(text[new - 1].max()) + 1))
            new = new[text[new] >= stop]
        if stop < symbol - 1:
            if len(new):
                move(new, tail, -1)
        else:
            done = ends[stop] - 1
            while done > tail[stop]:
                new, done = order[tail[stop] + 1:done + 1][::-1], tail[stop]
                if len(new := new[left_is_smaller[new]]):
                    move(new, tail, -1)
            new = order[starts[stop]:done + 1][::-1]
            new = new[new >= 0]
            if len(new := new[left_is_smaller[new]]):
                move(new, tail, -1)
        width = min(max(2 * int(ends[symbol - 1] - starts[stop]), LEAST_STEP), MOST_STEP)
        symbol = stop
    return order


def _name_substrings(text: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Numbers for sorted substrings, equal ones alike; ``end`` is inclusive."""
    length = end - first
    new = np.r_[True, length[1:] != length[:-1]]
    open_, step = np.flatnonzero(~new), 0
    while len(open_):
        differs = text[first[open_] + step] != text[first[open_ - 1] + step]
        new[open_[differs]] = True
        step += 1
        open_ = open_[~differs & (length[open_] >= step)]
    return np.cumsum(new) - 1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. ``text`` holds numbers and ends with its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    turns = np.r_[text[:-1] != text[1:], True]  # equal neighbours have the type of the next turn
    at = np.minimum.accumulate(np.where(turns, np.arange(n, dtype=np.int32), n)[::-1])[::-1]
    smaller = np.r_[text[:-1] < text[1:], True][at]
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    ends = np.cumsum(np.bincount(text))

    order = _induce(text, smaller, ends, leftmost)
    place = np.full(n, -1, np.int32)
    place[leftmost] = np.arange(len(leftmost))
    number = place[order]
    number = number[number >= 0]  # leftmost suffixes in the order of their substrings
    found = _name_substrings(text, leftmost[number], np.r_[leftmost[1:], n - 1][number])
    if found[-1] + 1 < len(number):  # substrings repeat, so their order is that of the suffixes of their names
        names = np.empty(len(leftmost), np.int32)
        names[number] = found
        number = suffix_array(names)
    return _induce(text, smaller, ends, leftmost[number])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per suffix in sorted order, how many symbols it shares with the one before it.

    The lengths are computed in text order: a suffix whose left neighbour
    agrees with that of its predecessor shares one symbol less than the suffix
    one to the left, so only the others are compared.
    """
    n = len(text)
    before = np.full(n, n - 1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] == 0) | (text[at[1:] - 1] != text[before[1:] - 1])
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(fresh & (at != order[0]))
    while len(open_):
        a, b = open_ + shared[open_], before[open_] + shared[open_]
        same = text[a] == text[b]
        open_ = open_[same]
        shared[open_] += 1
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    shared = np.maximum(shared[source] - (at - source), 0)
    shared[order[0]] = 0
    return shared[order]
