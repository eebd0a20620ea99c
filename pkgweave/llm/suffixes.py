"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

The text is split into suffixes that are smaller (S) or larger (L) than their right neighbour.
The leftmost S suffix of each run starts a substring. Those substrings are sorted and named, the
string of names is sorted, and from that order a scan per symbol induces all other suffixes.
Each scan handles one symbol's bucket at a time as whole arrays, since the rows of a bucket only
depend on buckets scanned before and on shorter runs of the same symbol.
"""

from __future__ import annotations

import numpy as np


def _is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last symbol is the smallest."""
    n = len(text)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int32) - text[:-1])
    step[-1] = 1
    decided = np.where(step != 0, np.arange(n), n)
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


class _Buckets:
    """Where each symbol's suffixes lie in the array, and the scans that fill them."""

    def __init__(self, text: np.ndarray, small: np.ndarray):
        self.text = text
        self.size = int(text.max()) + 1
        self.end = np.cumsum(np.bincount(text, minlength=self.size))
        self.begin = np.concatenate([[0], self.end[:-1]])
        self.n_large = np.bincount(text[~small], minlength=self.size)
        # The symbol to the left of each suffix, where the suffix that starts there is larger or smaller.
        left = np.concatenate([text[:1], text[:-1]])
        kind = np.concatenate([[False], small[:-1]])
        self.left_large = np.where(kind, self.size, left).astype(text.dtype)
        self.left_small = np.where(kind, left, self.size).astype(text.dtype)
        self.left_large[0] = self.size

    def _place(self, array, fill, scanned, left, forward):
        """Append the left neighbours of ``scanned`` to their buckets, in order, from either end."""
        symbols = left[scanned]
        live = np.flatnonzero(symbols < self.size)
        symbols = symbols[live]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=self.size)
        base = np.cumsum(counts) - counts
        rank = np.arange(len(live))
        if forward:
            array[np.repeat(fill - base, counts) + rank] = scanned[live[order]] - 1
            fill += counts
        else:
            array[np.repeat(fill - 1 + base, counts) - rank] = scanned[live[order]] - 1
            fill -= counts

    def induce(self, starts: np.ndarray) -> np.ndarray:
        """The suffix array that follows from the order of the substrings' ``starts``."""
        array = np.full(len(self.text), -1, np.int32)
        symbols = self.text[starts]
        by_symbol = starts[np.argsort(symbols, kind="stable")]
        cut = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=self.size))])
        used = np.flatnonzero(self.end > self.begin)
        fill = self.begin.copy()
        for c in used:  # larger suffixes, left to right
            done = self.begin[c]
            while done < fill[c]:
                scanned, done = array[done:fill[c]], fill[c]
                self._place(array, fill, scanned, self.left_large, True)
            self._place(array, fill, by_symbol[cut[c]:cut[c + 1]], self.left_large, True)
        fill = self.end.copy()
        for c in used[::-1]:  # smaller suffixes, right to left
            done = self.end[c]
            while done > fill[c]:
                scanned, done = array[fill[c]:done][::-1], fill[c]
                self._place(array, fill, scanned, self.left_small, False)
            scanned = array[self.begin[c]:self.begin[c] + self.n_large[c]][::-1]
            self._place(array, fill, scanned, self.left_small, False)
        array[0] = len(self.text) - 1
        return array


def _sort_names(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``names``, whose last value is unique: ranks of tied suffixes
    are refined with the rank of the suffix that follows, over twice the length each time."""
    order = np.argsort(names, kind="stable")
    ranked = names[order]
    rank = np.empty(len(names), np.int64)
    rank[order] = np.searchsorted(ranked, ranked)
    step, tied = 1, None
    while True:
        first = np.concatenate([[True], rank[order[1:]] != rank[order[:-1]]])
        tied = np.flatnonzero(~(first & np.concatenate([first[1:], [True]])))
        if not len(tied):
            return order
        items = order[tied]
        key = (rank[items] << 32) | rank[np.minimum(items + step, len(names) - 1)]
        again = np.argsort(key, kind="stable")
        items, key = items[again], key[again]
        order[tied] = items
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[items] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order.

    ``text`` holds unsigned symbols of 8 or 16 bits, less than the type's largest value, and ends
    with a 0 that occurs nowhere else.
    """
    small = _is_small(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    if not len(starts):
        starts = np.array([len(text) - 1], np.int32)
    buckets = _Buckets(text, small)
    if len(starts) > 1:
        # Sort the substrings, name equal ones alike, and sort the string of names.
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        found = buckets.induce(starts)
        found = found[is_start[found]]
        length = np.zeros(len(text), np.int32)
        length[starts] = np.diff(starts, append=len(text)) + 1
        differ = length[found[1:]] != length[found[:-1]]
        pairs, at = np.flatnonzero(~differ), 0
        while len(pairs):
            a, b = found[pairs] + at, found[pairs + 1] + at
            unequal = text[a] != text[b]
            differ[pairs[unequal]] = True
            at += 1
            pairs = pairs[~unequal & (length[found[pairs]] > at)]
        name = np.zeros(len(text), np.int64)
        name[found] = np.concatenate([[0], np.cumsum(differ)])
        starts = starts[_sort_names(name[starts])]
    return buckets.induce(starts)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the suffix before it in sorted order, and the length of their common prefix.

    In text order, a prefix is one shorter than its left neighbour's wherever the symbols to the
    left of both suffixes agree. Only the others are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.empty(n, np.int32)
    before[array[1:]], before[array[0]] = array[:-1], -1
    left = np.arange(-1, n - 1)
    known = (left >= 0) & (before > 0)
    known[known] = text[left[known]] == text[before[known] - 1]
    fresh = np.flatnonzero(~known & (before >= 0))
    width = 8 // text.itemsize
    padded = np.concatenate([text, np.zeros(width, text.dtype)])
    words = np.ndarray(n + 1, np.uint64, padded, strides=(text.itemsize,))
    prefix = np.zeros(n, np.int64)
    live, other = fresh, before[fresh]
    at = 0
    while len(live):
        differ = words[live + at] ^ words[other + at]
        same = differ == 0
        # The lowest set bit tells how many symbols agree before the first that does not.
        bits = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1))
        prefix[live] += np.where(same, width, bits // (8 * text.itemsize))
        at += width
        same &= np.maximum(live, other) + at < n
        live, other = live[same], other[same]
    anchor = np.zeros(n, np.int64)
    anchor[fresh] = fresh
    anchor = np.maximum.accumulate(anchor)
    prefix = np.maximum(prefix[anchor] - (np.arange(n) - anchor), 0)
    prefix[array[0]] = 0
    return before, prefix
