"""Suffix arrays by induced sorting, one NumPy step for each bucket instead of each suffix."""

from __future__ import annotations

import numpy as np

# Reduced texts with more symbols than this are sorted by prefix doubling: their
# buckets hold too few suffixes for a step per bucket to pay.
LARGEST_ALPHABET = 4096


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (small non-negative integers) in sorted order.

    A suffix that is a prefix of another comes first.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    if int(text.max()) > LARGEST_ALPHABET:
        return _by_doubling(text)
    smaller = _types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    sorted_leftmost = order[is_leftmost[order]]
    names = _names(text, leftmost, sorted_leftmost)
    if len(leftmost) and names.max() + 1 < len(leftmost):
        sorted_leftmost = leftmost[suffix_array(names)]
    return _induce(text, smaller, sorted_leftmost)


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last suffix is larger than the empty one."""
    step = np.sign(np.diff(text.astype(np.int64), append=-1))
    # An equal neighbour has the type of the next position where the symbol changes.
    places = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def _by_symbol(text: np.ndarray, positions: np.ndarray) -> dict[int, np.ndarray]:
    """``positions`` by their symbol, keeping their order."""
    symbols = text[positions]
    order = np.argsort(symbols, kind="stable")
    symbols, positions = symbols[order], positions[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    return {int(text[part[0]]): part for part in np.split(positions, cuts) if len(part)}


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost-smaller ones in order."""
    symbols = int(text.max()) + 1
    given = _by_symbol(text, leftmost)
    none = np.empty(0, np.int64)

    def sweep(order, seeds, of_type, turn):
        """Fill the buckets in ``order``: each suffix puts the one before it into its bucket."""
        waiting = [[] for _ in range(symbols)]
        filled = [none] * symbols

        def spread(found, current):
            before = found[found > 0] - 1
            before = before[smaller[before] == of_type]
            stay = none
            for symbol, part in _by_symbol(text, before).items():
                if symbol == current:
                    stay = part
                else:
                    waiting[symbol].append(part)
            return stay

        if not of_type:  # the last suffix comes before all others with its symbol
            waiting[int(text[-1])].append(np.array([len(text) - 1]))
        for symbol in order:
            wave, whole = np.concatenate(waiting[symbol] or [none]), []
            while len(wave):
                whole.append(wave)
                wave = spread(wave, symbol)
            filled[symbol] = np.concatenate(whole or [none])
            seed = seeds(symbol)
            if len(seed):
                spread(seed[::turn], symbol)
        return filled

    larger = sweep(range(symbols), lambda c: given.get(c, none), False, 1)
    small = sweep(range(symbols - 1, -1, -1), lambda c: larger[c], True, -1)
    return np.concatenate([part for c in range(symbols) for part in (larger[c], small[c][::-1])])


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of the substring from each leftmost-smaller position to the next; equal ones share it."""
    end = np.empty(len(text) + 1, np.int64)
    end[leftmost] = np.r_[leftmost[1:], len(text) - 1]
    size = end[ordered] - ordered
    a, b = ordered[:-1], ordered[1:]
    differ = size[1:] != size[:-1]
    # The last one is closed by the end of the text and so unlike all others.
    differ |= (end[a] == len(text) - 1) | (end[b] == len(text) - 1)
    open_pairs, depth = np.flatnonzero(~differ), 0
    while len(open_pairs):
        other = text[a[open_pairs] + depth] != text[b[open_pairs] + depth]
        differ[open_pairs[other]] = True
        open_pairs = open_pairs[~other & (size[open_pairs] > depth)]
        depth += 1
    rank = np.empty(len(text), np.int64)
    rank[ordered] = np.cumsum(np.r_[0, differ]) if len(ordered) else []
    return rank[leftmost]


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first 1, 2, 4, ... symbols until all differ."""
    rank, width, n = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1, len(text)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - width, 0)] = rank[width:]
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[1, np.diff(key[order]) != 0])
        if new.max() == n:
            return order
        rank, width = new, 2 * width


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position, symbols its suffix shares with the one before it in ``order``, up to ``limit``."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    common = np.zeros(len(text), np.int64)
    padded = np.r_[text, np.zeros(limit, text.dtype)]
    at = np.flatnonzero(before >= 0)
    for depth in range(limit):
        inside = np.maximum(at, before[at]) + depth < len(text)
        at = at[inside & (padded[at + depth] == padded[before[at] + depth])]
        if not len(at):
            break
        common[at] += 1
    return common
