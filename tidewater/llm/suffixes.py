"""Suffix arrays by induced sorting, whole buckets at a time, and their longest common
prefixes in text order."""

from __future__ import annotations

import numpy as np


def ranked(symbols: np.ndarray) -> np.ndarray:
    """Suffixes of a string over a large alphabet in order, by doubling the length that
    ranks tell apart."""
    rank, width = symbols.astype(np.int64), 1
    while True:
        following = np.zeros_like(rank)
        following[:-width or None] = rank[width:] + 1 if width < len(rank) else 0
        names, rank = np.unique(rank << 32 | following, return_inverse=True)
        if len(names) == len(rank):
            return np.argsort(rank)
        width *= 2


def lms_names(text: np.ndarray, rising: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order of the substrings that reach from each leftmost rising position to the next,
    equal ones alike, compared four symbols at a time."""
    symbols = np.concatenate([2 * text.astype(np.int64) + rising + 1, np.zeros(4, np.int64)])
    sizes = np.append(np.diff(starts) + 1, len(text) - starts[-1])
    names, at = np.zeros(len(starts), np.int64), 0
    while (sizes > at).any():
        packed = names
        for i in range(at, at + 4):
            here = np.where(i < sizes, symbols[np.minimum(starts + i, len(text))], 0)
            packed = packed << 10 | here
        names = np.unique(packed, return_inverse=True)[1]
        at += 4
    return names


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``text`` (symbols below 511, at most 2^23 of them), in order.

    A position is rising if its suffix is smaller than the next one. The leftmost rising
    positions are sorted first, by the names of the substrings between them. Falling
    suffixes follow from these by one scan up through the buckets of equal first symbols,
    rising ones by a scan down; each scan takes a bucket's known suffixes all together."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    change = np.append(np.sign(np.diff(text.astype(np.int32))), -1)
    settled = np.minimum.accumulate(np.where(change != 0, np.arange(n), n)[::-1])[::-1]
    rising = change[settled] > 0
    first = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    order = np.full(n, -1)
    seeds = np.zeros_like(sizes)
    if first.size:
        sorted_first = first[ranked(lms_names(text, rising, first))]
        symbols = text[sorted_first]
        seeds = np.bincount(symbols, minlength=len(sizes))
        order[ends[symbols] - seeds[symbols] + np.arange(first.size) - (np.cumsum(seeds) - seeds)[symbols]] = sorted_first

    def grouped(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        by = np.argsort(text[found], kind="stable")
        found = found[by]
        symbols = text[found]
        counts = np.bincount(symbols, minlength=len(sizes))
        return found, symbols, counts, np.arange(found.size) - (np.cumsum(counts) - counts)[symbols]

    heads = begins.copy()

    def place_falling(known: np.ndarray) -> None:
        before = known[known > 0] - 1
        found, symbols, counts, place = grouped(before[~rising[before]])
        order[heads[symbols] + place] = found
        heads[:] += counts

    order[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1
    for symbol in np.flatnonzero(sizes):
        done = begins[symbol]
        while done < heads[symbol]:
            done, start = heads[symbol], done
            place_falling(order[start:done])
        place_falling(order[ends[symbol] - seeds[symbol]:ends[symbol]])

    tails = ends.copy()

    def place_rising(known: np.ndarray) -> None:
        before = known[known > 0] - 1
        found, symbols, counts, place = grouped(before[rising[before]])
        order[tails[symbols] - 1 - place] = found
        tails[:] -= counts

    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol]
        while done > tails[symbol]:
            done, stop = tails[symbol], done
            place_rising(order[done:stop][::-1])
        place_rising(order[begins[symbol]:heads[symbol]][::-1])
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix sorted just before its own (-1: none) and the length
    of their common prefix.

    Where the symbols before both are equal, the length is one less than at the position
    before. Only the other positions are compared, four symbols at a time."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (before > 0) & (text[at - 1] == text[np.maximum(before, 1) - 1])
    fresh = np.flatnonzero(~follows)
    # unequal symbols past the end stop every comparison there
    padded = np.concatenate([text.astype("<u2"), np.arange(600, 604, dtype="<u2")])
    lanes = np.ndarray(n + 1, "<u8", padded.tobytes(), 0, (2,))
    length = np.zeros(n, np.int64)
    live = fresh[before[fresh] >= 0]
    while live.size:
        same = lanes[live + length[live]] == lanes[before[live] + length[live]]
        rest, live = live[~same], live[same]
        length[live] += 4
        for _ in range(3):
            rest = rest[padded[rest + length[rest]] == padded[before[rest] + length[rest]]]
            length[rest] += 1
    source = np.maximum.accumulate(np.where(follows, 0, at))
    return before, np.where(follows, length[source] - (at - source), length)
