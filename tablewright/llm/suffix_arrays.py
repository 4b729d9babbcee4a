"""Suffix arrays by induced sorting, and common prefixes, in numpy.

``suffix_array`` classifies every suffix as smaller (S) or larger (L) than the
one after it, sorts the leftmost smaller suffixes by the substrings between
them (recursively, on their names), and then induces the order of all others
in one pass up and one pass down the alphabet. Each pass handles the suffixes
of one first letter together, so the work stays in array operations.

``common_prefixes`` gives, in text order, how many letters each suffix shares
with the one before it in the array (the permuted form). Only irreducible
values are compared, several letters at once; the rest follow from their
neighbours.
"""

from __future__ import annotations

import numpy as np

# Letters beyond which suffixes are sorted by doubling instead of induction.
WIDE_ALPHABET = 1024


def _smaller(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next (type S); the last
    one counts as larger, as the empty suffix is the smallest of all."""
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    out = np.zeros(n, dtype=bool)
    # The type is set where a letter differs from the next, and runs take the type of their end.
    up = text[differs] < text[differs + 1]
    out[: differs[-1] + 1 if len(differs) else 0] = np.repeat(up, np.diff(differs, prepend=-1))
    return out


def _induce(text: np.ndarray, small: np.ndarray, leaders: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost smaller ones in order."""
    n = len(text)
    letters, counts = np.unique(text, return_counts=True)
    rank = np.searchsorted(letters, text)
    ends = np.cumsum(counts)
    order = np.full(n, -1, dtype=np.int64)
    k = len(letters)

    def spread(found: np.ndarray, into: list[list[np.ndarray]]) -> None:
        """Deal suffixes to their letters' lists; their order is kept."""
        by = rank[found]
        sort = np.argsort(by, kind="stable")
        by, found = by[sort], found[sort]
        cuts = np.flatnonzero(np.diff(by)) + 1
        for part, letter in zip(np.split(found, cuts), by[np.concatenate(([0], cuts))].tolist()):
            into[letter].append(part)

    lead: list[list[np.ndarray]] = [[] for _ in range(k)]
    if len(leaders):
        spread(leaders, lead)
    large: list[list[np.ndarray]] = [[] for _ in range(k)]
    large[rank[-1]].append(np.array([n - 1]))  # follows the empty suffix, the smallest
    done_large: list[np.ndarray] = []
    for c in range(k):  # up: larger suffixes come from smaller or equal letters
        queue, done = large[c], []
        while queue:
            now = np.concatenate(queue)
            queue = []
            done.append(now)
            before = now[now > 0] - 1
            before = before[~small[before]]
            same = rank[before] == c
            if same.any():
                queue = [before[same]]
            before = before[~same]
            if len(before):
                spread(before, large)
        done_large.append(np.concatenate(done) if done else np.zeros(0, dtype=np.int64))
        if lead[c]:
            before = np.concatenate(lead[c]) - 1
            before = before[before >= 0]
            if len(before):
                spread(before, large)
    less: list[list[np.ndarray]] = [[] for _ in range(k)]
    for c in range(k - 1, -1, -1):  # down: smaller suffixes, from the largest to the smallest
        queue, done = less[c], []
        while queue:
            now = np.concatenate(queue)
            queue = []
            done.append(now)
            before = now[now > 0] - 1
            before = before[small[before]]
            same = rank[before] == c
            if same.any():
                queue = [before[same]]
            before = before[~same]
            if len(before):
                spread(before, less)
        own = done_large[c][::-1]
        before = own[own > 0] - 1
        before = before[small[before]]
        if len(before):
            spread(before, less)
        tail = np.concatenate(done)[::-1] if done else own[:0]
        order[ends[c] - counts[c] : ends[c]] = np.concatenate((done_large[c], tail))
    return order


def _names(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Names of the substrings text[start:stop], in their order; ties share one.
    Each ends with the first letter of the next. Where one is the beginning of
    another, the longer goes on with a larger suffix (L) at that letter and so
    is the smaller; only the end of the text is smaller than any letter."""
    letters, code = np.unique(text, return_inverse=True)
    code = code.astype(np.int64) + 1
    lengths = stops - starts
    name = np.zeros(len(starts), dtype=np.int64)
    bits = int(len(letters) + 1).bit_length()
    beyond = np.where(stops == len(text), 0, len(letters) + 1)
    at_once = max(1, (62 - int(len(starts)).bit_length()) // bits)
    live, done = np.arange(len(starts)), 0
    while len(live):  # a few letters at a time, for those still tied and not at their end
        key = name[live]
        for i in range(done, done + at_once):
            inside = i < lengths[live]
            key = (key << bits) | np.where(inside, code[np.minimum(starts[live] + i, len(text) - 1)], beyond[live])
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate(([True], np.diff(key[order]) != 0))
        groups = np.cumsum(fresh) - 1
        first = np.flatnonzero(fresh)
        size = np.diff(np.append(first, len(order)))
        # Names leave room: a name is the number of substrings that are smaller.
        base = name[live[order]]
        new_base = np.flatnonzero(np.concatenate(([True], np.diff(base) != 0)))
        start_of = np.repeat(new_base, np.diff(np.append(new_base, len(order))))
        renamed = base + first[groups] - start_of
        name[live[order]] = renamed
        done += at_once
        tied = np.repeat(size > 1, size)
        rest = live[order][tied]
        live = rest[lengths[rest] >= done]
    return name


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Suffix order from the ranks of ever longer beginnings; for long
    alphabets, where going letter by letter would be slow."""
    n, reach = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: max(n - reach, 0)] = rank[reach:]
        key = rank * (n + 1) + ahead
        order = np.argsort(key)
        fresh = np.concatenate(([True], np.diff(key[order]) != 0))
        if fresh.all():
            return order
        rank[order] = np.cumsum(fresh)
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an integer array, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    if len(np.unique(text)) > WIDE_ALPHABET:
        return _by_doubling(text)
    small = _smaller(text)
    leaders = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leaders) > 1:
        stops = np.append(leaders[1:] + 1, n)
        name = _names(text, leaders, stops)
        if len(np.unique(name)) == len(name):
            leaders = leaders[np.argsort(name)]
        else:
            leaders = leaders[suffix_array(name)]
    return _induce(text, small, leaders)


def _packed(text: np.ndarray) -> tuple[np.ndarray, int, int]:
    """For each place in the text and its end, the next letters in one number,
    with the letters it holds and the bits of each. Beyond the end stands a
    letter of its own, so two different suffixes always differ there."""
    low = int(text.min())
    bits = (int(text.max()) - low + 1).bit_length()
    at_once = max(1, 63 // bits)
    letters = np.zeros(len(text) + at_once, dtype=np.int64)
    letters[: len(text)] = text - low + 1
    words = np.zeros(len(text) + 1, dtype=np.int64)
    for i in range(at_once):
        words = (words << bits) | letters[i : i + len(words)]
    return words, at_once, bits


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, in text order, the letters it shares with the one before
    it in ``order``, counted up to ``most``."""
    n = len(text)
    if n < 2:
        return np.zeros(n, dtype=np.int64)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    free = np.ones(n, dtype=bool)
    inner = np.flatnonzero((before > 0) & (at > 0))
    free[inner] = text[inner - 1] != text[before[inner] - 1]
    shared = np.zeros(n, dtype=np.int64)
    words, at_once, bits = _packed(text)
    live = np.flatnonzero(free & (before >= 0))
    other, done = before[live], 0
    while len(live):  # compared in full, as the neighbours' values follow from these
        differ = words[live + done] ^ words[other + done]
        same = differ == 0
        ended, differ = live[~same], differ[~same]
        shared[ended] = done + sum((differ >> (bits * i)) == 0 for i in range(1, at_once))
        live, other = live[same], other[same]
        done += at_once
    # A value that repeats its left neighbour's match is one less than it.
    last = np.maximum.accumulate(np.where(free, at, 0))
    return np.minimum(shared[last] - (at - last), most)
