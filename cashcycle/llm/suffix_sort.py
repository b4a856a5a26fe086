"""External induced sorting: all suffixes of a text in order, with the common prefix of each two neighbours.

A suffix is of type S if it is smaller than the one a place further on, else of
type L. Sorting starts from the few S suffixes that follow an L suffix. Their
order comes from the text of names of the pieces between them, which is sorted
in the same way, and so on until all names differ. From them, the order of all
L suffixes is induced, and from those the order of all S suffixes: whoever
leaves the queue puts the suffix one place before it back in.

The queue is a file: every symbol owns as many places as it has suffixes, so a
suffix's priority is its symbol, then its arrival. With each suffix it carries
the prefix shared with the suffix before it. Thousands of suffixes leave at
once, up to the first place not yet filled. Memory holds the text and three
numbers per symbol; what is sorted stays in files, which vanish with the task.
"""

from __future__ import annotations

import tempfile

import numpy as np

_AT_ONCE = 8192
_NONE = np.iinfo(np.int32).max


def _file(n: int, fill: int = 0) -> np.ndarray:
    """``n`` integers in a nameless file, which the system removes when it is no longer used."""
    with tempfile.TemporaryFile() as f:
        held = np.memmap(f, np.int32, "w+", shape=max(1, n))[:n]
    if fill:
        held[:] = fill
    return held


def _names(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, top: int) -> np.ndarray:
    """Ranks of pieces of the text, equal for equal pieces. A piece comes after those that it begins."""
    bits = int(top).bit_length()
    together = 63 // bits
    rank = np.zeros(len(starts), np.int64)
    open_, offset = np.arange(len(starts)), 0
    while len(open_):
        key = np.zeros(len(open_), np.uint64)
        for k in range(offset, offset + together):
            symbol = np.where(k < lengths[open_], text[np.minimum(starts[open_] + k, len(text) - 1)], top)
            key = key << np.uint64(bits) | symbol.astype(np.uint64)
        offset += together
        order = np.lexsort((key, rank[open_]))
        open_, key = open_[order], key[order]
        old, at = rank[open_], np.arange(len(open_))
        group = np.append(True, old[1:] != old[:-1])
        new = group | np.append(True, key[1:] != key[:-1])
        rank[open_] = old + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        firsts = np.flatnonzero(new)
        sizes = np.diff(np.append(firsts, len(open_)))
        unfinished = np.logical_or.reduceat(lengths[open_] > offset, firsts) & (sizes > 1)
        open_ = open_[np.repeat(unfinished, sizes)]
    return np.unique(rank, return_inverse=True)[1]


def _induce(text: np.ndarray, wanted: np.ndarray, seeds: np.ndarray, shared: np.ndarray, changes: np.ndarray, top: int, down: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` suffixes and the ``seeds`` in one order, and the prefix that each shares with the one before it.

    ``seeds`` are in order, and ``shared`` holds their common prefixes. ``down``
    sorts from the largest to the smallest. A symbol's wanted suffixes come
    before its seeds.
    """
    symbol = (lambda at: top - text[at]) if down else (lambda at: text[at])
    counts = np.bincount(symbol(np.flatnonzero(wanted)), minlength=top + 1)
    seed_symbols = symbol(seeds)
    before = np.cumsum(counts)
    sizes = counts + np.bincount(seed_symbols, minlength=top + 1)
    begins = np.cumsum(sizes) - sizes
    n = len(seeds) + int(before[-1])
    queue, common = _file(n, -1), _file(n)
    places = np.arange(len(seeds)) + before[seed_symbols]
    queue[places] = seeds
    first = np.append(True, seed_symbols[1:] != seed_symbols[:-1])
    common[places] = np.where(first, np.where(counts[seed_symbols] > 0, -1, 0), shared)

    head = begins.copy()
    last = np.full(top + 1, -1)  # the step in which a symbol last got a suffix
    tail = np.zeros(top + 1, np.int64)  # the least common prefix from then to the end of that step
    steps, least = [], []  # steps with a smaller least common prefix than all later ones
    at, step, take = 0, 0, 256
    while at < n:
        now = np.array(queue[at:at + take])
        empty = np.flatnonzero(now < 0)
        now = now[:empty[0]] if len(empty) else now
        here = np.array(common[at:at + len(now)], np.int64)
        for k in np.flatnonzero(here < 0):  # the last wanted suffix and the first seed of a symbol share its shorter run
            ends = np.array([queue[at + k - 1], now[k]])
            here[k] = (changes[np.searchsorted(changes, ends)] - ends).min() + 1
            common[at + k] = here[k]
        source = np.flatnonzero((now > 0) & wanted[now - 1])
        if len(source):
            symbols = symbol(now[source] - 1)
            order = np.argsort(symbols, kind="stable")
            symbols, source = symbols[order], source[order]
            new = np.append(True, symbols[1:] != symbols[:-1])
            spans = np.stack([np.where(new, source, np.append(0, source[:-1] + 1)), source + 1], 1).reshape(-1)
            prefix = np.minimum.reduceat(np.append(here, _NONE), spans)[::2]
            firsts = np.flatnonzero(new)
            since = np.append(np.array(least, np.int64), _NONE)[np.searchsorted(steps, last[symbols[firsts]], "right")]
            up_to = np.minimum.accumulate(here)[source[firsts]]
            prefix[firsts] = np.minimum(np.minimum(since, tail[symbols[firsts]]), up_to)
            nth = np.arange(len(source)) - np.repeat(firsts, np.diff(np.append(firsts, len(source))))
            slots = head[symbols] + nth
            queue[slots] = now[source] - 1
            common[slots] = np.where(slots == begins[symbols], 0, prefix + 1)
            ends = np.append(firsts[1:], len(source)) - 1
            head[symbols[ends]] = slots[ends] + 1
            last[symbols[ends]] = step
            tail[symbols[ends]] = np.append(np.minimum.accumulate(here[::-1])[::-1], _NONE)[source[ends] + 1]
        smallest = int(here.min())
        while least and least[-1] >= smallest:
            least.pop()
            steps.pop()
        least.append(smallest)
        steps.append(step)
        at, step = at + len(now), step + 1
        take = min(_AT_ONCE, 2 * take) if len(now) == take else max(64, 2 * len(now))
    return queue, common


def sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``text`` in order, and how many symbols each shares with the one before it.

    ``text`` holds integers from 0 on; its last one is 0 and occurs nowhere else.
    """
    n, top = len(text), int(text.max()) + 1
    changes = np.flatnonzero(text[1:] != text[:-1])
    small = np.ones(n, bool)
    small[:-1] = np.repeat(text[changes] < text[changes + 1], np.diff(np.append(-1, changes)))
    starts = np.append(np.flatnonzero(small[1:] & ~small[:-1]) + 1, [] if n > 1 else [0]).astype(np.int64)
    names = _names(text, starts, np.append(np.diff(starts) + 1, 1), top)
    if names.max() + 1 < len(names):
        order, equal = sort_suffixes(names)
    else:
        order, equal = np.argsort(names), np.zeros(len(names), np.int64)
    seeds = starts[order]
    shared = starts[order + equal] - seeds
    same = np.arange(1, len(seeds))
    while len(same):
        same = same[text[seeds[same] + shared[same]] == text[seeds[same - 1] + shared[same]]]
        shared[same] += 1

    large, common = _induce(text, ~small, seeds, shared, changes, top, False)
    chosen = np.flatnonzero(~small[large])
    seeds, shared = large[chosen][::-1], np.append(0, common[chosen][:0:-1])
    small[-1] = False  # the end of the text follows no suffix
    queue, common = _induce(text, small, seeds, shared, changes, top, True)
    return np.append(n - 1, queue[::-1]), np.append([0, 0][:min(n, 2)], common[:0:-1])
