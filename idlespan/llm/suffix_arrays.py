"""Suffix arrays in numpy by two-stage sorting, and the common prefixes of neighbouring suffixes.

A text is an array of symbols, 0 for a separator and 1 to 256 for bytes. What follows a separator
doesn't count for a suffix, and suffixes are told apart by their first ``depth`` symbols.
"""

from __future__ import annotations

import numpy as np

#: Symbols packed into one 64-bit number.
PACKED = 7


def packed(text: np.ndarray) -> np.ndarray:
    """For each position, its next symbols as one number; numbers compare as the symbols do."""
    padded = np.concatenate([text, np.zeros(PACKED, text.dtype)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for j in range(PACKED):
        out = out * np.uint64(257) + padded[j:j + len(text)]
    return out


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor, the suffix one symbol shorter."""
    last = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    after = np.append(text, 0)[last + 1]
    return np.repeat(text[last] < after, np.diff(np.concatenate([[-1], last])))


def _sorted_directly(keys: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols, by ever longer prefixes of those still tied."""
    order = np.argsort(keys[suffixes], kind="stable")
    suffixes = suffixes[order]
    first = np.append(True, np.diff(keys[suffixes]) != 0)[:len(suffixes)]
    for at in range(PACKED, depth, PACKED):
        tied = ~(first & np.append(first[1:], True))
        where = np.flatnonzero(tied)
        if not len(where):
            break
        group = np.cumsum(first[where])
        key = keys[np.minimum(suffixes[where] + at, len(keys) - 1)]
        order = np.lexsort((key, group))
        suffixes[where] = suffixes[where][order]
        key = key[order]
        first[where[1:]] |= key[1:] != key[:-1]
    return suffixes


def suffix_array(text: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in ascending order.

    Only suffixes smaller than their successors are sorted directly. Each of the others starts with a symbol no smaller
    than its successor's, so scanning the buckets of equal first symbols in ascending order meets
    its successor first and finds it in its place: before the bucket's directly sorted ones.
    """
    text = text.astype(np.int64)
    up = rising(text) & (text > 0)
    direct = _sorted_directly(keys, np.flatnonzero(up), depth)
    bounds = np.searchsorted(text[direct], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    induced[0].append(np.flatnonzero(text == 0))
    out = []
    for symbol in range(257):
        layer = np.concatenate(induced[symbol]) if induced[symbol] else np.zeros(0, np.int64)
        found = [layer]
        while symbol and len(layer):  # the same symbol again before an induced suffix makes it larger
            layer = layer[layer > 0] - 1
            layer = layer[text[layer] == symbol]
            found.append(layer)
        bucket = np.concatenate([*found, direct[bounds[symbol]:bounds[symbol + 1]]])
        induced[symbol] = []
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > symbol]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(text[before])) + 1
            for part in np.split(before, cuts):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, keys: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Symbols that each suffix shares with the one before it in ``suffixes``, up to ``limit``; 0 for the first."""
    out = np.zeros(len(suffixes), np.int64)
    left = np.arange(1, len(suffixes))
    a, b = suffixes[:-1], suffixes[1:]
    end = len(text)
    while len(left):
        ahead = out[left]
        inside = (ahead + PACKED <= limit) & (np.maximum(a, b) + ahead + PACKED <= end)
        same = inside & (keys[np.minimum(a + ahead, end - 1)] == keys[np.minimum(b + ahead, end - 1)])
        out[left[same]] += PACKED
        # The others differ within the next few symbols or reach the limit there.
        rest = ~same
        going, x, y = left[rest], a[rest], b[rest]
        for _ in range(PACKED):
            ahead = out[going]
            more = (ahead < limit) & (x + ahead < end) & (y + ahead < end)
            more &= text[np.minimum(x + ahead, end - 1)] == text[np.minimum(y + ahead, end - 1)]
            going, x, y = going[more], x[more], y[more]
            out[going] += 1
        left, a, b = left[same], a[same], b[same]
    return out
