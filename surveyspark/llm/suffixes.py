"""Suffix order of a byte string by the difference-cover algorithm."""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> tuple[np.ndarray, bool]:
    """Rank of each key from 1 on, and whether all keys differ."""
    order = np.argsort(keys)
    new = np.ones(len(keys), np.int64)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new)
    return names, bool(new.all())


def _pairs(s: np.ndarray, starts: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Numbers in the order of the two symbols at each start; multiplied by ``factor``, they still fit 64 bits."""
    pairs = s[starts] * size + s[starts + 1]
    return pairs if size * size * factor < 1 << 63 else _names(pairs)[0]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order; symbols are positive integers.

    Suffixes whose start is no multiple of 3 are the sample: any two suffixes
    reach it together within two symbols. The sample is ordered by its triples;
    equal triples get one name, and the string of names is ordered in the same
    way. The other suffixes follow from one symbol and the sample's order, and
    both lists are merged.
    """
    n = len(text)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    size = int(s.max(initial=0)) + 1
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    rank = np.zeros(n + 3, np.int64)
    if len(sample):
        names, distinct = _names(_pairs(s, sample, size, size) * size + s[sample + 2])
        if not distinct:
            order = suffix_order(names)
            names[order] = np.arange(1, len(sample) + 1)
        rank[sample] = names
    by_rank = np.empty(len(sample), np.int64)
    by_rank[rank[sample] - 1] = sample
    by_rank = by_rank[by_rank < n]
    rest = np.arange(0, n, 3)
    top = len(sample) + 2
    rest = rest[np.argsort(s[rest] * top + rank[rest + 1])]
    # A suffix of the rest compares with the sample's by one symbol and a rank, or by two and a rank.
    kind = by_rank % 3
    first, second = by_rank[kind == 1], by_rank[kind == 2]
    both = np.concatenate([second, rest])
    by_two = _pairs(s, both, size, top) * top + rank[both + 2]
    before = (np.searchsorted(s[first] * top + rank[first + 1], s[rest] * top + rank[rest + 1])
              + np.searchsorted(by_two[:len(second)], by_two[len(second):]))
    out = np.empty(n, np.int64)
    taken = np.zeros(n, bool)
    at = np.arange(len(rest)) + before
    out[at], taken[at] = rest, True
    out[~taken] = by_rank
    return out


def equal_to_previous(raw: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each start in ``order`` begins with the same ``length`` bytes as the start before it."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    same = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = same[eight[order[same] + at] == eight[order[same - 1] + at]]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out
