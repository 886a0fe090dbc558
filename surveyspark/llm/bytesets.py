"""Vectorised views of many texts at once: their bytes, words and 64-bit word hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# An odd multiplier, its inverse modulo 2**64, and a finaliser constant for the polynomial hash.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array joined, and each text's start, with the end last (NULL: empty)."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


class SpanHashes:
    """64-bit hashes of spans of the given bytes; equal bytes hash equally wherever they lie."""

    def __init__(self, raw: np.ndarray):
        self.size = 1 << max(19, len(raw).bit_length())
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * _powers(_BASE, self.size)[:len(raw)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, self.size)[starts]
                   + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words (runs of bytes other than white space) of joined texts; no word crosses two texts."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # index of the text that holds the word


def words(raw: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, side="right") - 1)
