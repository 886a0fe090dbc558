"""Canonical length-limited Huffman codes for token ids, packed and unpacked many at once."""

from __future__ import annotations

import numpy as np

EVERY = 256  # ids between checkpoints


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol by package-merge, at most ``limit`` bits; counts are positive."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes longer than {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < n)
        merged = merged[place]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    # The cheapest 2n - 2 items of the last level, and the items packed in them, give each symbol a bit.
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return np.maximum(lengths, 1)


class Code:
    """Canonical code: codes count up by length, then symbol, so symbols and lengths alone define it."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self.symbols, self.lengths = symbols[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.bits = int(self.lengths.max(initial=1))
        steps = np.int64(1) << (self.bits - self.lengths)
        ends = np.cumsum(steps)
        size = int(self.symbols.max(initial=0)) + 1
        self.code, self.length = np.zeros(size, np.uint32), np.zeros(size, np.int64)
        self.code[self.symbols] = (ends - steps) >> (self.bits - self.lengths)
        self.length[self.symbols] = self.lengths
        entry = np.zeros(1 << self.bits, np.int64)
        entry[:ends[-1] if len(ends) else 0] = np.repeat(np.arange(len(order)), steps)
        # One number for each possible start of the bits: the symbol's place, then its length in the last 5 bits.
        self.table = (entry << 5 | self.lengths[entry]) if len(order) else np.ones(1 << self.bits, np.int64)

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits of several documents, whose ids follow each other: ``counts`` ids each, most significant bit first.

        Returns all bytes, the size of each document's part, and the bit
        offset, within its document, of every 256th id of each document.
        """
        lengths = self.length[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        last = np.cumsum(counts)
        first = last - counts
        sizes = (ends[last] - ends[first] + 7) // 8
        at = ends[:-1] + np.repeat(8 * (np.cumsum(sizes) - sizes) - ends[first], counts)
        # A code lies in one 32-bit word, or in that and the next one; codes in a word share no bit, so their sum joins them.
        value = self.code[ids].astype(np.uint64) << (64 - lengths - (at & 31)).astype(np.uint64)
        total, word = int(sizes.sum()), at >> 5
        out = np.bincount(word, weights=value >> np.uint64(32), minlength=total // 4 + 2)
        rest = value & np.uint64(0xFFFFFFFF)
        over = np.flatnonzero(rest)
        out += np.bincount(word[over] + 1, weights=rest[over], minlength=len(out))
        number = -(-counts // EVERY)
        checks = EVERY * np.arange(number.sum()) + np.repeat(first - EVERY * (np.cumsum(number) - number), number)
        return out.astype(">u4").view(np.uint8)[:total], sizes, ends[checks] - np.repeat(ends[first], number)

    def unpack(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids behind packed bits: ``counts[i]`` ids, at most 256, from bit ``offsets[i]`` on.

        All stretches are decoded side by side, one id of each at a time.
        """
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.int64)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-counts, kind="stable")
        at, sizes = offsets[order], counts[order]
        out = np.zeros((EVERY, len(offsets)), np.int64)
        mask = (1 << self.bits) - 1
        for k in range(int(sizes.max(initial=0))):
            going = np.searchsorted(-sizes, -k)
            at = at[:going]
            found = self.table[window[at >> 3] >> (32 - self.bits - (at & 7)) & mask]
            out[k, :going] = found
            at = at + (found & 31)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return self.symbols[out.T[place][np.arange(EVERY) < counts[:, None]] >> 5]
