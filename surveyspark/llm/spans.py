"""Token ids of many texts by encoding each distinct span between spaces once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT = 96 << 20  # bytes of remembered spans per generation; rarely used ones are forgotten first
_ENTRY = 250  # bytes that a remembered span takes besides its letters and ids
_SLICE = 4 << 20  # characters encoded at once


class SpanCoder:
    """Encodes texts span by span for vocabularies that never merge text into following white space.

    Wherever a space follows text, a token ends. So a span (one space and what
    follows it) has the same ids in every text. ``encode`` turns spans into
    lists of ids, or their bytes; it also gets whole texts whose spaces don't stand alone.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Iterable[int]]], kept: int = KEPT):
        self.encode = encode
        self.kept, self.held = kept, 0
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, spans: list[str]) -> list[bytes]:
        return [ids if isinstance(ids, bytes) else np.asarray(ids, "<u4").tobytes()
                for ids in self.encode(spans)] if spans else []

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [text.split(" ") for text in texts]
        first = [parts.pop(0) for parts in cut]
        needed = set(filterfalse(self.known.__contains__, chain.from_iterable(cut)))
        mixed = {p for p in needed if not p or p[0].isspace() or p[-1].isspace()}
        needed -= mixed
        again = {p: self.older[p] for p in needed & self.older.keys()}
        new = list(needed - again.keys())
        again |= zip(new, self._ids([" " + p for p in new]))
        self.known |= again
        self.held += sum(_ENTRY + len(p) + len(ids) for p, ids in again.items())
        whole = [bool(f) and f[-1].isspace() or bool(mixed) and not mixed.isdisjoint(parts)
                 for f, parts in zip(first, cut)]
        heads = self._ids([text if w else f for text, f, w in zip(texts, first, whole)])
        out = [head if w else b"".join([head, *map(self.known.__getitem__, parts)])
               for head, w, parts in zip(heads, whole, cut)]
        if self.held > self.kept:
            self.known, self.older, self.held = {}, self.known, 0
        return out


def cut_ids(ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The ids between the given starts, as little-endian unsigned 32-bit integers."""
    data, cuts = ids.astype("<u4").tobytes(), (4 * starts).tolist()
    return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]


def slices(batch: pa.RecordBatch, column: str, size: int = _SLICE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts together stay near a fixed size; a very long text is a part of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=0))
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if a < b:
            yield batch.slice(a, b - a)
