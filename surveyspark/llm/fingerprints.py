"""Fingerprints of document versions that reveal which paragraphs differ.

A fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to one cell in each of three rows. Subtracting the tables of two versions
cancels what they share. Cells left with a single digest give it away; taking
it out of its other cells frees the next ones, until all differing digests are
known. If too many differ for the table's size, a larger one is tried.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.bytesets import SpanHashes, mix, utf8, words

ROWS = 3
CELLS = 8  # cells in each row of a stored fingerprint
LONGEST = 8  # words in a paragraph
MOST_CELLS = 1 << 18  # cells in each row of the largest table; places in a row use 21 bits of a digest
GROWTH = 8  # how much larger the table is that is tried after a failure
_CHECK = np.uint64(24)  # low bits of a digest that its other bits determine
_SLICE = 256 << 10  # bytes compared at once
_CELL = np.dtype([("count", "<i2"), ("digests", "<u8")])


def _sealed(h: np.ndarray) -> np.ndarray:
    """Digests whose low bits check the others, so that a mixture of digests is told from a single one."""
    high = h >> _CHECK
    return high << _CHECK | mix(high) >> np.uint64(64 - int(_CHECK))


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(digest, text index) of the distinct paragraphs of each text.

    A paragraph ends at a line break. Long lines are cut further, after about
    every second word, picked by the word's hash, and after eight words at the
    latest, so that an edit changes only the paragraphs it touches. A paragraph
    that a text repeats counts once.
    """
    raw, bounds = utf8(texts)
    w = words(raw, bounds)
    if not len(w.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    following = np.append(w.starts[1:], len(raw))
    hashes = SpanHashes(raw)
    last = hashes(w.starts, w.ends) & np.uint64(1) == 0
    last |= breaks[following] > breaks[w.ends]
    last |= np.append(w.text[1:], -1) != w.text
    at = np.arange(len(last))
    since = at - np.maximum.accumulate(np.where(np.append(True, last[:-1]), at, 0))
    last |= since % LONGEST == LONGEST - 1
    ends = np.flatnonzero(last)
    starts = np.append(0, ends[:-1] + 1)
    h, text = hashes(w.starts[starts], w.ends[ends]), w.text[starts]
    digests = _sealed(h)
    order = np.lexsort((digests, text))
    digests, text = digests[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])
    return digests[new], text[new]


def _places(digests: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    """Flat cell index of each digest in each row of its owner's table."""
    h = mix(digests)
    row = [(h >> np.uint64(21 * r) & np.uint64((1 << 21) - 1)).astype(np.int64) * cells >> 21 for r in range(ROWS)]
    return np.stack([(owner * ROWS + r) * cells + p for r, p in enumerate(row)])


def tables(digests: np.ndarray, owner: np.ndarray, n: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """(counts, XORs of digests) of n tables, flat."""
    places = _places(digests, owner, cells)
    xors = np.zeros(n * ROWS * cells, np.uint64)
    for p in places:
        np.bitwise_xor.at(xors, p, digests)
    return np.bincount(places.reshape(-1), minlength=len(xors)), xors


def peel(counts: np.ndarray, xors: np.ndarray, n: int, cells: int):
    """Recover the digests left in n subtracted tables.

    Returns (digest, table index, +1 or -1 for the first or second version)
    and which tables were emptied.
    """
    found = []
    counts, xors = counts.copy(), xors.copy()
    todo = list(np.arange(n * ROWS * cells).reshape(n, ROWS, cells).swapaxes(0, 1).reshape(ROWS, -1))
    idle, row = 0, 0
    while idle < ROWS:
        at, todo[row] = todo[row], np.zeros(0, np.int64)
        at = at[np.abs(counts[at]) == 1]
        d = xors[at]
        owner = at // (ROWS * cells)
        single = _sealed(d) == d
        at, d, owner = at[single], d[single], owner[single]
        places = _places(d, owner, cells)
        single = places[row] == at
        d, owner, places, sign = d[single], owner[single], places[:, single], counts[at[single]]
        for r, p in enumerate(places):
            np.bitwise_xor.at(xors, p, d)
            np.subtract.at(counts, p, sign)
            if r != row:  # taking these out may have left single digests behind
                todo[r] = np.unique(np.concatenate([todo[r], p]))
        found.append((d, owner, sign))
        idle, row = 0 if len(d) else idle + 1, (row + 1) % ROWS
    left = (counts != 0) | (xors != 0)
    return tuple(map(np.concatenate, zip(*found))), ~left.reshape(n, -1).any(axis=1)


def _only_once(a: tuple, b: tuple) -> tuple:
    """Digests that one version of a pair holds and the other doesn't, by sorting both together."""
    digest, pair = (np.concatenate(x) for x in zip(a, b))
    sign = np.repeat([1, -1], [len(a[0]), len(b[0])])
    order = np.lexsort((digest, pair))
    digest, pair, sign = digest[order], pair[order], sign[order]
    same = (digest[1:] == digest[:-1]) & (pair[1:] == pair[:-1])
    single = ~(np.append(same, False) | np.append(False, same))
    return digest[single], pair[single], sign[single]


def differences(a: tuple, b: tuple, n: int):
    """Differing digests of n pairs of versions: (digest, pair, +1 or -1 for the first or second version).

    Tables that can't be peeled are built again with more cells. Pairs that
    the largest tables can't hold are compared digest by digest.
    """
    found, open_pairs, cells = [], np.arange(n), CELLS
    while len(open_pairs):
        if cells > MOST_CELLS:
            found.append(_only_once(*((d[k], o[k]) for d, o in (a, b) for k in [np.isin(o, open_pairs)])))
            break
        index = np.full(n, -1)
        index[open_pairs] = np.arange(len(open_pairs))
        (da, oa), (db, ob) = (((d[index[o] >= 0]), index[o[index[o] >= 0]]) for d, o in (a, b))
        ca, xa = tables(da, oa, len(open_pairs), cells)
        cb, xb = tables(db, ob, len(open_pairs), cells)
        (d, owner, sign), done = peel(ca - cb, xa ^ xb, len(open_pairs), cells)
        known = done[owner]
        found.append((d[known], open_pairs[owner[known]], sign[known]))
        open_pairs, cells = open_pairs[~done], cells * GROWTH
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def likeness(a: tuple, b: tuple, n: int) -> np.ndarray:
    """Shared paragraphs of each of n pairs as a share of all their paragraphs (two empty versions: 1)."""
    _, pair, sign = differences(a, b, n)
    only_a, only_b = (np.bincount(pair[sign == s], minlength=n) for s in (1, -1))
    shared = np.bincount(a[1], minlength=n) - only_a
    total = shared + only_a + only_b
    return np.where(total > 0, shared / np.maximum(1, total), 1.0)


def _text_form(digests: np.ndarray, owner: np.ndarray, n: int) -> list[str]:
    counts, xors = tables(digests, owner, n, CELLS)
    cells = np.zeros(len(counts), _CELL)
    cells["count"], cells["digests"] = counts, xors
    return [base64.b64encode(t.tobytes()).decode() for t in cells.reshape(n, -1)]


def compare_versions(versions: DataFrame, others: dict[str, str], text: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint each row's text and its other versions, and compare them.

    ``others`` maps a name to the column with another version. Returns the
    columns to ``keep``, ``fingerprint``, and for each name ``<name>_fingerprint`` and
    ``near_<name>``: the share of paragraphs in common, from 0 to 1. NULL
    counts as an empty text; two texts without words are alike (1).
    """
    names = list(others)
    added = ["fingerprint string", *(c for n in names for c in (f"{n}_fingerprint string", f"near_{n} double"))]
    kept = versions.select(F.struct(*keep).alias("kept")).schema["kept"].dataType.simpleString()

    def compared(batches):
        for batch in batches:
            lengths = np.diff(utf8(batch.column("text"))[1])
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _SLICE, prepend=0))
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                if lo == hi:
                    continue
                part, n = batch.slice(lo, hi - lo), hi - lo
                own = paragraphs(part.column("text"))
                columns = [part.column("kept"), pa.array(_text_form(*own, n))]
                for name in names:
                    other = paragraphs(part.column(name))
                    columns += [pa.array(_text_form(*other, n)), pa.array(likeness(own, other, n))]
                yield pa.RecordBatch.from_arrays(columns, ["kept", *(c.split()[0] for c in added)])

    chosen = [F.col(text).cast("string").alias("text"), *(F.col(c).cast("string").alias(n) for n, c in others.items())]
    return versions.select(F.struct(*keep).alias("kept"), *chosen).mapInArrow(
        compared, ", ".join([f"kept {kept}", *added])).select("kept.*", *(c.split()[0] for c in added))
