"""Stretches of text that repeat themselves, such as refrains and stuck output, found as periodic runs of words.

Whether a stretch around two places has their distance as its period follows
from how far the text agrees after both and before both. To answer that for any
two places, only suffixes at the places of a difference cover are sorted:
any two places reach covered ones after the same few words. The longest common
prefix of two sorted suffixes is the least one between neighbours in between,
looked up in a table of minima over powers of two.

Runs of period q are at least as long as three periods, so places a little
under two periods apart hit them all. Over all periods that makes about
n log n places for n words.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.spans import slices

SHORTEST = 24  # words of the shortest run
REPEATS = 3  # periods of the shortest run
COVER = 32
_FIRST = 8  # words compared before anything is sorted; at least half of what must agree around a place of the grid
_SLICE = 256 << 10
RUN = "start: long, length: long, period: long"


def difference_cover(size: int) -> np.ndarray:
    """Some residues whose differences give every residue modulo ``size``."""
    cover, missing = [0], set(range(1, size))
    while missing:
        gains = lambda r: {(r - c) % size for c in cover} | {(c - r) % size for c in cover}
        cover.append(max(range(1, size), key=lambda r: len(missing & gains(r))))
        missing -= gains(cover[-1])
    return np.array(sorted(cover))


def _steps_to_cover() -> np.ndarray:
    """For two places with the given residues, how many words on both are covered."""
    covered = np.isin(np.arange(COVER), difference_cover(COVER))
    steps = [[next(d for d in range(COVER) if covered[(a + d) % COVER] and covered[(b + d) % COVER])
              for b in range(COVER)] for a in range(COVER)]
    return np.array(steps)


_STEPS = _steps_to_cover()


class Extensions:
    """How many words agree from two places of a sequence on. Its last word must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(COVER, -1)])
        self.size = len(words)
        names, width = np.unique(words, return_inverse=True)[1] + 1, 1
        levels = [(width, self._at_all(np.arange(self.size), names))]
        places = np.arange(self.size)
        while names.max() < len(places):
            known = levels[-1][1]
            if width == COVER:
                places = places[np.isin(places % COVER, difference_cover(COVER))]
            after = known[np.minimum(places + width, self.size)]
            names = np.unique(known[places] << 32 | after, return_inverse=True)[1] + 1
            width *= 2
            levels.append((width, self._at_all(places, names)))
        if width <= COVER:
            places = places[np.isin(places % COVER, difference_cover(COVER))]
        order = places[np.argsort(levels[-1][1][places])]
        self.rank = self._at_all(order, np.arange(len(order)))
        a, b = order[:-1].copy(), order[1:].copy()
        for width, names in reversed(levels):
            same = width * (names[a] == names[b])
            a += same
            b += same
        self.least = [a - order[:-1]]
        while 2 << len(self.least) - 1 < len(order):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.append(np.minimum(last[:-half], last[half:]), last[-half:]))
        self.least = np.stack(self.least)

    def _at_all(self, places: np.ndarray, values: np.ndarray) -> np.ndarray:
        out = np.zeros(self.size + 1, np.int64)
        out[places] = values
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from places ``i`` and ``j`` on (i and j differ)."""
        steps = _STEPS[i % COVER, j % COVER]
        agree = np.zeros(len(i), np.int64)
        going = np.arange(len(i))
        for step in range(COVER):
            going = going[steps[going] > step]
            going = going[self.words[i[going] + step] == self.words[j[going] + step]]
            agree[going] += 1
        reached = np.flatnonzero(agree == steps)
        a, b = (self.rank[p[reached] + steps[reached]] for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        agree[reached] += np.minimum(self.least[level, low], self.least[level, high - (1 << level)])
        return agree


def _joined(texts: list[np.ndarray], words: int) -> np.ndarray:
    """All texts in a row, with a word of its own before the first and after each."""
    marks = words + np.arange(len(texts) + 1).reshape(-1, 1)
    return np.concatenate([marks[0], *chain.from_iterable(zip(texts, marks[1:]))])


def _grid(texts: list[np.ndarray], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where runs may be: every run has one, and the words around it agree at first sight.

    Texts must come in order of falling length.
    """
    joined = _joined(texts, words)
    line = np.concatenate([-1 - np.arange(_FIRST), joined, -1 - _FIRST - np.arange(_FIRST)])
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    places, periods = [], []
    for period in range(1, sizes[0] // REPEATS + 1):
        need = max(SHORTEST, REPEATS * period)
        long = np.searchsorted(-sizes, -need, side="right")
        if not long:
            break
        at = np.arange(_FIRST, _FIRST + ends[long - 1] + 1 - period, need - period)
        at = at[line[at] == line[at + period]]
        if not len(at):
            continue
        ahead = behind = at
        for k in range(1, _FIRST):
            ahead = ahead[line[ahead + k] == line[ahead + period + k]]
        for k in range(1, _FIRST + 1):
            behind = behind[line[behind - k] == line[behind + period - k]]
        found = np.union1d(ahead, behind) - _FIRST
        places.append(found)
        periods.append(np.full(len(found), period))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, int), np.zeros(0, int))


def find_runs(texts: list[np.ndarray], words: int) -> list[np.ndarray]:
    """Runs of each text as rows (start, length, period), ordered by start, then period.

    A text is an array of word numbers below ``words``. A run is a stretch whose
    words repeat after ``period`` words and no sooner, at least SHORTEST words
    and REPEATS periods long, that can't be extended on either side.
    """
    none = np.zeros((0, 3), np.int64)
    found = [none] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= SHORTEST), key=lambda i: -len(texts[i]))
    if not order:
        return found
    places, periods = _grid([texts[i] for i in order], words)
    starts = np.cumsum([1] + [len(texts[i]) + 1 for i in order])
    owner = np.searchsorted(starts, places, side="right") - 1
    # Words may also agree with those of a later text, which is no repetition.
    inside = places + periods < starts[owner + 1] - 1
    places, periods, owner = places[inside], periods[inside], owner[inside]
    # Only texts with something left to test are sorted.
    held, owner = np.unique(owner, return_inverse=True)
    if not len(held):
        return found
    kept = [texts[order[i]] for i in held]
    joined = _joined(kept, words)
    begins = np.cumsum([1] + [len(t) + 1 for t in kept])
    i = places - starts[held][owner] + begins[owner]
    j = i + periods
    size = len(joined)
    before = Extensions(joined[::-1])(size - i, size - j)
    after = Extensions(joined)(i, j)
    length = before + after + periods
    long = length >= np.maximum(SHORTEST, REPEATS * periods)
    rows = np.stack([owner, i - before - begins[owner], length, periods], axis=1)[long]
    rows = rows[np.lexsort(rows.T[::-1])]
    # Multiples of a period give the same stretch; the smallest comes first.
    rows = rows[np.append(True, (np.diff(rows[:, :3], axis=0) != 0).any(axis=1))] if len(rows) else rows
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    cuts = np.searchsorted(rows[:, 0], np.arange(len(held) + 1))
    for n, a, b in zip(held, cuts, cuts[1:]):
        found[order[n]] = rows[a:b, 1:]
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its periodic runs, and its text with each run cut to one period.

    ``runs`` are (start, length, period) in words, ordered by start and period.
    Words are separated by ASCII white space; in ``collapsed`` they are joined
    by one space. A NULL text counts as empty. Rows keep their doc_id as it is,
    repeated or NULL.
    """

    def searched(batches):
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                texts = [t.encode().split() for t in part.column("text").to_pylist()]
                number: dict[bytes, int] = {}
                coded = [np.array([number.setdefault(w, len(number)) for w in words], np.int64) for words in texts]
                runs = find_runs(coded, len(number))
                left = [b" ".join(_without_repeats(w, r) if len(r) else w).decode() for w, r in zip(texts, runs)]
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
                rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T],
                                                  ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, rows), pa.array(left, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
                       ).mapInArrow(searched, f"doc_id long, runs array<struct<{RUN}>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most repetitions for its period; of equal ones the first, then that of the smallest period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        (r.length / r.period).alias("repeats"), (-r.start).alias("before"), (-r.period).alias("shorter"), r.alias("run")
    ))).getField("run")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the most repeated one, and digests of all runs and of the collapsed text."""
    best = most_repeated(F.col("runs"))
    lines = F.concat_ws("", F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
