"""Which tokens of two tokenizers cover the same text, per document and over a whole corpus.

Each tokenizer's tokens form an incidence matrix: a row for each token, a
column for each byte of the text. The product of one with the transpose of the
other has an entry wherever two tokens overlap: the number of bytes they
share. Where tokens of both end together, the text is cut into groups; the
product of the incidences of tokens and groups links all tokens of a group.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.bpe import Vocabulary, read_vocabulary
from surveyspark.llm.spans import SpanCoder, cut_ids, slices
from surveyspark.llm.storage import new_file, open_file, stored
from surveyspark.llm.token_files import text_coder
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
_KEPT = 64 << 20
_SLICE = 256 << 10
_LOST = (1 << 32) - 1


@dataclass
class Csr:
    """A sparse matrix by rows: the columns of row i are ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int
    values: np.ndarray | None = None

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=self.width)
        return Csr(np.append(0, np.cumsum(sizes)), self.rows()[order], len(self.starts) - 1)

    def times(self, other: Csr) -> Csr:
        """Product of two matrices of ones: each row adds up the other's rows that its columns name."""
        sizes = np.diff(other.starts)[self.columns]
        skipped = np.cumsum(sizes) - sizes
        picked = np.repeat(other.starts[self.columns] - skipped, sizes) + np.arange(sizes.sum())
        cells = np.repeat(self.rows(), sizes) * other.width + other.columns[picked]
        if (cells[1:] < cells[:-1]).any():
            cells.sort()
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else np.zeros(0, np.int64)
        row, column = np.divmod(cells[first], other.width)
        return Csr(np.searchsorted(row, np.arange(len(self.starts))), column, other.width,
                   np.diff(np.append(first, len(cells))))


@dataclass
class Alignment:
    """Two token sequences over the same bytes: their overlaps, and the group that each token belongs to."""

    overlaps: Csr
    group_a: np.ndarray
    group_b: np.ndarray

    def shared_groups(self) -> Csr:
        """Links between all tokens of a group."""
        n = 1 + int(self.group_a[-1]) if len(self.group_a) else 0
        a, b = (Csr(np.arange(len(g) + 1), g, n) for g in (self.group_a, self.group_b))
        return a.times(b.transposed())


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align tokens given by their lengths in bytes; both sequences cover the same bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    total = int(ends_a[-1]) if len(ends_a) else 0
    a, b = (Csr(np.append(0, ends), np.arange(total), total) for ends in (ends_a, ends_b))
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return Alignment(a.times(b.transposed()), np.searchsorted(common, ends_a), np.searchsorted(common, ends_b))


class Pair:
    """The two tokenizers: ids of a text by both, and the bytes behind each id."""

    def __init__(self, letters: str, pieces: bytes):
        self.first = text_coder(letters, plain=True, kept=_KEPT)  # gives back every text
        known = Vocabulary(letters).bytes
        self.bytes_a = [known.get(i, b"") for i in range(1 + max(known))]
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.model = model
        self.second = SpanCoder(self._encode, _KEPT)
        self.bytes_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                        else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
        self.leading = np.array([t.startswith(b" ") for t in self.bytes_b])
        self.sizes_a, self.sizes_b = (np.array([*map(len, t)]) for t in (self.bytes_a, self.bytes_b))
        # Ids as text, followed by the mark between tokens, the one after the last of a group in A, and that in B.
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.width)]

    @property
    def width(self) -> int:
        return max(len(self.bytes_a), len(self.bytes_b))

    def _encode(self, spans: list[str]) -> list:
        """The ids of each span by the second tokenizer, or _LOST where they don't give it back."""
        # One call for all spans is faster than a call for each; every span starts with its only space.
        joined = "".join(spans)
        ids = self.model.encode(joined[1:])
        starts = np.flatnonzero(self.leading[ids])
        if len(starts) == len(spans) and starts[0] == 0 and all(s.startswith(" ") for s in spans) and (
                b"".join(map(self.bytes_b.__getitem__, ids)) == joined.encode()):
            return cut_ids(np.array(ids), starts)
        found = self.model.encode([s[1:] for s in spans], num_threads=1)
        return [ids if b"".join(map(self.bytes_b.__getitem__, ids)) == span.encode() else [_LOST]
                for span, ids in zip(spans, found)]

    def ids(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, after a space, by both; none where they don't give it back."""
        spaced = [" " + t if t else "" for t in texts]
        found = []
        for ids in zip(self.first.ids(spaced), self.second.ids(spaced)):
            a, b = (np.frombuffer(i, "<u4").astype(np.int64) for i in ids)
            found.append((a[:0], b[:0]) if (b == _LOST).any() else (a, b))
        return found

    def groups(self, a: np.ndarray, b: np.ndarray, both: Alignment) -> np.ndarray:
        """Places in ``written`` that spell out all groups, each as ``a1,a2|b1,b2;``."""
        ga, gb = both.group_a, both.group_b
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.searchsorted(gb, ga)] = a + self.width * (np.diff(ga, append=-1) != 0)
        out[np.arange(len(b)) + np.searchsorted(ga, gb, side="right")] = b + 2 * self.width * (
            np.diff(gb, append=-1) != 0)
        return out


@lru_cache(maxsize=1)
def _pair(letters: str, pieces: bytes) -> Pair:
    return Pair(letters, pieces)


def _tokenizers(docs: DataFrame, letters: str | None, pieces: str | None):
    with open_file(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)) as f:
        return docs.sparkSession.sparkContext.broadcast((read_vocabulary(letters), f.read()))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def token_links(docs: DataFrame, letters: str | None = None, pieces: str | None = None) -> DataFrame:
    """(doc_id, a, b, overlaps, groups) of every row: both tokenizers' ids, and the links between them.

    ``overlaps`` are (a, b, n): places of two tokens and the bytes they share;
    ``groups`` links all tokens between two places where both tokenizers end a
    token, with n = 1. A text that is NULL, empty or not given back exactly by
    both tokenizers has no tokens.
    """
    files = _tokenizers(docs, letters, pieces)

    def linked(batches):
        pair = _pair(*files.value)
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                rows = []
                for i, (a, b) in zip(part.column("doc_id").to_pylist(), pair.ids(part.column("text").to_pylist())):
                    both = align(pair.sizes_a[a], pair.sizes_b[b])
                    links = [[dict(a=x, b=y, n=n) for x, y, n in zip(*(v.tolist() for v in (m.rows(), m.columns, m.values)))]
                             for m in (both.overlaps, both.shared_groups())]
                    rows.append(dict(doc_id=i, a=a.tolist(), b=b.tolist(), overlaps=links[0], groups=links[1]))
                link = pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32(), "n": pa.int32()}))
                yield pa.RecordBatch.from_pylist(rows, pa.schema({
                    "doc_id": pa.int64(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32()), "overlaps": link,
                    "groups": link}))

    link = "array<struct<a: int, b: int, n: int>>"
    return _texts(docs).mapInArrow(linked, f"doc_id long, a array<int>, b array<int>, overlaps {link}, groups {link}")


def _names(schema: str) -> list[str]:
    return [field.split(": ")[0] for field in schema.split(", ")]


_DOCUMENT = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"


_PAIR = "block: long, pos: int, a: int, b: int, held: int, path: string, offset: long, size: long"


def _linked(pair: Pair, block: pa.RecordBatch) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Links of a block of documents: what is kept of it, and the distinct pairs of ids linked in it as (a, b, held).

    ``held`` is the number of documents that hold the pair. Kept are a
    description of each document and, pair by pair, the documents that hold it
    (``at``) and how often (``times``).
    """
    fields = [tuple(f.split(": ")) for f in _DOCUMENT.split(", ")]
    done, cells, columns = 0, [], {name: [] for name, _ in fields}
    columns["doc_id"] = block.column("doc_id").to_pylist()
    for part in slices(block, "text", _SLICE):
        ids = pair.ids(part.column("text").to_pylist())
        a, b = (np.concatenate(side) for side in zip(*ids))
        both = align(pair.sizes_a[a], pair.sizes_b[b])
        counts = [np.array([len(i[side]) for i in ids]) for side in (0, 1)]
        owner = np.repeat(np.arange(len(ids)), counts[0])
        row = both.overlaps.rows()
        cells.append((a[row] * pair.width + b[both.overlaps.columns]) << 31 | owner[row] + done)
        last = np.append(0, np.cumsum(counts[0]))
        columns["n_a"] += counts[0].tolist()
        columns["n_b"] += counts[1].tolist()
        columns["n_links"] += np.bincount(owner[row], minlength=len(ids)).tolist()
        groups = np.append(both.group_a, both.group_a[-1] + 1 if len(a) else 0)[last]
        columns["n_groups"] += np.diff(groups).tolist()
        text = pair.groups(a, b, both).tolist()
        cuts = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
        columns["groups_sha256"] += [
            hashlib.sha256("".join(map(pair.written.__getitem__, text[i:j]))[:-1].encode()).hexdigest()
            if i < j else "" for i, j in zip(cuts, cuts[1:])]
        done += len(ids)
    found, times = np.unique(np.concatenate(cells), return_counts=True)
    pairs, held = np.unique(found >> 31, return_counts=True)
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    documents = pa.StructArray.from_arrays(
        [pa.array(columns[n], pa.string() if t == "string" else pa.int64()) for n, t in fields], [n for n, _ in fields])
    kept = pa.RecordBatch.from_arrays(
        [whole(documents), *(whole(pa.array(v.astype(np.int32))) for v in (found & (1 << 31) - 1, times))],
        ["documents", "at", "times"])
    return kept, [*np.divmod(pairs, pair.width), held]


def _linked_blocks(docs: DataFrame, letters: str | None, pieces: str | None) -> DataFrame:
    """The distinct pairs of ids linked in each block of documents, one row each, as (block, pos, a, b, held).

    A block's documents and their links are large, and only needed to complete
    the block, so they are kept in files. A row without ``pos`` tells where:
    path, offset and size.
    """
    files, folder = _tokenizers(docs, letters, pieces), work_dir(docs.sparkSession, "linked_documents")

    def blocks(batches):
        pair, number = _pair(*files.value), TaskContext.get().partitionId() << 32
        with new_file(folder, ".links") as (path, out):
            for block in (part for batch in batches for part in slices(batch, "text")):
                kept, pairs = _linked(pair, block)
                offset, n = out.tell(), len(pairs[0])
                with pa.ipc.new_stream(out, kept.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as packed:
                    packed.write_batch(kept)
                place = [pa.array([v]) for v in (path, offset, out.tell() - offset)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n + 1, number)),
                     *(pa.concat_arrays([pa.nulls(1, pa.int32()), pa.array(v.astype(np.int32))]) for v in (np.arange(n), *pairs)),
                     *(pa.concat_arrays([v, pa.nulls(n, v.type)]) for v in place)], _names(_PAIR))
                number += 1

    return _texts(docs).mapInArrow(blocks, _PAIR)


def _document_counts(totals: pa.Table, block: pa.Table) -> pa.Table:
    """Add to each document of a block how many of its links are their A id's most common, and the sum of all counts."""
    (place,) = block.to_pylist()
    with open_file(place["path"]) as f:
        row = pa.ipc.open_stream(f.read_at(place["size"], place["offset"])).read_next_batch()
    documents, at, times = (row.column(c).flatten() for c in ("documents", "at", "times"))
    held, best, count = (totals.sort_by("pos").column(c).to_numpy() for c in ("held", "best", "count"))
    at, times, n = at.to_numpy(), times.to_numpy(), len(documents)
    summed = lambda values: pa.array(np.bincount(at, np.repeat(values, held) * times, n).astype(np.int64))
    return pa.table([*documents.flatten(), summed(best), summed(count)], names=[*_names(_DOCUMENT), "n_best", "count_sum"])


def alignment_statistics(docs: DataFrame, letters: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, judged by the whole corpus.

    Per row of ``docs``: doc_id; n_a and n_b tokens; n_groups that begin and end
    with tokens of both; n_links between tokens that overlap; n_best, the links
    whose pair of ids is held by as many documents as any pair of that A id;
    count_sum, these numbers of documents summed over the links; and a digest of
    the groups' ids. A text that is NULL, empty or not given back exactly by
    both tokenizers has no tokens, zeros and an empty digest.

    Documents are handled in blocks. Only a block's distinct pairs are shuffled
    to be counted, and each block gets back the counts of its own pairs, so no
    pair is sent more than once per block, however common it is.
    """
    rows = stored(_linked_blocks(docs, letters, pieces), "linked_blocks")
    blocks = rows.filter("pos IS NULL").select(F.col("block").alias("home"), "path", "offset", "size")
    pairs = rows.filter("pos IS NOT NULL").select("block", "pos", "a", "b", "held")
    counts = stored(pairs.groupBy("a", "b").agg(F.sum("held").alias("count")), "pair_counts")
    # One row for each id of the vocabulary at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    known = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    totals = pairs.join(known, ["a", "b"]).select("block", "pos", "held", "count", "best")
    return totals.groupBy("block").cogroup(blocks.groupBy("home")).applyInArrow(
        _document_counts, f"{_DOCUMENT}, n_best: long, count_sum: long")


def alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document."""
    return alignment_statistics(read_table(spark, tables_dir, "documents"))
