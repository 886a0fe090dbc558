"""Removal of long strings that already occur earlier in the corpus, found by suffix sorting.

Suffixes that could match must be sorted together, on many machines. Each
window of text is therefore dealt out by its anchor: the short string in it
with the smallest hash. Equal windows have equal anchors. Anchors that occur
once in the corpus are dropped, and with them all text that has no copy. Each
task then orders the suffixes of the text around its anchors by the
difference-cover algorithm, and compares neighbours in that order.

A common line can be the anchor of windows in any number of surroundings. The
windows of frequent anchors are therefore dealt out by more of their bytes,
and by all of them where that still leaves many different texts together.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.llm.bytesets import SpanHashes, utf8
from surveyspark.llm.storage import open_file, stored, write_file
from surveyspark.llm.suffixes import equal_to_previous, suffix_order
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_table

LENGTH = 100  # bytes of the shortest repeat
ANCHOR = 24  # bytes of an anchor
CHUNK = 256 << 10  # bytes of text in a stored chunk, unless one document has more
SORTED = 256 << 10  # bytes of text whose suffixes are sorted at once, or little more
FREQUENT = 1000  # an anchor found more often has its windows dealt out by more than the anchor
PART = 11  # neighbouring windows around a frequent anchor that stay together
_PLACE = np.uint64((1 << 32) - 1)
SNIPPET = "anchor long, chunk long, row int, doc_id long, start int, windows int, text binary"


@dataclass
class Anchors:
    """Runs of window starts that share an anchor at ``place``: starts ``low`` up to, not including, ``high``."""

    anchor: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def among(self, listed: list[int]) -> Anchors:
        """The runs whose anchor is listed."""
        kept = np.isin(self.anchor, np.array(listed, np.int64).view(np.uint64))
        return Anchors(self.anchor[kept], self.place[kept], self.low[kept], self.high[kept])

    def split(self, hashes: SpanHashes, width: int, length: int) -> Anchors:
        """Runs of at most ``width`` windows, with a hash of the bytes that all of them share as their anchor.

        Equal windows lie equally far from their anchors. Runs are cut at
        fixed distances, so equal windows still share the new anchor.
        """
        nearest, farthest = (self.place - self.high + 1) // width, (self.place - self.low) // width
        parts = farthest - nearest + 1
        run = np.repeat(np.arange(len(parts)), parts)
        part = nearest[run] + np.arange(len(run)) - (np.cumsum(parts) - parts)[run]
        last = self.place[run] - part * width
        first = last - width + 1
        return Anchors(hashes(last, first + length), self.place[run],
                       np.maximum(self.low[run], first), np.minimum(self.high[run], last + 1))


def anchors(raw: np.ndarray, bounds: np.ndarray, length: int, hashes: SpanHashes) -> Anchors:
    """Anchor of every window of ``length`` bytes that lies within one text."""
    n, width = len(raw), length - ANCHOR + 1
    if n < length:
        return Anchors(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    starts = np.arange(n - ANCHOR + 1)
    h = hashes(starts, starts + ANCHOR)
    # The smallest hash of each stretch of positions; of equal ones the first. Minima of blocks, from
    # either side, give those of all stretches.
    key = np.full(-(-len(h) // width) * width, ~np.uint64(0))
    key[:len(h)] = h & ~_PLACE | starts.astype(np.uint64)
    blocks = key.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = n - length + 1
    place = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & _PLACE).astype(np.int64)
    inside = np.searchsorted(bounds, np.arange(windows), side="right")
    text = np.where(np.arange(windows) + length <= bounds[np.minimum(inside, len(bounds) - 1)], inside, 0)
    new = np.ones(windows, bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], windows)
    kept = text[low] > 0
    low, high = low[kept], high[kept]
    return Anchors(h[place[low]], place[low], low, high)


def store_chunks(docs: DataFrame, folder: str) -> DataFrame:
    """Write all rows to files of compressed chunks; returns the list of chunks (chunk, path, part)."""
    def written(batches):
        task, parts = TaskContext.get().partitionId(), []

        def chunks():
            for batch in batches:
                lengths = np.diff(utf8(batch.column("text"))[1])
                cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // CHUNK, prepend=0))
                for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                    if a < b:
                        yield batch.slice(a, b - a)

        def content():
            out = io.BytesIO()
            options, writer = pa.ipc.IpcWriteOptions(compression="zstd"), None
            for chunk in chunks():
                writer = writer or pa.ipc.new_file(out, chunk.schema, options=options)
                writer.write_batch(chunk)
                parts.append(len(parts))
                yield out.getvalue()
                out.seek(0)
                out.truncate()
            if writer:
                writer.close()
                yield out.getvalue()

        path = write_file(folder, ".arrow", content())
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([task << 32 | p for p in parts], pa.int64()),
            "path": pa.array([path] * len(parts), pa.string()), "part": pa.array(parts, pa.int32())})

    return stored(docs.mapInArrow(written, "chunk long, path string, part int"), "text_chunks")


def _spread(df: DataFrame, key: str) -> DataFrame:
    """Deal small rows that stand for much work to all tasks, whatever their own size.

    Rows that a join has already dealt by the plain key would stay in its few
    merged partitions, so they are dealt by a hash of it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(key))


def _chunks(rows):
    """Each listed chunk's row with its batch of documents."""
    path, reader = None, None
    for row in (r for batch in rows for r in batch.to_pylist()):
        if row["path"] != path:
            path, reader = row["path"], pa.ipc.open_file(open_file(row["path"]))
        yield row, reader.get_batch(row["part"])


def repeated_anchors(chunks: DataFrame, length: int) -> DataFrame:
    """The chunks (chunk, path, part) that hold anchors found more than once, with those anchors.

    ``anchors`` lists the usual ones, ``frequent`` those found more than
    FREQUENT times. A chunk sends each anchor once, however often it holds it.
    """
    def marked(batches):
        for row, docs in _chunks(batches):
            raw, bounds = utf8(docs.column("text"))
            found, times = np.unique(anchors(raw, bounds, length, SpanHashes(raw)).anchor, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.full(len(found), row["chunk"])), pa.array(times)],
                ["anchor", "chunk", "times"])

    marks = _spread(chunks, "chunk").mapInArrow(marked, "anchor long, chunk long, times long")
    found = (marks.withColumn("n", F.sum("times").over(Window.partitionBy("anchor"))).filter("n > 1")
             .groupBy("chunk").agg(F.collect_list(F.when(F.col("n") <= FREQUENT, F.col("anchor"))).alias("anchors"),
                                   F.collect_list(F.when(F.col("n") > FREQUENT, F.col("anchor"))).alias("frequent")))
    return stored(chunks.join(found, "chunk"), "repeated_anchors")


def split_frequent(repeated: DataFrame, length: int) -> DataFrame:
    """``repeated`` with the parts of its frequent anchors' runs that are found more than once.

    ``parts`` lists those with few different texts, ``varied`` those with many.
    Each text sets one of 64 bits; a part that has all bits set has many.
    """
    def marked(batches):
        for row, docs in _chunks(batches):
            raw, bounds = utf8(docs.column("text"))
            hashes = SpanHashes(raw)
            runs = anchors(raw, bounds, length, hashes).among(row["frequent"]).split(hashes, PART, length)
            found, code, times = np.unique(runs.anchor, return_inverse=True, return_counts=True)
            texts = np.zeros(len(found), np.uint64)
            text = hashes(runs.low, runs.high + length - 1)
            np.bitwise_or.at(texts, code, np.uint64(1) << (text & np.uint64(63)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.full(len(found), row["chunk"])), pa.array(times),
                 pa.array(texts.view(np.int64))], ["anchor", "chunk", "times", "texts"])

    marks = _spread(repeated.filter(F.size("frequent") > 0), "chunk").mapInArrow(
        marked, "anchor long, chunk long, times long, texts long")
    everywhere = Window.partitionBy("anchor")
    many = F.col("all_texts") == -1
    found = (marks.withColumn("n", F.sum("times").over(everywhere))
             .withColumn("all_texts", F.bit_or("texts").over(everywhere)).filter("n > 1")
             .groupBy("chunk").agg(F.collect_list(F.when(~many, F.col("anchor"))).alias("parts"),
                                   F.collect_list(F.when(many, F.col("anchor"))).alias("varied")))
    return repeated.join(found, "chunk", "left")


def _first_copies(text: pa.Array, *order) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, code, first): rank of each text in the given order, its number among the distinct texts, and the
    row of each distinct text's first copy. Later keys of ``order`` only decide between equal earlier ones."""
    rows = np.lexsort(order[::-1])
    place = np.empty(len(rows), np.int64)
    place[rows] = np.arange(len(rows))
    codes = text.dictionary_encode().indices.to_numpy()
    first = np.full(int(codes.max(initial=-1)) + 1, len(rows))
    np.minimum.at(first, codes, place)
    return place, codes, rows[first]


def _by_document(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys that put NULL before all ids."""
    return ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()


def cut_snippets(repeated: DataFrame, length: int) -> DataFrame:
    """The text of all windows around each repeated anchor, with where it lies: one row for each run of windows.

    Runs around frequent anchors are cut into parts, and varied parts into
    single windows, so the different texts that share an anchor stay few.

    Equal snippets of a chunk send their text once, from the earliest. The
    others have no text and no true anchor: all of their windows are copies.
    """
    def cut(batches):
        for row, docs in _chunks(batches):
            raw, bounds = utf8(docs.column("text"))
            hashes = SpanHashes(raw)
            found = anchors(raw, bounds, length, hashes)
            parts = found.among(row["frequent"]).split(hashes, PART, length)
            runs = [found.among(row["anchors"]), parts.among(row["parts"] or []),
                    parts.among(row["varied"] or []).split(hashes, 1, length)]
            low, high = (np.concatenate([getattr(r, side) for r in runs]) for side in ("low", "high"))
            anchor = np.concatenate([r.anchor for r in runs]).view(np.int64)
            doc = np.searchsorted(bounds, low, side="right") - 1
            data = raw.tobytes()
            text = pa.array([data[i:j] for i, j in zip(low, high + length - 1)], pa.binary())
            ids = docs.column("doc_id").take(pa.array(doc))
            _, codes, first = _first_copies(text, *_by_document(ids), low)
            copy = first[codes] != np.arange(len(codes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(copy, row["chunk"], anchor)), pa.array(np.full(len(low), row["chunk"])),
                 pa.array(doc.astype(np.int32)), ids, pa.array((low - bounds[doc]).astype(np.int32)),
                 pa.array((high - low).astype(np.int32)), pc.if_else(pa.array(copy), pa.scalar(None, pa.binary()), text)],
                [c.split()[0] for c in SNIPPET.split(", ")])

    return _spread(repeated, "chunk").mapInArrow(cut, SNIPPET)


def later_copies(snippets: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(snippet, low, high): runs of window starts within snippets whose window also starts earlier in the corpus.

    Earlier means a smaller doc_id (NULL first), then an earlier row, then an
    earlier start. The snippets hold all windows of their anchors.
    """
    column = lambda name: snippets.column(name).to_numpy()
    text = snippets.column("text").combine_chunks()
    # Of equal snippets, all but the first are copies from end to end.
    place, codes, firsts = _first_copies(text, *_by_document(snippets.column("doc_id").combine_chunks()),
                                         column("chunk"), column("row"), column("start"))
    sizes = column("windows")
    copies = np.flatnonzero(firsts[codes] != np.arange(len(codes)))
    raw, bounds = utf8(text.take(pa.array(firsts)))
    low = np.zeros(len(raw) + 1, np.int64)
    low[bounds[:-1]] = 1
    owner = np.cumsum(low[:-1]) - 1
    starts = np.arange(len(raw)) + length <= bounds[owner + 1]
    suffixes = suffix_order(raw.astype(np.int64) + 1)
    suffixes = suffixes[starts[suffixes]]
    group = np.cumsum(~equal_to_previous(raw, suffixes, length)) - 1
    # Snippets don't overlap in windows, so a window's place is its snippet's, then its start.
    when = place[firsts[owner[suffixes]]] << 32 | (suffixes - bounds[owner[suffixes]])
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, when)
    later = np.zeros(len(raw) + 1, bool)
    later[suffixes[when != least[group]]] = True
    edge = np.flatnonzero(np.diff(later, prepend=False) | np.append(np.diff(owner, prepend=-1) > 0, True))
    edge = np.append(edge, len(raw))
    run = edge[:-1][later[edge[:-1]]]
    stop = edge[1:][later[edge[:-1]]]
    return (np.concatenate([copies, firsts[owner[run]]]),
            np.concatenate([np.zeros(len(copies), np.int64), run - bounds[owner[run]]]),
            np.concatenate([sizes[copies], stop - bounds[owner[run]]]))


def find_copies(snippets: DataFrame, length: int) -> DataFrame:
    """(chunk, row, low, high): bytes of a chunk's documents that windows with an earlier copy cover."""
    def grouped(batches):
        held, size, last = [], 0, None
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            cuts = [0, *(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1), len(anchor)]
            sizes = np.concatenate([[0], np.cumsum(np.diff(utf8(batch.column("text"))[1]))])
            begin = 0
            for a, b in zip(cuts, cuts[1:]):
                if size + sizes[a] - sizes[begin] >= SORTED and anchor[a] != last:
                    yield pa.Table.from_batches([*held, batch.slice(begin, a - begin)])
                    held, size, begin = [], 0, a
                last = anchor[a]
            held.append(batch.slice(begin))
            size += sizes[-1] - sizes[begin]
        if held:
            yield pa.Table.from_batches(held)

    def compared(batches):
        for table in grouped(batches):
            known = table.filter(pc.is_null(table.column("text"))).combine_chunks()
            start = known.column("start").to_numpy().astype(np.int64)
            yield from pa.table({"chunk": known.column("chunk"), "row": known.column("row"), "low": start,
                                 "high": start + known.column("windows").to_numpy() + length - 1}).to_batches()
            table = table.filter(pc.is_valid(table.column("text")))
            if not table.num_rows:
                continue
            snippet, low, high = later_copies(table, length)
            where = table.select(["chunk", "row", "start"]).take(pa.array(snippet)).combine_chunks()
            start = where.column("start").to_numpy().astype(np.int64)
            for batch in pa.table({"chunk": where.column("chunk"), "row": where.column("row"), "low": start + low,
                                   "high": start + high + length - 1}).to_batches():
                yield batch

    dealt = _spread(snippets, "anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(compared, "chunk long, row int, low long, high long")


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """Rows of ``docs`` with the bytes removed that a ``length``-byte string with an earlier copy covers.

    Texts are UTF-8 bytes; NULL counts as empty. A string's earlier copy starts
    in a document with a smaller doc_id or before it in the same one; strings
    are judged on the input, overlaps count, and none crosses documents.
    Documents without or with the same doc_id are ordered by their rows.
    Returns all columns in ``doc``, the remaining bytes in ``kept``, and the
    removed ``spans`` (low, high), which don't touch each other. With
    ``as_text``, ``kept`` is a string without the characters that a cut leaves
    incomplete. It is made in the same step, since another Python step behind
    this one would hold a second Python process for every task.
    """
    folder = work_dir(docs.sparkSession, "text_chunks")
    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.struct("*").alias("doc"))
    chunks = store_chunks(packed, folder)
    repeated = split_frequent(repeated_anchors(chunks, length), length)
    copies = find_copies(cut_snippets(repeated, length), length)
    marked = chunks.join(copies.groupBy("chunk").agg(F.collect_list(F.struct("row", "low", "high")).alias("copies")),
                         "chunk", "left")

    def applied(batches):
        for row, found in _chunks(batches):
            spans: list[list[dict]] = [[] for _ in range(found.num_rows)]
            for c in sorted(row["copies"] or [], key=lambda c: (c["row"], c["low"])):
                own = spans[c["row"]]
                if own and c["low"] <= own[-1]["high"]:
                    own[-1]["high"] = max(own[-1]["high"], c["high"])
                else:
                    own.append({"low": c["low"], "high": c["high"]})
            kept = []
            for text, own in zip(found.column("text").to_pylist(), spans):
                edges = [0, *(e for s in own for e in (s["low"], s["high"])), len(text)]
                left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(left.decode(errors="ignore") if as_text else left)
            yield pa.RecordBatch.from_arrays(
                [found.column("doc"), pa.array(kept, pa.string() if as_text else pa.binary()),
                 pa.array(spans, pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()})))],
                ["doc", "kept", "spans"])

    doc = packed.schema["doc"].dataType.simpleString()
    kind = "string" if as_text else "binary"
    return _spread(marked, "chunk").mapInArrow(applied, f"doc {doc}, kept {kind}, spans array<struct<low: long, high: long>>")


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats of what came before it, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    return found.select("doc.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
