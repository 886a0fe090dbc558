"""Token ids of documents in compact binary files, ordered by document.

A file is a row of independent blocks, then the blocks' index, its length in 8
bytes and a closing mark. Blocks hold whole documents, coded with one Huffman
code that fits the counts of all ids in the corpus; every 256th id's bit offset
is kept, so that a reader can start in the middle. The code is stored in every
file, and each file can be read by itself.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveyspark.llm.bpe import read_vocabulary
from surveyspark.llm.bytesets import utf8
from surveyspark.llm.huffman import EVERY, Code, code_lengths
from surveyspark.llm.ranges import range_of, range_starts
from surveyspark.llm.spans import KEPT, SpanCoder, cut_ids, slices
from surveyspark.llm.storage import open_file, stored, write_file
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_table

LONGEST = 17  # bits of the longest code
BLOCK = 256 << 10  # ids in a block, unless one document has more
_MARK = b"TOKBLK01"
FILES = "part int, path string, documents long, ids long"


@lru_cache(maxsize=2)
def text_coder(content: str, plain: bool = False, kept: int = KEPT) -> SpanCoder:
    """One encoder for all batches of a Python worker; with ``plain``, special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain
    space = tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
    leading = np.zeros(1 + max(tokenizer.get_vocab().values()), bool)
    leading[[i for t, i in tokenizer.get_vocab().items() if t.startswith(space)]] = True

    def encode(spans: list[str]):
        # One call for all spans is faster than a call for each; every span starts with its only space.
        ids = np.array(tokenizer.encode_batch_fast(["".join(spans)], add_special_tokens=False)[0].ids, np.uint32)
        starts = np.flatnonzero(leading[ids])
        if len(starts) == len(spans) and starts[0] == 0 and all(s.startswith(" ") for s in spans):
            return cut_ids(ids, starts)
        return [e.ids for e in tokenizer.encode_batch_fast(spans, add_special_tokens=False)]

    return SpanCoder(encode, kept)


def token_ids(docs: DataFrame, vocabulary: str | None = None, end: int = 0) -> DataFrame:
    """(doc_id, ids) of every row: its text's token ids and the end id, as little-endian 32-bit integers.

    A NULL text counts as empty and has only the end id.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def coded(batches):
        coder, close = text_coder(content.value), struct.pack("<I", end)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [i + close for i in coder.ids(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
                       ).mapInArrow(coded, "doc_id long, ids binary")


def corpus_code(tokens: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, code lengths) of the Huffman code for the ids of all documents."""

    def counted(batches):
        total = np.zeros(0, np.int64)
        for part in (p for batch in batches for p in slices(batch, "ids")):
            found = np.bincount(utf8(part.column("ids"))[0].view("<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # One row for each id of the vocabulary at most.
    rows = (tokens.select("ids").mapInArrow(counted, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow())
    counts = rows.column("n").to_numpy()
    symbols = rows.column("id").to_numpy()
    return symbols, code_lengths(counts, LONGEST) if len(counts) else np.zeros(0, np.uint8)


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write (doc_id, ids) rows in ascending doc_id order to files below a folder; returns the list of files.

    Files follow each other by ``part``. Rows without doc_id come first; rows
    of one doc_id stand together, ordered by their ids.
    """
    symbols, lengths = corpus_code(tokens)
    table = tokens.sparkSession.sparkContext.broadcast((symbols, lengths))

    starts = range_starts(tokens.select("doc_id"), "doc_id")

    def packed(batches):
        code = Code(*table.value)
        for part in (p for batch in batches for p in slices(batch, "ids")):
            raw, bounds = utf8(part.column("ids"))
            counts = np.diff(bounds) // 4
            bits, sizes, offsets = code.pack(raw.view("<u4"), counts)
            yield pa.RecordBatch.from_arrays(
                [range_of(part.column("doc_id"), starts), part.column("doc_id"), pa.array(counts),
                 _binaries(bits, sizes), _binaries(offsets.astype("<u8").view(np.uint8), 8 * -(-counts // EVERY))],
                ["part", "doc_id", "n", "bits", "offsets"])

    def written(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for part, group in groupby(rows, key=itemgetter("part")):
            index = []
            path = write_file(folder, ".tokens", _content(group, index, *table.value))
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "path": path, "documents": sum(d for _, d, _ in index), "ids": sum(n for *_, n in index)}],
                pa.schema([("part", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    ordered = (tokens.mapInArrow(packed, "part int, doc_id long, n long, bits binary, offsets binary")
               .repartition(len(starts), "part").sortWithinPartitions("part", "doc_id", "bits"))
    return stored(ordered.mapInArrow(written, FILES), "token_file_list")


def _binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Joined bytes as an array of binaries of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _content(rows, index: list, symbols: np.ndarray, lengths: np.ndarray):
    """A file's bytes, block by block; fills ``index`` with each block's offset, documents and ids."""
    held, ids, at = [], 0, 0
    for row in rows:
        held.append(row)
        ids += row["n"]
        if ids >= BLOCK:
            yield (block := _block(held))
            index.append((at, len(held), ids))
            held, ids, at = [], 0, at + len(block)
    if held:
        yield _block(held)
        index.append((at, len(held), ids))
    footer = (struct.pack("<II", len(symbols), len(index)) + symbols.astype("<u4").tobytes()
              + lengths.astype("u1").tobytes() + np.array(index, "<u8").tobytes())
    yield footer + struct.pack("<Q", len(footer)) + _MARK


def _block(rows: list[dict]) -> bytes:
    """One block: document count, then ids, id counts and sizes of the documents, then checkpoints and bits."""
    ids = np.array([0 if r["doc_id"] is None else r["doc_id"] for r in rows], "<i8")
    known = np.array([r["doc_id"] is not None for r in rows], "u1")
    sizes = np.array([(r["n"], len(r["bits"])) for r in rows], "<u8")
    return b"".join([struct.pack("<I", len(rows)), known.tobytes(), ids.tobytes(), sizes.tobytes(),
                     *(r["offsets"] for r in rows), *(r["bits"] for r in rows)])


def _unblock(data: bytes, code: Code):
    """(doc_id, ids) of a block's documents; all of its checkpoints are decoded together."""
    (n,) = struct.unpack_from("<I", data)
    at = 4 + n
    known, ids = np.frombuffer(data, "u1", n, 4), np.frombuffer(data, "<i8", n, at)
    counts, lengths = np.frombuffer(data, "<u8", 2 * n, at + 8 * n).reshape(n, 2).astype(np.int64).T
    at += 24 * n
    checks = -(-counts // EVERY)
    offsets = np.frombuffer(data, "<u8", checks.sum(), at).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    offsets = offsets + 8 * np.repeat(starts, checks)
    left = np.full(len(offsets), EVERY)
    some = counts > 0
    left[(np.cumsum(checks) - 1)[some]] = ((counts - 1) % EVERY + 1)[some]
    tokens = code.unpack(data[at + 8 * len(offsets):], offsets, left)
    ends = np.cumsum(counts)
    for i in range(n):
        yield int(ids[i]) if known[i] else None, tokens[ends[i] - counts[i]:ends[i]]


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in listed files.

    ``start`` counts the ids of all documents before it; ids are little-endian
    32-bit integers.
    """
    listed = sorted(files.collect())  # one row for each file
    starts = np.cumsum([0] + [r["ids"] for r in listed])
    rows = [(r["path"], int(s)) for r, s in zip(listed, starts) if r["documents"]]
    spark = files.sparkSession
    schema = "doc_id long, start long, ids binary"
    if not rows:
        return spark.createDataFrame([], schema)

    def read(batches):
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            with open_file(path) as f:
                size = f.size()
                length, mark = struct.unpack("<Q8s", f.read_at(16, size - 16))
                if mark != _MARK:
                    raise ValueError(f"{path} is not a complete token file")
                footer = f.read_at(length, size - 16 - length)
                n, blocks = struct.unpack_from("<II", footer)
                code = Code(np.frombuffer(footer, "<u4", n, 8), np.frombuffer(footer, "u1", n, 8 + 4 * n))
                index = np.frombuffer(footer, "<u8", 3 * blocks, 8 + 5 * n).reshape(-1, 3)
                ends = [*index[1:, 0], size - 16 - length]
                for (at, _, _), end in zip(index, ends):
                    found = list(_unblock(f.read_at(int(end) - int(at), int(at)), code))
                    before = start + np.cumsum([0] + [len(ids) for _, ids in found])
                    start = int(before[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d for d, _ in found], pa.int64()), pa.array(before[:-1]),
                         pa.array([ids.astype("<u4").tobytes() for _, ids in found], pa.binary())],
                        ["doc_id", "start", "ids"])

    paths = spark.createDataFrame(rows, "path string, start long").repartition(len(rows), "path")
    return paths.mapInArrow(read, schema)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token files written from all documents."""
    tokens = stored(token_ids(read_table(spark, tables_dir, "documents")), "token_ids")
    found = read_token_files(write_token_files(tokens, work_dir(spark, "token_files")))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
