"""Exact top-k search by inner product over an impact-ordered index.

The index keeps, for every component, the vectors in order of that component,
cut into segments. A query adds up what segments contribute, largest
contribution first and rounded down, until bounds prove that few vectors can
still be among the k best. Only those are scored exactly.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.storage import open_file, stored, write_file
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_table

SCALE = 256
BLOCK = 16_384  # vectors in a block, at most; their positions and sums stay in a core's cache
SEGMENTS = 16  # segments of each component
_STEP = 128  # segments between two looks at the bounds


def integer_vectors(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """(row, vector) of every usable vector: components times 256, rounded down.

    NULL vectors, and those with a NULL or non-finite component or none at all, are left out.
    """
    rows, found = [], []
    for i, v in enumerate(column):
        values = v.values
        if values is not None and len(values) and not values.null_count:
            x = values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all():
                rows.append(i)
                found.append(np.floor(SCALE * x).astype(np.int64))
    return np.array(rows, np.int64), found


class Block:
    """Vectors of one length with each component's segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, order: np.ndarray):
        self.ids, self.vectors = ids, vectors
        n, width = vectors.shape
        cuts = np.unique(np.linspace(0, n, SEGMENTS + 1).astype(int))
        self.postings = [order[d, a:b].astype(np.intp) for d in range(width) for a, b in zip(cuts, cuts[1:])]
        ends = np.stack([vectors[order[:, c], np.arange(width)[:, None]] for c in (cuts[:-1], cuts[1:] - 1)])
        self.low, self.high = ends.astype(np.int64)

    @classmethod
    def load(cls, path: str) -> Block:
        with open_file(path) as f, np.load(io.BytesIO(f.read())) as data:
            return cls(data["ids"], data["vectors"], data["order"])

    def possible(self, query: np.ndarray, k: int, least: int | None, own: int | None) -> np.ndarray:
        """Positions that can hold one of the k best scores, given that k vectors elsewhere reach ``least``."""
        ends = query[:, None] * self.low, query[:, None] * self.high
        floor, ceiling = np.minimum(*ends), np.maximum(*ends)
        base = floor.min(axis=1, keepdims=True)
        impact, most = floor - base, ceiling - base
        order = np.argsort(-most, axis=None, kind="stable")
        sums, done, n = np.zeros(len(self.ids), np.int64), np.zeros(most.shape, bool), len(self.ids)
        flat, base = impact.reshape(-1), int(base.sum())
        for start in range(0, len(order), _STEP):
            for s in order[start:start + _STEP].tolist():
                sums[self.postings[s]] += flat[s]
            done.reshape(-1)[order[start:start + _STEP]] = True
            # What a vector can still gain in each component: rounding, or the best segment not yet added.
            slack = int(np.where(done, most - impact, most).max(axis=1).sum())
            bar = least
            if bar is None and n > k:
                others = sums if own is None else np.delete(sums, own)
                bar = base + int(np.partition(others, len(others) - k)[len(others) - k])
            if bar is None:
                break
            left = np.flatnonzero(sums >= bar - base - slack)
            if len(left) * SEGMENTS <= n:
                return left
        return np.arange(n) if bar is None else left

    def best(self, query: np.ndarray, k: int, held: list[tuple[int, int]], own: int | None) -> list[tuple[int, int]]:
        """The k best (-score, id) of those held and this block's; ``own`` is a position to leave out."""
        at = self.possible(query, k, -held[-1][0] if len(held) == k else None, own)
        at = at[at != own] if own is not None else at
        scores = self.vectors[at].astype(np.int64) @ query
        first = np.lexsort((self.ids[at], -scores))[:k]
        return sorted(held + [(-int(scores[i]), int(self.ids[at[i]])) for i in first])[:k]


def build_index(vectors: DataFrame, folder: str) -> DataFrame:
    """Write every usable (vec_id, embedding) row to blocks below a folder; returns the list of blocks.

    Rows without vec_id take no part. Vectors of different lengths never share
    a block and are never compared.
    """
    def written(batches):
        held: dict[int, tuple[list, list]] = {}

        def block(ids, found):
            matrix = np.stack(found)
            small = np.abs(matrix).max() < 1 << 15
            out = io.BytesIO()
            np.savez(out, ids=np.array(ids), vectors=matrix.astype(np.int16) if small else matrix,
                     order=np.argsort(matrix, axis=0, kind="stable").T.astype(np.uint16))
            path = write_file(folder, ".npz", [out.getvalue()])
            return pa.RecordBatch.from_pydict({"path": [path], "width": pa.array([matrix.shape[1]], pa.int32())})

        for batch in batches:
            for i, v in zip(*integer_vectors(batch.column("embedding"))):
                ids, found = held.setdefault(len(v), ([], []))
                ids.append(batch.column("vec_id")[int(i)].as_py())
                found.append(v)
                if len(ids) == BLOCK:
                    yield block(*held.pop(len(v)))
        for ids, found in held.values():
            yield block(ids, found)

    rows = vectors.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    parts = max(1, -(-rows.count() * 5 // (4 * BLOCK)))
    dealt = rows.repartition(parts, F.xxhash64("vec_id", "embedding"))
    return stored(dealt.mapInArrow(written, "path string, width int"), "vector_blocks")


def indexed_vectors(index: DataFrame) -> DataFrame:
    """(vec_id, vector, path, position) of every vector in the index."""
    def read(batches):
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(path) as f, np.load(io.BytesIO(f.read())) as data:
                n = len(data["ids"])
                yield pa.RecordBatch.from_pydict({
                    "vec_id": data["ids"], "vector": pa.array(list(data["vectors"].astype(np.int64)), pa.list_(pa.int64())),
                    "path": pa.array([path] * n), "position": pa.array(np.arange(n), pa.int32())})

    return index.select("path").mapInArrow(read, "vec_id long, vector array<long>, path string, position int")


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest integer inner products of each query, all if there are fewer.

    ``queries`` has rows of :func:`indexed_vectors`; a query's own row is no
    candidate, other rows with its id are. Ties go to the smaller vec_id. Each
    task takes its queries through all blocks in turn, so what earlier blocks
    gave shortens the work in later ones.
    """
    blocks = [(r["path"], r["width"]) for r in index.orderBy("path").collect()]  # one row for each 16,384 vectors

    def found(batches):
        for batch in batches:
            rows = batch.to_pylist()
            vectors = [np.array(r["vector"], np.int64) for r in rows]
            best: list[list[tuple[int, int]]] = [[] for _ in rows]
            for path, width in blocks:
                if any(len(v) == width for v in vectors):
                    block = Block.load(path)
                    for i, (r, v) in enumerate(zip(rows, vectors)):
                        if len(v) == width:
                            best[i] = block.best(v, k, best[i], r["position"] if r["path"] == path else None)
            hits = [(r["vec_id"], rank, vec, -score) for r, b in zip(rows, best)
                    for rank, (score, vec) in enumerate(b, 1)]
            columns = list(zip(*hits)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                ["query_id", "rank", "vec_id", "score"])

    dealt = queries.repartition(queries.sparkSession.sparkContext.defaultParallelism * 2, F.xxhash64("path", "position"))
    return dealt.mapInArrow(found, "query_id long, rank int, vec_id long, score long")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, among all embeddings."""
    index = build_index(read_table(spark, tables_dir, "embeddings"), work_dir(spark, "vector_index"))
    return search(index, stored(indexed_vectors(index).filter("vec_id % 50 = 0"), "vector_queries"))
