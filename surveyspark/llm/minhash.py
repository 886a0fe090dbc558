"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature has 32 symbols of 16 bits, each the remainder of a smallest hash
over the text's word shingles. Signatures are cut into chunks. Of two that
differ in fewer than twice as many symbols as there are chunks, some chunk
differs in one symbol at most; so each chunk is indexed four times, with one of
its four symbols left out, and such a pair always meets under some key.
Texts as alike as the threshold stay below that distance in all but about two
of 10,000 cases. Links are then confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm.bytesets import SpanHashes, mix, utf8, words
from surveyspark.llm.components import connected_components
from surveyspark.llm.spans import slices
from surveyspark.llm.storage import stored
from surveyspark.sources.tables import read_table

SYMBOLS = 32
CHUNK = 4  # symbols of a chunk
TILE = 600  # sets that are compared in one task, twice over
TILE_SHINGLES = 1_000_000
BROADCAST_IDS = 4_000_000  # ids that are sent to every task; more are joined by a shuffle
_SLICE = 512 << 10
_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
_JOINER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct word shingles.

    Letters A-Z count as lower case, words are separated by ASCII white space.
    A text with fewer than ``size`` words is one shingle; one without has none.
    """
    raw, bounds = utf8(texts)
    raw = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    found = words(raw, bounds)
    hashes = SpanHashes(raw)(found.starts, found.ends)
    first = np.searchsorted(found.text, np.arange(len(texts) + 1))
    out = []
    for a, b in zip(first, first[1:]):
        width = min(size, b - a)
        joined = np.full(max(b - a - width + 1, 0) if width else 0, width, np.uint64)
        for k in range(width):
            joined = joined * _JOINER + hashes[a + k:a + k + len(joined)]
        out.append(np.unique(mix(joined)))
    return out


def index_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of keys per set (none of them empty); sets with similar signatures share a key."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    least = np.stack([np.minimum.reduceat(values * factor + factor, starts) for factor in _FACTORS])
    symbols = mix(least) & np.uint64(0xFFFF)
    keys = []
    for at in range(SYMBOLS):
        chunk = at - at % CHUNK
        key = np.full(len(sets), at, np.uint64)
        for other in range(chunk, chunk + CHUNK):
            if other != at:
                key = key << np.uint64(16) | symbols[other]
        keys.append(key)
    return np.stack(keys, axis=1).astype(np.int64)


def shingled(docs: DataFrame, size: int = 4) -> DataFrame:
    """(place, doc_id, n_shingles, digest, keys, shingles) of every row; shingles are 32-bit hashes.

    Rows with equal sets have equal digests. Texts without words have no digest and no keys.
    """

    def hashed(batches):
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                sets = shingle_sets(part.column("text"), size)
                filled = [s for s in sets if len(s)]
                keys = iter(index_keys(filled) if filled else [])
                short = [np.unique((s >> np.uint64(32)).astype(np.uint32).view(np.int32)) for s in sets]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in short])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(offsets, np.concatenate(short) if short else np.zeros(0, np.int32))],
                    ["doc_id", "n_shingles", "digest", "keys", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, n_shingles long, digest binary, keys array<long>, shingles array<int>"
    ).select(F.monotonically_increasing_id().alias("place"), "*")


def _alike(shared, a, b, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def _compare_tile(percent: int):
    """Links between sets of different groups, as few as keep together what belongs together."""

    def compare(tile: pa.Table) -> pa.Table:
        nodes, roots = (tile.column(c).to_numpy() for c in ("node", "root"))
        column = tile.column("shingles").combine_chunks()
        offsets = column.offsets.to_numpy()
        _, codes = np.unique(column.flatten().to_numpy(), return_inverse=True)
        sizes, starts = np.diff(offsets), offsets[:-1] - offsets[0]
        groups = np.unique(roots, return_inverse=True)[1]
        marked = np.zeros(codes.max() + 1, np.int64)
        links = []
        for i in np.flatnonzero(groups != np.bincount(groups).argmax()):
            marked[codes[starts[i]:starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(marked[codes], starts)
            marked[codes[starts[i]:starts[i] + sizes[i]]] = 0
            near = np.flatnonzero(_alike(shared, sizes[i], sizes, percent) & (groups != groups[i]))
            for j in near:
                if groups[j] != groups[i]:
                    links.append((nodes[i], nodes[j]))
                    groups[groups == groups[j]] = groups[i]
        u, v = zip(*links) if links else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return compare


def _only(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among the ids, a stored table; few ids are broadcast."""
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, column, "left_semi")


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect all sets (node, keys, shingles) which share a key and are alike enough.

    First every set is compared with one pivot under each of its keys, which
    joins most of any large group at a cost in proportion to its size. Only
    keys that still hold different groups are then compared in full, in tiles
    of bounded size; each tile returns no more links than it has sets.
    """
    keyed = sets.select("node", F.explode("keys").alias("key"))
    counts = keyed.groupBy("key").agg(F.count("*").alias("n"),
                                      F.min(F.struct(F.xxhash64("node"), "node")).getField("node").alias("pivot"))
    shared = stored(keyed.join(counts.filter("n > 1"), "key"), "shared_keys")
    near = stored(_only(sets.select("node", "shingles"), stored(shared.select("node").distinct(), "near_nodes"), "node"),
                  "near_sets")
    pairs = shared.filter("node != pivot").select("node", "pivot").distinct()
    both = pairs.join(near.select(F.col("node").alias("pivot"), F.col("shingles").alias("other")), "pivot").join(
        near, "node")
    overlap = F.size(F.array_intersect("shingles", "other"))
    links = stored(both.filter(_alike(overlap, F.size("shingles"), F.size("other"), percent))
                   .select(F.col("node").alias("u"), F.col("pivot").alias("v")), "pivot_links")

    grouped = stored(shared.select("key", "node").join(connected_components(links), "node", "left")
                     .select("key", "node", F.coalesce("root", "node").alias("root"))
                     .join(near.select("node", F.size("shingles").alias("size")), "node"), "grouped_keys")
    # Keys under which the same sets meet are compared once.
    contested = (grouped.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("total"),
                                            F.bit_xor(F.xxhash64("node")).alias("members"),
                                            F.min("root").alias("low"), F.max("root").alias("high"))
                 .filter("low != high").groupBy("members", "n", "total").agg(F.min("key").alias("key"))
                 .select("key", F.ceil(F.greatest(F.col("n") / TILE, F.col("total") / TILE_SHINGLES)).cast("int")
                         .alias("parts")))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("a"), F.greatest("part", other).alias("b")))
    dealt = (grouped.join(contested, "key").withColumn("part", part)
             .select("key", "node", "root", F.explode(tiles).alias("tile")).join(near, "node"))
    found = dealt.groupBy("key", "tile").applyInArrow(_compare_tile(percent), "u long, v long")
    return links.unionByName(found)


def near_duplicates(docs: DataFrame, words: int = 4, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Documents whose sets of word shingles share at least ``percent`` of their
    union are linked; component_id is the smallest doc_id that links lead to,
    the document's own included, and that document is kept. Equal sets are
    always linked. A text that is NULL or has no words is linked with nothing.
    Rows without doc_id take part, but name a component only if none of its
    rows has one; ``kept`` is NULL for them.
    """
    rows = stored(shingled(docs, words), "shingle_sets")
    first = stored(rows.filter("digest IS NOT NULL").groupBy("digest")
                   .agg(F.min("place").alias("node"), F.min("doc_id").alias("first_id")), "distinct_sets")
    sets = _only(rows.withColumnRenamed("place", "node"), first.select("node"), "node")
    roots = connected_components(similar_links(sets, percent))
    placed = first.join(roots, "node", "left").select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = placed.join(smallest, "root").select("digest", "component_id")
    found = rows.select("doc_id", "n_shingles", "digest").join(names, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
