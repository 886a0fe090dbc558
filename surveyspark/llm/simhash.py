"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark.llm.components import connected_components
from surveyspark.llm.storage import stored
from surveyspark.sources.tables import read_table

BITS = 64
# Fingerprints of one block are compared pair by pair up to this many; fuller
# blocks are linked through shared neighbours, which never forms all pairs.
PAIRWISE = 64
_SLICE = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: each bit is the majority of that bit over their XXH64 hashes.

    Letters A-Z count as lower case, words are separated by ASCII white space,
    repeated shingles count each time. A text with fewer words is one shingle;
    one without words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles, n = iter([b" ".join(tokens)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(tokens[i:] for i in range(words)))), len(tokens) - words + 1
    ones = np.zeros(BITS, np.int64)
    hashed = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    for start in range(0, n, _SLICE):
        hashes = np.fromiter(hashed, np.uint64, count=min(_SLICE, n - start))
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row's whole text; the fingerprint's 64 bits as a long."""

    def hashed(batches):
        for batch in batches:
            marks = np.fromiter((fingerprint(t, words) for t in batch.column(1).to_pylist()), np.uint64,
                                count=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


def _masks(radius: int) -> list[int]:
    """Every set of up to ``radius`` bits, as signed 64-bit integers."""
    found = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in found]


def _blocks(mark: Column, distance: int) -> Column:
    """The parts of a fingerprint that a fingerprint within ``distance`` bits must share one of.

    The bits are cut into distance + 2 blocks. That many differing bits leave
    at least two blocks equal, so each pair of blocks is one key.
    """
    cuts = [BITS * i // (distance + 2) for i in range(distance + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in pairs]
    return F.array(*[F.struct(F.lit(i).alias("part"), mark.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def close_links(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Links (u, v) between distinct fingerprints that connect all pairs within ``distance`` bits.

    Every link joins fingerprints at most ``distance`` bits apart, and any two
    such fingerprints are connected, directly or through others.
    """
    blocks = marks.select("fingerprint", F.explode(_blocks(F.col("fingerprint"), distance)).alias("block"))
    counts = blocks.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(blocks.join(counts, "block"), "shared_blocks")
    few = shared.filter(F.col("n") <= PAIRWISE).select("block", "fingerprint")
    pairs = (few.select("block", F.col("fingerprint").alias("u"))
             .join(few.select("block", F.col("fingerprint").alias("v")), "block")
             .filter((F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance)))
    # In a full block, fingerprints within reach of each other share a neighbour:
    # one at most half the distance from either. At most as many fingerprints as
    # there are such masks meet at a neighbour, so its group stays small.
    near, far = distance // 2, distance - distance // 2
    reach = [F.struct(F.lit(m).alias("mask"), F.lit(bin(m % (1 << BITS)).count("1") <= near).alias("host"))
             for m in _masks(far)]
    meeting = (shared.filter(F.col("n") > PAIRWISE).select(F.col("fingerprint").alias("u")).distinct()
               .withColumn("r", F.explode(F.array(*reach)))
               .withColumn("v", F.min(F.when(F.col("r.host"), F.col("u"))).over(
                   Window.partitionBy(F.col("u").bitwiseXOR(F.col("r.mask"))))))
    return pairs.select("u", "v").unionByName(meeting.filter("u != v").select("u", "v")).distinct()


def near_copies(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits (0 to 3)
    are linked; component_id is the smallest doc_id that links lead to, the
    document's own included. Equal fingerprints, among them those of texts
    without words, always share a component. A NULL doc_id never names a
    component unless all of its documents have none.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(first.select("fingerprint"), distance))
    placed = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and its group of near copies."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
