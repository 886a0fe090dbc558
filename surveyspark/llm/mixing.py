"""Mixing text sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order, repeated up to a
limit. A document's virtual finish time is the words its queue has served once
the document is through, divided by the source's target. All queues are then
ordered by finish time and cut where the total budget is spent, so every
source has been served nearly its target.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from surveyspark.llm.storage import stored
from surveyspark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Ranges that a queue, and the order of finish times, are summed in. A range holds
# 1/4096 of a queue, so no task sums a whole source.
RANGES = 4096
TARGETS = "source string, source_size long, target double"


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: list[tuple[str | None, int]], weights=(5, 2, 1), epochs: float = 1.5,
                   repeats: int = 2) -> list[tuple[str | None, int, float]]:
    """Words to take from each source: (source, its words, target).

    Sources in code-point order, NULL last, get the weights in turn and share
    ``epochs`` times all words by weight. A target stops at ``repeats`` times
    the source's words; the excess goes to the others by weight, until no
    target is above its limit.
    """
    ordered = sorted(totals, key=lambda t: (t[0] is None, t[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(ordered)}
    words, targets = dict(ordered), {}
    left, open_sources = epochs * sum(words.values()), list(words)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] >= repeats * words[s]]
        for s in full or open_sources:
            targets[s] = float(repeats * words[s]) if full else share * weight[s]
            left -= targets[s]
        open_sources = [s for s in open_sources if s not in targets]
    return [(s, words[s], targets[s]) for s, _ in ordered]


def _running(df: DataFrame, group: list[str], bucket: str, order: list, value: str) -> DataFrame:
    """Add ``running``: the sum of a value up to and including a row (and its ties) within a group.

    Each range is summed on its own; the sums of the ranges before it are added.
    """
    before = (df.groupBy(*group, bucket).agg(F.sum(value).alias("_range"))
              .withColumn("_before", F.sum("_range").over(
                  Window.partitionBy(*group).orderBy(bucket)) - F.col("_range")).drop("_range"))
    inner = df.withColumn("_own", F.sum(value).over(Window.partitionBy(*group, bucket).orderBy(*order)))
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in (*group, bucket)], "_before")
    same = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in (*group, bucket)]
    condition = same[0]
    for s in same[1:]:
        condition = condition & s
    return (inner.join(b, condition).withColumn("running", F.col("_own") + F.col("_before"))
            .drop("_own", "_before", *[f"_b_{c}" for c in (*group, bucket)]))


def queue_place(doc_id: Column, text: Column, seed: int) -> Column:
    """A document's place in its source's shuffled order, the same in every run; one without id is placed by its text."""
    return F.shiftrightunsigned(F.when(doc_id.isNotNull(), F.xxhash64(F.lit(seed), doc_id.cast("string")))
                                .otherwise(F.xxhash64(F.lit(seed), text, F.lit(0))), 1)


def plan_mix(sized: DataFrame, repeats: int = 2, seed: int = 7, **shares) -> DataFrame:
    """Where the mix cuts each source's queue: one row per source.

    ``sized`` has ``source``, ``place`` (see :func:`queue_place`) and ``size``.
    Returns source, source_size, target, and the last served document:
    ``last_pass`` (0 for the first pass over the source) and ``last_place``;
    both are NULL for a source of which nothing is taken.
    """
    spark = sized.sparkSession
    totals = [(r["source"], r["n"]) for r in
              sized.groupBy("source").agg(F.sum("size").cast("long").alias("n")).collect()]
    rows = source_targets(totals, repeats=repeats, **shares)
    # From Arrow, so that no task starts a Python process just to read these few rows.
    names = ("source", "source_size", "target")
    targets = spark.createDataFrame(pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(
        zip(names, (pa.string(), pa.int64(), pa.float64())))}), TARGETS)
    queue = _running(sized.withColumn("bucket", F.shiftright("place", 51)),
                     ["source"], "bucket", ["place"], "size")
    t = F.broadcast(targets.withColumnRenamed("source", "_source").filter("target > 0"))
    served = (queue.join(t, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("finish", (F.col("pass") * F.col("source_size") + F.col("running")) / F.col("target"))
              .select("source", "pass", "place", "size", "finish",
                      F.floor(F.col("finish") * RANGES).alias("bucket"))
              .withColumn("all", F.lit(0)))
    budget = sum(target for _, _, target in rows)
    cut = (_running(served, ["all"], "bucket", ["finish", "source", "pass", "place"], "size")
           .filter(F.col("running") <= budget + 0.5)
           .groupBy("source").agg(F.max(F.struct("pass", "place")).alias("last")))
    c = F.broadcast(cut.withColumnRenamed("source", "_source"))
    return (targets.join(c, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", F.col("last.pass").alias("last_pass"),
                    F.col("last.place").alias("last_place")))


def times_taken(place: Column, last_pass: Column, last_place: Column) -> Column:
    """How often the mix takes a document, given the cut of its source's queue."""
    return F.coalesce(last_pass + F.when(place <= last_place, 1).otherwise(0), F.lit(0)).cast("int")


def mix_documents(docs: DataFrame, repeats: int = 2, seed: int = 7, **shares) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged.

    ``docs`` needs doc_id, text and source. A NULL text has no words; a source
    without any words is left out; rows that share a doc_id and a source are
    taken equally often, as are rows without doc_id that share a text. Ties and reruns give the same mix.
    """
    place = queue_place(F.col("doc_id"), F.col("text"), seed)
    sized = stored(docs.select("source", place.alias("place"), word_count(F.col("text")).alias("size")), "mix_sizes")
    cuts = plan_mix(sized, repeats, seed, **shares).select(
        F.struct(F.col("source"), F.col("last_pass"), F.col("last_place")).alias("cut"))
    rows = docs.select(F.struct("*").alias("doc"))
    times = times_taken(queue_place(F.col("doc.doc_id"), F.col("doc.text"), seed), F.col("cut.last_pass"), F.col("cut.last_place"))
    return (rows.join(F.broadcast(cuts), F.col("doc.source").eqNullSafe(F.col("cut.source")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select("doc.*"))


def document_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", queue_place(F.col("doc_id"), F.col("text"), 7).alias("place"),
                               word_count(F.col("text")).alias("size")), "mix_sizes")
    cuts = plan_mix(sized.drop("doc_id")).withColumnRenamed("source", "_source")
    times = times_taken(F.col("place"), F.col("last_pass"), F.col("last_place"))
    return (sized.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
                    "source", times.alias("times")))
