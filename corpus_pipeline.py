"""Prepare a text corpus for training: filter, deduplicate, mix and tokenise its documents.

Each stage takes the documents that the stage before it left, stored as a
table, and works on all of them. ``run`` chains the stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.llm import bpe, mixing, repeats, simhash, toxicity
from surveyspark.llm.storage import stored
from surveyspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half.

    Texts that are NULL or without words stay. So do all documents where the
    labels teach nothing, because there are none or all are alike.
    """
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    if not model.features:
        return docs
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return docs.filter(~worded | (toxicity.toxicity(model, F.col("text")) < 0.5))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of near copies.

    Rows are told apart by a number of their own, so exactly one row stays even
    where doc_ids are missing or repeated. The numbers depend on how a scan is
    split, so they are written once with their rows.
    """
    placed = stored(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("doc")), "placed")
    groups = simhash.near_copies(placed.select(F.col("place").alias("doc_id"), F.col("doc.text").alias("text")))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("place"))
    return placed.join(first, "place", "left_semi").select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 100 bytes or more that occur earlier in the corpus.

    A character that a cut leaves incomplete goes too. NULL texts stay NULL.
    """
    found = repeats.remove_repeats(docs, as_text=True)
    text = F.when(F.col("doc.text").isNotNull(), F.col("kept"))
    changed = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return found.select(changed.alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and how many there are."""
    return bpe.encode(docs).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus made from the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
