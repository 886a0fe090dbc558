"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.llm.storage import stored


def _to_smallest(near: DataFrame, keep) -> DataFrame:
    """Attach each node's chosen neighbours to the smallest node that it sees."""
    least = near.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    star = near.filter(keep).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return star.unionByName(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (u, v); root is the component's smallest node.

    Alternates two rewrites that keep components whole: every node hangs its
    larger neighbours, then its smaller ones, on the smallest node it sees.
    The links end as one star per component, after a number of steps that
    grows with the logarithm of the component's size. Each step is written, so
    a lost executor costs only the current one. Minima are combined before the
    shuffle, and no node's neighbours are gathered in one place.
    """
    links = stored(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "links")
    before, now = None, _digest(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, F.col("v") > F.col("u"))
        small = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        links = stored(_to_smallest(small, F.lit(True)), "links")
        before, now = now, _digest(links)
    return (links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
