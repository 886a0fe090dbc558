"""Weighted rates and the three monthly measures.

Rates are sums per group, so they aggregate partially on each partition and
only a handful of rows per month cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C


def weighted_rate(df: DataFrame, flag, weight: str, by) -> DataFrame:
    """Weighted mean of a boolean ``flag`` per group.

    A row whose flag is NULL leaves both the numerator and the denominator.
    The rate is NULL for a zero denominator or a group with no known flag.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    w = F.col(weight)
    out = (df.groupBy(*by)
           .agg(F.sum(F.when(flag, w).when(flag.isNotNull(), F.lit(0.0))).alias("numerator"),
                F.sum(F.when(flag.isNotNull(), w)).alias("denominator")))
    return out.withColumn("rate", C.ratio(F.col("numerator"), F.col("denominator")))


def children_in_nonworking_families(persons: DataFrame, by=("year", "month"),
                                    child_age: int = config.CHILD_AGE) -> DataFrame:
    """Weighted share of children whose unit has eligible members, none of them working.

    ``persons`` carry ``nw`` computed over all unit members; only then are the
    children with a positive recoded bracket kept. Groups with no such child
    give no row; sums over no known status are 0.
    """
    kids = persons.filter((F.col("peage") < child_age) & (F.col("bracket") > 0))
    w = F.col("weight_fn")
    out = kids.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("nw"), w)), F.lit(0.0)).alias("numerator"),
        F.coalesce(F.sum(F.when(F.col("nw").isNotNull(), w)), F.lit(0.0)).alias("denominator"))
    return out.withColumn("rate", C.ratio(F.col("numerator"), F.col("denominator")))


def nonworking_profile(persons: DataFrame, by=("year", "month"), child_age: int = config.CHILD_AGE) -> DataFrame:
    """Counts behind the non-working measure, per group.

    People, eligible people and non-workers; units kept (known ``nw``), ignored
    and non-working; and the weighted share of children among members of
    non-working units. Units are counted on their ``first_member`` row, which
    avoids a distinct aggregation.
    """
    nw_member = F.coalesce(F.col("nw"), F.lit(False))
    first = F.col("first_member")
    child_w = F.when(nw_member & (F.col("peage") < child_age), F.col("weight_fn")).otherwise(0.0)
    out = persons.groupBy(*by).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count("notwork").alias("eligible"),
        F.count_if(F.col("notwork") == 1).alias("nonworkers"),
        F.count_if(first & F.col("nw").isNotNull()).alias("units_kept"),
        F.count_if(first & F.col("nw").isNull()).alias("units_ignored"),
        F.count_if(first & nw_member).alias("nw_units"),
        F.sum(child_w).alias("_child_w"),
        F.sum(F.when(nw_member, F.col("weight_fn")).otherwise(0.0)).alias("_nw_w"))
    return (out.withColumn("child_share", C.ratio(F.col("_child_w"), F.col("_nw_w")))
            .drop("_child_w", "_nw_w"))
