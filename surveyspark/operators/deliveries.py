"""Merging repeated and late deliveries of monthly person rows.

Monthly files are sometimes loaded twice (exact copies) and households are
sometimes delivered again months later with revised weights. The valid row of a
person-month is its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A person-month: survey month, household id parts, serial suffix and line.
PERSON_MONTH_KEY = ("hryear4", "hrmonth", "hrhhid", "hrhhid2", "hrsersuf", "pulineno")
# The leading part of the key, by which rows are distributed so that later
# household windows need no further exchange.
HOUSEHOLD_MONTH = ("hryear4", "hrmonth", "hrhhid")
# Order among distinct deliveries of a key: latest load, then larger weights, NULL lowest.
DELIVERY_ORDER = ("loaded_at", "pwsswgt", "pworwgt")
# Columns the cleaned table does not use break remaining ties last, so a merge
# of rows projected to fewer columns keeps the same row as a merge of whole rows.
LAST_TIE_BREAK = ("gestfips", "qstnum", "occurnum", "source_file")


def _preference(df: DataFrame, key=PERSON_MONTH_KEY) -> list[str]:
    """Columns of the preference struct: the delivery order, then all other columns.

    Trailing columns only break ties between distinct rows that agree on the
    delivery order, which makes the pick deterministic. Struct ordering puts
    NULL below any value, as the tie rule asks.
    """
    rest = [c for c in df.columns if c not in key and c not in DELIVERY_ORDER and c not in LAST_TIE_BREAK]
    last = [c for c in LAST_TIE_BREAK if c in df.columns]
    return [c for c in DELIVERY_ORDER if c in df.columns] + rest + last


def merge_late_deliveries(df: DataFrame, key=PERSON_MONTH_KEY, distribute_by=HOUSEHOLD_MONTH) -> DataFrame:
    """One row per person-month: the latest delivery, exact copies collapsed.

    Rows are distributed by household-month once. The key contains it, so the
    pick of the latest delivery (``max`` of a preference struct), which also
    collapses copies, and any household window after it share that exchange.
    NULL key parts group together, so a NULL ``hrhhid2`` equals NULL.
    """
    pref = _preference(df, key)
    distributed = df.repartition(*distribute_by) if distribute_by else df
    merged = (distributed.groupBy(*key)
              .agg(F.max(F.struct(*pref)).alias("_kept"))
              .select(*key, *[F.col(f"_kept.{c}").alias(c) for c in pref]))
    return merged.select(*df.columns)


def superseded_deliveries(df: DataFrame, key=PERSON_MONTH_KEY) -> DataFrame:
    """Distinct input rows that lost to a later delivery of the same person-month.

    Exact copies are collapsed first (a map-side-combining hash aggregation),
    so no group of copies can crowd one task. Then one window over the key,
    ordered by the same preference as the merge: the first row is kept and
    every later distinct row is listed.
    """
    df = df.dropDuplicates()
    pref = _preference(df, key)
    ordered = Window.partitionBy(*key).orderBy(F.col("_pref").desc())
    ranked = (df.withColumn("_pref", F.struct(*pref))
              .withColumn("_rank", F.row_number().over(ordered))
              .withColumn("_previous", F.lag("_pref").over(ordered))
              .withColumn("kept_loaded_at", F.first("loaded_at").over(ordered)))
    return (ranked
            .withColumn("_first", F.first("_pref").over(ordered))
            .filter((F.col("_rank") > 1) & ~F.col("_pref").eqNullSafe(F.col("_previous"))
                    & ~F.col("_pref").eqNullSafe(F.col("_first")))
            .select(*key, "loaded_at", "pwsswgt", "pworwgt", "kept_loaded_at"))


def affected_periods(df: DataFrame, as_of, key=PERSON_MONTH_KEY) -> DataFrame:
    """Survey months with rows delivered after ``as_of``, with counts of those rows."""
    late = df.filter(F.col("loaded_at") > F.lit(as_of).cast("timestamp"))
    return (late.groupBy(F.col("hryear4").alias("year"), F.col("hrmonth").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_rows"),
                 F.count_distinct(F.struct(*key)).alias("new_keys"),
                 F.min("loaded_at").alias("first_seen")))
