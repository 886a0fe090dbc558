"""Revised weights, stacked reweighting tables, and cross-source checks.

The 2000-2002 reweighting is merged one-to-one onto monthly persons; the
December 2007 replacement weights override both weights of that month. The
checks compare monthly results with the annual supplement for the people who
answered both (March respondents linked by household and line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import donors as D
from surveyspark.operators import units
from surveyspark.plans import monthly as M
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_table

REVISION_KEY = ("year", "hrmonth", "qstnum", "occurnum")


def _filled(merged: DataFrame) -> DataFrame:
    return merged.withColumns({"weight_fn": F.coalesce(F.col("pwsswgt"), F.lit(0.0)),
                               "weight_or": F.coalesce(F.col("pworwgt"), F.lit(0.0))})


def attach_revisions(base: DataFrame, revisions: DataFrame, key=REVISION_KEY) -> tuple[DataFrame, DataFrame]:
    """Left one-to-one merge of revised weights; returns (persons, repeated revision keys).

    Revision keys that occur more than once are ambiguous and are not used;
    they are returned for the audit. Revisions without a base row are dropped.
    """
    counted = revisions.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"),
                                          F.first("nwsswgt").alias("nwsswgt"), F.first("nworwgt").alias("nworwgt"))
    unique = counted.filter(F.col("copies") == 1).drop("copies")
    repeated = counted.filter(F.col("copies") > 1).select(*key, "copies")
    b = base.withColumn("year", F.col("hryear4"))
    joined = b.join(unique.withColumn("_hit", F.lit(True)), list(key), "left")
    out = joined.select(
        "hryear4", "hrmonth", "hrhhid", "hrhhid2", "hrsersuf", "pulineno", "qstnum", "occurnum", "weight_fn",
        "weight_or", "nwsswgt", "nworwgt", F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))
    return out, repeated


def attach_revisions_job(spark: SparkSession, tables_dir: str, years=(2000, 2002)) -> DataFrame:
    """Revised 2000-2002 weights on merged persons; repeated keys are written as a side table."""
    base = _filled(M.merged_persons(spark, tables_dir)).filter(F.col("hryear4").between(*years))
    out, repeated = attach_revisions(base, read_table(spark, tables_dir, "revised_weights"))
    repeated.write.mode("overwrite").parquet(work_dir(spark, "repeated_revision_keys"))
    return out


def repeated_revision_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision keys that occur more than once (and so are not used), with their number of copies."""
    _, repeated = attach_revisions(spark.createDataFrame([], M.monthly_persons(spark, tables_dir).schema)
                                   .withColumns({"weight_fn": F.lit(0.0), "weight_or": F.lit(0.0)}),
                                   read_table(spark, tables_dir, "revised_weights"))
    return repeated


def override_weights(base: DataFrame, revisions: DataFrame, key=("qstnum", "occurnum"),
                     mapping=(("decwgt", "weight_fn"), ("declfwgt", "weight_or"))) -> DataFrame:
    """Full outer match of base rows and replacement weights; base weights are replaced.

    A base row without a revision gets NULL weights; a revision without a base
    row keeps its key and weights.
    """
    b = base.withColumn("_base", F.lit(True)).drop(*[new for _, new in mapping])
    r = revisions.select(*key, *[F.col(old) for old, _ in mapping]).withColumn("_rev", F.lit(True))
    joined = b.join(r, list(key), "full")
    return joined.select(
        "hrhhid", "hrhhid2", "hrsersuf", "pulineno", *key,
        *[F.col(old).alias(new) for old, new in mapping],
        F.coalesce(F.col("_base"), F.lit(False)).alias("has_base"),
        F.coalesce(F.col("_rev"), F.lit(False)).alias("has_revision"))


def override_weights_job(spark: SparkSession, tables_dir: str, period=(2007, 12)) -> DataFrame:
    base = _filled(M.merged_persons(spark, tables_dir)).filter(
        (F.col("hryear4") == period[0]) & (F.col("hrmonth") == period[1]))
    return override_weights(base, read_table(spark, tables_dir, "december_weights"))


def stack_periods(frames: dict[str, DataFrame]) -> DataFrame:
    """Append tables by column name, repeats kept, absent columns NULL; ``source`` names the table."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias("source"), "*")
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def stack_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stacked = stack_periods({"revised": read_table(spark, tables_dir, "revised_weights"),
                             "december": read_table(spark, tables_dir, "december_weights")})
    return stacked.select("source", "year", "hrmonth", "qstnum", "occurnum", "nwsswgt", "nworwgt", "decwgt",
                          "declfwgt")


# ---------------------------------------------------------------- cross-source checks

def reconcile(ours: DataFrame, theirs: DataFrame, keys, left: str, right: str) -> DataFrame:
    """Rows whose two amounts differ both when rounded (half to even) and when floored.

    ``ours`` must carry ``weight_or`` and ``unit_has_se``; only rows with a
    positive rotation weight in units without a self-employed member count.
    """
    joined = ours.join(theirs, list(keys))
    eligible = (F.col("weight_or") > 0) & ~F.col("unit_has_se")
    differ = ((F.bround(F.col(left)) != F.bround(F.col(right)))
              & (F.floor(F.col(left)) != F.floor(F.col(right))))
    return joined.filter(eligible & differ)


def agreement_table(ours: DataFrame, theirs: DataFrame, keys, a: str, b: str) -> DataFrame:
    """Counts of people by the two sources' flags (a cross-tabulation)."""
    return ours.join(theirs, list(keys)).groupBy(a, b).count()


def march_monthly_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March monthly persons with unit earnings (fifty weeks of weekly pay, NULLs skipped)."""
    persons = M.unit_persons(spark, tables_dir, keep=("qstnum", "occurnum"))
    persons = M.person_earnings(persons.withColumn("selfemp", F.lit(None).cast("double")))
    persons = units.unit_total(persons, "annual_earn", "family_earn", within=M.WITHIN)
    unit = Window.partitionBy(*M.WITHIN, *units.UNIT_PARTS)
    persons = persons.withColumn("unit_has_se", F.max(F.col("se_status").cast("int")).over(unit) == 1)
    return persons.filter(F.col("month") == 3).withColumnsRenamed({"src_qstnum": "qstnum", "src_occurnum": "occurnum"})


def annual_family_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual persons with their family's wage, business and farm income and a self-employment flag."""
    annual = read_table(spark, tables_dir, "asec_persons")
    people = annual.withColumn("h_idnum", D.annual_household_id(annual)).withColumn("_g", D.family_group())
    family = Window.partitionBy("year", "fh_seq", "_g")
    amount = C.sum_strict(F.col("wsal_val"), F.col("semp_val"), F.col("frse_val"))
    return people.select(
        "year", F.col("h_idnum").alias("hrhhid"), F.col("a_lineno").alias("pulineno"),
        C.strict_sum(amount, family).alias("annual_family_earn"),
        C.in_list(F.col("a_clswkr"), config.ANNUAL_SELF_EMPLOYED).alias("annual_se"))


def reconcile_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March persons whose annualized family earnings differ from the outside file's whole-dollar amounts.

    The outside amounts may be rounded or cut off, so only amounts that fit
    neither count as different.
    """
    theirs = read_table(spark, tables_dir, "outside_earnings").select(
        "year", "qstnum", "occurnum", F.col("family_earnings").alias("outside_earn")).distinct()
    out = reconcile(march_monthly_earnings(spark, tables_dir), theirs, ("year", "qstnum", "occurnum"),
                    "family_earn", "outside_earn")
    return out.select("year", "qstnum", "occurnum", "hrhhid", "pulineno", "family_earn", "outside_earn",
                      (F.col("family_earn") - F.col("outside_earn")).alias("difference"))


def agreement_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly self-employment flag against the annual class of worker, for linked March people."""
    ours = M.cleaned_persons(spark, tables_dir).filter(F.col("month") == 3).select(
        "year", "hrhhid", "pulineno", F.col("se_status").alias("monthly_se"))
    theirs = annual_family_earnings(spark, tables_dir).select("year", "hrhhid", "pulineno", "annual_se")
    return agreement_table(ours, theirs, ("year", "hrhhid", "pulineno"), "monthly_se", "annual_se")
