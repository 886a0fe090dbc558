"""Keeping the monthly series current without computing it anew.

The measures are ratios of sums over households. A store keeps these sums for
slices of the households of each month, beside the merged persons in the same
slices. Late deliveries touch some slices: only their persons are read, and
only their sums are replaced. Nothing is subtracted, so repeating a refresh
that broke off gives the same store, and rounding doesn't build up.

Results also rest on the year's donors and the month's thresholds. A digest of
both is stored for each month. Months whose digest has changed are summed up
again from the stored persons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from surveyspark.operators import deliveries
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M
from surveyspark.plans import series as S
from surveyspark.session import work_dir
from surveyspark.sources.tables import spread, write_periods
from surveyspark.streaming.upsert import current_rows, path_exists, replace_periods, stored_rows, upsert

SLICES = 4  # slices of a month's households; on large tables, as many as give files of a few hundred megabytes
SLICE = ("hryear4", "hrmonth", "household_slice")
KEYS = ("year", "month", "household_slice", "replicate")
ADDED = {"inc_num": "double", "inc_den": "double", "earn_num": "double", "earn_den": "double", "kid_num": "double",
         "kid_den": "double", "kids": "long", "persons": "long"}
SUMS = StructType()
for _name, _kind in (dict.fromkeys(KEYS, "integer") | ADDED).items():
    SUMS = SUMS.add(_name, _kind)


def _digest(*columns) -> Column:
    """Sum of row hashes: equal for equal rows in any order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")


def input_digests(donors: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(year, month, digest) of what a month's results rest on besides its persons: its year's donors, its thresholds."""
    by_year = donors.groupBy("year").agg(_digest(*[c for c in donors.columns if c != "year"]).alias("donors"))
    by_month = thresholds.groupBy("year", "month").agg(
        _digest("idoutotal", "idouchildtotal", "threshold").alias("thresholds"))
    return by_month.join(F.broadcast(by_year), "year", "left").select(
        "year", "month", F.concat_ws("|", "donors", "thresholds").alias("digest"))


def changed_months(spark: SparkSession, now: DataFrame, store: str) -> list[tuple[int, int]]:
    """Months whose digest differs from the stored one, or that have none stored; the calendar bounds them."""
    if not path_exists(spark, store):
        return []
    before = spark.read.schema(now.schema).parquet(store).withColumnRenamed("digest", "before")
    found = now.join(before, ["year", "month"]).filter(~F.col("digest").eqNullSafe(F.col("before")))
    return [(r["year"], r["month"]) for r in found.select("year", "month").collect()]


def refresh_sums(spark: SparkSession, tables_dir: str, new_rows: DataFrame, store: str, slices: int = SLICES) -> DataFrame:
    """Add deliveries to ``store``, and bring the sums of all slices up to date that they or changed inputs touch.

    Returns the slices that were summed up again (hryear4, hrmonth, household_slice).
    An empty or missing store is built in full. ``slices`` must stay the same for a store.
    """
    schema = StructType([*new_rows.schema.fields, StructField("household_slice", IntegerType())])
    sliced = new_rows.withColumn("household_slice", F.pmod(F.xxhash64("hrhhid"), F.lit(slices)).cast("int"))
    persons = f"{store}/persons"
    touched = upsert(spark, sliced, persons, SLICE, deliveries.merge_late_deliveries, schema)
    digests = input_digests(IP.donors_with_cells(spark, tables_dir), IP.thresholds_by_month(spark, tables_dir))
    digests = spark.createDataFrame(digests.collect(), digests.schema)  # one short row per month
    months = changed_months(spark, digests, f"{store}/inputs")
    whole = spark.createDataFrame([(y, m, s) for y, m in months for s in range(slices)], touched.schema)
    affected = touched.unionByName(whole).distinct()
    affected = spark.createDataFrame(affected.collect(), touched.schema)
    merged = spread(stored_rows(spark, persons, schema, affected, SLICE), *deliveries.HOUSEHOLD_MONTH)
    sums = IP.series_sums(spark, tables_dir, merged=merged, split=("household_slice",))
    replace_periods(spark, sums.select(*[F.col(f.name).cast(f.dataType) for f in SUMS.fields]), f"{store}/sums",
                    ("year", "month", "household_slice"), SUMS, affected.toDF("year", "month", "household_slice"))
    write_periods(digests, f"{store}/inputs", ("year",))
    return affected


def stored_series(spark: SparkSession, store: str) -> DataFrame:
    """The monthly series (period, measure, mean, sd, n) from the stored sums."""
    added = [F.sum(name).alias(name) for name in ADDED]
    sums = current_rows(spark, f"{store}/sums", SUMS).groupBy("year", "month", "replicate").agg(*added)
    return S.summarize_replicates(IP.measure_rows(IP.measures_of(sums))).select("period", "measure", "mean", "sd", "n")


def refresh_monthly_series_job(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2012, 1, 1)) -> DataFrame:
    """Build the series from deliveries up to ``as_of``, then refresh it with the later ones."""
    persons = M.monthly_persons(spark, tables_dir)
    store = work_dir(spark, "series_store")
    early = F.col("loaded_at") <= F.lit(as_of.isoformat(sep=" ")).cast("timestamp")
    refresh_sums(spark, tables_dir, persons.filter(early), store)
    refresh_sums(spark, tables_dir, persons.filter(~early), store)
    return stored_series(spark, store)
