"""Annual supplement jobs: donors, the official-style annual rate and its comparison.

Income year Y is measured by supplement file Y+1, with thresholds priced at
February of the file year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import donors as D
from surveyspark.operators.thresholds import read_threshold_grid
from surveyspark.session import work_dir
from surveyspark.sources.prices import price_index
from surveyspark.sources.tables import read_table, write_periods


def annual_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "asec_persons")


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index(read_table(spark, tables_dir, "price_responses"))


def grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_threshold_grid(read_table(spark, tables_dir, "threshold_grid"))


def donor_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_donors(annual_persons(spark, tables_dir))


def build_donor_pool_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build donors, store them partitioned by year, and return the stored table."""
    donors = donor_pool(spark, tables_dir)
    path = work_dir(spark, "donors")
    write_periods(donors, path, keys=("year",))
    return spark.read.schema(donors.schema).parquet(path).select(*D.DONOR_COLUMNS)


def combine_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.combine_sources(donor_pool(spark, tables_dir)).select("year", "h_idnum", "a_lineno", "clswkr",
                                                                   "se_income")


def annual_poverty_flags(annual: DataFrame, cells: DataFrame, price: DataFrame,
                         price_month: int = config.ANNUAL_PRICE_MONTH) -> DataFrame:
    """Each annual person with unit resource, priced threshold and poverty flag."""
    people = D.annual_units(annual)
    factor = price.filter(F.col("month") == price_month).select(F.col("year").alias("_py"), "cpi")
    lookup = cells.select(F.col("idoutotal").alias("_s"), F.col("idouchildtotal").alias("_c"), "outhresh")
    out = (people
           .join(F.broadcast(factor), people["year"] == factor["_py"], "left")
           .join(F.broadcast(lookup), (F.col("size_code") == lookup["_s"]) & (F.col("children") == lookup["_c"]),
                 "left"))
    return out.select("year", "fh_seq", "a_lineno", "size_code", "children", "resource",
                      (F.col("outhresh") * F.col("cpi")).alias("threshold"),
                      C.poverty_flag(F.col("resource"), F.col("outhresh") * F.col("cpi")).alias("poor"),
                      F.col("a_fnlwgt").alias("weight"))


def annual_poverty_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_poverty_flags(annual_persons(spark, tables_dir), grid(spark, tables_dir),
                                prices(spark, tables_dir))


def annual_poverty_rate(flags: DataFrame) -> DataFrame:
    """Weighted poverty rate per income year (file year - 1); missing weights count 0."""
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    out = flags.groupBy((F.col("year") - 1).alias("income_year")).agg(
        F.sum(F.when(F.col("poor"), w).when(F.col("poor").isNotNull(), F.lit(0.0))).alias("_num"),
        F.sum(F.when(F.col("poor").isNotNull(), w)).alias("_den"),
        F.count(F.lit(1)).alias("persons"))
    return out.select(F.col("income_year").cast("int"), C.ratio(F.col("_num"), F.col("_den")).alias("rate"),
                      "persons")


def annual_poverty_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_poverty_rate(annual_poverty_flags_job(spark, tables_dir))


def compare_to_published(rates: DataFrame, published: DataFrame) -> DataFrame:
    """Computed annual rate beside the published percentage / 100, with the gap."""
    pub = published.select(F.col("year").alias("_y"), (F.col("pct") / 100.0).alias("published"))
    joined = rates.join(pub, rates["income_year"] == pub["_y"], "full")
    return joined.select(F.coalesce(F.col("income_year"), F.col("_y")).cast("int").alias("year"), "rate",
                         "published", (F.col("rate") - F.col("published")).alias("gap"))


def compare_to_published_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_to_published(annual_poverty_rate_job(spark, tables_dir),
                                read_table(spark, tables_dir, "published_rates"))


def overlay_annual(monthly: DataFrame, annual: DataFrame, series: str = "annual") -> DataFrame:
    """Line an annual rate up with survey months as a step function.

    A month of year Y takes the latest income year <= Y; months before the
    first income year take the first. Intervals of calendar years per income
    year come from a window over the annual series (one row per year), and
    the months join them on a range condition against a broadcast of that
    small series.
    """
    rates = annual.filter(F.col("rate").isNotNull()).withColumn("_series", F.lit(series))
    order = Window.partitionBy("_series").orderBy("income_year")
    intervals = rates.select(
        "income_year", "rate",
        F.when(F.row_number().over(order) == 1, F.lit(-10 ** 6)).otherwise(F.col("income_year")).alias("_from"),
        F.coalesce(F.lead("income_year").over(order) - 1, F.lit(10 ** 6)).alias("_to"))
    iv = F.broadcast(intervals)
    joined = monthly.join(iv, (monthly["year"] >= iv["_from"]) & (monthly["year"] <= iv["_to"]), "left")
    return joined.select("year", "month", F.col("rate_m").alias("monthly_rate"),
                         F.col("income_year").alias("annual_year"), F.col("rate").alias("annual_rate"))
