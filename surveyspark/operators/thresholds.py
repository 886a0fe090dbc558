"""Poverty thresholds indexed by prices, and the period arithmetic they need.

The grid has 99 cells and the price series one row per month, so both
products are bounded by (months x 99) whatever the size of the person data;
they are broadcast to the person-side joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark import config


GRID_CSV_SCHEMA = "threshyear int, idoutotal int, idouchildtotal int, outhresh double"


def read_threshold_grid_csv(spark, path: str, schema: str = GRID_CSV_SCHEMA) -> DataFrame:
    """The grid from delimited text with a header; blank cells are read as NULL."""
    return read_threshold_grid(spark.read.csv(path, header=True, schema=schema, nullValue=""))


def read_threshold_grid(grid: DataFrame) -> DataFrame:
    """The grid's cells; the base-year column is dropped and empty cells stay NULL."""
    return grid.select(F.col("idoutotal").cast("int"), F.col("idouchildtotal").cast("int"),
                       F.col("outhresh").cast("double"))


def align_periods(months: DataFrame, price_lag: int = config.PRICE_LAG_MONTHS,
                  survey_lag: int = 0, year: str = "year", month: str = "month") -> DataFrame:
    """Month counter, price month, donor year and decimal year of each survey month."""
    first = F.make_date(F.col(year), F.col(month), F.lit(1))
    price_day = F.add_months(first, -price_lag)
    donor_day = F.add_months(first, -survey_lag)
    return months.select(
        F.col(year).cast("int").alias("year"), F.col(month).cast("int").alias("month"),
        first.alias("period"),
        ((F.col(year) - 2000) * 12 + F.col(month) - 1).cast("int").alias("month_index"),
        F.year(price_day).alias("price_year"), F.month(price_day).alias("price_month"),
        F.year(donor_day).alias("donor_year"),
        (F.col(year) + (F.col(month) - 1) / 12.0).alias("decimal_year"))


def monthly_thresholds(survey_months: DataFrame, grid: DataFrame, prices: DataFrame,
                       price_lag: int = config.PRICE_LAG_MONTHS) -> DataFrame:
    """Every grid cell for every survey month, scaled by that month's lagged price factor.

    Each grid cell is expanded over the months the price index can price
    (two dates read once from the small index) and joined to the priced
    survey months on the month, so the output is bounded by months x cells. A survey month whose
    price month is missing from the index stops the job with an error, rather
    than silently losing its thresholds.
    """
    aligned = align_periods(survey_months.select("year", "month").distinct(), price_lag)
    priced = aligned.join(
        F.broadcast(prices.select(F.col("year").alias("price_year"), F.col("month").alias("price_month"),
                                  "cpi")),
        ["price_year", "price_month"], "left")
    missing = F.raise_error(F.concat(F.lit("no price index for "), F.col("price_year").cast("string"),
                                     F.lit("-"), F.col("price_month").cast("string")))
    # The check sits in a join key, which no query over the result can leave out.
    checked = priced.withColumn("year", F.when(F.col("cpi").isNull(), missing).otherwise(F.col("year")).cast("int"))
    price_day = F.add_months(F.make_date(F.col("year"), F.col("month"), F.lit(1)), price_lag)
    span = prices.agg(F.min(price_day).alias("first"), F.max(price_day).alias("last")).first()
    if span["first"] is None:
        raise ValueError("the price index is empty")
    months = F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("interval 1 month"))
    cells = (read_threshold_grid(grid)
             .select("*", F.explode(months).alias("_period"))
             .select("idoutotal", "idouchildtotal", "outhresh",
                     F.year("_period").alias("year"), F.month("_period").alias("month")))
    priced = F.broadcast(checked.select("year", "month", "cpi"))
    return (cells.join(priced, ["year", "month"])
            .select("year", "month", "idoutotal", "idouchildtotal",
                    (F.col("outhresh") * F.col("cpi").cast("double")).alias("threshold")))


def attach_threshold(units: DataFrame, thresholds: DataFrame, size: str = "size_code",
                     children: str = "children") -> DataFrame:
    """Left lookup of each unit's threshold by survey month, size code and children.

    Missing keys, impossible cells and empty cells all give NULL.
    """
    lookup = thresholds.select("year", "month", F.col("idoutotal").alias("_size"),
                               F.col("idouchildtotal").alias("_kids"), "threshold")
    cond = ((units["year"] == lookup["year"]) & (units["month"] == lookup["month"])
            & (units[size] == lookup["_size"]) & (units[children] == lookup["_kids"]))
    joined = units.join(F.broadcast(lookup), cond, "left")
    return joined.select(*[units[c] for c in units.columns], lookup["threshold"])
