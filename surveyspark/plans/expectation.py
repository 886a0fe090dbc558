"""Imputed income poverty without random draws: the value that replicates scatter around.

A draw takes a random donor's income of the person's cell and adds normal
noise. So the chance of being imputed as poor is the average, over the cell's
donors, of the normal share below the gap between threshold and income.
Everybody of one month, cell and threshold has the same chance. People are
therefore summed up by these first, which leaves a table bounded by the
calendar and the cells; only that table meets the donors, and no person is
copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.functions import draws
from surveyspark.operators import donors as D
from surveyspark.operators import impute as I
from surveyspark.plans import annual as A
from surveyspark.plans import imputation as IP
from surveyspark.sources.tables import kept

CELL = ("year", *I.CELL)


def _chance(income: str, bandwidth: float) -> Column:
    return draws.normal_share_below((F.col("threshold") - F.col(income)) / F.lit(float(bandwidth)))


def chances_of_poverty(asked: DataFrame, donors: DataFrame, bandwidth: float = config.BANDWIDTH) -> DataFrame:
    """Per (year, cell, threshold) of ``asked``: how many donors have an income, and their summed chances.

    ``asked`` is bounded by the calendar, the cells and the threshold grid and
    is broadcast, so the donors stay where they are and are summed partially.
    """
    known = donors.filter("ftotval IS NOT NULL").select(*CELL, "ftotval")
    distinct = asked.filter("threshold IS NOT NULL").select(*CELL, "threshold").distinct()
    pairs = I.join_null_safe(known, F.broadcast(distinct), CELL)
    return pairs.groupBy(*CELL, "threshold").agg(F.count(F.lit(1)).alias("donors"),
                                                 F.sum(_chance("ftotval", bandwidth)).alias("chances"))


def expected_income_poverty(people: DataFrame, donors: DataFrame, bandwidth: float = config.BANDWIDTH,
                            by=("year", "month")) -> DataFrame:
    """Expected imputed income poverty per month, and the spread to expect between replicates.

    ``people`` have a cell, a threshold and ``weight_fn``. Persons without a
    threshold, or whose cell has no donor with an income, count in ``persons``
    but not in ``imputed`` and the rate.
    """
    w = F.col("weight_fn")
    groups = kept(people.groupBy(*by, *I.CELL, "threshold").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("w"), F.sum(w * w).alias("w2")), "people_by_cell")
    found = I.join_null_safe(groups, F.broadcast(chances_of_poverty(groups, donors, bandwidth)), (*CELL, "threshold"),
                             "left").withColumn("p", F.col("chances") / F.col("donors"))
    p, known = F.col("p"), F.col("p").isNotNull()
    weight = F.sum(F.when(known, F.col("w")))
    return found.groupBy(*by).agg(
        F.sum("n").alias("persons"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("imputed"),
        C.ratio(F.sum(F.col("w") * p), weight).alias("rate"),
        C.ratio(F.sqrt(F.sum(F.col("w2") * p * (1 - p))), weight).alias("draw_sd"))


def expected_income_poverty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monthly income poverty, for comparison with the replicates and as their cheap stand-in."""
    return expected_income_poverty(IP.recipients(spark, tables_dir), IP.donors_with_cells(spark, tables_dir))


def imputation_backtest(people: DataFrame, donors: DataFrame, bandwidth: float = config.BANDWIDTH) -> DataFrame:
    """Impute people whose income is known from donors of other households, and compare, per year.

    ``people`` are donors themselves, with ``threshold`` and ``weight``. The
    own household's donors are taken out of the cell's sums again, so no
    person meets a whole cell.
    """
    own = donors.filter("ftotval IS NOT NULL").select(*CELL, "h_idnum", F.col("ftotval").alias("own_income"))
    cells = kept(people, "tested_people")
    whole = I.join_null_safe(cells, F.broadcast(chances_of_poverty(cells, donors, bandwidth)), (*CELL, "threshold"),
                             "left")
    left_out = (I.join_null_safe(cells.select(*CELL, "h_idnum", "a_lineno", "threshold"), own, (*CELL, "h_idnum"))
                .groupBy("year", "h_idnum", "a_lineno").agg(
                    F.count(F.lit(1)).alias("own_donors"), F.sum(_chance("own_income", bandwidth)).alias("own_chances")))
    tested = whole.join(left_out, ["year", "h_idnum", "a_lineno"], "left")
    others = F.col("donors") - F.coalesce("own_donors", F.lit(0))
    share = (F.col("chances") - F.coalesce("own_chances", F.lit(0.0))) / others
    # Rounding in the subtraction may leave the range of a chance.
    p = F.when(others > 0, F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))
    x = C.poverty_flag(F.col("ftotval"), F.col("threshold")).cast("int")
    rows = tested.withColumns({"p": p, "x": x}).withColumn(
        "w", F.when(F.col("p").isNotNull() & F.col("x").isNotNull(), F.coalesce("weight", F.lit(0.0))))
    mean = lambda value: C.ratio(F.sum(F.col("w") * value), F.sum("w"))
    out = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("persons"), F.count("w").alias("tested"), mean(F.col("x")).alias("reported_rate"),
        mean(F.col("p")).alias("imputed_rate"), mean(F.abs(F.col("x") - F.col("p"))).alias("wrong_share"))
    return out.select("year", "persons", "tested", "reported_rate", "imputed_rate",
                      (F.col("imputed_rate") - F.col("reported_rate")).alias("gap"), "wrong_share")


def imputation_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well imputation tells the poor from others among annual supplement persons, whose income is known."""
    annual = A.annual_persons(spark, tables_dir)
    donors = IP.donors_with_cells(spark, tables_dir)
    weights = annual.select("year", D.annual_household_id(annual).alias("h_idnum"), "a_lineno",
                            F.col("a_fnlwgt").alias("weight"))
    factor = A.prices(spark, tables_dir).filter(F.col("month") == config.ANNUAL_PRICE_MONTH).select("year", "cpi")
    grid = A.grid(spark, tables_dir).withColumnsRenamed({"idoutotal": "nppl", "idouchildtotal": "nkid"})
    people = (donors.join(weights, ["year", "h_idnum", "a_lineno"])
              .join(F.broadcast(grid), ["nppl", "nkid"], "left").join(F.broadcast(factor), "year", "left")
              .withColumn("threshold", F.col("outhresh") * F.col("cpi")))
    return imputation_backtest(people, donors)
