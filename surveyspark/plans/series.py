"""Result series: replicate summaries, bands, latest values, smoothing, trend and export.

Series tables are small (one row per month and measure), but every operator
here is written per series (partitioned by ``measure`` or a ``by`` list), so a
table of many series, for example one per state, is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import measures
from surveyspark.plans import annual as A
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M
from surveyspark.session import work_dir

MEASURES = ("income_poverty", "earnings_poverty", "child_nonwork")


def month_counter(year: str = "year", month: str = "month"):
    """Months since January 2000."""
    return (F.col(year) - 2000) * 12 + F.col(month) - 1


def summarize_replicates(rates: DataFrame, by=("measure",)) -> DataFrame:
    """Mean, sample standard deviation and count of non-NULL replicate rates per period.

    The spread is NULL for a single replicate. Periods whose replicates are all
    NULL have no row.
    """
    valid = rates.filter(F.col("rate").isNotNull())
    period = F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("period")
    return (valid.groupBy(period, *by)
            .agg(F.avg("rate").alias("mean"), F.stddev_samp("rate").alias("sd"),
                 F.count("rate").alias("n"))
            .withColumn("sd", F.when(F.col("n") > 1, F.col("sd"))))


def uncertainty_band(summary: DataFrame, k: float = 2.0) -> DataFrame:
    """``mean`` -/+ k standard deviations; no band where the spread is missing."""
    return summary.withColumns({"lower": F.col("mean") - k * F.col("sd"),
                                "upper": F.col("mean") + k * F.col("sd")})


def latest(summary: DataFrame, by=("measure",), digits: int = 3) -> DataFrame:
    """Most recent non-NULL mean of each series, rounded half to even."""
    pick = F.max_by(F.struct("period", "mean", "sd"), F.col("period"))
    out = summary.filter(F.col("mean").isNotNull()).groupBy(*by).agg(pick.alias("_last"))
    return out.select(*by, F.col("_last.period").alias("period"),
                      F.bround(F.col("_last.mean"), digits).alias("value"), F.col("_last.sd").alias("sd"))


def rolling_mean(series: DataFrame, by=(), width: int = 12, value: str = "rate") -> DataFrame:
    """Centred moving average over ``width`` months, NULL unless the window is complete.

    For width 12 the window is months k-5..k+6. The frame is a range over the
    month counter, so a missing month leaves a gap rather than pulling in a
    farther month.
    """
    k = month_counter()
    part = list(by) if by else [F.lit("series")]
    w = Window.partitionBy(*part).orderBy(k).rangeBetween(-((width - 1) // 2), width // 2)
    return series.withColumn("avg12", F.when(F.count(value).over(w) == width, F.avg(value).over(w)))


def decompose(series: DataFrame, by=(), period: int = 12, value: str = "rate") -> DataFrame:
    """Classical decomposition: centred 2x12 trend, calendar-month seasonal part, adjusted value.

    The trend needs all 13 months around t. The seasonal part of calendar
    month c is the mean of value - trend over months c, centred to sum to zero
    over the twelve; it is NULL if any calendar month has no estimate.
    """
    k = month_counter()
    part = list(by) if by else [F.lit("series")]
    half = period // 2
    ordered = Window.partitionBy(*part).orderBy(k)
    full = ordered.rangeBetween(-half, half)
    total = F.sum(value).over(full)
    ends = (F.first(value).over(ordered.rangeBetween(-half, -half))
            + F.first(value).over(ordered.rangeBetween(half, half)))
    trend = F.when(F.count(value).over(full) == 2 * half + 1, (total - 0.5 * ends) / period)
    with_trend = series.withColumn("trend", trend)
    by_cols = list(by)
    seasonal = (with_trend.filter(F.col("trend").isNotNull())
                .groupBy(*by_cols, "month").agg(F.avg(F.col(value) - F.col("trend")).alias("_s")))
    per_series = Window.partitionBy(*(by_cols or [F.lit("series")]))
    seasonal = seasonal.withColumns({
        "_mean_s": F.avg("_s").over(per_series),
        "_months": F.count("_s").over(per_series),
    }).select(*by_cols, "month", F.when(F.col("_months") == period, F.col("_s") - F.col("_mean_s"))
              .alias("seasonal"))
    out = with_trend.join(F.broadcast(seasonal), [*by_cols, "month"], "left")
    return out.withColumn("adjusted", F.col(value) - F.col("seasonal"))


TREND_REACH = 6  # months on either side of a month that its trend is taken from


def _trend_weight(k):
    """Henderson's weight of the month ``k`` months away, before scaling to a sum of 1."""
    return (49 - k * k) * (64 - k * k) * (81 - k * k) * (176 - 11 * k * k)


def smooth_trend(series: DataFrame, by=(), value: str = "adjusted") -> DataFrame:
    """Add ``trend`` for every month, up to the first and the last: a 13-month Henderson average.

    Months of the window without a value, such as those after the last, are
    taken from the straight line through the others, so a straight line comes
    back unchanged. The trend is NULL with fewer than two values in the window.
    """
    k = month_counter()
    point = F.when(F.col(value).isNotNull(), F.struct(k.cast("double").alias("k"), F.col(value).alias("v")))
    window = Window.partitionBy(*(by or [F.lit("series")])).orderBy(k).rangeBetween(-TREND_REACH, TREND_REACH)
    scale = sum(_trend_weight(i) for i in range(-TREND_REACH, TREND_REACH + 1))
    points = F.transform("_points", lambda p: F.struct(
        (p.k - k).alias("k"), p.v.alias("v"), (_trend_weight(p.k - k) / scale).alias("h")))
    total = lambda f: F.aggregate("_points", F.lit(0.0), lambda acc, p: acc + f(p))
    n, sk, sv, skk, skv = (total(f) for f in (lambda p: F.lit(1.0), lambda p: p.k, lambda p: p.v, lambda p: p.k * p.k,
                                              lambda p: p.k * p.v))
    slope = C.ratio(n * skv - sk * sv, n * skk - sk * sk)
    level = C.ratio(sv - slope * sk, n)
    # The weights add up to 1 and are even, so what the present months lack of both is left to the line.
    trend = total(lambda p: p.h * p.v) + (1 - total(lambda p: p.h)) * level - total(lambda p: p.h * p.k) * slope
    return (series.withColumn("_points", F.collect_list(point).over(window)).withColumn("_points", points)
            .withColumn("trend", trend).drop("_points"))


def seasonally_adjusted(series: DataFrame, by=("measure",), value: str = "value") -> DataFrame:
    """Add the seasonal part (0 where the series is too short for one), the adjusted value and a trend for every month."""
    parts = decompose(series, by, value=value).withColumn("seasonal", F.coalesce("seasonal", F.lit(0.0)))
    return smooth_trend(parts.withColumn("adjusted", F.col(value) - F.col("seasonal")), by)


def wide_series(summary: DataFrame, names=MEASURES) -> DataFrame:
    """One row per period with ``<measure>_mean`` and ``<measure>_sd`` columns."""
    pivoted = summary.groupBy("period").pivot("measure", list(names)).agg(
        F.first("mean").alias("mean"), F.first("sd").alias("sd"))
    cols = [F.col("period").alias("date")]
    for n in names:
        cols += [F.col(f"{n}_mean").cast("double"), F.col(f"{n}_sd").cast("double")]
    return pivoted.select(*cols)


def export_series(summary: DataFrame, path: str, names=MEASURES, sep: str = "\t") -> None:
    """Write the wide series as one delimited text file with header, in date order; NULL as NA.

    The wide table has one row per period, so gathering it into one file
    touches a bounded number of rows.
    """
    (wide_series(summary, names).coalesce(1).orderBy("date").write.mode("overwrite")
     .option("header", True).option("sep", sep).option("nullValue", "NA").option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_series(spark: SparkSession, path: str, names=MEASURES, sep: str = "\t") -> DataFrame:
    fields = [StructField("date", DateType())]
    for n in names:
        fields += [StructField(f"{n}_mean", DoubleType()), StructField(f"{n}_sd", DoubleType())]
    return (spark.read.schema(StructType(fields)).option("header", True).option("sep", sep)
            .option("nullValue", "NA").option("dateFormat", "yyyy-MM-dd").csv(path))


def long_series(wide: DataFrame, names=MEASURES) -> DataFrame:
    """Back from the wide file layout to (period, measure, mean, sd)."""
    stacked = ", ".join(f"'{n}', `{n}_mean`, `{n}_sd`" for n in names)
    return wide.selectExpr("date as period", f"stack({len(names)}, {stacked}) as (measure, mean, sd)")


# ---------------------------------------------------------------- jobs

def monthly_series(spark: SparkSession, tables_dir: str, est: config.Estimation = config.Estimation(),
                   merged: DataFrame | None = None) -> DataFrame:
    """Replicate rates of the three measures in long form (year, month, measure, replicate, rate).

    The child measure uses no imputation, so its value is the same in every
    replicate and its spread is zero.
    """
    rates = IP.measure_rows(IP.measures_of(IP.series_sums(spark, tables_dir, est, merged)))
    return rates.select("year", "month", "measure", "replicate", "rate")


def monthly_poverty_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread over ten replicates of the three monthly measures."""
    return summarize_replicates(monthly_series(spark, tables_dir))


def _stand_in_replicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rates of the four rotation-group pairs (r, r + 4), as four replicates, in one pass."""
    persons = M.unit_persons(spark, tables_dir, rotation_pairs=True)
    rate = measures.children_in_nonworking_families(persons, by=("year", "month", "rotation_pair"))
    return rate.select("year", "month", F.lit("child_nonwork").alias("measure"),
                       F.col("rotation_pair").alias("replicate"), "rate")


def summarize_replicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_replicates(_stand_in_replicates(spark, tables_dir))


def uncertainty_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    band = uncertainty_band(summarize_replicates_job(spark, tables_dir))
    return band.select("period", "measure", "mean", "sd", "lower", "upper")


def latest_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest(summarize_replicates_job(spark, tables_dir))


def export_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stand-in summary as a tab-separated file and return it as read back."""
    path = work_dir(spark, "series_export")
    export_series(summarize_replicates_job(spark, tables_dir), path, names=("child_nonwork",))
    return read_series(spark, path, names=("child_nonwork",))


def rolling_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = M.children_nonworking_rate_job(spark, tables_dir).select("year", "month", "rate")
    return rolling_mean(rates).select("year", "month", "rate", "avg12")


def decompose_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = M.children_nonworking_rate_job(spark, tables_dir).select("year", "month", "rate")
    return decompose(rates).select("year", "month", "rate", "trend", "seasonal", "adjusted")


def overlay_annual_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = M.children_nonworking_rate_job(spark, tables_dir).select(
        "year", "month", F.col("rate").alias("rate_m"))
    return A.overlay_annual(monthly, A.annual_poverty_rate_job(spark, tables_dir))


def seasonally_adjusted_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three monthly measures without their seasonal part, and a trend that reaches the latest month."""
    sums = IP.series_sums(spark, tables_dir)
    wide = IP.measures_of(sums, ("year", "month", "replicate", "kids")).groupBy("year", "month").agg(
        *[F.avg(m).alias(m) for m in MEASURES[:2]], F.max("child_nonwork").alias("child_nonwork"),
        F.max("kids").alias("kids"))
    values = wide.unpivot(["year", "month", "kids"], list(MEASURES), "measure", "value").filter(
        (F.col("measure") != "child_nonwork") | (F.col("kids") > 0))
    return seasonally_adjusted(values).select("measure", "year", "month", "value", "seasonal", "adjusted", "trend")
