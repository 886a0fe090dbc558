"""Monthly price factors from stored price-index responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark import config


def price_index(responses: DataFrame, base: float = config.PRICE_BASE) -> DataFrame:
    """One row per (year, month) with ``cpi`` = index value / ``base``.

    Responses overlap in time, so a month can appear several times; the value
    of the latest response wins (then the larger request id). Annual averages,
    unparsable values and failed responses are left out.
    """
    months = F.array(*[F.lit(m) for m in config.MONTH_NAMES])
    points = (responses.filter(F.col("Results").isNotNull())
              .select("request_id", "fetched_at", F.explode("Results.series").alias("series"))
              .select("request_id", "fetched_at", F.explode("series.data").alias("point"))
              .select("request_id", "fetched_at",
                      F.trim(F.col("point.year")).try_cast("int").alias("year"),
                      F.array_position(months, F.lower(F.trim(F.col("point.periodName")))).cast("int")
                      .alias("month"),
                      F.trim(F.col("point.value")).try_cast("double").alias("value")))
    valid = points.filter((F.col("month") > 0) & F.col("value").isNotNull() & F.col("year").isNotNull())
    latest = valid.groupBy("year", "month").agg(
        F.max_by("value", F.struct("fetched_at", "request_id")).alias("value"))
    return latest.select("year", "month", (F.col("value") / F.lit(base)).alias("cpi"))
