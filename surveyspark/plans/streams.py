"""Cleaning the monthly table in parts, so that a stopped job goes on where it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark.operators import cleaning, deliveries
from surveyspark.plans import monthly as M
from surveyspark.session import work_dir
from surveyspark.sources.tables import write_periods
from surveyspark.streaming.upsert import path_exists


# ---------------------------------------------------------------- resumable cleaning

class Stopped(RuntimeError):
    """Raised to stop a resumable job part-way (as a crash would)."""


def resumable_clean(spark: SparkSession, persons: DataFrame, store: str, stop_after: int | None = None,
                    years_per_job: int = 8) -> None:
    """Clean and store the monthly table a few survey years at a time, resuming after a stop.

    A job reads the input once for all of its years. Their months replace their
    partitions with dynamic partition overwrite, then the years are recorded in
    ``<store>/_progress``. A rerun skips recorded years; years written but not
    recorded are rewritten, which gives the same files. The list of years is a
    calendar, bounded by time. ``stop_after`` ends the run with an error after
    that many jobs.
    """
    progress = f"{store}/_progress"
    done = set()
    if path_exists(spark, progress):
        done = {r["year"] for r in spark.read.parquet(progress).select("year").distinct().collect()}
    years = sorted({r["hryear4"] for r in persons.select("hryear4").distinct().collect()} - done)
    for job, first in enumerate(range(0, len(years), years_per_job)):
        if job == stop_after:
            raise Stopped(f"stopped before survey year {years[first]}")
        part = years[first:first + years_per_job]
        chunk = persons.filter(F.col("hryear4").isin(part))
        write_periods(cleaning.clean_monthly(deliveries.merge_late_deliveries(chunk)), store)
        spark.createDataFrame([(year,) for year in part], "year int").write.mode("append").parquet(progress)


def restart_after_stop_job(spark: SparkSession, tables_dir: str, stop_after: int = 1) -> DataFrame:
    """Run the resumable cleaning, stop it after its first years, run it again, and return the table."""
    persons = M.monthly_persons(spark, tables_dir)
    store = f"{work_dir(spark, 'resumable_clean')}/clean"
    try:
        resumable_clean(spark, persons, store, stop_after=stop_after)
    except Stopped:
        pass
    resumable_clean(spark, persons, store)
    schema = cleaning.clean_monthly(persons.limit(0)).schema
    return spark.read.schema(schema).parquet(store).select(*cleaning.CLEAN_COLUMNS)
