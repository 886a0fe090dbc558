"""Period-partitioned storage, the resumable cleaning and the series export."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from surveyspark.plans import series, streams
from surveyspark.sources.tables import read_periods, write_periods


def _rows(spark, values):
    return spark.createDataFrame(values, "year int, month int, v double")


def test_rewriting_a_period_replaces_only_that_period(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="periods-"), "t")
    first = _rows(spark, [(2004, 4, 1.0), (2004, 5, 2.0), (2004, 5, 2.0), (2010, 12, 3.0), (2011, 1, 4.0)])
    write_periods(first, path)
    write_periods(first, path)
    schema = first.schema
    assert sorted(map(tuple, read_periods(spark, path, schema).collect())) == sorted(map(tuple, first.collect()))
    write_periods(_rows(spark, [(2004, 5, 9.0)]), path)
    got = sorted(map(tuple, read_periods(spark, path, schema).collect()))
    assert got == [(2004, 4, 1.0), (2004, 5, 9.0), (2010, 12, 3.0), (2011, 1, 4.0)]
    ranged = read_periods(spark, path, schema, start=(2004, 5), end=(2010, 12))
    assert sorted(map(tuple, ranged.collect())) == [(2004, 5, 9.0), (2010, 12, 3.0)]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_resumed_cleaning_equals_one_run(spark):
    tables = data_dir("sf0.001")
    persons = spark.read.parquet(f"{tables}/cps_persons.parquet")
    store = os.path.join(tempfile.mkdtemp(prefix="resume-"), "clean")
    try:
        streams.resumable_clean(spark, persons, store, stop_after=2, years_per_job=3)
    except streams.Stopped:
        pass
    partial = spark.read.parquet(store).select("year").distinct().count()
    assert 0 < partial < persons.select("hryear4").distinct().count()
    streams.resumable_clean(spark, persons, store)
    resumed = spark.read.parquet(store).drop("year", "month").toPandas()
    once = os.path.join(tempfile.mkdtemp(prefix="once-"), "clean")
    streams.resumable_clean(spark, persons, once)
    single = spark.read.parquet(once).drop("year", "month").toPandas()
    assert_same_rows(resumed, single)


def test_export_writes_na_for_missing_values(spark):
    summary = spark.createDataFrame(
        [("2005-01-01", "child_nonwork", 0.5, None, 1), ("2005-02-01", "child_nonwork", 0.25, 0.1, 4)],
        "period string, measure string, mean double, sd double, n bigint").withColumn("period", F.to_date("period"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "series")
    series.export_series(summary, path, names=("child_nonwork",))
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines() == ["date\tchild_nonwork_mean\tchild_nonwork_sd", "2005-01-01\t0.5\tNA",
                                 "2005-02-01\t0.25\t0.1"]


def test_exported_series_reads_back_to_the_summary(spark):
    summary = spark.createDataFrame(
        [("2005-01-01", "child_nonwork", 0.5, None), ("2005-02-01", "child_nonwork", 0.25, 0.125),
         ("2005-01-01", "income_poverty", 0.125, 0.0625)],
        "period string, measure string, mean double, sd double").withColumn("period", F.to_date("period"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "series")
    names = ("child_nonwork", "income_poverty")
    series.export_series(summary, path, names=names)
    back = series.long_series(series.read_series(spark, path, names=names), names=names)
    got = sorted((str(r["period"]), r["measure"], r["mean"], r["sd"]) for r in back.collect()
                 if r["mean"] is not None)
    assert got == sorted((str(r["period"]), r["measure"], r["mean"], r["sd"]) for r in summary.collect())
