"""A refreshed series equals a rebuilt one, after late deliveries and after changed donors."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from surveyspark.plans import monthly, refresh, series


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two years of the tables, and a copy in which the second year's donors earn more."""
    source, folders = data_dir("sf0.001"), {}
    for name in ("now", "later"):
        folder = tmp_path_factory.mktemp(name)
        for table in ("cps_persons", "asec_persons", "threshold_grid", "price_responses"):
            rows = spark.read.parquet(f"{source}/{table}.parquet")
            if table == "cps_persons":
                rows = rows.filter("hryear4 BETWEEN 2006 AND 2007 AND hrmonth < 5")
            if table == "asec_persons" and name == "later":
                rows = rows.withColumn("ptotval", F.col("ptotval") + F.when(F.col("year") == 2007, 5000.0).otherwise(0.0))
            rows.write.parquet(f"{folder}/{table}.parquet")
        folders[name] = str(folder)
    return folders


def test_only_touched_slices_are_summed_again(spark, tables, tmp_path):
    now, later, store = tables["now"], tables["later"], os.path.join(tmp_path, "store")
    persons = monthly.monthly_persons(spark, now)
    homes = [r.hrhhid for r in persons.select("hrhhid").distinct().orderBy("hrhhid").limit(2).collect()]
    late = F.col("hrhhid").isin(homes)
    refresh.refresh_sums(spark, now, persons.filter(~late), store)
    # The household's delivery, and a second one in which everybody weighs more.
    again = persons.filter(late).withColumns({"pwsswgt": F.col("pwsswgt") * 3, "loaded_at": F.expr(
        "loaded_at + interval 900 days")})
    new = persons.filter(late).unionByName(again)
    touched = refresh.refresh_sums(spark, now, new, store).collect()
    assert 0 < len(touched) <= new.select("hryear4", "hrmonth", "hrhhid").distinct().count()
    whole = series.summarize_replicates(series.monthly_series(
        spark, now, merged=monthly.deliveries.merge_late_deliveries(persons.unionByName(again))))
    want = whole.select("period", "measure", "mean", "sd", "n").toPandas()
    assert_same_rows(refresh.stored_series(spark, store).toPandas(), want)
    # Repeating the refresh, as after a crash, changes nothing.
    refresh.refresh_sums(spark, now, new, store)
    assert_same_rows(refresh.stored_series(spark, store).toPandas(), want)

    changed = refresh.refresh_sums(spark, later, persons.limit(0), store).collect()
    assert {r.hryear4 for r in changed} == {2007} and len(changed) == 4 * refresh.SLICES
    whole = series.summarize_replicates(series.monthly_series(
        spark, later, merged=monthly.deliveries.merge_late_deliveries(persons.unionByName(again))))
    want = whole.select("period", "measure", "mean", "sd", "n").toPandas()
    assert_same_rows(refresh.stored_series(spark, store).toPandas(), want)


def test_refreshed_job_equals_the_series(spark, tables):
    assert_same_rows(refresh.refresh_monthly_series_job(spark, tables["now"], dt.datetime(2007, 3, 1)).toPandas(),
                     series.monthly_poverty_series_job(spark, tables["now"]).toPandas())
