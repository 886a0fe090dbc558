"""One survey month worked out by hand: units, non-working status, the three measures and their breakdowns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from surveyspark.operators import impute
from surveyspark.operators import thresholds as T
from surveyspark.plans import breakdowns
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M

FIELDS = ("hrhhid", "pulineno", "hrhtype", "hufaminc", "prfamtyp", "prfamnum", "perrp", "peage", "pemlr", "penlfact",
          "prwntjob", "peio1cow", "prernwa", "pwsswgt", "pworwgt")
PERSONS = [
    ("A", 1, 1, 5, 1, 1, 1, 40, 1, -1, 2, 4, 200.0, 100.0, 400.0),
    ("A", 2, 1, 5, 3, 2, 4, 20, 4, -1, 2, -1, None, 100.0, 400.0),
    ("A", 3, 1, 5, 3, 2, 5, 2, -1, -1, -1, -1, None, 100.0, 0.0),
    ("A", 4, 1, 5, 5, 0, 12, 30, 1, -1, 2, 6, 100.0, 100.0, 400.0),
    ("B", 1, 6, 3, 2, 0, 2, 70, 5, -1, 2, -1, None, 200.0, 800.0),
    ("C", 1, 4, 2, 1, 1, 1, 30, 7, 6, 2, -1, None, 150.0, 0.0),
    ("C", 2, 4, 2, 1, 1, 4, 5, -1, -1, -1, -1, None, 150.0, 0.0),
    ("D", 1, 9, 1, 2, 0, 2, 50, 1, -1, 2, 4, 10.0, 999.0, 999.0),
    ("E", 1, 7, 9, 2, 0, 2, 45, 1, -1, 2, 6, 900.0, 50.0, 200.0),
]
# Per person: the unit's threshold, the donor's family income and self-employment income.
DRAWN = {("A", 4): (8667.0, 8000.0, 4000.0), "A": (13410.0, 14000.0, None), "B": (7990.0, 7990.0, None),
         "C": (11483.0, 6000.0, None), "E": (8667.0, None, None)}


def raw_rows(spark, people=PERSONS, month=3, loaded=dt.datetime(2006, 4, 1)):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/cps_persons.parquet").schema
    common = {"hryear4": 2006, "hrmonth": month, "hrhhid2": "1", "hrsersuf": "-1", "hrmis": 4, "gestfips": 6,
              "loaded_at": loaded}
    rows = [common | dict(zip(FIELDS, p)) for p in people]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


@pytest.fixture(scope="module")
def people(spark):
    persons = M.unit_persons(spark, "", keep=("hrhhid2", "hrsersuf", "gestfips"), merged=raw_rows(spark))
    drawn = [(h, p[1], *DRAWN.get((h, p[1]), DRAWN[h])) for p in PERSONS if (h := p[0]) != "D"]
    values = spark.createDataFrame(drawn, "h string, p int, threshold double, fincome double, selfemp double")
    return (persons.join(values, (F.substring("hrhhid", 1, 1) == F.col("h")) & (F.col("pulineno") == F.col("p")))
            .withColumn("replicate", F.lit(1)).drop("h", "p").cache())


def test_units(people):
    got = {(r.hrhhid[0], r.pulineno): (r.size_code, r.children, r.nw) for r in people.collect()}
    family, family_c = (5, 1, False), (3, 1, True)
    assert got == {("A", 1): family, ("A", 2): family, ("A", 3): family, ("A", 4): (1, 0, False),
                   ("B", 1): (2, 0, None), ("C", 1): family_c, ("C", 2): family_c, ("E", 1): (1, 0, False)}


def test_measures(people):
    want = (pytest.approx(400 / 900), pytest.approx(1800 / 2200), pytest.approx(150 / 250))
    whole = IP.replicate_measures(people).first()
    assert (whole.persons, whole.income_poverty, whole.earnings_poverty, whole.child_nonwork) == (8, *want)
    # Two members of one family in different states: its earnings stay whole.
    split = people.withColumn("state", F.when(F.col("pulineno") == 2, 2).otherwise(1))
    rows = {r.state: r for r in IP.replicate_measures(split, ("state",)).collect()}
    assert rows[1].income_poverty == pytest.approx(250 / 650) and rows[2].income_poverty == pytest.approx(150 / 250)
    assert rows[1].earnings_poverty == pytest.approx(1400 / 1800) and rows[2].earnings_poverty == 1


def test_child_rate_sampling_error(people):
    # Households A (weight 100, works) and C (150, doesn't): r = 0.6, deviations -60 and 60.
    r = breakdowns.child_rate_sampling_error(people).first()
    se = (2 * (60**2 + 60**2)) ** 0.5 / 250
    assert (r.households, r.rate, r.se, r.lower) == (2, pytest.approx(0.6), pytest.approx(se), pytest.approx(0.6 - 2 * se))


def test_missing_prices_always_fail(spark):
    grid = spark.createDataFrame([(1999, 1, 0, 100.0)], "t int, idoutotal int, idouchildtotal int, outhresh double")
    months = spark.createDataFrame([(2001, 3), (2030, 1)], "year int, month int")
    prices = spark.createDataFrame([(2000, 3, 1.1)], "year int, month int, cpi double")
    with pytest.raises(Exception, match="no price index for 2029-1"):
        T.monthly_thresholds(months, grid, prices).count()
    with pytest.raises(ValueError, match="price index is empty"):
        T.monthly_thresholds(months, grid, prices.limit(0))


def test_both_ways_of_drawing_give_the_same_donors(spark, monkeypatch):
    monkeypatch.setattr(impute, "BUCKET_DONORS", 7)
    cell = "year int, primary boolean, bracket int, size_cell int, kids_cell int"
    donors = spark.createDataFrame([(2006, True, i % 3, 5, None, f"h{i}", 1, float(i)) for i in range(200)],
                                   f"{cell}, h_idnum string, a_lineno int, ftotval double")
    recipients = spark.createDataFrame([(2006, True, i % 4, 5, None, i, i % 2 == 0) for i in range(500)],
                                       f"{cell}, id int, draws boolean")
    both = [sorted(map(tuple, impute.hot_deck(recipients, donors, ["ftotval"], 1, "test", ("id",), broadcast_rows=n,
                                              eligible=F.col("draws")).select("id", "donor_ftotval").collect()))
            for n in (None, 1_000_000)]
    assert both[0] == both[1] and len(both[0]) == 500
    assert all((v is None) == (i % 2 == 1 or i % 4 == 3) and (v is None or v % 3 == i % 4) for i, v in both[0])
