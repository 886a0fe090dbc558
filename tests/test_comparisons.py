"""Expected rates, backtest, reported incomes, reweightings and lags against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import data_dir, duck
from surveyspark.operators import impute as I
from surveyspark.plans import comparisons, expectation
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M

CELL = ["year", *I.CELL]


def chance(threshold, incomes):
    return np.mean([0.5 * (1 + math.erf((threshold - i) / 500 / math.sqrt(2))) for i in incomes])


def cells(frame):
    return [tuple(None if pd.isna(v) else v for v in row) for row in frame[CELL].itertuples(index=False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expected_rate_is_the_mean_chance(spark, scale):
    people = IP.recipients(spark, data_dir(scale)).select(*CELL, "month", "threshold", "weight_fn").toPandas()
    donors = IP.donors_with_cells(spark, data_dir(scale)).select(*CELL, "ftotval").toPandas()
    incomes = {}
    for cell, income in zip(cells(donors), donors.ftotval):
        if not pd.isna(income):
            incomes.setdefault(cell, []).append(income)
    people["p"] = [chance(t, incomes[c]) if c in incomes and not pd.isna(t) else np.nan
                   for c, t in zip(cells(people), people.threshold)]
    got = {(r.year, r.month): r for r in expectation.expected_income_poverty_job(spark, data_dir(scale)).collect()}
    months = people.groupby(["year", "month"])
    assert got.keys() == {k for k, _ in months}
    for key, rows in months:
        known = rows.dropna(subset="p")
        w, p = known.weight_fn, known.p
        assert (got[key].persons, got[key].imputed) == (len(rows), len(known))
        if w.sum():
            assert got[key].rate == pytest.approx((w * p).sum() / w.sum(), abs=1e-6)
            assert got[key].draw_sd == pytest.approx(math.sqrt((w**2 * p * (1 - p)).sum()) / w.sum(), abs=1e-5)
        else:
            assert got[key].rate is None and got[key].draw_sd is None


def test_replicates_scatter_around_the_expected_rate(spark):
    # Each monthly mean of ten replicates lies within six of its standard errors, where all donors have an income.
    tables = data_dir("sf0.01")
    drawn = IP.monthly_income_poverty_job(spark, tables).groupBy("year", "month").agg(F.avg("rate").alias("mean"))
    both = expectation.expected_income_poverty_job(spark, tables).join(drawn, ["year", "month"]).toPandas()
    off = (both["mean"] - both.rate).abs() / (both.draw_sd / math.sqrt(10) + 0.004)
    assert len(both) == 210 and (off < 6).mean() > 0.95 and abs((both["mean"] - both.rate).mean()) < 0.005


def test_backtest_leaves_out_the_own_household(spark):
    # Households made up for the test: h1 has two members in the cell, h2 and h3 one each; h4 is alone in its cell.
    rows = [("h1", 1, 0.0, 1, 10.0), ("h1", 2, 9000.0, 1, 10.0), ("h2", 1, 20000.0, 1, 5.0), ("h3", 1, None, 1, 5.0),
            ("h4", 1, 100.0, 2, 7.0)]
    donors = spark.createDataFrame([(2006, True, b, 3, None, h, a, x, w, 10000.0) for h, a, x, b, w in rows],
                                   "year int, primary boolean, bracket int, size_cell int, kids_cell int, h_idnum string, "
                                   "a_lineno int, ftotval double, weight double, threshold double")
    got = expectation.imputation_backtest(donors, donors.drop("threshold", "weight")).first()
    near = chance(10000.0, [0.0, 9000.0])
    p = {"h1": 0.0, "h2": near}
    imputed = (20 * p["h1"] + 5 * p["h2"]) / 25
    assert (got.persons, got.tested) == (5, 3)
    assert got.reported_rate == pytest.approx(20 / 25) and got.imputed_rate == pytest.approx(imputed, abs=1e-6)
    assert got.wrong_share == pytest.approx((20 * 1 + 5 * near) / 25, abs=1e-6) and got.gap == pytest.approx(
        imputed - 0.8, abs=1e-6)


def test_only_unambiguous_matches_are_linked(spark):
    # Made up for the test: two people match one record, one person matches two, one record has no income.
    people = spark.createDataFrame([(2006, "a", 1, "x"), (2006, "a", 1, "y"), (2006, "b", 1, "x"), (2006, "c", 1, "x"),
                                    (2006, "c", 2, "x"), (2006, None, 1, "x"), (2006, "d", 1, "x")],
                                   "year int, hrhhid string, pulineno int, who string")
    donors = spark.createDataFrame([(2006, "a", 1, 1.0), (2006, "b", 1, 2.0), (2006, "b", 1, 3.0), (2006, "c", 1, 4.0),
                                    (2006, "c", 2, None), (2005, "d", 1, 5.0)],
                                   "year int, h_idnum string, a_lineno int, ftotval double")
    found = comparisons.link_mutually(people, donors).collect()
    assert len(found) == 7
    assert {(r.hrhhid, r.pulineno): r.reported for r in found if r.reported is not None} == {("c", 1): 4.0}


def test_march_rates_by_hand(spark):
    rows = [(2006, i, w, 100.0, reported, drawn) for i in (1, 2) for w, reported, drawn in
            [(1.0, 50.0, 150.0), (1.0, 150.0, 50.0 * i), (2.0, None, 50.0 * i), (4.0, None, None)]]
    people = spark.createDataFrame(rows, "year int, replicate int, weight_fn double, threshold double, reported double, "
                                         "fincome double")
    got = comparisons.march_reported_poverty(people).first()
    assert tuple(got)[:4] == (2006, 4, 2, 0.5)
    assert got.imputed_rate == pytest.approx(0.25) and got.march_rate == pytest.approx((3 / 4 + 1 / 4) / 2)


def test_monthly_beside_annual(spark):
    annual = spark.createDataFrame([(2004, 0.1), (2005, None), (2009, 0.3)], "income_year int, rate double")
    monthly = spark.createDataFrame([(2005, 1, 0.2), (2005, 1, 0.4), (2005, 2, 0.5), (2005, 3, None), (2006, 1, 0.2),
                                     (2008, 1, None)], "year int, month int, rate double")
    got = {r.income_year: tuple(r)[1:] for r in comparisons.compare_monthly_to_annual(annual, monthly).collect()}
    assert got == {2004: (0.1, pytest.approx(0.4), 2, pytest.approx(0.3)), 2005: (None, 0.2, 1, None),
                   2007: (None, None, 0, None), 2009: (0.3, None, 0, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reweighted_children(spark, scale):
    tables = data_dir(scale)
    kids = M.unit_persons(spark, tables, keep=("qstnum", "occurnum")).filter("peage < 18 AND bracket > 0").select(
        "year", "month", "src_qstnum", "src_occurnum", "weight_fn", "nw").toPandas()
    first = duck("SELECT year, hrmonth, qstnum, occurnum, any_value(nwsswgt) w FROM revised_weights GROUP BY ALL "
                 "HAVING count(*) = 1".replace("GROUP BY ALL", "GROUP BY year, hrmonth, qstnum, occurnum"), tables)
    weights = {tuple(r[:4]): r[4] for r in first.itertuples(index=False)}
    weights |= {(2007, 12, r.qstnum, r.occurnum): r.decwgt
                for r in duck("SELECT * FROM december_weights", tables).itertuples()}
    got = {(r.year, r.month): r for r in comparisons.reweighted_child_series_job(spark, tables).collect()}
    delivered = {(r.year, r.month): r.rate for r in M.children_nonworking_rate_job(spark, tables).collect()}
    assert got.keys() == delivered.keys()
    for key, rows in kids.groupby(["year", "month"]):
        rows = rows[rows.nw.notna()]
        revised = key[0] in (2000, 2001, 2002) and key != (2000, 3) or key == (2007, 12)
        new = [weights.get((*key, r.src_qstnum, r.src_occurnum)) for r in rows.itertuples()]
        new = [None if w is None or pd.isna(w) else w for w in new]
        w = np.array([x or 0.0 for x in new]) if revised else rows.weight_fn.to_numpy()
        want = (w * rows.nw.to_numpy(bool)).sum() / w.sum() if w.sum() else None
        assert (got[key].children, got[key].unrevised) == (len(rows), new.count(None) if revised else 0)
        assert got[key].revised_rate == (None if want is None else pytest.approx(want))
        assert got[key].delivered_rate == (None if delivered[key] is None else pytest.approx(delivered[key]))


def test_lags_shift_donors_and_thresholds(spark):
    tables = data_dir("sf0.001")
    usual = {(r.year, r.month): r.mean for r in IP.monthly_income_poverty_job(spark, tables).groupBy("year", "month")
             .agg(F.avg("rate").alias("mean")).collect()}
    plain = comparisons.lagged_poverty(spark, tables, 0).collect()
    assert {(r.year, r.month): r.rate for r in plain} == pytest.approx(usual, nan_ok=True)
    people = comparisons.lagged_recipients(spark, tables, 1)
    seen = {(r.survey_year, r.month): r.year for r in people.select("survey_year", "month", "year").distinct().collect()}
    assert (2000, 1) not in seen and seen[2005, 1] == 2004 and seen[2005, 2] == 2005 and seen[2005, 12] == 2005
    thresholds = {tuple(r)[:4]: r.threshold for r in IP.thresholds_by_month(spark, tables).collect()}
    for r in people.filter("month IN (1, 12) AND threshold IS NOT NULL").limit(200).collect():
        before = (r.survey_year - 1, 12) if r.month == 1 else (r.survey_year, r.month - 1)
        assert r.threshold == thresholds[*before, r.size_code, r.children]


def test_lags_with_the_same_donor_year_share_a_draw(spark, monkeypatch):
    tables, drawn = data_dir("sf0.001"), []
    draw = IP.imputed_replicates
    monkeypatch.setattr(IP, "imputed_replicates", lambda *a, **k: drawn.append(k["people"]) or draw(*a, **k))
    both = {(r.year, r.month, r.lag, r.donor_year): (r.rate, r.sd)
            for r in comparisons.lagged_poverty_series_job(spark, tables, (0, 1)).collect()}
    assert len(drawn) == 1
    twice = drawn[0].groupBy("survey_year", "month").agg(F.count_distinct("year").alias("n")).filter("n > 1").collect()
    assert twice and {r.month for r in twice} == {1}
    for lag in (0, 1):
        alone = {(r.year, r.month, r.lag, r.donor_year): (r.rate, r.sd)
                 for r in comparisons.lagged_poverty(spark, tables, lag).collect()}
        assert alone.keys() == {k for k in both if k[2] == lag}
        for key, want in alone.items():
            assert both[key] == pytest.approx(want, nan_ok=True) or both[key] == want


def test_lags_read_people_once(spark):
    tables = data_dir("sf0.001")
    people = comparisons.lagged_recipients(spark, tables, 0, 1).select("year", "survey_year", "month", "weight_fn")
    plan = people._jdf.queryExecution().optimizedPlan().toString()
    assert sum("hryear4" in line for line in plan.splitlines() if "Relation [" in line) == 1
    seen = {tuple(r) for r in people.select("survey_year", "month", "year").distinct().collect()}
    assert {y for s, m, y in seen if (s, m) == (2000, 1)} == {2000}  # nothing was surveyed in December 1999
    assert {y for s, m, y in seen if (s, m) == (2005, 1)} == {2004, 2005}
    assert {y for s, m, y in seen if (s, m) == (2005, 12)} == {2005}
