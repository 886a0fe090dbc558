"""Series operators on hand-built monthly series with a gap and a missing rate."""

from __future__ import annotations

import math

from surveyspark.plans import series


def _series(spark, months, missing=(), null_rate=()):
    rows = []
    for k in range(months):
        if k in missing:
            continue
        year, month = 2000 + k // 12, k % 12 + 1
        rate = None if k in null_rate else 0.1 + 0.01 * (k % 12) + 0.001 * k
        rows.append((year, month, rate))
    return spark.createDataFrame(rows, "year int, month int, rate double")


def test_moving_average_needs_twelve_present_months(spark):
    df = _series(spark, 36, missing={18}, null_rate={30})
    got = {(r["year"], r["month"]): r["avg12"] for r in series.rolling_mean(df).collect()}
    rates = {(r["year"], r["month"]): r["rate"] for r in df.collect()}
    for (year, month), value in got.items():
        k = (year - 2000) * 12 + month - 1
        window = [(2000 + j // 12, j % 12 + 1) for j in range(k - 5, k + 7)]
        complete = all(w in rates and rates[w] is not None for w in window)
        if complete:
            assert math.isclose(value, sum(rates[w] for w in window) / 12, rel_tol=1e-12)
        else:
            assert value is None
    assert (2001, 7) not in got and got[(2001, 8)] is None and got[(2000, 6)] is not None


def test_decomposition_trend_seasonal_and_adjusted(spark):
    df = _series(spark, 48)
    out = {(r["year"], r["month"]): r for r in series.decompose(df).collect()}
    rates = {(r["year"], r["month"]): r["rate"] for r in df.collect()}
    def key(j):
        return 2000 + j // 12, j % 12 + 1
    k = 20
    want = (0.5 * rates[key(k - 6)] + sum(rates[key(j)] for j in range(k - 5, k + 6)) + 0.5 * rates[key(k + 6)]) / 12
    assert math.isclose(out[key(k)]["trend"], want, rel_tol=1e-12)
    assert out[key(0)]["trend"] is None and out[key(47)]["trend"] is None
    seasonal = {m: out[(2001, m)]["seasonal"] for m in range(1, 13)}
    assert abs(sum(seasonal.values())) < 1e-12
    assert all(math.isclose(out[(y, m)]["seasonal"], seasonal[m], abs_tol=1e-15) for y in range(2000, 2004)
               for m in range(1, 13))
    r = out[(2002, 3)]
    assert math.isclose(r["adjusted"], r["rate"] - r["seasonal"], rel_tol=1e-12)
    short = {(r["year"], r["month"]): r for r in series.decompose(_series(spark, 24, missing={6})).collect()}
    assert short[(2001, 3)]["trend"] is not None and short[(2000, 10)]["trend"] is None
    assert all(row["seasonal"] is None and row["adjusted"] is None for row in short.values())


def test_annual_overlay_steps_and_extends_past_the_ends(spark):
    from surveyspark.plans.annual import overlay_annual
    monthly = spark.createDataFrame([(y, m, 0.05) for y in (1998, 2001, 2003, 2006) for m in (1, 12)],
                                    "year int, month int, rate_m double")
    annual = spark.createDataFrame([(2000, 0.11), (2002, 0.13), (2004, None), (2005, 0.15)],
                                   "income_year int, rate double")
    got = {(r["year"], r["month"]): (r["annual_year"], r["annual_rate"]) for r in
           overlay_annual(monthly, annual).collect()}
    assert got[(1998, 1)] == (2000, 0.11) and got[(1998, 12)] == (2000, 0.11)
    assert got[(2001, 12)] == (2000, 0.11)
    assert got[(2003, 1)] == (2002, 0.13)
    assert got[(2006, 12)] == (2005, 0.15)


def test_latest_value_rounds_half_to_even_and_skips_missing_means(spark):
    summary = spark.createDataFrame(
        [("2005-01-01", "a", 0.1245, 0.01, 2), ("2005-02-01", "a", None, None, 0), ("2004-12-01", "b", 0.1235, None, 1)],
        "period string, measure string, mean double, sd double, n bigint")
    from pyspark.sql import functions as F
    summary = summary.withColumn("period", F.to_date("period"))
    got = {r["measure"]: (str(r["period"]), r["value"], r["sd"]) for r in series.latest(summary).collect()}
    assert got == {"a": ("2005-01-01", 0.124, 0.01), "b": ("2004-12-01", 0.124, None)}
    band = {r["measure"]: (r["lower"], r["upper"]) for r in series.uncertainty_band(summary.filter("n > 0")).collect()}
    assert band["b"] == (None, None) and math.isclose(band["a"][0], 0.1045) and math.isclose(band["a"][1], 0.1445)
