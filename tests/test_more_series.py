"""Trend ends, margins of error, rotation groups, releases and flows against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from surveyspark.operators import deliveries, measures
from surveyspark.plans import breakdowns, releases, series
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M


def test_trend_reaches_both_ends(spark):
    rng = np.random.default_rng(3)
    values = [None if i in (0, 9, 10, 29) else float(v) for i, v in enumerate(rng.random(30))]
    rows = [("noise", 2001 + i // 12, i % 12 + 1, v) for i, v in enumerate(values)]
    rows += [("line", 2001 + i // 12, i % 12 + 1, 3.0 + 0.25 * i) for i in range(20)]
    rows += [("short", 2001, 1, 5.0)]
    frame = spark.createDataFrame(rows, "measure string, year int, month int, adjusted double")
    got = {(r["measure"], (r.year - 2001) * 12 + r.month - 1): r.trend
           for r in series.smooth_trend(frame, ("measure",)).collect()}
    assert [got["line", i] for i in range(20)] == pytest.approx([3.0 + 0.25 * i for i in range(20)])
    assert got["short", 0] is None
    k = np.arange(-6, 7)
    h = (49 - k**2) * (64 - k**2) * (81 - k**2) * (176 - 11 * k**2)
    for t in range(30):
        window = np.array([np.nan if not 0 <= t + i < 30 or values[t + i] is None else values[t + i] for i in k])
        there = ~np.isnan(window)
        line = np.polyval(np.polyfit(k[there], window[there], 1), k)
        assert got["noise", t] == pytest.approx((h * np.where(there, window, line)).sum() / h.sum())


def test_errors_join_households_and_draws(spark):
    people = IP.imputed_replicates(spark, data_dir("sf0.001")).filter("year IN (2004, 2005)").cache()
    got = {(r.year, r.month, r["measure"]): r for r in breakdowns.imputed_rate_errors(people).collect()}
    frame = M.person_earnings(people).select("year", "month", "replicate", "hrhhid", "unit_type", "unit_no", "threshold",
                                             "fincome", "annual_earn", "weight_fn", "weight_or").toPandas()
    frame["hrhhid"] = frame.hrhhid.fillna("none")
    unit = ["year", "month", "replicate", "hrhhid", "unit_type", "unit_no"]
    frame["earned"] = frame.groupby(unit).annual_earn.transform("sum")
    seen = set()
    for measure, value, weight in (("income", "fincome", "weight_fn"), ("earnings", "earned", "weight_or")):
        counted = frame[(frame[weight] > 0) & frame.threshold.notna()]
        for month, rows in counted.groupby(["year", "month"]):
            rates, squares = [], []
            for _, rep in rows[rows[value].notna()].groupby("replicate"):
                w, x = rep[weight], (rep[value] < rep.threshold).astype(float)
                rates.append((w * x).sum() / w.sum())
                z = (w * (x - rates[-1])).groupby(rep.hrhhid).sum()
                if len(z) > 1:
                    squares.append(len(z) / (len(z) - 1) * (z**2).sum() / w.sum()**2)
            row = got[*month, measure]
            seen.add((*month, measure))
            assert row.households == rows.hrhhid.nunique()
            assert row.rate == (pytest.approx(np.mean(rates)) if rates else None)
            if squares and len(rates) > 1:
                total = math.sqrt(np.mean(squares) + 1.1 * np.var(rates, ddof=1))
                assert row.total_se == pytest.approx(total, abs=1e-7) and row.upper == pytest.approx(row.rate + 2 * total,
                                                                                                     abs=1e-6)
    assert seen == got.keys()


def test_rotation_groups_add_up(spark):
    # Only households in their fourth and eighth month carry the weight of this measure.
    tables = data_dir("sf0.001")
    national = {(r.year, r.month): r.rate for r in IP.monthly_earnings_poverty_job(spark, tables)
                .groupBy("year", "month").agg(F.avg("rate").alias("rate")).collect()}
    groups = breakdowns.earnings_poverty_by_rotation_job(spark, tables).toPandas()
    for month, rows in groups.groupby(["year", "month"]):
        rows = rows[rows.weight > 0]
        if len(rows):
            assert (rows.rate * rows.weight).sum() / rows.weight.sum() == pytest.approx(national[month])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_release_equals_the_rate_known_then(spark, scale):
    persons = M.monthly_persons(spark, data_dir(scale)).cache()
    got = releases.child_rate_releases(persons).toPandas()
    assert got.delivered.sum() == persons.count() and not got.duplicated(["year", "month", "release"]).any()
    for end in (dt.date(2003, 7, 1), dt.date(2011, 1, 1), dt.date(2030, 1, 1)):
        known = persons.filter(F.col("loaded_at") < F.lit(end))
        want = {(r.year, r.month): r.rate for r in measures.children_in_nonworking_families(
            M.unit_persons(spark, "", merged=deliveries.merge_late_deliveries(known))).collect()}
        last = got[got.release < end].sort_values("release").groupby(["year", "month"]).tail(1)
        assert len(last) >= len(want) > 30
        for r in last.itertuples():
            rate = want.get((r.year, r.month))
            assert pd.isna(r.rate) if rate is None else r.rate == pytest.approx(rate, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flows_follow_the_same_children(spark, scale):
    persons = M.unit_persons(spark, data_dir(scale), keep=("hrhhid2", "hrsersuf")).cache()
    kids = persons.filter("peage < 18 AND bracket > 0 AND nw IS NOT NULL").collect()
    homes = {}
    for k in kids:
        homes.setdefault((k.year * 12 + k.month, k.src_hrhhid, k.src_hrsersuf, k.pulineno), []).append(k)
    fits = lambda a, b: (a.src_hrhhid2 is None or b.src_hrhhid2 is None or a.src_hrhhid2 == b.src_hrhhid2) and (
        b.hrmis == a.hrmis + 1 and b.peage - a.peage in (0, 1))
    want = {}
    for (t, *line), now in homes.items():
        before = homes.get((t - 1, *line), [])
        pairs = [(a, b) for a, b in itertools.product(before, now) if fits(a, b)]
        for a, b in pairs:
            if sum(p[0] is a for p in pairs) == sum(p[1] is b for p in pairs) == 1:
                want.setdefault((b.year, b.month), []).append((a.nw, b.nw, b.weight_fn))
    got = {(r.year, r.month): r for r in releases.child_nonwork_flows(persons).collect()}
    assert want.keys() <= got.keys() and sum(r.children for r in got.values()) == len(kids)
    for month, row in got.items():
        pairs = want.get(month, [])
        assert (row.linked, row.entered, row.exited) == (
            len(pairs), sum(b and not a for a, b, _ in pairs), sum(a and not b for a, b, _ in pairs))
        base = sum(w for a, _, w in pairs if not a)
        entry = sum(w for a, b, w in pairs if b and not a) / base if base else None
        assert row.entry_rate == (None if entry is None else pytest.approx(entry))


def test_sums_by_state_equal_those_of_repeated_people(spark):
    tables = data_dir("sf0.001")
    people = IP.imputed_replicates(spark, tables, keep=("gestfips",)).withColumnRenamed("src_gestfips", "gestfips")
    want = IP.replicate_sums(people, ("gestfips",)).toPandas()
    assert_same_rows(IP.series_sums(spark, tables, split=("gestfips",)).select(*want.columns).toPandas(), want)
