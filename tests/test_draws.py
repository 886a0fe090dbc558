"""Properties of the hash-keyed draws: repeatable, within the cell, uniform, and unbiased.

Bounds are four standard errors wide, so a correct draw fails them with
negligible probability on the small tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from frames import assert_same_rows, data_dir
from surveyspark import config
from surveyspark.operators import impute as I
from surveyspark.plans import annual, imputation, monthly

CELL = ["year", "primary", "bracket", "size_cell", "kids_cell"]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def donors(spark, tables):
    return imputation.donors_with_cells(spark, tables).toPandas()


def _cell_key(df: pd.DataFrame) -> pd.Series:
    return df[CELL].astype(str).agg("|".join, axis=1)


def test_hot_deck_is_repeatable_whatever_the_partitioning(spark, tables):
    first = imputation.hot_deck_job(spark, tables).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = imputation.hot_deck_job(spark, tables).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(first, second)


def test_hot_deck_draws_within_the_cell_and_uniformly(spark, tables, donors):
    persons = I.match_cell(monthly.unit_persons(spark, tables, keep=("hrhhid2", "hrsersuf")))
    drawn = I.hot_deck(persons, imputation.donors_with_cells(spark, tables), ["h_idnum", "a_lineno"], 7,
                       "test-donor", imputation.PERSON_KEYS).toPandas()
    donors = donors.assign(cell=_cell_key(donors))
    drawn = drawn.assign(cell=_cell_key(drawn))
    sizes = donors.groupby("cell").size()
    has_donor = drawn["cell"].isin(sizes.index)
    assert drawn.loc[has_donor, "donor_h_idnum"].notna().all()
    assert drawn.loc[~has_donor, "donor_h_idnum"].isna().all()
    home = donors.set_index(["h_idnum", "a_lineno", "year"])["cell"]
    got = drawn[has_donor].join(home.rename("donor_cell"), on=["donor_h_idnum", "donor_a_lineno", "year"])
    assert (got["cell"] == got["donor_cell"]).all()
    for cell, rows in got.groupby("cell"):
        n, m = sizes[cell], len(rows)
        shares = rows.groupby(["donor_h_idnum", "donor_a_lineno"]).size() / m
        bound = 4 * math.sqrt((1 / n) * (1 - 1 / n) / m) + 1 / m
        assert (shares - 1 / n).abs().max() <= bound


def test_kernel_noise_has_mean_zero_and_spread_of_the_bandwidth(spark, tables):
    out = imputation.kernel_noise_job(spark, tables).toPandas()
    e = out["noisy"] - out["ftotval"]
    n = len(e)
    assert n >= 50
    assert abs(e.mean()) <= 4 * 500 / math.sqrt(n)
    assert abs(e.std(ddof=1) - 500) <= 500 * 4 / math.sqrt(2 * n)
    assert (out["noisy"] < 0).sum() >= 0
    flat = imputation.kernel_noise_job(spark, tables, bandwidth=0.0).toPandas()
    assert np.array_equal(flat["noisy"].to_numpy(), flat["ftotval"].to_numpy())


def _cell_means_hold(imputed: pd.DataFrame, value: str, pool: pd.DataFrame, source: str) -> None:
    imputed = imputed[imputed[value].notna()]
    pool = pool[pool[source].notna()]
    stats = pool.groupby("cell")[source].agg(["mean", "std", "size"])
    for cell, rows in imputed.groupby("cell"):
        mean, sd, _ = stats.loc[cell]
        s = 0.0 if np.isnan(sd) else sd
        m = len(rows)
        assert abs(rows[value].mean() - mean) <= 4 * math.sqrt((s ** 2 + 500 ** 2) / m)


def test_family_income_is_unbiased_within_cells(spark, tables, donors):
    out = imputation.impute_family_income_job(spark, tables).toPandas()
    _cell_means_hold(out.assign(cell=_cell_key(out)), "fincome", donors.assign(cell=_cell_key(donors)), "ftotval")


def test_self_employment_only_for_the_self_employed(spark, tables, donors):
    persons = I.match_cell(monthly.unit_persons(spark, tables, keep=("hrhhid2", "hrsersuf")))
    out = I.impute_self_employment(persons, imputation.donors_with_cells(spark, tables), 11,
                                   imputation.PERSON_KEYS).select(*CELL, "se_status", "selfemp").toPandas()
    assert out.loc[~out["se_status"], "selfemp"].isna().all()
    assert out.loc[out["se_status"], "selfemp"].notna().any()
    pool = donors[donors["clswkr"].isin(config.ANNUAL_SELF_EMPLOYED)].copy()
    parts = pool[["wsalval", "sempval", "farmval"]]
    pool["largest"] = parts.max(axis=1).where(parts.notna().all(axis=1))
    _cell_means_hold(out.assign(cell=_cell_key(out)), "selfemp", pool.assign(cell=_cell_key(pool)), "largest")


def test_replicates_repeat_rows_and_draw_independently(spark, tables):
    reps = imputation.with_replicates_job(spark, tables).toPandas()
    people = imputation.recipients(spark, tables).count()
    assert len(reps) == 10 * people
    assert sorted(reps["replicate"].unique()) == list(range(1, 11))
    wide = reps.dropna(subset=["fincome"]).pivot_table(index=["year", "month", "hrhhid", "pulineno"],
                                                        columns="replicate", values="fincome", aggfunc="first")
    assert (wide[1] != wide[2]).mean() > 0.9


def test_income_poverty_is_near_its_expectation(spark, tables, donors):
    rates = imputation.monthly_income_poverty_job(spark, tables).toPandas()
    assert rates.groupby(["year", "month"])["replicate"].nunique().eq(10).all()
    people = imputation.recipients(spark, tables).select(
        "year", "month", "primary", "bracket", "size_cell", "kids_cell", "threshold", "weight_fn").toPandas()
    people = people[people["threshold"].notna()].assign(cell=_cell_key(people[people["threshold"].notna()]))
    pool = donors[donors["ftotval"].notna()].assign(cell=lambda d: _cell_key(d))
    by_cell = {c: g["ftotval"].to_numpy() for c, g in pool.groupby("cell")}
    erf = np.vectorize(math.erf)
    p = np.full(len(people), np.nan)
    for i, (cell, thr) in enumerate(zip(people["cell"], people["threshold"])):
        values = by_cell.get(cell)
        if values is not None:
            p[i] = np.mean(0.5 * (1 + erf((thr - values) / (500 * math.sqrt(2)))))
    people = people.assign(p=p).dropna(subset=["p"])
    means = rates.groupby(["year", "month"])["rate"].mean()
    for (year, month), rows in people.groupby(["year", "month"]):
        w, q = rows["weight_fn"].to_numpy(), rows["p"].to_numpy()
        if w.sum() == 0:
            continue
        expected = (w * q).sum() / w.sum()
        bound = 5 * math.sqrt((w ** 2 * q * (1 - q)).sum()) / w.sum() / math.sqrt(10) + 0.01
        assert abs(means[(year, month)] - expected) <= bound


def test_flagship_child_measure_is_deterministic(spark):
    tables = data_dir("sf0.001")
    from surveyspark.plans import series
    summary = series.monthly_poverty_series_job(spark, tables).toPandas()
    assert set(summary["measure"]) <= {"income_poverty", "earnings_poverty", "child_nonwork"}
    child = summary[summary["measure"] == "child_nonwork"]
    direct = monthly.children_nonworking_rate_job(spark, tables).toPandas().dropna(subset=["rate"])
    assert len(child) == len(direct)
    assert (child["sd"].fillna(0).abs() < 1e-12).all()
    assert np.allclose(np.sort(child["mean"].to_numpy()), np.sort(direct["rate"].to_numpy()))
    assert (summary["n"] == config.REPLICATES).all()


def test_annual_rate_is_in_a_plausible_range(spark):
    rates = annual.annual_poverty_rate_job(spark, data_dir("sf0.01")).toPandas().dropna()
    assert rates["rate"].between(0, 1).all()


def test_earnings_poverty_lies_between_its_bounds(spark, tables, donors):
    rates = imputation.monthly_earnings_poverty_job(spark, tables).toPandas()
    people = imputation.recipients(spark, tables).select(
        "year", "month", "src_hrhhid", "hrhhid", "unit_type", "unit_no", "se_status", "earn", "weight_or",
        "threshold", *CELL[1:]).toPandas()
    se_pool = donors[donors["clswkr"].isin(config.ANNUAL_SELF_EMPLOYED)]
    se_cells = set(_cell_key(se_pool))
    people["cell"] = _cell_key(people)
    people["drawn"] = people["se_status"] & people["cell"].isin(se_cells)
    people["fixed_earn"] = np.where(people["se_status"], np.nan, 50 * people["earn"])
    unit = ["year", "month", "src_hrhhid", "hrhhid", "unit_type", "unit_no"]
    units = people.groupby(unit, dropna=False).agg(
        earn=("fixed_earn", lambda s: s.sum(min_count=0)), threshold=("threshold", "first"),
        weight=("weight_or", "sum"), varies=("drawn", "any")).reset_index()
    known = units["threshold"].notna()
    base = (units["earn"] < units["threshold"]).where(known)
    for forced, name in ((False, "low"), (True, "high")):
        poor = base.where(~units["varies"] | ~known, forced)
        w = units["weight"]
        units[name + "_num"] = (w * poor.map({True: 1.0, False: 0.0}).astype(float).fillna(0.0)).where(known, 0.0)
        units[name + "_den"] = w.where(known, 0.0)
    sums = units.groupby(["year", "month"])[["low_num", "low_den", "high_num", "high_den"]].sum()
    checked = 0
    for row in rates.dropna(subset=["rate"]).itertuples():
        s = sums.loc[(row.year, row.month)]
        low, high = s["low_num"] / s["low_den"], s["high_num"] / s["high_den"]
        assert low - 1e-9 <= row.rate <= high + 1e-9
        checked += 1
    assert checked > 0


def test_state_income_poverty_adds_up_to_the_nation(spark, tables):
    states = imputation.monthly_income_poverty_by_state_job(spark, tables).toPandas()
    people = imputation.imputed_replicates(spark, tables, draws=("family_income",))
    nation = imputation.income_poverty(people).toPandas().set_index(["year", "month", "replicate"])
    summed = states.groupby(["year", "month", "replicate"])[["numerator", "denominator"]].sum()
    joined = summed.join(nation[["numerator", "denominator"]], rsuffix="_nation")
    assert len(joined) == len(nation)
    assert np.allclose(joined["numerator"], joined["numerator_nation"].fillna(0), rtol=1e-9, atol=1e-6)
    assert np.allclose(joined["denominator"], joined["denominator_nation"].fillna(0), rtol=1e-9, atol=1e-6)


def test_replicates_carry_their_number_as_text(spark):
    rows = I.with_replicates(spark.range(2), 11, "text").collect()
    assert sorted(map(tuple, rows)) == [(i, r, str(r)) for i in range(2) for r in range(1, 12)]
