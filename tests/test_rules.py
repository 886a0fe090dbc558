"""Exact rules on small hand-built rows, including NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import tarfile
import tempfile
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyspark.functions import columns as C
from surveyspark.functions import draws
from surveyspark.operators import deliveries, measures, units
from surveyspark.sources import archives


def test_labor_status_first_matching_rule_wins(spark):
    rows = [  # prwntjob, penlfact, pemlr, age, expected notwork
        (1, 2, 5, 30, 1),       # wants a job, not disabled: 1 even though outside the labor force
        (1, 1, 5, 30, None),    # reason 1 blocks rule 1; pemlr 5 gives unknown
        (1, None, 1, 30, 0),    # NULL reason: rule 1 does not match; employed
        (2, 6, 7, 30, 1),       # rule 2
        (2, -1, 7, 10, 1),      # rule 2 before the age rule
        (2, 4, 1, 13, None),    # under 14
        (2, 4, 3, 40, 1),       # unemployed
        (2, 4, 2, None, 0),     # unknown age does not match the age rule
        (None, None, None, 40, None),
    ]
    df = spark.createDataFrame(rows, "prwntjob int, penlfact int, pemlr int, age int, want int")
    got = df.select(C.not_working(F.col("prwntjob"), F.col("penlfact"), F.col("pemlr"), F.col("age")).alias("nw"),
                    "want").collect()
    assert [r["nw"] for r in got] == [r["want"] for r in got]


@pytest.mark.parametrize("year,code,want", [
    (2000, 5, 4), (2001, -2, -2), (2002, 15, 13), (2003, 16, 13), (2004, -3, 0), (2004, 0, 0),
    (2002, 1, 0), (2005, 16, 16), (2010, None, None), (2005, -1, -1),
])
def test_bracket_recode_by_year(spark, year, code, want):
    df = spark.createDataFrame([(year, code)], "year int, b int")
    assert df.select(C.recode_bracket(F.col("b"), F.col("year"))).first()[0] == want


@pytest.mark.parametrize("size,head,want", [
    (1, 64, 1), (1, 65, 2), (2, 30, 3), (2, 70, 4), (3, 20, 5), (9, 40, 11), (12, 40, 11),
    (1, None, 3), (2, None, 4),
])
def test_size_code(spark, size, head, want):
    df = spark.createDataFrame([(size, head)], "size int, head int")
    assert df.select(C.size_code(F.col("size"), F.col("head"))).first()[0] == want


def test_units_keep_distinct_families_apart(spark):
    rows = [(1, 1, 0), (2, 3, 1), (3, 2, -1), (4, 4, -1), (5, 5, 0), (6, 5, 0), (7, None, 3), (8, 4, 2)]
    df = spark.createDataFrame(rows, "pulineno int, prfamtyp int, prfamnum int")
    got = {r["pulineno"]: (r["unit_type"], r["unit_no"]) for r in units.family_units(df).collect()}
    assert got == {1: (1, 0), 2: (1, 0), 3: (2, -1), 4: (4, -1), 5: (5, 5), 6: (5, 6), 7: (5, 7), 8: (4, 2)}


PERSON = ("source_file string, hrhhid string, hrhhid2 string, hrsersuf string, pulineno int, hryear4 int, "
          "hrmonth int, pwsswgt double, pworwgt double, loaded_at timestamp")


def _delivery(hhid2, line, weight, rotation, day, source="cpsjan05.dat"):
    return (source, "000000000000001", hhid2, "-1", line, 2005, 1, weight, rotation, dt.datetime(2005, 2, day))


def test_merge_keeps_latest_delivery_and_breaks_ties_by_weight(spark):
    rows = [
        _delivery(None, 1, 10.0, 1.0, 1),
        _delivery(None, 1, 10.0, 1.0, 1),           # exact copy
        _delivery(None, 1, 12.0, None, 9),          # later delivery wins
        _delivery("00001", 1, 5.0, None, 3),        # another household part: another key
        _delivery("00001", 1, 5.0, 2.0, 3),         # tie on time and weight: larger rotation weight wins
        _delivery("00001", 2, None, None, 3),
        _delivery("00001", 2, 1.0, None, 3),        # NULL weight is lowest
    ]
    df = spark.createDataFrame(rows, PERSON)
    got = {(r["hrhhid2"], r["pulineno"]): (r["pwsswgt"], r["pworwgt"])
           for r in deliveries.merge_late_deliveries(df).collect()}
    assert got == {(None, 1): (12.0, None), ("00001", 1): (5.0, 2.0), ("00001", 2): (1.0, None)}
    again = deliveries.merge_late_deliveries(df.unionByName(df.limit(3)))
    once = deliveries.merge_late_deliveries(df).collect()
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once))


def test_superseded_rows_skip_copies_of_the_kept_row(spark):
    rows = [_delivery(None, 1, 10.0, 1.0, 1), _delivery(None, 1, 10.0, 1.0, 1), _delivery(None, 1, 12.0, None, 9),
            _delivery(None, 1, 12.0, None, 9)]
    got = deliveries.superseded_deliveries(spark.createDataFrame(rows, PERSON)).collect()
    assert len(got) == 1 and got[0]["pwsswgt"] == 10.0 and got[0]["kept_loaded_at"] == dt.datetime(2005, 2, 9)


def test_weighted_rate_drops_unknown_flags_from_both_sums(spark):
    rows = [(1, True, 2.0), (1, False, 6.0), (1, None, 100.0), (2, None, 5.0), (3, True, 0.0)]
    df = spark.createDataFrame(rows, "g int, flag boolean, w double")
    got = {r["g"]: r["rate"] for r in measures.weighted_rate(df, "flag", "w", ("g",)).collect()}
    assert got == {1: 0.25, 2: None, 3: None}


def test_draws_depend_only_on_the_key(spark):
    df = spark.createDataFrame([(i, 7) for i in range(2000)], "k int, n int")
    pick = draws.uniform_pick(1, "p", F.col("n"), F.col("k"))
    a = df.select("k", pick.alias("r")).collect()
    b = df.repartition(5).select("k", pick.alias("r")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = pd.Series([r["r"] for r in a]).value_counts()
    assert set(counts.index) == set(range(1, 8)) and counts.min() > 2000 / 7 * 0.7
    z = df.select(draws.standard_normal(1, "z", F.col("k")).alias("z")).toPandas()["z"]
    assert abs(z.mean()) < 0.15 and abs(z.std() - 1) < 0.1
    empty = spark.createDataFrame([(1, 0), (2, None)], "k int, n int")
    assert [r[0] for r in empty.select(draws.uniform_pick(1, "p", F.col("n"), F.col("k"))).collect()] == [None, None]


# Made-up index page for the test: a comment, a query string, an encoded slash and a '+'.
PAGE = """<html><body><!-- <a href="/d/old.zip">old</a> -->
<a href="/d/jan05pub.zip">a</a> <a href='/d/feb05pub.zip?v=2'>b</a> <a href="/d/x%2Fmar05pub.zip">c</a>
<a href="/d/a+b%20c.zip">d</a> <a href="/d/jan05pub.zip">again</a> <a href="/d/readme.txt">e</a></body></html>"""


def test_archives_of_every_kind_are_read_line_by_line(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    lines = {"m1.dat": "first\nsecond café\n", "m2.dat": "x\r\ny\n"}
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as zf:
        for name, text in lines.items():
            zf.writestr(name, text)
    with tarfile.open(os.path.join(folder, "b.tar.gz"), "w:gz") as tf:
        payload = lines["m1.dat"].encode()
        info = tarfile.TarInfo("t/m1.dat")
        info.size = len(payload)
        tf.addfile(info, io.BytesIO(payload))
    with open(os.path.join(folder, "plain.dat"), "w", encoding="utf-8") as f:
        f.write("only\n")
    got = sorted((os.path.basename(r["file"]), r["member"], r["line_no"], r["line"])
                 for r in archives.read_archives(spark, folder).collect())
    assert got == [("a.zip", "m1.dat", 1, "first"), ("a.zip", "m1.dat", 2, "second café"),
                   ("a.zip", "m2.dat", 1, "x"), ("a.zip", "m2.dat", 2, "y"),
                   ("b.tar.gz", "t/m1.dat", 1, "first"), ("b.tar.gz", "t/m1.dat", 2, "second café"),
                   ("plain.dat", "plain.dat", 1, "only")]


def test_stata_files_round_trip_with_missing_values(spark):
    folder = tempfile.mkdtemp(prefix="stata-")
    frame = pd.DataFrame({"year": [2001.0, 2001.0, None], "h_idnum": ["007", "", "9"], "ftotval": [1.5, None, -3.0]})
    frame.to_stata(os.path.join(folder, "one.dta"), write_index=False, version=118)
    schema = "year int, h_idnum string, ftotval double, file string"
    got = sorted(archives.read_stata(spark, folder, spark.createDataFrame([], schema).schema).collect(),
                 key=lambda r: r["h_idnum"] or "")
    assert [(r["year"], r["h_idnum"], r["ftotval"]) for r in got] == [
        (2001, None, None), (2001, "007", 1.5), (None, "9", -3.0)]
    assert got[0]["file"].endswith("one.dta")


def test_threshold_grid_from_text_keeps_blank_cells_empty(spark):
    from surveyspark.operators.thresholds import read_threshold_grid_csv
    folder = tempfile.mkdtemp(prefix="grid-")
    with open(os.path.join(folder, "grid.csv"), "w") as f:
        f.write("threshyear,idoutotal,idouchildtotal,outhresh\n1999,1,0,8667\n1999,1,1,\n")
    got = sorted(map(tuple, read_threshold_grid_csv(spark, folder).collect()))
    assert got == [(1, 0, 8667.0), (1, 1, None)]


def test_person_earnings_modes_and_overtime(spark):
    from surveyspark.plans.monthly import person_earnings
    rows = [(False, 100.0, None, None), (True, None, 500.0, 2.0), (True, 10.0, None, None), (False, -1.0, 9.0, 3.0)]
    df = spark.createDataFrame(rows, "se_status boolean, earn double, selfemp double, ot double")
    add = [r["annual_earn"] for r in person_earnings(df).collect()]
    assert add == [5000.0, 500.0, None, -50.0]
    fill = [r["annual_earn"] for r in person_earnings(df, mode="fill").collect()]
    assert fill == [5000.0, 500.0, 500.0, -50.0]
    extra = [r["annual_earn"] for r in person_earnings(df, overtime=("ot",)).collect()]
    assert extra == [5000.0, 500.0, None, 100.0]


def test_unit_level_income_draw_is_shared_by_the_unit(spark):
    from surveyspark.operators import impute as I
    donors = spark.createDataFrame(
        [(2005, "h1", 1, 1, 5, 3, 0, float(v)) for v in range(1, 40)],
        "year int, h_idnum string, a_lineno int, famtyp int, hufaminc int, nppl int, nkid int, ftotval double")
    people = spark.createDataFrame(
        [(2005, 1, "x", p, 1, 0, True, 5, 3, 0) for p in range(1, 4)]
        + [(2005, 1, "y", 1, 1, 0, True, 5, 3, 0)],
        "year int, month int, hrhhid string, pulineno int, unit_type int, unit_no int, primary boolean, "
        "bracket int, size_cell int, kids_cell int")
    cells = I.donor_cells(donors)
    keys = ("year", "month", "hrhhid", "pulineno")
    unit = I.impute_family_income(people, cells, 3, keys, level="unit").toPandas()
    assert unit[unit["hrhhid"] == "x"]["fincome"].nunique() == 1
    person = I.impute_family_income(people, cells, 3, keys).toPandas()
    assert person[person["hrhhid"] == "x"]["fincome"].nunique() == 3


def test_column_profile_and_kept_columns(spark):
    from surveyspark.plans.monthly import drop_uninformative_columns, kept_columns
    rows = [(1, None, "a", 5, None), (1, None, "b", 6, 1), (1, 3, "c", None, None), (1, 4, "d", 7, None)]
    df = spark.createDataFrame(rows, "same int, half int, txt string, most int, _x int")
    profile = drop_uninformative_columns(df)
    got = {r["column_name"]: (r["non_null"], r["distinct_values"], r["dropped"]) for r in profile.collect()}
    assert got == {"same": (4, 1, True), "half": (2, 2, False), "txt": (4, 4, False), "most": (3, 3, False),
                   "_x": (1, 1, True)}
    assert kept_columns(profile, df).columns == ["half", "txt", "most"]
    strict = drop_uninformative_columns(df, drop_text=True, drop_prefixed=True)
    assert kept_columns(strict, df).columns == ["half", "most"]


def test_thresholds_need_a_price_for_every_survey_month(spark):
    from surveyspark.operators import thresholds as T
    grid = spark.createDataFrame([(1999, 1, 0, 100.0), (1999, 1, 1, None)],
                                 "threshyear int, idoutotal int, idouchildtotal int, outhresh double")
    prices = spark.createDataFrame([(2000, 3, 1.1)], "year int, month int, cpi double")
    ok = spark.createDataFrame([(2001, 3)], "year int, month int")
    got = sorted(map(tuple, T.monthly_thresholds(ok, grid, prices).collect()), key=repr)
    assert [g[:4] for g in got] == [(2001, 3, 1, 0), (2001, 3, 1, 1)]
    assert abs(got[0][4] - 110.0) < 1e-9 and got[1][4] is None
    missing = spark.createDataFrame([(2001, 3), (2030, 1)], "year int, month int")
    with pytest.raises(Exception, match="no price index for 2029-1"):
        T.monthly_thresholds(missing, grid, prices).collect()


def test_era_overrides_take_legacy_fields_and_blank_out_of_period_ones(spark):
    from surveyspark.operators.cleaning import apply_era_overrides
    rows = [  # hryear4, hrmonth, hrhhid, hrhhid_legacy, hrhhid2, hrhhid2_legacy, qstnum, gemsa, gemsast
        (1995, 8, "new", "old", "n2", "o2", 7, 11, 12),
        (1995, 9, "new", "old", "n2", "o2", 7, 11, 12),
        (2004, 4, "new", "old", "n2", "o2", 7, 11, 12),
        (2004, 5, "new", "old", "n2", None, 7, 11, 12),
        (1997, 12, "new", None, None, None, 7, None, None),
    ]
    schema = ("hryear4 int, hrmonth int, hrhhid string, hrhhid_legacy string, hrhhid2 string, "
              "hrhhid2_legacy string, qstnum bigint, gemsa int, gemsast int")
    out = apply_era_overrides(spark.createDataFrame(rows, schema))
    assert "hrhhid_legacy" not in out.columns and "hrhhid2_legacy" not in out.columns
    got = [tuple(r) for r in out.orderBy("hryear4", "hrmonth").collect()]
    assert got == [
        (1995, 8, "old", "o2", None, 11, None),
        (1995, 9, "new", "o2", None, 11, None),
        (1997, 12, "new", None, None, None, None),
        (2004, 4, "new", "o2", 7, 11, None),
        (2004, 5, "new", "n2", 7, None, 12),
    ]
