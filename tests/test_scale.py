"""Plans that must hold on large tables: size of generated code, and rows in a task."""

from __future__ import annotations

import re

from surveyspark.operators import impute as I
from surveyspark.plans import monthly
from surveyspark.sources.tables import spread

COMPILED = 8000  # bytes; Java only interprets longer methods


def test_both_draws_fit_compiled_methods(spark, capsys):
    cell = "year int, primary boolean, bracket int, size_cell int, kids_cell int"
    people = I.with_replicates(spark.createDataFrame(
        [(2005, True, 1, 1, 0, 3, "7", "01", "1", 1, True, 9.0), (2005, None, 1, 1, 0, 3, "8", None, None, 1, False, None)],
        f"{cell}, month int, home string, part string, suffix string, line int, se_status boolean, weight double"))
    donors = spark.createDataFrame(
        [(2005, True, 1, 1, 0, "a", 1, 100.0, 5, 5.0, 6.0, 7.0), (2005, None, 1, 1, 0, "b", 1, 200.0, 5, 1.0, 1.0, 1.0)],
        f"{cell}, h_idnum string, a_lineno int, ftotval double, clswkr int, wsalval double, sempval double, farmval double")
    keys, pools = ("year", "month", "home", "part", "suffix", "line", "replicate"), I.numbered_pools(spark, donors)
    drawn = I.impute_family_income(people, donors, 1, keys, 0.0, numbered=pools[I.FAMILY_INCOME])
    drawn = I.impute_self_employment(drawn, donors, 1, keys, 0.0, numbered=pools[I.SELF_EMPLOYMENT])
    assert {(r.home, r.fincome, r.selfemp) for r in drawn.collect()} == {("7", 100.0, 7.0), ("8", 200.0, None)}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        drawn.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < COMPILED


def test_tasks_grow_with_the_table(spark):
    rows = spark.range(4000).selectExpr("id", "id % 50 AS home")
    assert spread(rows, "home", rows=100).rdd.getNumPartitions() == 40
    homes = spread(rows, "home", rows=100).selectExpr("home", "spark_partition_id() AS task").distinct()
    assert homes.count() == 50


def test_neighbouring_donors_share_a_broadcast_row(spark, monkeypatch):
    monkeypatch.setattr(I, "BLOCK_DONORS", 7)
    donors = spark.range(1, 51).selectExpr("id AS _r_place", "IF(id = 9, NULL, id * 2.0D) AS income").repartition(3)
    blocks = {r["_block"]: r["_all_income"] for r in I._blocks(donors, ["income"]).collect()}
    assert len(blocks) == 8 and all(len(b) == 7 for k, b in blocks.items() if k < 7)
    assert [v for k in sorted(blocks) for v in blocks[k]] == [None if i == 9 else i * 2.0 for i in range(1, 51)]


def test_profile_spreads_rows_over_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(200).selectExpr(
        "2006 AS hryear4", "1 AS hrmonth", "CAST(id AS string) AS hrhhid", "CAST(NULL AS string) AS hrhhid2",
        "'1' AS hrsersuf", "1 AS pulineno")
    rows.write.parquet(f"{tmp_path}/cps_persons.parquet")
    counts = []

    def small_tasks(df, *keys):
        counts.append(spread(df, *keys, rows=10))
        return counts[-1]

    monkeypatch.setattr(monthly, "spread", small_tasks)
    profile = {r.column_name: r[1:] for r in monthly.drop_uninformative_columns_job(spark, str(tmp_path)).collect()}
    assert counts[0].rdd.getNumPartitions() == 20
    assert profile["hrhhid"] == (200, 200, False) and profile["hrhhid2"] == (0, 0, True) and profile["hrmonth"] == (200, 1, True)
