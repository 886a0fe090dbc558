"""Monthly person jobs: merging deliveries, cleaning, units and the non-working measures.

Each public job takes a session and the folder of input tables and returns a
DataFrame. The rows are distributed once, by household-month, to merge
deliveries. The cleaning is a projection, and every unit window afterwards reuses that
distribution, so from the merge to the unit values no further exchange of
person rows is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import cleaning, deliveries, measures, units
from surveyspark.session import work_dir
from surveyspark.sources.tables import read_periods, read_table, spread, write_periods

# Window partition of the unit windows: the household-month, plus the raw
# household id the rows were distributed by, so the windows need no exchange.
WITHIN = ("year", "month", "src_hrhhid", "hrhhid")
UNIT_KEY = ("year", "month", "hrhhid", "unit_type", "unit_no")


def monthly_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cps_persons")


def merged_persons(spark: SparkSession, tables_dir: str, columns=("*",)) -> DataFrame:
    """The stored deliveries merged, with households spread over tasks of a bounded size."""
    persons = spread(monthly_persons(spark, tables_dir).select(*columns), *deliveries.HOUSEHOLD_MONTH)
    return deliveries.merge_late_deliveries(persons, distribute_by=None)


def cleaned_persons(spark: SparkSession, tables_dir: str, keep=(), merged: DataFrame | None = None) -> DataFrame:
    """Cleaned person rows; ``src_hrhhid`` (the raw id) is always carried along.

    ``merged`` replaces the merge of the stored deliveries, for jobs that keep
    an already merged table (refresh and streaming). Otherwise only the
    columns the cleaning (and ``keep``) uses are read and merged; the merge's
    tie-break puts the other columns last, so the same rows are kept.
    """
    if merged is None:
        needed = [c for c in monthly_persons(spark, tables_dir).columns
                  if c in cleaning.CLEAN_INPUT or c in keep]
        merged = merged_persons(spark, tables_dir, needed)
    return cleaning.clean_monthly(merged, keep=("hrhhid",) + tuple(keep))


def unit_persons(spark: SparkSession, tables_dir: str, keep=(), rotation=None,
                 merged: DataFrame | None = None, rotation_pairs: bool = False, apart=()) -> DataFrame:
    """Private-household persons with bracket recode, units and unit values.

    With ``rotation_pairs`` each person gets ``rotation_pair`` r for
    month-in-sample r or r + 4, and units form within a household's pair only,
    as if each pair were a separate sample; the windows still need no
    exchange, since the pair only refines the household partition. ``apart``
    names further columns whose values keep rows of a household apart.
    """
    persons = cleaning.select_universe(cleaned_persons(spark, tables_dir, keep, merged), rotation=rotation)
    persons = persons.withColumn("bracket", C.recode_bracket(F.col("hufaminc"), F.col("year")))
    within = WITHIN + tuple(apart)
    if rotation_pairs:
        persons = persons.filter(F.col("hrmis").between(1, 8)).withColumn(
            "rotation_pair", (F.pmod(F.col("hrmis") - 1, F.lit(4)) + 1).cast("int"))
        within += ("rotation_pair",)
    return units.annotate_units(persons, within=within)


def unit_rows(persons: DataFrame) -> DataFrame:
    """One row per unit, taken from its first member: no shuffle needed."""
    return persons.filter(F.col("first_member"))




# ---------------------------------------------------------------- deliveries

def merge_late_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge deliveries, store them by survey month, and return the stored table.

    The store is rewritten with dynamic partition overwrite, so a rerun over
    the same input leaves it unchanged.
    """
    merged = merged_persons(spark, tables_dir)
    path = work_dir(spark, "merged_persons")
    write_periods(merged, path, keys=("hryear4", "hrmonth"))
    return read_periods(spark, path, merged.schema, year="hryear4", month="hrmonth")


def superseded_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = spread(monthly_persons(spark, tables_dir), *deliveries.PERSON_MONTH_KEY)
    return deliveries.superseded_deliveries(persons)


def affected_periods_job(spark: SparkSession, tables_dir: str,
                         as_of=dt.datetime(2012, 1, 1)) -> DataFrame:
    return deliveries.affected_periods(monthly_persons(spark, tables_dir), as_of.isoformat(sep=" "))


# ---------------------------------------------------------------- cleaning

def clean_monthly_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean merged rows, store them by year and month, and return the stored table."""
    clean = cleaning.clean_monthly(merged_persons(spark, tables_dir))
    path = work_dir(spark, "clean_persons")
    write_periods(clean, path)
    return read_periods(spark, path, clean.schema)


def round_trip_periods_job(spark: SparkSession, tables_dir: str, start=(2004, 5), end=(2010, 12)) -> DataFrame:
    """Store the cleaned table by period and read back a pruned period range."""
    clean = cleaning.clean_monthly(merged_persons(spark, tables_dir))
    path = work_dir(spark, "round_trip")
    write_periods(clean, path)
    return read_periods(spark, path, clean.schema, start=start, end=end)


def select_universe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.select_universe(monthly_persons(spark, tables_dir))


def harmonize_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.harmonize_columns(monthly_persons(spark, tables_dir))


def household_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.household_key(monthly_persons(spark, tables_dir))


def fill_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.fill_weights(monthly_persons(spark, tables_dir))


def labor_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.labor_status(monthly_persons(spark, tables_dir))


def harmonize_brackets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.harmonize_brackets(monthly_persons(spark, tables_dir))


def apply_era_overrides_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows with one column each for weekly earnings, income bracket and age in all years."""
    return cleaning.apply_era_overrides(monthly_persons(spark, tables_dir), config.PERSON_OVERRIDES,
                                        config.PERSON_RANGES)


# ---------------------------------------------------------------- units

def family_units_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_persons(spark, tables_dir).select("year", "month", "hrhhid", "pulineno", "prfamtyp",
                                                  "unit_type", "unit_no")


def unit_composition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_rows(unit_persons(spark, tables_dir)).select(*UNIT_KEY, "size", "children")


def head_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_rows(unit_persons(spark, tables_dir)).select(*UNIT_KEY, "head_age")


def size_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_rows(unit_persons(spark, tables_dir)).select(*UNIT_KEY, "size", "head_age", "size_code")


def nonworking_unit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_rows(unit_persons(spark, tables_dir)).select(*UNIT_KEY, "eligible", "nw")


# ---------------------------------------------------------------- measures

def weighted_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted share of eligible people not working, per survey month."""
    clean = cleaned_persons(spark, tables_dir)
    flag = F.when(F.col("notwork").isNotNull(), F.col("notwork") == 1)
    return measures.weighted_rate(clean, flag, "weight_fn", ("year", "month"))


def children_nonworking_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.children_in_nonworking_families(unit_persons(spark, tables_dir))


def children_nonworking_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = unit_persons(spark, tables_dir, keep=("gestfips",)).withColumnRenamed("src_gestfips", "gestfips")
    return measures.children_in_nonworking_families(persons, by=("year", "month", "gestfips"))


def nonworking_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.nonworking_profile(unit_persons(spark, tables_dir))


def person_earnings(persons: DataFrame, selfemp: str = "selfemp", weeks: int = config.WEEKS_WORKED,
                    mode: str = "add", overtime=()) -> DataFrame:
    """Annual earnings: ``weeks`` x weekly pay, plus self-employment income for the self-employed.

    ``mode`` 'add' sums both for the self-employed (NULL without the
    self-employment amount); 'fill' uses the self-employment amount only where
    weekly pay is missing; 'prefer' uses it whenever it is present.
    ``overtime`` names weekly overtime columns added to the weekly pay first,
    a missing one counting as 0.
    """
    weekly = F.col("earn")
    for name in overtime:
        weekly = weekly + F.coalesce(F.col(name), F.lit(0.0))
    annual = weekly * weeks
    if mode == "add":
        se = F.coalesce(annual, F.lit(0.0)) + F.col(selfemp)
    elif mode == "fill":
        se = F.coalesce(annual, F.col(selfemp))
    elif mode == "prefer":
        se = F.coalesce(F.col(selfemp), annual)
    else:
        raise ValueError(f"unknown earnings mode {mode!r}")
    return persons.withColumn("annual_earn", F.when(F.col("se_status"), se).otherwise(annual))


def _stand_in_selfemp(persons: DataFrame) -> DataFrame:
    """A fixed self-employment amount (5000 for the self-employed in month-in-sample 4)."""
    return persons.withColumn("selfemp", F.when(F.col("se_status") & (F.col("hrmis") == 4), F.lit(5000.0))
                              .cast("double"))


def person_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = _stand_in_selfemp(cleaned_persons(spark, tables_dir))
    return person_earnings(persons).select("year", "month", "hrhhid", "pulineno", "se_status", "earn",
                                           "selfemp", "annual_earn")


def unit_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = person_earnings(_stand_in_selfemp(unit_persons(spark, tables_dir)))
    persons = units.unit_total(persons, "annual_earn", "unit_earn", within=WITHIN)
    persons = units.unit_total(persons, "annual_earn", "unit_earn_strict", within=WITHIN, skip_nulls=False)
    return persons.select("year", "month", "hrhhid", "pulineno", "unit_type", "unit_no", "unit_earn",
                          "unit_earn_strict")


# ---------------------------------------------------------------- checks on the monthly table

REQUIRED_COLUMNS = ("hrhhid2", "hufaminc", "hefaminc", "peage", "prtage", "pternwa", "prernwa", "pwsswgt",
                    "pworwgt", "penlfact", "prwntjob")


def audit_columns(df: DataFrame, required=REQUIRED_COLUMNS, by=("hryear4", "hrmonth")) -> DataFrame:
    """Survey months in which a required column has no value (or is absent from the schema).

    One aggregation computes the row count and a non-NULL count per column;
    the wide result is then unpivoted, so the person rows are read once.
    """
    counts = [(F.count(F.col(c)) if c in df.columns else F.lit(0).cast("bigint")).alias(c) for c in required]
    wide = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *counts)
    long = wide.unpivot([*by, "rows"], list(required), "column_name", "non_null")
    return (long.filter(F.col("non_null") == 0)
            .select(F.col(by[0]).alias("year"), F.col(by[1]).alias("month"), "column_name", "rows"))


def audit_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_columns(monthly_persons(spark, tables_dir))


def drop_uninformative_columns(df: DataFrame, max_missing: float = 0.5, drop_prefixed: bool = False,
                               drop_text: bool = False) -> DataFrame:
    """Profile every column: non-NULL count, distinct values, and whether to drop it.

    A column is dropped with at most one distinct value or more than
    ``max_missing`` of its rows missing; optionally also when its name starts
    with an underscore or when it holds text. Every value becomes a narrow
    (column, value) row; equal ones are counted before the shuffle.
    ``kept_columns`` applies the profile.
    """
    pair = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
    values = df.select(F.explode(F.array(*pair)).alias("v")).groupBy("v.column_name", "v.value").agg(
        F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("_rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
        F.count("value").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    profile = names.join(counts, "column_name", "left").fillna(0)
    dropped = (F.col("distinct_values") <= 1) | ((F.col("_rows") - F.col("non_null")) > max_missing * F.col("_rows"))
    if drop_prefixed:
        dropped = dropped | F.col("column_name").startswith("_")
    if drop_text:
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        dropped = dropped | F.col("column_name").isin(text)
    return profile.select("column_name", F.col("non_null").cast("bigint"),
                          F.col("distinct_values").cast("bigint"), dropped.alias("dropped"))


def drop_uninformative_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of the monthly table; rows are spread, since a task holds all different values of its rows."""
    return drop_uninformative_columns(spread(monthly_persons(spark, tables_dir), *deliveries.PERSON_MONTH_KEY))


def kept_columns(profile: DataFrame, df: DataFrame) -> DataFrame:
    """The table without the columns the profile marks as dropped (a small collect of names)."""
    dropped = {r["column_name"] for r in profile.filter(F.col("dropped")).select("column_name").collect()}
    return df.select(*[c for c in df.columns if c not in dropped])
