"""Annual supplement persons: family income, poverty units and the donor table.

The annual records carry dollar incomes. They give the official-style annual
rate directly, and they are the donors whose incomes are drawn for monthly
respondents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C

DONOR_COLUMNS = ("year", "h_idnum", "a_lineno", "hufaminc", "ftotval", "famtyp", "nppl", "nkid", "wsalval",
                 "sempval", "farmval", "clswkr")


def annual_household_id(df: DataFrame, split_from: int = config.HOUSEHOLD_SPLIT_FROM_YEAR):
    """Household id: one column through 2004, two concatenated parts from 2005."""
    return F.when(F.col("year") < split_from, F.col("h_idnum")).otherwise(
        F.concat(F.col("h_idnum1"), F.col("h_idnum2")))


def family_group(ftype: str = "ftype", ffpos: str = "ffpos"):
    """Family of a person: related subfamilies join the primary family; others by position."""
    t = F.col(ftype)
    return F.when(t.isin(1, 3), F.struct(F.lit(1).alias("t"), F.lit(0).alias("pos"))).otherwise(
        F.struct(t.alias("t"), F.col(ffpos).alias("pos")))


def _children(age: str, window, child_age=config.CHILD_AGE, child_cap=config.CHILD_CAP):
    """Members under ``child_age``, capped; NULL if any member's age is missing."""
    kids = C.strict_sum((F.col(age) < child_age).cast("int"), window)
    return C.cap(kids, child_cap)


def _head_age(household, unit, age="a_age"):
    ref = F.when(C.in_list(F.col("perrp"), (1, 2)) & C.in_list(F.col("ftype"), (1, 2, 3)), F.col(age))
    return F.when(C.in_list(F.col("ftype"), (1, 2, 3)), F.max(ref).over(household)).otherwise(
        F.max(F.col(age)).over(unit))


def build_donors(annual: DataFrame) -> DataFrame:
    """One donor row per annual person with family income, size code, children and sources.

    Family income sums person incomes over the family within the household
    sequence (NULL if any is missing). Size and children count the family
    within the household id, with each unrelated individual alone. No weight
    is kept: every person row is one donor.
    """
    people = (annual.withColumn("h_idnum", annual_household_id(annual))
              .filter(F.col("year").isNotNull() & F.col("h_idnum").isNotNull() & F.col("a_lineno").isNotNull())
              .withColumn("_g", family_group()))
    income_unit = Window.partitionBy("year", "fh_seq", "_g")
    people = people.withColumn("ftotval", C.strict_sum(F.col("ptotval"), income_unit))
    alone = F.when(F.col("ftype") == 5, F.col("a_lineno"))
    household = Window.partitionBy("year", "h_idnum")
    unit = Window.partitionBy("year", "h_idnum", "_g", alone)
    people = people.withColumns({
        "_size": F.count(F.lit(1)).over(unit),
        "nkid": _children("a_age", unit).cast("int"),
        "_head": _head_age(household, unit),
    })
    return people.select(
        "year", "h_idnum", "a_lineno", F.col("h_faminc").alias("hufaminc"), "ftotval",
        F.col("ftype").alias("famtyp"), C.size_code(F.col("_size"), F.col("_head")).alias("nppl"), "nkid",
        F.col("wsal_val").alias("wsalval"), F.col("semp_val").alias("sempval"),
        F.col("frse_val").alias("farmval"), F.col("a_clswkr").alias("clswkr"))


def combine_sources(donors: DataFrame, how: str = "max") -> DataFrame:
    """One self-employment amount from wage, business and farm income.

    'max' takes the largest of the three, 'sum' adds them, 'business_farm'
    takes the larger of business and farm; any NULL input gives NULL.
    """
    w, s, f = F.col("wsalval"), F.col("sempval"), F.col("farmval")
    if how == "max":
        amount = C.greatest_strict(w, s, f)
    elif how == "sum":
        amount = C.sum_strict(w, s, f)
    elif how == "business_farm":
        amount = C.greatest_strict(s, f)
    else:
        raise ValueError(f"unknown combination {how!r}")
    return donors.withColumn("se_income", amount)


def annual_units(annual: DataFrame) -> DataFrame:
    """Annual persons with unit income, size code and children for the official-style rate.

    Units lie within the household sequence; related subfamilies join the
    primary family and unrelated individuals of one position share a unit.
    All windows are keyed by (year, fh_seq) first, so one exchange serves them.
    """
    people = annual.withColumn("_g", family_group())
    household = Window.partitionBy("year", "fh_seq")
    unit = Window.partitionBy("year", "fh_seq", "_g")
    people = people.withColumns({
        "resource": C.strict_sum(F.col("ptotval"), unit),
        "_size": F.count(F.lit(1)).over(unit),
        "children": _children("a_age", unit).cast("int"),
        "_head": _head_age(household, unit),
    })
    return people.withColumn("size_code", C.size_code(F.col("_size"), F.col("_head")))
