"""Poverty units within households, and values every member of a unit shares.

A unit's values are written back to its members with unordered windows. All
windows are partitioned by keys that contain the household-month, so after a
single distribution by household-month (done when deliveries are merged) every window of
this module runs without a further exchange. Households are small (a dozen
people at most), so no window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C

HOUSEHOLD = ("year", "month", "hrhhid")
UNIT_PARTS = ("unit_type", "unit_no")
UNIT_KEY = HOUSEHOLD + UNIT_PARTS




def family_units(df: DataFrame, family_type: str = "prfamtyp", family_no: str = "prfamnum",
                 person: str = "pulineno", split_unrelated: bool = True) -> DataFrame:
    """Add the unit of each person within its household.

    Family types 1 and 3 (primary family and related subfamilies) form unit
    (1, 0). Types 2 and 4 form one unit per (type, family number). Each type-5
    person, or a person without a type, is a unit alone, numbered by line. The
    unit is a key pair, not pasted digits, so distinct units cannot collide.
    """
    t = F.col(family_type)
    alone_no = F.col(person) if split_unrelated else F.lit(0)
    unit_type = F.when(t.isin(1, 3), F.lit(1)).when(t.isin(2, 4), t).otherwise(F.lit(5))
    unit_no = F.when(t.isin(1, 3), F.lit(0)).when(t.isin(2, 4), F.col(family_no)).otherwise(alone_no)
    return df.withColumns({"unit_type": unit_type.cast("int"), "unit_no": unit_no.cast("int")})


def unit_composition(df: DataFrame, within=HOUSEHOLD, age: str = "peage",
                     child_age: int = config.CHILD_AGE, child_cap: int = config.CHILD_CAP) -> DataFrame:
    """Add unit size and children under ``child_age`` (capped; NULL if any age is missing)."""
    unit = Window.partitionBy(*within, *UNIT_PARTS)
    kids = C.strict_sum(F.when(F.col(age) < child_age, 1).when(F.col(age).isNotNull(), 0), unit)
    return df.withColumns({
        "size": F.count(F.lit(1)).over(unit).cast("int"),
        "children": C.cap(kids, child_cap).cast("int"),
    })


def head_age(df: DataFrame, within=HOUSEHOLD, age: str = "peage", family_type: str = "prfamtyp",
             relation: str = "perrp") -> DataFrame:
    """Add the age of the unit's head.

    Families (types 1-3) take the oldest reference person of the household's
    families; unrelated subfamilies and individuals take their oldest member.
    """
    household = Window.partitionBy(*within)
    unit = Window.partitionBy(*within, *UNIT_PARTS)
    ref_age = F.when(C.in_list(F.col(relation), (1, 2)) & C.in_list(F.col(family_type), (1, 2, 3)),
                     F.col(age))
    family_head = F.max(ref_age).over(household)
    own_oldest = F.max(F.col(age)).over(unit)
    return df.withColumn("head_age", F.when(F.col("unit_type").isin(1, 2), family_head)
                         .otherwise(own_oldest).cast("int"))


def add_size_code(df: DataFrame, elderly_age: int = config.ELDERLY_AGE) -> DataFrame:
    """Add the threshold row code from size and head age."""
    return df.withColumn("size_code", C.size_code(F.col("size"), F.col("head_age"), elderly_age))


def nonworking_unit(df: DataFrame, within=HOUSEHOLD) -> DataFrame:
    """Add eligible members and ``nw``: every eligible member is not working.

    NULL when no member is eligible (has a known status).
    """
    unit = Window.partitionBy(*within, *UNIT_PARTS)
    eligible = F.count("notwork").over(unit)
    return df.withColumns({
        "eligible": eligible,
        "nw": F.when(eligible > 0, F.min("notwork").over(unit) == 1),
    })


def unit_total(df: DataFrame, value: str, name: str, within=HOUSEHOLD, skip_nulls: bool = True,
               partition_extra=()) -> DataFrame:
    """Give every member the unit total of ``value``.

    With ``skip_nulls`` NULLs are skipped and an all-NULL unit totals 0;
    otherwise any NULL member makes the total NULL.
    """
    unit = Window.partitionBy(*within, *UNIT_PARTS, *partition_extra)
    if skip_nulls:
        total = F.coalesce(F.sum(value).over(unit), F.lit(0.0))
    else:
        total = C.strict_sum(F.col(value), unit)
    return df.withColumn(name, total)


def annotate_units(df: DataFrame, within=HOUSEHOLD) -> DataFrame:
    """Units, composition, head age, size code and non-working status in one pass."""
    out = family_units(df)
    out = unit_composition(out, within)
    out = head_age(out, within)
    out = add_size_code(out)
    out = nonworking_unit(out, within)
    return mark_first_member(out, within)


def mark_first_member(df: DataFrame, within=HOUSEHOLD, order=("pulineno",)) -> DataFrame:
    """Flag one row per unit, so units can be counted without a distinct aggregation."""
    unit = Window.partitionBy(*within, *UNIT_PARTS).orderBy(*order)
    return df.withColumn("first_member", F.row_number().over(unit) == 1)
