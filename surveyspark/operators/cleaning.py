"""Harmonizing monthly person rows across the survey's layout eras.

Every step here is a projection or a filter: no shuffle, and Catalyst pushes
the filters and the column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C

# The cleaned person table, in order.
CLEAN_COLUMNS = ("year", "month", "hrhhid", "hrmis", "pulineno", "hufaminc", "hrhtype", "prfamtyp",
                 "prfamnum", "peage", "perrp", "pemlr", "earn", "weight_fn", "weight_or", "notwork",
                 "se_status")

ROW_ID = ("hryear4", "hrmonth", "hrhhid", "hrhhid2", "hrsersuf", "pulineno", "loaded_at")

# Monthly columns that the merge and the cleaning read.
CLEAN_INPUT = ROW_ID + ("pwsswgt", "pworwgt", "hrmis", "hrhtype", "hufaminc", "hefaminc", "prfamtyp", "prfamnum",
                        "perrp", "peage", "prtage", "pemlr", "penlfact", "prwntjob", "peio1cow", "pternwa",
                        "prernwa")


def _period(df: DataFrame):
    return F.col("hryear4") * 100 + F.col("hrmonth")


def _cols(df: DataFrame, name: str, dtype: str):
    return C.col_or_null(df.columns, name, dtype)


def bracket_column(df: DataFrame):
    """The monthly income bracket under the column name of its era."""
    return C.era_pick(_period(df), config.FAMINC_NEW_FROM, _cols(df, "hufaminc", "int"),
                      _cols(df, "hefaminc", "int"))


def age_column(df: DataFrame):
    return C.era_pick(_period(df), config.AGE_NEW_FROM, _cols(df, "peage", "int"), _cols(df, "prtage", "int"))


def earnings_column(df: DataFrame):
    return C.era_pick(_period(df), config.EARN_NEW_FROM, _cols(df, "pternwa", "double"),
                      _cols(df, "prernwa", "double"))


def select_universe(df: DataFrame, household_types=config.HOUSEHOLD_TYPES, person_types=None,
                    months=None, rotation=None, household_col: str = "hrhtype",
                    person_col: str = "prfamtyp", month_col: str = "hrmonth") -> DataFrame:
    """Keep private households (types 1-8); optionally person types, months or rotation groups.

    A NULL never passes a list filter.
    """
    cond = C.in_list(F.col(household_col), household_types)
    if person_types is not None:
        cond = cond & C.in_list(F.col(person_col), person_types)
    if months is not None:
        cond = cond & C.in_list(F.col(month_col), months)
    if rotation is not None:
        cond = cond & C.in_list(F.col("hrmis"), rotation)
    return df.filter(cond)


def harmonize_columns(df: DataFrame) -> DataFrame:
    """One name per concept: faminc, age, earn, final_weight, rotation_weight."""
    return df.select(*ROW_ID,
                     bracket_column(df).alias("faminc"),
                     age_column(df).alias("age"),
                     earnings_column(df).alias("earn"),
                     _cols(df, "pwsswgt", "double").alias("final_weight"),
                     _cols(df, "pworwgt", "double").alias("rotation_weight"))


def household_key(df: DataFrame, split_from: int = config.HOUSEHOLD_SPLIT_FROM_YEAR) -> DataFrame:
    """Household id from its split parts, and the id with the serial suffix."""
    household = C.household_id(F.col("hrhhid"), F.col("hrhhid2"), F.col("hryear4"), split_from)
    return df.select(*ROW_ID, household.alias("household"),
                     C.with_suffix(household, F.col("hrsersuf")).alias("household_sfx"))


def fill_weights(df: DataFrame, cols=("pwsswgt", "pworwgt"), names=("weight_fn", "weight_or")) -> DataFrame:
    """Missing weights become 0 (a person without a weight still belongs to a unit)."""
    return df.select(*ROW_ID, *[F.coalesce(F.col(c), F.lit(0.0)).alias(n) for c, n in zip(cols, names)])


def labor_status(df: DataFrame) -> DataFrame:
    """Self-employment flag and three-valued not-working status."""
    return df.select(*ROW_ID,
                     C.self_employed(F.col("peio1cow")).alias("se_status"),
                     C.not_working(F.col("prwntjob"), F.col("penlfact"), F.col("pemlr"),
                                   age_column(df)).alias("notwork"))


def harmonize_brackets(df: DataFrame, rules=config.BRACKET_RULES) -> DataFrame:
    """Monthly bracket and its recode to the annual coding."""
    bracket = bracket_column(df)
    return df.select(*ROW_ID, bracket.alias("bracket"),
                     C.recode_bracket(bracket, F.col("hryear4"), rules).alias("recoded"))


def clean_monthly(df: DataFrame, keep=()) -> DataFrame:
    """The cleaned person table from merged monthly rows, in one projection.

    ``keep`` passes further source columns through after the cleaned ones,
    for jobs that group by them (for example the state).
    """
    year = F.col("hryear4")
    per = _period(df)
    age = age_column(df)
    out = [
        year.alias("year"),
        F.col("hrmonth").alias("month"),
        C.household_id(F.col("hrhhid"), F.col("hrhhid2"), year).alias("hrhhid"),
        F.col("hrmis"),
        F.col("pulineno"),
        C.era_pick(per, config.FAMINC_NEW_FROM, _cols(df, "hufaminc", "int"),
                   _cols(df, "hefaminc", "int")).alias("hufaminc"),
        F.col("hrhtype"),
        F.col("prfamtyp"),
        F.col("prfamnum"),
        age.alias("peage"),
        F.col("perrp"),
        F.col("pemlr"),
        earnings_column(df).alias("earn"),
        F.coalesce(F.col("pwsswgt"), F.lit(0.0)).alias("weight_fn"),
        F.coalesce(F.col("pworwgt"), F.lit(0.0)).alias("weight_or"),
        C.not_working(F.col("prwntjob"), F.col("penlfact"), F.col("pemlr"), age).alias("notwork"),
        C.self_employed(F.col("peio1cow")).alias("se_status"),
    ]
    extra = [F.col(c).alias(f"src_{c}") for c in keep]
    return df.select(*out, *extra)


def apply_era_overrides(df: DataFrame, overrides=config.ERA_OVERRIDES, valid=config.VALID_RANGES,
                        year_col: str = "hryear4", month_col: str = "hrmonth") -> DataFrame:
    """Take fields from legacy columns before their cut-off, and blank fields outside their periods.

    Rules whose columns the frame lacks are skipped; legacy columns are dropped
    afterwards, so the result has one column per field.
    """
    per = F.col(year_col) * 100 + F.col(month_col)
    updates = {}
    for rule in overrides:
        if rule.legacy in df.columns:
            current = F.col(rule.target) if rule.target in df.columns else F.lit(None)
            updates[rule.target] = F.when(per < rule.before, F.col(rule.legacy)).otherwise(current)
    for rule in valid:
        if rule.column in df.columns:
            inside = F.lit(True)
            if rule.first is not None:
                inside = inside & (per >= rule.first)
            if rule.last is not None:
                inside = inside & (per <= rule.last)
            base = updates.get(rule.column, F.col(rule.column))
            updates[rule.column] = F.when(inside, base)
    out = df.withColumns(updates) if updates else df
    legacy = [r.legacy for r in overrides if r.legacy in df.columns]
    return out.drop(*legacy)
