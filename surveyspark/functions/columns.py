"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Missing values follow the survey's rules: a NULL comparison never
matches a rule, and list membership of NULL is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark import config


def col_or_null(df_columns, name: str, dtype: str) -> Column:
    """The column if the frame has it, else a typed NULL (absent equals all missing)."""
    if name in df_columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def period(year: Column | str, month: Column | str) -> Column:
    """Survey month as the integer yyyymm."""
    return F.col(year) * 100 + F.col(month) if isinstance(year, str) else year * 100 + month


def in_list(c: Column, values) -> Column:
    """Membership that is false, never NULL, for a NULL value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def era_pick(per: Column, new_from: int, old: Column, new: Column) -> Column:
    """The old era's column before ``new_from`` (yyyymm), the new one from it."""
    return F.when(per < new_from, old).otherwise(new)


def household_id(hrhhid: Column, hrhhid2: Column, year: Column,
                 split_from: int = config.HOUSEHOLD_SPLIT_FROM_YEAR) -> Column:
    """Household id: the two id parts concatenated from ``split_from`` on.

    ``concat_ws`` skips a NULL second part, so it adds nothing.
    """
    return F.when(year >= split_from, F.concat_ws("", hrhhid, hrhhid2)).otherwise(hrhhid)


def with_suffix(household: Column, suffix: Column) -> Column:
    """Household id followed by a serial suffix; '-1' or NULL means no suffix."""
    return F.when(suffix.isNull() | (suffix == "-1"), household).otherwise(F.concat(household, suffix))


def self_employed(peio1cow: Column) -> Column:
    return in_list(peio1cow, config.MONTHLY_SELF_EMPLOYED)


def not_working(prwntjob: Column, penlfact: Column, pemlr: Column, age: Column,
                min_age: int = config.MIN_WORKING_AGE) -> Column:
    """Three-valued not-working status: 1 not working, 0 working, NULL unknown.

    The first matching rule wins; a comparison with NULL does not match, which
    ``when`` gives for free since a NULL condition is not true.
    """
    return (
        F.when((prwntjob == 1) & ~penlfact.isin(1, 3) & (pemlr != 6), F.lit(1))
        .when((pemlr == 7) & in_list(penlfact, (6, -1)), F.lit(1))
        .when((age < min_age) | pemlr.between(5, 7), F.lit(None))
        .when(pemlr.isin(3, 4), F.lit(1))
        .when(pemlr.isin(1, 2), F.lit(0))
        .otherwise(F.lit(None))
        .cast("int")
    )


def recode_bracket(bracket: Column, year: Column, rules=config.BRACKET_RULES) -> Column:
    """Monthly income bracket in the annual supplement's coding, by survey year."""
    expr = None
    for rule in rules:
        hit = year >= rule.first_year
        if rule.last_year is not None:
            hit = hit & (year <= rule.last_year)
        shifted = F.when(bracket > 0, bracket + rule.shift_positive).otherwise(bracket)
        if rule.merge_codes:
            shifted = F.when(shifted.isin(list(rule.merge_codes)), F.lit(rule.merge_to)).otherwise(shifted)
        if rule.nonresponse_to is not None:
            shifted = F.when(bracket.between(-3, -1), F.lit(rule.nonresponse_to)).otherwise(shifted)
        expr = F.when(hit, shifted) if expr is None else expr.when(hit, shifted)
    return bracket if expr is None else expr.otherwise(bracket).cast("int")


def size_code(size: Column, head_age: Column, elderly_age: int = config.ELDERLY_AGE,
              cap: int = config.SIZE_CODE_CAP) -> Column:
    """Threshold row code: 1/2 for one person, 3/4 for two (elderly head), else size + 2.

    With an unknown head age one- and two-person units also take size + 2.
    """
    plain = F.least(size + 2, F.lit(cap))
    return (
        F.when(head_age.isNull(), plain)
        .when(size == 1, F.when(head_age >= elderly_age, F.lit(2)).otherwise(F.lit(1)))
        .when(size == 2, F.when(head_age >= elderly_age, F.lit(4)).otherwise(F.lit(3)))
        .otherwise(plain)
        .cast("int")
    )


def cap(c: Column, limit: int) -> Column:
    """Cap at ``limit`` leaving NULL alone (``least`` would turn NULL into the limit)."""
    return F.when(c > limit, F.lit(limit)).otherwise(c)


def strict_sum(c: Column, window=None) -> Column:
    """Aggregate (or windowed) sum that is NULL when any input is NULL."""
    n_values, n_rows, total = F.count(c), F.count(F.lit(1)), F.sum(c)
    if window is not None:
        n_values, n_rows, total = n_values.over(window), n_rows.over(window), total.over(window)
    return F.when(n_values == n_rows, total)


def greatest_strict(*cols: Column) -> Column:
    """Row maximum that is NULL when any input is NULL."""
    any_null = None
    for c in cols:
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(~any_null, F.greatest(*cols))


def sum_strict(*cols: Column) -> Column:
    """Row sum; NULL when any input is NULL (plain ``+`` already propagates NULL)."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def poverty_flag(resource: Column, threshold: Column) -> Column:
    """Strictly below the threshold; NULL if either side is missing."""
    return resource < threshold


def ratio(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL for a zero or missing denominator."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))
