"""Era rules and constants of the estimation, kept as data.

Periods are written as integers ``yyyymm``. The defaults are the values the
published monthly series was built with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Survey month at which each monthly column takes over from its older name.
FAMINC_NEW_FROM = 201001      # hefaminc replaces hufaminc
AGE_NEW_FROM = 201205         # prtage replaces peage
EARN_NEW_FROM = 200301        # prernwa replaces pternwa
HOUSEHOLD_SPLIT_FROM_YEAR = 2005  # household id arrives in two parts

# Household types 1-8 are private households; 9 and 10 are group quarters.
HOUSEHOLD_TYPES = tuple(range(1, 9))

# Class-of-worker codes for the self-employed: monthly peio1cow, annual a_clswkr.
MONTHLY_SELF_EMPLOYED = (6, 7)
ANNUAL_SELF_EMPLOYED = (5, 6)

# Estimation parameters.
WEEKS_WORKED = 50            # weekly earnings are annualized at fifty weeks
BANDWIDTH = 500.0            # spread of the kernel noise added to donor incomes
ELDERLY_AGE = 65             # head age from which the elderly threshold rows apply
CHILD_AGE = 18               # children are members younger than this
CHILD_CAP = 8                # children beyond eight share the last grid column
SIZE_CODE_CAP = 11           # size code of nine or more people
CELL_SIZE_CAP = 4            # matching cell caps the size code at four
CELL_KIDS_CAP = 2            # matching cell caps the children at two
REPLICATES = 10              # independent imputation replicates per month
PRICE_BASE = 165.4           # price level of the threshold grid's base year
PRICE_LAG_MONTHS = 12        # monthly thresholds use prices from a year earlier
ANNUAL_PRICE_MONTH = 2       # annual thresholds use February prices of the file year
MIN_WORKING_AGE = 14         # labor status is unknown below this age

MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)


@dataclass(frozen=True)
class BracketRule:
    """Recoding of the monthly income bracket for survey years first..last."""

    first_year: int
    last_year: int | None
    shift_positive: int = 0
    merge_codes: tuple = ()              # shifted codes that are merged ...
    merge_to: int | None = None          # ... into this one
    nonresponse_to: int | None = None    # codes -3..-1 become this


# Monthly brackets recoded to the annual supplement's coding, by survey year.
BRACKET_RULES = (
    BracketRule(2000, 2001, shift_positive=-1),
    BracketRule(2002, 2004, shift_positive=-1, merge_codes=(14, 15), merge_to=13, nonresponse_to=0),
)


@dataclass(frozen=True)
class Layout:
    """Month range covered by one fixed-width record layout."""

    name: str
    first: int
    last: int | None


# Record layouts of the monthly files and the months they cover.
LAYOUTS = (
    Layout("lay1998", 199801, 200404),
    Layout("lay2004", 200405, 200912),
    Layout("lay2010", 201001, 201204),
    Layout("lay2012", 201205, None),
)


@dataclass(frozen=True)
class EraOverride:
    """A field taken from a legacy column before a cut-off month."""

    target: str
    legacy: str
    before: int


@dataclass(frozen=True)
class ValidRange:
    """A field that only carries meaning within [first, last]; blank outside."""

    column: str
    first: int | None
    last: int | None


# Legacy positions and validity windows of the older extract program.
ERA_OVERRIDES = (
    EraOverride("hrhhid", "hrhhid_legacy", 199509),
    EraOverride("hrmonth", "hrmonth_legacy", 199801),
    EraOverride("industry", "industry_legacy", 200301),
    EraOverride("occupation", "occupation_legacy", 200301),
    EraOverride("hrhhid2", "hrhhid2_legacy", 200405),
)
# Fields of the monthly person table that an older column holds before the cut-off.
PERSON_OVERRIDES = (
    EraOverride("prernwa", "pternwa", 200301),
    EraOverride("hefaminc", "hufaminc", 201001),
    EraOverride("prtage", "peage", 201205),
)
PERSON_RANGES = (ValidRange("hrhhid2", 200405, None),)
VALID_RANGES = (
    ValidRange("qstnum", 199801, None),
    ValidRange("occurnum", 199801, None),
    ValidRange("pwcmpwgt", 199801, None),
    ValidRange("gtco", 199601, None),
    ValidRange("gemsa", None, 200404),
    ValidRange("gemsast", 200405, None),
)


@dataclass(frozen=True)
class Estimation:
    """Parameters of the monthly estimation, defaulting to the published run."""

    seed: int = 20161001
    replicates: int = REPLICATES
    bandwidth: float = BANDWIDTH
