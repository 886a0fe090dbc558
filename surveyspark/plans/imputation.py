"""Monthly poverty with imputed incomes: thresholds, cells, draws and replicate rates.

Plan of the monthly series::

    annual  -> donors -> cells -> numbered donors ---------------------------.
    monthly -> merge -> clean -> units -> threshold -> cell -> replicates -> draws
            -> person income flag, unit earnings flag -> rates per (month, replicate)
            -> mean and spread per month and measure

Person rows are distributed by household-month in the merge and stay so:
thresholds, cell sizes and bucket offsets are bounded by the calendar and the
cell domain and are broadcast, and the numbered donors are broadcast when
their counted rows stay under the bound. Above it both sides are shuffled on
(year, cell, rank), where adaptive execution splits any skewed rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import impute as I
from surveyspark.operators import measures, thresholds as T
from surveyspark.plans import annual as A
from surveyspark.plans import monthly as M
from surveyspark.sources.tables import kept

# A recipient row: survey month, household and person, with the id parts
# that keep people of households sharing an id apart.
PERSON_KEYS = ("year", "month", "src_hrhhid", "src_hrhhid2", "src_hrsersuf", "pulineno")
PERSON_OUT = ("year", "month", "hrhhid", "pulineno")


def survey_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (M.monthly_persons(spark, tables_dir)
            .select(F.col("hryear4").alias("year"), F.col("hrmonth").alias("month")).distinct())


def thresholds_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.monthly_thresholds(survey_months(spark, tables_dir), A.grid(spark, tables_dir),
                                A.prices(spark, tables_dir))


def recipients(spark: SparkSession, tables_dir: str, est: config.Estimation = config.Estimation(),
               merged: DataFrame | None = None, keep=()) -> DataFrame:
    """Private-household persons with units, unit threshold and imputation cell.

    ``keep`` carries further monthly columns along as ``src_<name>``.
    """
    persons = M.unit_persons(spark, tables_dir, keep=("hrhhid2", "hrsersuf") + tuple(keep), merged=merged)
    persons = T.attach_threshold(persons, thresholds_by_month(spark, tables_dir))
    return I.match_cell(persons)


def donors_with_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.donor_cells(A.donor_pool(spark, tables_dir))


# ---------------------------------------------------------------- lookups

def read_threshold_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.grid(spark, tables_dir)


def price_index_from_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.prices(spark, tables_dir)


def monthly_thresholds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds_by_month(spark, tables_dir)


def align_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.align_periods(survey_months(spark, tables_dir))


def attach_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = M.unit_rows(M.unit_persons(spark, tables_dir))
    out = T.attach_threshold(persons, thresholds_by_month(spark, tables_dir))
    return out.select(*M.UNIT_KEY, "size_code", "children", "threshold")


def match_cell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = I.match_cell(M.unit_persons(spark, tables_dir))
    return persons.select(*PERSON_OUT, "primary", "bracket", "size_code", "children", "size_cell", "kids_cell")


def imputation_coverage(people: DataFrame, donors: DataFrame, cell=I.CELL) -> DataFrame:
    """Per survey month: recipients, and those (by count and weight) whose cell has no donor.

    Donor cell sizes are bounded by the cell domain and are broadcast; the
    recipient rows keep their distribution and are aggregated partially.
    """
    key = ["year", *cell]
    sizes = donors.groupBy(*key).agg(F.count(F.lit(1)).alias("_donors"))
    marked = I.join_null_safe(people, F.broadcast(sizes), key, "left")
    none = F.col("_donors").isNull()
    w = F.col("weight_fn")
    out = marked.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(none).alias("persons_without_donor"),
        F.sum(w).alias("weight"), F.sum(F.when(none, w).otherwise(0.0)).alias("weight_without_donor"))
    return out.withColumn("share_without_donor", C.ratio(F.col("weight_without_donor"), F.col("weight")))


def imputation_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's weighted population falls in cells that no donor can fill."""
    return imputation_coverage(I.match_cell(M.unit_persons(spark, tables_dir)), donors_with_cells(spark, tables_dir))


def cell_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.cell_coverage(I.match_cell(M.unit_persons(spark, tables_dir)), donors_with_cells(spark, tables_dir))


# ---------------------------------------------------------------- draws

def hot_deck_job(spark: SparkSession, tables_dir: str, seed: int = config.Estimation.seed) -> DataFrame:
    persons = I.match_cell(M.unit_persons(spark, tables_dir, keep=("hrhhid2", "hrsersuf")))
    drawn = I.hot_deck(persons, donors_with_cells(spark, tables_dir), ["h_idnum", "a_lineno", "ftotval"], seed,
                       I.FAMILY_INCOME, PERSON_KEYS)
    return drawn.select(*PERSON_OUT, "donor_h_idnum", "donor_a_lineno", "donor_ftotval")


def kernel_noise_job(spark: SparkSession, tables_dir: str, seed: int = config.Estimation.seed,
                     bandwidth: float = config.BANDWIDTH) -> DataFrame:
    donors = A.donor_pool(spark, tables_dir).filter(F.col("ftotval").isNotNull())
    out = I.kernel_noise(donors, "ftotval", "noisy", seed, "donor-noise", ("year", "h_idnum", "a_lineno"),
                         bandwidth)
    return out.select("year", "h_idnum", "a_lineno", "ftotval", "noisy")


def impute_family_income_job(spark: SparkSession, tables_dir: str,
                             est: config.Estimation = config.Estimation()) -> DataFrame:
    persons = I.match_cell(M.unit_persons(spark, tables_dir, keep=("hrhhid2", "hrsersuf")))
    out = I.impute_family_income(persons, donors_with_cells(spark, tables_dir), est.seed, PERSON_KEYS,
                                 est.bandwidth)
    return out.select(*PERSON_OUT, *I.CELL, "fincome")


def impute_self_employment_job(spark: SparkSession, tables_dir: str,
                               est: config.Estimation = config.Estimation()) -> DataFrame:
    persons = I.match_cell(M.unit_persons(spark, tables_dir, keep=("hrhhid2", "hrsersuf")))
    out = I.impute_self_employment(persons, donors_with_cells(spark, tables_dir), est.seed, PERSON_KEYS,
                                   est.bandwidth)
    return out.select(*PERSON_OUT, "se_status", "selfemp")


def imputed_replicates(spark: SparkSession, tables_dir: str, est: config.Estimation = config.Estimation(),
                       merged: DataFrame | None = None, people: DataFrame | None = None,
                       draws=("family_income", "self_employment"), level: str = "person",
                       keep=()) -> DataFrame:
    """Recipients repeated per replicate with independent draws (by default both).

    ``people`` are the recipients when the caller has already built them.
    Each draw depends only on the seed and the row's key, so leaving one out
    does not change the other.
    """
    people = recipients(spark, tables_dir, est, merged, keep) if people is None else people
    donors = donors_with_cells(spark, tables_dir)
    purposes = {"family_income": I.FAMILY_INCOME, "self_employment": I.SELF_EMPLOYMENT}
    pools = I.numbered_pools(spark, donors, [purposes[d] for d in draws])
    columns = people.columns
    people, keys = I.text_keys(I.find_cells(people, pools), PERSON_KEYS)
    people, keys = I.with_replicates(people, est.replicates, "replicate-key"), (*keys, "replicate-key")
    if "family_income" in draws:
        people = I.impute_family_income(people, donors, est.seed, keys, est.bandwidth, level=level, person=keys[-2:-1],
                                        numbered=pools.get(I.FAMILY_INCOME))
    if "self_employment" in draws:
        people = I.impute_self_employment(people, donors, est.seed, keys, est.bandwidth,
                                          numbered=pools.get(I.SELF_EMPLOYMENT))
    added = [name for name, drawn in (("fincome", "family_income"), ("selfemp", "self_employment")) if drawn in draws]
    return people.select(*columns, "replicate", *added)


def with_replicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed_replicates(spark, tables_dir).select(*PERSON_OUT, "replicate", "fincome", "selfemp")


# ---------------------------------------------------------------- rates

def income_poverty(people: DataFrame, by=("year", "month", "replicate")) -> DataFrame:
    """Per (month, replicate): weighted share with imputed family income below the threshold."""
    poor = C.poverty_flag(F.col("fincome"), F.col("threshold"))
    return measures.weighted_rate(people.withColumn("poor", poor), "poor", "weight_fn", by)


def earnings_poverty(people: DataFrame, weeks: int = config.WEEKS_WORKED) -> DataFrame:
    """Per (month, replicate): weighted share whose unit earnings fall below the threshold.

    All members of a unit share its flag, so the rate is computed from one
    aggregate row per unit (its earnings, threshold and summed weight). The
    unit grouping contains the household-month the rows are distributed by,
    so it needs no exchange of person rows.
    """
    people = M.person_earnings(people, weeks=weeks)
    unit_key = ("year", "month", "replicate", "src_hrhhid", "hrhhid", "unit_type", "unit_no")
    per_unit = people.groupBy(*unit_key).agg(
        F.coalesce(F.sum("annual_earn"), F.lit(0.0)).alias("unit_earn"),
        F.first("threshold").alias("threshold"),
        F.sum("weight_or").alias("weight_or"))
    per_unit = per_unit.withColumn("poor", C.poverty_flag(F.col("unit_earn"), F.col("threshold")))
    return measures.weighted_rate(per_unit, "poor", "weight_or", ("year", "month", "replicate"))


def monthly_income_poverty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = imputed_replicates(spark, tables_dir, draws=("family_income",))
    return income_poverty(people).select("year", "month", "replicate", "rate")


def monthly_income_poverty_by_unit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income poverty per month and replicate with one family-income draw per poverty unit."""
    people = imputed_replicates(spark, tables_dir, draws=("family_income",), level="unit")
    return income_poverty(people).select("year", "month", "replicate", "rate")


def monthly_income_poverty_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income poverty per survey month, state and replicate, with its weighted sums.

    The draws are keyed on the person, so the states' sums add up to the
    national sums of the same replicate; the state only refines the final
    (partially aggregated) grouping.
    """
    people = imputed_replicates(spark, tables_dir, draws=("family_income",), keep=("gestfips",))
    people = people.withColumnRenamed("src_gestfips", "gestfips")
    return income_poverty(people, ("year", "month", "gestfips", "replicate")).select(
        "year", "month", "gestfips", "replicate", "numerator", "denominator", "rate")


def monthly_earnings_poverty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = imputed_replicates(spark, tables_dir, draws=("self_employment",))
    return earnings_poverty(people).select("year", "month", "replicate", "rate")


def link_annual(monthly: DataFrame, donors: DataFrame, march: int = 3) -> DataFrame:
    """March monthly respondents matched to their own annual record (household and line)."""
    m = monthly.filter(F.col("month") == march)
    d = donors.select(F.col("year").alias("_y"), F.col("h_idnum"), F.col("a_lineno"), "ftotval", "wsalval",
                      "sempval", "farmval")
    joined = m.join(d, (m["year"] == d["_y"]) & (m["hrhhid"] == d["h_idnum"]) & (m["pulineno"] == d["a_lineno"]))
    return joined.select("year", "hrhhid", "pulineno", "ftotval", "wsalval", "sempval", "farmval")


def link_annual_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_annual(M.cleaned_persons(spark, tables_dir), A.donor_pool(spark, tables_dir))


def replicate_sums(people: DataFrame, split=(), weeks: int = config.WEEKS_WORKED,
                   child_age: int = config.CHILD_AGE) -> DataFrame:
    """What the three monthly measures are made of, summed per (month, replicate) in one pass over the imputed rows.

    Rows are first reduced to one row per unit and replicate (carrying the
    income-poverty and child sums of its members and the unit's earnings),
    then to one row per month and replicate. ``split`` names person columns
    that only the final sums are split by; a unit's earnings stay those of all
    its members. For each measure there are the weights of poor and of known
    persons (``_num``, ``_den``); all sums of disjoint parts can be added up.
    """
    people = M.person_earnings(people, weeks=weeks)
    poor_income = C.poverty_flag(F.col("fincome"), F.col("threshold"))
    w = F.col("weight_fn")
    kid = (F.col("peage") < child_age) & (F.col("bracket") > 0)
    unit_key = ("year", "month", "replicate", "src_hrhhid", "hrhhid", "unit_type", "unit_no")
    per_unit = people.groupBy(*unit_key, *split).agg(
        F.sum(F.when(poor_income, w).when(poor_income.isNotNull(), F.lit(0.0))).alias("inc_num"),
        F.sum(F.when(poor_income.isNotNull(), w)).alias("inc_den"),
        F.coalesce(F.sum("annual_earn"), F.lit(0.0)).alias("unit_earn"),
        F.first("threshold").alias("threshold"),
        F.sum("weight_or").alias("weight_or"),
        F.sum(F.when(kid & F.col("nw"), w)).alias("kid_num"),
        F.sum(F.when(kid & F.col("nw").isNotNull(), w)).alias("kid_den"),
        F.count_if(kid).alias("kids"), F.count(F.lit(1)).alias("persons"))
    if split:
        per_unit = per_unit.withColumn("unit_earn", F.sum("unit_earn").over(Window.partitionBy(*unit_key)))
    poor_earn = C.poverty_flag(F.col("unit_earn"), F.col("threshold"))
    wo = F.col("weight_or")
    return per_unit.groupBy("year", "month", "replicate", *split).agg(
        F.sum("inc_num").alias("inc_num"), F.sum("inc_den").alias("inc_den"),
        F.sum(F.when(poor_earn, wo).when(poor_earn.isNotNull(), F.lit(0.0))).alias("earn_num"),
        F.sum(F.when(poor_earn.isNotNull(), wo)).alias("earn_den"),
        F.coalesce(F.sum("kid_num"), F.lit(0.0)).alias("kid_num"),
        F.coalesce(F.sum("kid_den"), F.lit(0.0)).alias("kid_den"),
        F.sum("kids").alias("kids"), F.sum("persons").alias("persons"))


def series_sums(spark: SparkSession, tables_dir: str, est: config.Estimation = config.Estimation(),
                merged: DataFrame | None = None, split=()) -> DataFrame:
    """The sums of :func:`replicate_sums` per (month, replicate), repeating only what differs between replicates.

    ``split`` names monthly columns that only the sums are split by.

    People are stored once, with the columns the measures use and their unit's
    earnings, while they still lie together by household. Income draws are then
    summed person by person. Earnings differ only in units with a self-employed
    member, so only those are repeated and gathered again; everybody else, and
    the child measure, is summed once and joined to every replicate (a table
    bounded by the calendar).
    """
    own = Window.partitionBy(*M.WITHIN, "unit_type", "unit_no")
    none = F.lit(None).cast("double")
    people = M.person_earnings(recipients(spark, tables_dir, est, merged, split).withColumn("selfemp", none))
    people = kept(people.withColumns({
        "varies": F.coalesce(F.max("se_status").over(own), F.lit(False)),
        "unit_earn": F.coalesce(F.sum("annual_earn").over(own), F.lit(0.0))}).select(
            *PERSON_KEYS, "hrhhid", "unit_type", "unit_no", *I.CELL, "threshold", "weight_fn", "weight_or", "peage", "nw",
            "earn", "se_status", "varies", "unit_earn", *[F.col(f"src_{c}").alias(c) for c in split]), "series_people")
    donors = donors_with_cells(spark, tables_dir)
    pools = I.numbered_pools(spark, donors)
    month = ("year", "month", *split)

    located = I.find_cells(people.select(*PERSON_KEYS, *I.CELL, "threshold", "weight_fn", *split),
                           {I.FAMILY_INCOME: pools[I.FAMILY_INCOME]})
    located, keys = I.text_keys(located, PERSON_KEYS)
    drawn = I.impute_family_income(I.with_replicates(located, est.replicates, "replicate-key"), donors, est.seed,
                                   (*keys, "replicate-key"), est.bandwidth, numbered=pools[I.FAMILY_INCOME])
    poor, w = C.poverty_flag(F.col("fincome"), F.col("threshold")), F.col("weight_fn")
    income = drawn.groupBy(*month, "replicate").agg(
        F.sum(F.when(poor, w).when(poor.isNotNull(), F.lit(0.0))).alias("inc_num"),
        F.sum(F.when(poor.isNotNull(), w)).alias("inc_den"), F.count(F.lit(1)).alias("persons"))

    alike = ~F.col("varies") & F.col("threshold").isNotNull()
    low, wo = F.col("unit_earn") < F.col("threshold"), F.col("weight_or")
    fixed = people.groupBy(*month).agg(F.sum(F.when(alike, F.when(low, wo).otherwise(0.0))).alias("_num"),
                                       F.sum(F.when(alike, wo)).alias("_den"))
    changing = I.impute_self_employment(I.with_replicates(people.filter("varies"), est.replicates), donors, est.seed,
                                        (*PERSON_KEYS, "replicate"), est.bandwidth, numbered=pools[I.SELF_EMPLOYMENT])
    changing = replicate_sums(changing.withColumn("fincome", none), split).select(*month, "replicate", "earn_num", "earn_den")
    kid = (F.col("peage") < config.CHILD_AGE) & (F.col("bracket") > 0)
    children = people.groupBy(*month).agg(
        F.coalesce(F.sum(F.when(kid & F.col("nw"), w)), F.lit(0.0)).alias("kid_num"),
        F.coalesce(F.sum(F.when(kid & F.col("nw").isNotNull(), w)), F.lit(0.0)).alias("kid_den"),
        F.count_if(kid).alias("kids"))
    added = lambda a, b: F.when(F.col(a).isNotNull() | F.col(b).isNotNull(),
                                F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))).alias(a)
    out = I.join_null_safe(income, F.broadcast(fixed), month, "left")
    out = I.join_null_safe(out, F.broadcast(changing), (*month, "replicate"), "left")
    return (I.join_null_safe(out, F.broadcast(children), month, "left")
            .select(*month, "replicate", "inc_num", "inc_den", added("earn_num", "_num"), added("earn_den", "_den"),
                    "kid_num", "kid_den", "kids", "persons"))


def measures_of(sums: DataFrame, by=("year", "month", "replicate")) -> DataFrame:
    """The three measures (income_poverty, earnings_poverty, child_nonwork) from the sums of :func:`replicate_sums`."""
    return sums.select(*by, "persons",
                       C.ratio(F.col("inc_num"), F.col("inc_den")).alias("income_poverty"),
                       C.ratio(F.col("earn_num"), F.col("earn_den")).alias("earnings_poverty"),
                       F.when(F.col("kids") > 0, C.ratio(F.col("kid_num"), F.col("kid_den"))).alias("child_nonwork"))


def replicate_measures(people: DataFrame, split=()) -> DataFrame:
    """The three monthly measures per (month, replicate, *split), with the number of persons.

    The child measure uses no draw, so it comes out equal in every replicate.
    """
    return measures_of(replicate_sums(people, split), ("year", "month", "replicate", *split))


def measure_rows(measures_: DataFrame) -> DataFrame:
    """Measures side by side as rows (year, month, replicate, measure, rate)."""
    return measures_.unpivot(["year", "month", "replicate"], ["income_poverty", "earnings_poverty", "child_nonwork"],
                             "measure", "rate")


def replicate_rates(people: DataFrame) -> DataFrame:
    """The three monthly measures as rows (year, month, replicate, measure, rate)."""
    return measure_rows(replicate_measures(people))
