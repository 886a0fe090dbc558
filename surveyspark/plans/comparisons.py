"""The monthly estimates beside other evidence: the annual rate, reported incomes, official reweightings, other lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import impute as I
from surveyspark.operators import thresholds as T
from surveyspark.plans import annual as A
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M
from surveyspark.plans import revisions as R
from surveyspark.sources.tables import read_table

MONTH = ("year", "month")
MARCH = 3


# ---------------------------------------------------------------- annual rate

def compare_monthly_to_annual(annual: DataFrame, replicates: DataFrame) -> DataFrame:
    """Each income year's annual rate beside the mean monthly rate of the survey year after it.

    Every month with a rate counts equally, whatever its weights; ``months``
    says how many there are, so partial years show.
    """
    monthly = replicates.groupBy(*MONTH).agg(F.avg("rate").alias("rate"))
    years = monthly.groupBy((F.col("year") - 1).cast("int").alias("income_year")).agg(
        F.avg("rate").alias("monthly_mean"), F.count("rate").cast("int").alias("months"))
    both = annual.select("income_year", F.col("rate").alias("annual_rate")).join(years, "income_year", "full")
    return both.select("income_year", "annual_rate", "monthly_mean", F.coalesce("months", F.lit(0)).alias("months"),
                       (F.col("monthly_mean") - F.col("annual_rate")).alias("gap"))


def compare_monthly_to_annual_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_monthly_to_annual(A.annual_poverty_rate_job(spark, tables_dir),
                                     IP.monthly_income_poverty_job(spark, tables_dir))


# ---------------------------------------------------------------- reported incomes

def link_mutually(people: DataFrame, donors: DataFrame) -> DataFrame:
    """Add ``reported``: the family income on a person's own annual record, where the match leaves no doubt.

    Household id, year and person line must name exactly one annual record and
    exactly one of ``people``; otherwise, or if the record has no income,
    ``reported`` is NULL. No row is added or lost.
    """
    records = donors.groupBy(F.col("year"), F.col("h_idnum").alias("hrhhid"), F.col("a_lineno").alias("pulineno")).agg(
        F.count(F.lit(1)).alias("_records"), F.first("ftotval").alias("_income")).filter("_records = 1")
    rivals = F.count(F.lit(1)).over(Window.partitionBy("year", "hrhhid", "pulineno"))
    found = people.withColumn("_rivals", rivals).join(records, ["year", "hrhhid", "pulineno"], "left")
    return found.withColumn("reported", F.when(F.col("_rivals") == 1, F.col("_income"))).drop(
        "_rivals", "_records", "_income")


def march_reported_poverty(people: DataFrame) -> DataFrame:
    """March income poverty with reported incomes where known, and the draws' rate for the same persons.

    ``people`` are imputed persons of March, one row per replicate, with
    ``reported`` from :func:`link_mutually`.
    """
    w, limit = F.col("weight_fn"), F.col("threshold")
    linked = F.col("reported").isNotNull()

    def share(income, among=F.lit(True)):
        poor = C.poverty_flag(income, limit)
        known = among & poor.isNotNull()
        return C.ratio(F.sum(F.when(known, F.when(poor, w).otherwise(0.0))), F.sum(F.when(known, w)))

    rates = people.groupBy("year", "replicate").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(linked).alias("linked"),
        share(F.col("reported")).alias("reported_rate"), share(F.col("fincome"), linked).alias("imputed_rate"),
        share(F.coalesce("reported", "fincome")).alias("march_rate"))
    return rates.groupBy("year").agg(
        F.max("persons").alias("persons"), F.max("linked").alias("linked"), F.max("reported_rate").alias("reported_rate"),
        F.avg("imputed_rate").alias("imputed_rate"), F.avg("march_rate").alias("march_rate"))


def march_reported_poverty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How poverty in March changes when people's own annual records replace drawn incomes.

    Only March persons are linked and drawn for; their draws are those of the monthly series.
    """
    march = IP.recipients(spark, tables_dir).filter(F.col("month") == MARCH)
    people = link_mutually(march, A.donor_pool(spark, tables_dir))
    return march_reported_poverty(IP.imputed_replicates(spark, tables_dir, people=people, draws=("family_income",)))


# ---------------------------------------------------------------- official reweightings

def official_weights(revised: DataFrame, december: DataFrame, years=(2000, 2002), december_of: int = 2007) -> DataFrame:
    """(year, month, qstnum, occurnum, new_weight) of both reweightings.

    Keys that the first one holds more than once are ambiguous and left out.
    """
    first = (revised.filter(F.col("year").between(*years))
             .groupBy("year", F.col("hrmonth").alias("month"), "qstnum", "occurnum")
             .agg(F.count(F.lit(1)).alias("n"), F.first("nwsswgt").alias("new_weight")).filter("n = 1").drop("n"))
    second = december.select(F.lit(december_of).alias("year"), F.lit(12).alias("month"), "qstnum", "occurnum",
                             F.col("decwgt").alias("new_weight"))
    return first.unionByName(second)


def reweighted_child_series(persons: DataFrame, weights: DataFrame, revised_month) -> DataFrame:
    """The child measure with revised weights beside the one with the weights as delivered.

    ``revised_month`` tells the months that were reweighted. There, a child
    without a revised weight weighs nothing and counts in ``unrevised``; in all
    other months both rates are equal. Only children meet the weight tables.
    """
    kids = persons.filter((F.col("peage") < config.CHILD_AGE) & (F.col("bracket") > 0)).select(
        *MONTH, F.col("src_qstnum").alias("qstnum"), F.col("src_occurnum").alias("occurnum"), "weight_fn", "nw")
    known = F.col("nw").isNotNull()
    joined = kids.join(weights, [*MONTH, "qstnum", "occurnum"], "left").withColumn("_revised", revised_month)
    weight = F.when(F.col("_revised"), F.coalesce("new_weight", F.lit(0.0))).otherwise(F.col("weight_fn"))
    share = lambda w: C.ratio(F.sum(F.when(known, F.when(F.col("nw"), w).otherwise(0.0))), F.sum(F.when(known, w)))
    return joined.groupBy(*MONTH).agg(
        F.count("nw").alias("children"),
        F.count_if(known & F.col("_revised") & F.col("new_weight").isNull()).alias("unrevised"),
        share(F.col("weight_fn")).alias("delivered_rate"), share(weight).alias("revised_rate"))


def reweighted_child_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children in non-working families per month with both official reweightings, and without.

    The first reweighting covers 2000 to 2002 except March 2000, the second December 2007.
    """
    period = F.col("year") * 100 + F.col("month")
    revised_month = (F.col("year").between(2000, 2002) & (period != 200003)) | (period == 200712)
    weights = official_weights(read_table(spark, tables_dir, "revised_weights"),
                               read_table(spark, tables_dir, "december_weights"))
    return reweighted_child_series(M.unit_persons(spark, tables_dir, keep=("qstnum", "occurnum")), weights, revised_month)


# ---------------------------------------------------------------- other lags

def _threshold(lags, lag: int) -> str:
    return "threshold" if lag == lags[0] else f"threshold_{lag}"


def _months_back(year, lag: int):
    """Months from year 0 to the month that lies ``lag`` months before a survey month.

    It is worked out for every person, where whole numbers cost much less than dates.
    """
    return year * 12 + F.col("month") - 1 - lag


def _year_of(months):
    return F.floor(months / 12).cast("int")


def _surveyed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int | None]:
    """The survey months, read once and held as a short list, and the first of them counted from year 0."""
    rows = [tuple(r) for r in IP.survey_months(spark, tables_dir).dropna().collect()]
    months = spark.createDataFrame(rows, "year int, month int")
    return months, min((year * 12 + month - 1 for year, month in rows), default=None)


def lagged_recipients(spark: SparkSession, tables_dir: str, *lags: int) -> DataFrame:
    """Recipients with thresholds and donor years of the months that lie ``lags`` months before their survey month.

    A person has one row for each donor year (``year``), so lags that lead to
    the same year share it. ``threshold`` belongs to the first lag,
    ``threshold_<lag>`` to any other; it is NULL in rows of another donor year.
    The calendar is bounded, so the shifted thresholds are still broadcast.
    Survey months whose earlier month lies before the first one surveyed are
    left out for that lag, since nothing prices or fills them.
    """
    months, first = _surveyed(spark, tables_dir)
    people = M.unit_persons(spark, tables_dir, keep=("hrhhid2", "hrsersuf"))
    base = {lag: _months_back(F.col("survey_year"), lag) for lag in lags}
    donor_year = {lag: F.when(base[lag] >= first, _year_of(base[lag])) for lag in lags}
    for lag in lags:
        earlier = months.select(_months_back(F.col("year"), lag).alias("_base")).filter(F.col("_base") >= first).select(
            _year_of(F.col("_base")).alias("year"), (F.col("_base") % 12 + 1).alias("month"))
        priced = T.monthly_thresholds(earlier, A.grid(spark, tables_dir), A.prices(spark, tables_dir))
        survey = F.add_months(F.make_date("year", "month", F.lit(1)), lag)
        shifted = priced.withColumn("_survey", survey).withColumns(
            {"year": F.year("_survey"), "month": F.month("_survey")}).drop("_survey")
        people = T.attach_threshold(people, shifted).withColumnRenamed("threshold", f"_{_threshold(lags, lag)}")
    people = I.match_cell(people).withColumnRenamed("year", "survey_year")
    people = people.withColumn("year", F.explode(F.array_compact(F.array_distinct(F.array(*donor_year.values())))))
    names = [_threshold(lags, lag) for lag in lags]
    return people.withColumns({name: F.when(F.col("year") == donor_year[lag], F.col(f"_{name}"))
                               for lag, name in zip(lags, names)}).drop(*[f"_{name}" for name in names])


def lagged_poverty(spark: SparkSession, tables_dir: str, *lags: int) -> DataFrame:
    """(year, month, lag, donor_year, rate, sd): monthly income poverty with donors and thresholds ``lag`` months back.

    With a lag of 0 this is the monthly series. Incomes in the annual records
    are those of the year before, so a lag moves the incomes nearer to or
    farther from the month that people were asked in. A draw depends on the
    donor year, not on the lag, so lags with the same donor year use one draw.
    """
    _, first = _surveyed(spark, tables_dir)
    people = IP.imputed_replicates(spark, tables_dir, people=lagged_recipients(spark, tables_dir, *lags),
                                   draws=("family_income",)).withColumnRenamed("year", "donor_year")
    poor = {lag: C.poverty_flag(F.col("fincome"), F.col(_threshold(lags, lag))) for lag in lags}
    w = F.col("weight_fn")
    sums = people.groupBy(F.col("survey_year").alias("year"), "month", "donor_year", "replicate").agg(
        *[F.sum(F.when(p, w).when(p.isNotNull(), F.lit(0.0))).alias(f"num_{lag}") for lag, p in poor.items()],
        *[F.sum(F.when(p.isNotNull(), w)).alias(f"den_{lag}") for lag, p in poor.items()])
    at = F.array(*[F.struct(F.lit(lag).alias("lag"), C.ratio(F.col(f"num_{lag}"), F.col(f"den_{lag}")).alias("rate"),
                            _months_back(F.col("year"), lag).alias("base")) for lag in lags])
    rates = sums.select("year", "month", "donor_year", F.explode(at).alias("at")).filter(
        (F.col("at.base") >= first) & (_year_of(F.col("at.base")) == F.col("donor_year")))
    return rates.groupBy("year", "month", F.col("at.lag").alias("lag"), "donor_year").agg(
        F.avg("at.rate").alias("rate"), F.when(F.count("at.rate") > 1, F.stddev_samp("at.rate")).alias("sd"))


def lagged_poverty_series_job(spark: SparkSession, tables_dir: str, lags=(0, 1)) -> DataFrame:
    """Monthly income poverty at several lags, one below the other, to see how much the lag matters."""
    return lagged_poverty(spark, tables_dir, *lags)
