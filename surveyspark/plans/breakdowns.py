"""The monthly measures for parts of the population, and the sampling error of the child measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import impute as I
from surveyspark.plans import imputation as IP
from surveyspark.plans import monthly as M

MONTH = ("year", "month")
FRESH_MONTHS = (1, 5)  # months in sample in which a household is new, or new again


def _spread(rate: str) -> Column:
    """Sample standard deviation of replicate rates, NULL for fewer than two."""
    return F.when(F.count(rate) > 1, F.stddev_samp(rate))


def monthly_poverty_series_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three measures per survey month and state, with mean and spread over the replicates.

    People, units and draws are those of the national series; only the final
    shares are split by state, so weighted sums over states give the national rates.
    """
    rates = IP.measures_of(IP.series_sums(spark, tables_dir, split=("gestfips",)), (*MONTH, "gestfips", "replicate"))
    child = F.max("child_nonwork")
    return rates.groupBy(*MONTH, "gestfips").agg(
        F.max("persons").alias("persons"),
        F.avg("income_poverty").alias("income_poverty"), _spread("income_poverty").alias("income_poverty_sd"),
        F.avg("earnings_poverty").alias("earnings_poverty"), _spread("earnings_poverty").alias("earnings_poverty_sd"),
        child.alias("child_nonwork"), F.when(child.isNotNull(), F.lit(0.0)).alias("child_nonwork_sd"))


def _shares(people: DataFrame, by) -> DataFrame:
    """Per group and replicate: persons, and the plain and the weighted share of poor among those with an income."""
    poor, w = C.poverty_flag(F.col("fincome"), F.col("threshold")), F.col("weight_fn")
    known = F.when(poor.isNotNull(), w)
    return people.groupBy(*MONTH, *by, "replicate").agg(
        F.count(F.lit(1)).alias("persons"), F.avg(poor.cast("double")).alias("plain"),
        C.ratio(F.sum(F.when(poor, w).when(poor.isNotNull(), F.lit(0.0))), F.sum(known)).alias("weighted"))


def nonworking_family_poverty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income poverty of people, and of children, in families whose eligible members are all out of work."""
    people = IP.imputed_replicates(spark, tables_dir, draws=("family_income",)).filter("nw")
    groups = F.when(F.col("peage") < config.CHILD_AGE, F.array(F.lit("all"), F.lit("children"))).otherwise(
        F.array(F.lit("all")))
    return _shares(people.withColumn("people", F.explode(groups)), ("people",)).groupBy(*MONTH, "people").agg(
        F.max("persons").alias("persons"), F.avg("plain").alias("poor_share"),
        F.avg("weighted").alias("weighted_share"), _spread("weighted").alias("weighted_sd"))


def fresh_rotation_poverty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income poverty among households in their first or fifth month in the sample, beside everyone's.

    Units and draws use everyone; only the final share is restricted.
    """
    people = IP.imputed_replicates(spark, tables_dir, draws=("family_income",), keep=("hrmis",))
    fresh = F.coalesce(F.col("src_hrmis").isin(*FRESH_MONTHS), F.lit(False))
    poor, w = C.poverty_flag(F.col("fincome"), F.col("threshold")), F.col("weight_fn")

    def rate(among: Column) -> Column:
        known = among & poor.isNotNull()
        return C.ratio(F.sum(F.when(known, F.when(poor, w).otherwise(0.0))), F.sum(F.when(known, w)))

    rates = people.groupBy(*MONTH, "replicate").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(fresh).alias("fresh_persons"),
        rate(F.lit(True)).alias("all"), rate(fresh).alias("fresh"))
    out = rates.groupBy(*MONTH).agg(
        F.max("persons").alias("persons"), F.max("fresh_persons").alias("fresh_persons"),
        F.avg("all").alias("all_rate"), F.avg("fresh").alias("fresh_rate"), _spread("fresh").alias("fresh_sd"))
    return out.withColumn("gap", F.col("fresh_rate") - F.col("all_rate"))


def child_rate_sampling_error(persons: DataFrame) -> DataFrame:
    """The share of children in non-working families per month, with its sampling error by households.

    Households are the sampled clusters: the error comes from how much the
    households' weighted deviations from the month's rate vary. Months whose
    children have no known status or weight have no rate.
    """
    kids = persons.filter((F.col("peage") < config.CHILD_AGE) & (F.col("bracket") > 0))
    w = F.when(F.col("nw").isNotNull() & (F.col("weight_fn") > 0), F.col("weight_fn"))
    homes = kids.groupBy(*MONTH, "hrhhid").agg(F.sum(w).alias("w"), F.sum(F.when(F.col("nw"), w).otherwise(w * 0))
                                               .alias("wx"))
    rates = homes.groupBy(*MONTH).agg(C.ratio(F.sum("wx"), F.sum("w")).alias("rate"))  # one row per month
    n, z = F.count("w"), F.col("wx") - F.col("rate") * F.col("w")
    out = I.join_null_safe(homes, F.broadcast(rates), MONTH).groupBy(*MONTH).agg(
        n.alias("households"), F.first("rate").alias("rate"),
        F.when(n > 1, F.sqrt(n / (n - 1) * F.sum(z * z)) / F.sum("w")).alias("se"))
    return out.withColumns({"lower": F.col("rate") - 2 * F.col("se"), "upper": F.col("rate") + 2 * F.col("se")})


def child_rate_sampling_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return child_rate_sampling_error(M.unit_persons(spark, tables_dir))


def earnings_poverty_by_rotation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings poverty of households in their last interview (``leaving``), and of those that return after a break.

    Earnings are asked in months 4 and 8 in the sample only. Units and draws
    use everyone; only the final shares are split.
    """
    people = IP.imputed_replicates(spark, tables_dir, draws=("self_employment",)).withColumns({
        "fincome": F.lit(None).cast("double"),
        "leaving": F.when(F.col("hrmis") == 8, True).when(F.col("hrmis") == 4, False)})
    by = (*MONTH, "leaving")
    sums = IP.replicate_sums(people, ("leaving",)).filter("leaving IS NOT NULL")
    rates = IP.measures_of(sums, (*by, "replicate", "earn_den"))
    return rates.groupBy(*by).agg(
        F.max("persons").alias("persons"), F.coalesce(F.max("earn_den"), F.lit(0.0)).alias("weight"),
        F.avg("earnings_poverty").alias("rate"), _spread("earnings_poverty").alias("sd"))


IMPUTATION_SHARE = 1.1  # weight of the variance between ten replicates: 1 + 1/10


def imputed_rate_errors(people: DataFrame) -> DataFrame:
    """Margin of error of income and earnings poverty: sampled households and random draws together.

    ``people`` are imputed persons, one row per replicate. Within a replicate,
    the sampling error comes from how much households' weighted deviations
    from the rate vary. Their squares are expanded, so one pass over sums per
    household gives rate and error. The variance between replicates is added.
    """
    people = M.person_earnings(people)
    w, wo, priced = F.col("weight_fn"), F.col("weight_or"), F.col("threshold").isNotNull()
    poor = C.poverty_flag(F.col("fincome"), F.col("threshold"))
    unit = people.groupBy(*MONTH, "replicate", "src_hrhhid", "hrhhid", "unit_type", "unit_no").agg(
        F.sum(F.when(poor, w)).alias("income_poor"), F.sum(F.when(poor.isNotNull(), w)).alias("income_all"),
        F.count_if(priced & (w > 0)).alias("income_n"), F.count_if(priced & (wo > 0)).alias("earnings_n"),
        F.coalesce(F.sum("annual_earn"), F.lit(0.0)).alias("earned"), F.first("threshold").alias("threshold"),
        F.sum(F.when(priced, wo)).alias("earnings_all"))
    unit = unit.withColumn("earnings_poor", F.when(F.col("earned") < F.col("threshold"), F.col("earnings_all")))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
    homes = unit.groupBy(*MONTH, "replicate", "hrhhid").agg(
        *[total(f"{m}_{part}") for m in ("income", "earnings") for part in ("poor", "all")],
        F.sum("income_n").alias("income_n"), F.sum("earnings_n").alias("earnings_n"))
    rows = homes.selectExpr(*MONTH, "replicate", "stack(2, 'income', income_poor, income_all, income_n, "
                                                 "'earnings', earnings_poor, earnings_all, earnings_n) AS (measure, x, w, n)")
    x, w = F.col("x"), F.col("w")
    sums = rows.groupBy(*MONTH, "replicate", "measure").agg(
        F.count_if(F.col("n") > 0).alias("households"), F.count_if(w > 0).alias("homes"), F.sum(w).alias("w"),
        F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(x * w).alias("xw"), F.sum(w * w).alias("ww"))
    rate, n = C.ratio(F.col("x"), F.col("w")), F.col("homes")
    squares = F.greatest(F.col("xx") - 2 * F.col("r") * F.col("xw") + F.col("r") * F.col("r") * F.col("ww"), F.lit(0.0))
    each = sums.filter("households > 0").withColumn("r", rate).withColumn(
        "variance", F.when(n > 1, n / (n - 1) * squares / (F.col("w") * F.col("w"))))
    out = each.groupBy(*MONTH, "measure").agg(
        F.max("households").alias("households"), F.avg("r").alias("rate"), _spread("r").alias("imputation_sd"),
        F.sqrt(F.avg("variance")).alias("sampling_se"))
    out = out.withColumn("total_se", F.sqrt(F.pow("sampling_se", F.lit(2.0))
                                            + IMPUTATION_SHARE * F.pow("imputation_sd", F.lit(2.0))))
    return out.withColumns({"lower": F.col("rate") - 2 * F.col("total_se"), "upper": F.col("rate") + 2 * F.col("total_se")})


def imputed_rate_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imputed_rate_errors(IP.imputed_replicates(spark, tables_dir))
