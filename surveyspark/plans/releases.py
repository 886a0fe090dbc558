"""The child measure over time in two more ways: from release to release, and child by child."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.operators import deliveries
from surveyspark.plans import monthly as M
from surveyspark.plans.series import month_counter

MONTH = ("year", "month")
HOME = ("hryear4", "hrmonth", "hrhhid")


# ---------------------------------------------------------------- releases

def known_at_releases(persons: DataFrame) -> DataFrame:
    """Every household-month as it was known at the end of each calendar month that brought rows for it.

    ``release`` is the first day of that month. A household is repeated once
    per release of its own, so rows grow with late deliveries only.
    """
    dated = persons.withColumn("_in", F.trunc("loaded_at", "month"))
    releases = F.collect_set("_in").over(Window.partitionBy(*HOME))
    return (dated.withColumn("_all", releases).withColumn("release", F.explode("_all")).filter("_in <= release")
            .drop("_in", "_all"))


def child_rate_releases(persons: DataFrame) -> DataFrame:
    """The share of children in non-working families at each release that brought rows for a survey month.

    Per household and release, its sums replace those of its release before;
    the changes are added up over the releases. Only a month's releases are
    gathered in one window, never its households.
    """
    known = known_at_releases(persons)
    merged = deliveries.merge_late_deliveries(known, (*deliveries.PERSON_MONTH_KEY, "release"))
    people = M.unit_persons(persons.sparkSession, "", keep=("release",), merged=merged, apart=("src_release",))
    kid = (F.col("peage") < config.CHILD_AGE) & (F.col("bracket") > 0)
    # Weights are summed as decimals, so that taking away what was added leaves nothing behind.
    w = F.when(kid & F.col("nw").isNotNull(), F.col("weight_fn")).otherwise(0.0).cast("decimal(28,6)")
    homes = people.groupBy(*MONTH, "src_hrhhid", F.col("src_release").alias("release")).agg(
        F.sum(w).alias("den"), F.sum(F.when(F.col("nw"), w).otherwise(F.lit(0).cast("decimal(28,6)"))).alias("num"))
    # A release may leave a household without private persons; then it has no row, and its sums end.
    at = known.select(F.col("hryear4").alias("year"), F.col("hrmonth").alias("month"), F.col("hrhhid").alias("src_hrhhid"),
                      "release").distinct()
    states = at.join(homes, [*MONTH, "src_hrhhid", "release"], "left").fillna(0, ["den", "num"])
    before = Window.partitionBy(*MONTH, "src_hrhhid").orderBy("release")
    change = lambda name: (F.col(name) - F.lag(name, 1, 0).over(before)).alias(name)
    changes = states.select(*MONTH, "release", change("den"), change("num")).groupBy(*MONTH, "release").agg(
        F.sum("den").alias("den"), F.sum("num").alias("num"))
    delivered = persons.groupBy(F.col("hryear4").alias("year"), F.col("hrmonth").alias("month"),
                                F.trunc("loaded_at", "month").alias("release")).agg(F.count(F.lit(1)).alias("delivered"))
    order = Window.partitionBy(*MONTH).orderBy("release")
    den, num = (F.sum(c).over(order).cast("double") for c in ("den", "num"))
    rows = delivered.join(changes, [*MONTH, "release"]).withColumn("rate", C.ratio(num, den)).withColumn(
        "previous_rate", F.lag("rate").over(order))
    return rows.select(*MONTH, "release", "delivered", "rate", "previous_rate",
                       F.round(F.col("rate") - F.col("previous_rate"), 9).alias("revision"))


def child_rate_releases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late deliveries revised each month's share of children in non-working families."""
    return child_rate_releases(M.monthly_persons(spark, tables_dir))


# ---------------------------------------------------------------- flows

LINE = ("src_hrhhid", "src_hrsersuf", "pulineno")


def linked_children(children: DataFrame) -> DataFrame:
    """Children with ``nw_before`` from the month before, where exactly one child there fits, and fits no other.

    The household id, serial suffix and line must agree, the second id part
    unless it is missing, the month in sample must be one higher, and the age
    equal or one higher.
    """
    now = children.withColumn("_t", month_counter())
    before = now.select(*LINE, (F.col("_t") + 1).alias("_t"), (F.col("hrmis") + 1).alias("hrmis"),
                        F.col("src_hrhhid2").alias("_part"), F.col("peage").alias("_age"), F.col("nw").alias("nw_before"))
    fits = ((F.col("src_hrhhid2") == F.col("_part")) | F.col("src_hrhhid2").isNull() | F.col("_part").isNull()) & (
        F.col("peage") - F.col("_age")).isin(0, 1)
    pairs = now.join(before, [*LINE, "_t", "hrmis"]).filter(fits)
    # A person is told by the line and the second id part.
    alone = lambda part: F.count(F.lit(1)).over(Window.partitionBy(*LINE, "_t", part)) == 1
    return pairs.withColumn("_only", alone("src_hrhhid2") & alone("_part")).filter("_only").select(
        *MONTH, "weight_fn", "nw", "nw_before")


def child_nonwork_flows(persons: DataFrame) -> DataFrame:
    """Children who enter and leave non-working families from one month to the next, per survey month."""
    kids = persons.filter((F.col("peage") < config.CHILD_AGE) & (F.col("bracket") > 0))
    linked = linked_children(kids.filter("nw IS NOT NULL"))
    w, now, before = F.col("weight_fn"), F.col("nw"), F.col("nw_before")
    share = lambda moved, among: C.ratio(F.sum(F.when(moved, w).when(among, F.lit(0.0))), F.sum(F.when(among, w)))
    flows = linked.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("linked"), F.count_if(now & ~before).alias("entered"),
        F.count_if(~now & before).alias("exited"), share(now & ~before, ~before).alias("entry_rate"),
        share(~now & before, before).alias("exit_rate"))
    return kids.groupBy(*MONTH).agg(F.count("nw").alias("children")).join(flows, list(MONTH), "left").fillna(
        0, ["linked", "entered", "exited"])


def child_nonwork_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How children move into and out of families without work, following the same children across interviews."""
    return child_nonwork_flows(M.unit_persons(spark, tables_dir, keep=("hrhhid2", "hrsersuf")))
