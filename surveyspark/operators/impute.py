"""Hot-deck imputation of dollar incomes from annual donors.

Each monthly recipient draws one donor, uniformly and with replacement, from
the donors of the same survey year and matching cell, and takes the donor's
income plus Gaussian kernel noise (a draw from a kernel density estimate of
the cell's incomes).

The draw is a join, not a per-cell sample:

1. donors are numbered 1..n within (year, cell);
2. each recipient hashes its own key to a rank in 1..n of its cell;
3. recipients join donors on the rank plus the number of donors in the cells
   before, one whole number that stands for (year, cell, rank).

A single key keeps the code that Spark generates for both draws in one stage
below 8,000 bytes a method. Java doesn't compile longer methods, and
interpreting them takes many times as long.

Numbering uses a salt: a cell is split into buckets of about ``BUCKET_DONORS``
donors by a hash of the donor key, donors are numbered inside their bucket, and
each bucket is offset by the sizes of the buckets before it. So no window
partition grows with a cell, and the numbers are still exactly 1..n. Cell sizes
are bounded by the cell domain (years x a few hundred cells) and are broadcast;
bucket offsets are one row per ``BUCKET_DONORS`` donors.

The numbered donors are written to a table in the shared checkpoint folder
(which also cuts their lineage) and counted. Up to ``BROADCAST_DONOR_BYTES`` they are broadcast, so recipient rows
keep their household distribution through the draw and the unit aggregation
after it needs no exchange. Donors with neighbouring numbers are broadcast as one
row with an array for each value, which takes eight bytes for an income instead
of a whole row. Above the bound both sides are shuffled on that number,
which spreads every cell evenly over the ranks. Recipients that draw nothing
then get spread-out negative numbers, which no donor has, so they don't meet in
one task either.

People who are repeated for each replicate stay in one cell, so their cell is
looked up before they are repeated (``find_cells``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyspark import config
from surveyspark.functions import columns as C
from surveyspark.functions import draws
from surveyspark.operators.donors import combine_sources
from surveyspark.session import work_dir

CELL = ("primary", "bracket", "size_cell", "kids_cell")
# Donors that one window partition numbers, on average, at most.
BUCKET_DONORS = 50_000
# Different numbers given to recipients that draw nothing.
IDLE_RANKS = 1 << 20
# Largest size of the donors' values that is broadcast, and how much a text and any other value are taken to need.
BROADCAST_DONOR_BYTES = 160_000_000
TEXT_BYTES, VALUE_BYTES = 40, 8
# Donors in one broadcast row.
BLOCK_DONORS = 4096


def match_cell(persons: DataFrame, size_cap: int = config.CELL_SIZE_CAP,
               child_cap: int = config.CELL_KIDS_CAP) -> DataFrame:
    """Recipient cell: primary-family flag, recoded bracket, capped size code and children."""
    return persons.withColumns({
        "primary": F.col("prfamtyp").between(1, 3),
        "size_cell": C.cap(F.col("size_code"), size_cap).cast("int"),
        "kids_cell": C.cap(F.col("children"), child_cap).cast("int"),
    })


def donor_cells(donors: DataFrame, size_cap: int = config.CELL_SIZE_CAP,
                child_cap: int = config.CELL_KIDS_CAP) -> DataFrame:
    """Donor cell on the same four keys."""
    return donors.withColumns({
        "primary": F.col("famtyp").between(1, 3),
        "bracket": F.col("hufaminc"),
        "size_cell": C.cap(F.col("nppl"), size_cap).cast("int"),
        "kids_cell": C.cap(F.col("nkid"), child_cap).cast("int"),
    })


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner",
                   extra=None) -> DataFrame:
    """Equi-join on ``keys`` where a NULL key part matches NULL; one copy of each key is kept.

    The right side's keys are renamed first, so the two sides may share
    lineage (a frame joined to an aggregate of itself). Spark plans the
    null-safe equality as an ordinary hash-join key. ``extra`` is an optional
    further condition built from the left's and the renamed right's columns.
    """
    keys = list(keys)
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    if extra is not None:
        cond = cond & extra
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer"):
        joined = joined.withColumns({k: F.coalesce(F.col(k), F.col(f"_r_{k}")) for k in keys})
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_donors(donors: DataFrame, cell=CELL, order=("h_idnum", "a_lineno"),
                bucket_donors: int = BUCKET_DONORS) -> tuple[DataFrame, DataFrame]:
    """Number donors 1..n within (year, cell); return the ranked donors and the cell sizes."""
    key = ["year", *cell]
    buckets = donors.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / bucket_donors).alias("_buckets"))
    salted = (join_null_safe(donors, F.broadcast(buckets), key)
              .withColumn("_salt", F.pmod(F.xxhash64(*order), F.col("_buckets")).cast("int")).drop("_buckets"))
    within = Window.partitionBy(*key, "_salt").orderBy(*order)
    salted = salted.withColumn("_local", F.row_number().over(within))
    sizes = salted.groupBy(*key, "_salt").agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(*key).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumns({
        "_offset": F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)),
        "n_donors": F.sum("_bucket_n").over(Window.partitionBy(*key)),
    })
    ranked = join_null_safe(salted, offsets.select(*key, "_salt", "_offset"), key + ["_salt"]).select(
        *donors.columns, (F.col("_local") + F.col("_offset")).cast("int").alias("rank"))
    cell_sizes = offsets.groupBy(*key).agg(F.first("n_donors").cast("int").alias("n_donors"))
    return ranked, cell_sizes


def number_donors(donors: DataFrame, values, cell=CELL, prefix: str = "donor_") -> DataFrame:
    """Donors numbered 1..n within (year, cell), with ``values`` renamed ``prefix + name``."""
    key = ["year", *cell]
    ranked, _ = rank_donors(donors.select(*key, "h_idnum", "a_lineno", *[v for v in values
                                                                          if v not in ("h_idnum", "a_lineno")]),
                            cell)
    return ranked.select(*key, F.col("rank").alias("_r_rank"), *[F.col(v).alias(prefix + v) for v in values])


def store_numbered(spark, pools: dict) -> dict:
    """Write numbered donor pools in one job, as one table partitioned by pool, and read each back.

    The table lives in the shared checkpoint folder, so the draws read small
    stored rows rather than recomputing the donor plan, and it can be counted.
    """
    path = work_dir(spark, "numbered_donors")
    union = None
    for name, frame in pools.items():
        tagged = frame.withColumn("pool", F.lit(name))
        union = tagged if union is None else union.unionByName(tagged, allowMissingColumns=True)
    union.write.mode("overwrite").partitionBy("pool").parquet(path)
    stored = spark.read.parquet(path)
    return {name: stored.filter(F.col("pool") == name).select(*frame.columns) for name, frame in pools.items()}


def _cells(numbered: DataFrame, cell=CELL) -> DataFrame:
    """Donors in each (year, cell), and in all cells before it; broadcast."""
    key = ["year", *cell]
    sizes = numbered.groupBy(*key).agg(F.max("_r_rank").cast("long").alias("_n"))
    # One row for each year and cell, so a window over all of them stays small.
    earlier = Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))


def find_cells(recipients: DataFrame, pools: dict, cell=CELL) -> DataFrame:
    """Add the recipients' place among the cells of each numbered pool, as ``hot_deck`` needs it for that purpose."""
    for purpose, numbered in pools.items():
        found = _cells(numbered, cell).withColumnsRenamed({"_n": f"{purpose}-n", "_before": f"{purpose}-before"})
        recipients = join_null_safe(recipients, found, ["year", *cell], "left")
    return recipients


def text_keys(people: DataFrame, keys) -> tuple[DataFrame, tuple]:
    """Add the keys as the draws hash them, and return their names: written as text once, not for each replicate."""
    names = tuple(f"{k}-key" for k in keys)
    return people.withColumns({n: draws.key_text(F.col(k)) for n, k in zip(names, keys)}), names


def _blocks(picked: DataFrame, names) -> DataFrame:
    """Donors with neighbouring places as one row: ``_block``, and an array for each value, in order of place."""
    rows = F.sort_array(F.collect_list(F.struct("_r_place", *names)))
    return picked.groupBy(F.floor((F.col("_r_place") - 1) / BLOCK_DONORS).alias("_block")).agg(rows.alias("_rows")).select(
        "_block", *[F.col("_rows")[name].alias(f"_all_{name}") for name in names])


def hot_deck(recipients: DataFrame, donors: DataFrame, values, seed: int, purpose: str, keys,
             cell=CELL, prefix: str = "donor_", eligible=None,
             broadcast_rows: int | None = -1, numbered: DataFrame | None = None) -> DataFrame:
    """Draw one donor per recipient row from the same year and cell.

    ``keys`` identify a recipient row (including the replicate, if any); the
    draw depends only on them, the seed and ``purpose``. ``values`` are donor
    columns copied as ``prefix + name``; all are NULL when the cell has no
    donor. NULL cell parts match NULL. Rows where ``eligible`` is not true
    draw nothing, which keeps every row (and the rows' distribution) in place.
    ``numbered`` is the stored result of ``number_donors`` for these donors,
    when the caller has already written it. Up to ``broadcast_rows`` donors are
    broadcast (None: never; by default as many as ``BROADCAST_DONOR_BYTES`` holds).
    """
    key, names = ["year", *cell], [prefix + v for v in values]
    if numbered is None:
        numbered = store_numbered(recipients.sparkSession,
                                  {purpose: number_donors(donors, values, cell, prefix)})[purpose]
    if broadcast_rows == -1:
        kinds = dict(numbered.dtypes)
        broadcast_rows = BROADCAST_DONOR_BYTES // sum(TEXT_BYTES if kinds[n] == "string" else VALUE_BYTES for n in names)
    picked = join_null_safe(numbered, _cells(numbered, cell), key).select(
        (F.col("_before") + F.col("_r_rank")).alias("_r_place"), *names)
    found = recipients if f"{purpose}-n" in recipients.columns else find_cells(recipients, {purpose: numbered}, cell)
    place = F.col(f"{purpose}-before") + draws.uniform_pick(seed, purpose, F.col(f"{purpose}-n"), *[F.col(k) for k in keys])
    if eligible is not None:
        place = F.when(eligible, place)
    if broadcast_rows is not None and numbered.count() <= broadcast_rows:
        joined = found.withColumn("_place", place - 1).join(
            F.broadcast(_blocks(picked, names)), F.floor(F.col("_place") / BLOCK_DONORS) == F.col("_block"), "left")
        at = (F.col("_place") % BLOCK_DONORS).cast("int")
        return joined.select(*recipients.columns, *[F.get(f"_all_{n}", at).alias(n) for n in names])
    idle = -1 - F.pmod(draws.hash_int(seed, purpose, *[F.col(k) for k in keys]), F.lit(IDLE_RANKS))
    joined = found.withColumn("_place", F.coalesce(place, idle)).join(picked, F.col("_place") == F.col("_r_place"), "left")
    return joined.select(*recipients.columns, *names)


def kernel_noise(df: DataFrame, value: str, name: str, seed: int, purpose: str, keys,
                 bandwidth: float = config.BANDWIDTH) -> DataFrame:
    """``name`` = ``value`` + a normal draw of spread ``bandwidth`` keyed on ``keys``.

    The draw is only made where ``value`` is present (NULL stays NULL).
    """
    noise = draws.standard_normal(seed, purpose, *[F.col(k) for k in keys]) * F.lit(float(bandwidth))
    return df.withColumn(name, F.when(F.col(value).isNotNull(), F.col(value) + noise))


FAMILY_INCOME = "family-income-donor"
SELF_EMPLOYMENT = "self-employment-donor"


def self_employed_donors(donors: DataFrame) -> DataFrame:
    """Self-employed donors with their largest income source as ``se_income``."""
    return combine_sources(donors.filter(C.in_list(F.col("clswkr"), config.ANNUAL_SELF_EMPLOYED)))


def numbered_pools(spark, donors: DataFrame, purposes=(FAMILY_INCOME, SELF_EMPLOYMENT)) -> dict:
    """The donor pools of ``purposes`` numbered and stored in one job, keyed by draw purpose."""
    pools = {FAMILY_INCOME: lambda: number_donors(donors, ["ftotval"]),
             SELF_EMPLOYMENT: lambda: number_donors(self_employed_donors(donors), ["se_income"])}
    return store_numbered(spark, {purpose: pools[purpose]() for purpose in purposes})


def impute_family_income(recipients: DataFrame, donors: DataFrame, seed: int, keys,
                         bandwidth: float = config.BANDWIDTH, level: str = "person",
                         person=("pulineno",), unit=("unit_type", "unit_no"),
                         numbered: DataFrame | None = None) -> DataFrame:
    """Add ``fincome``: a drawn donor's family income plus kernel noise; NULL without a donor.

    With ``level`` 'person' every person draws on its own, so relatives may
    get different incomes. With 'unit' the draw is keyed on the unit instead
    of the person (``person`` columns of ``keys`` are replaced by ``unit``), so
    all members of a unit, who share its cell, get the same donor and noise.
    """
    if level == "unit":
        keys = tuple(k for k in keys if k not in person) + tuple(unit)
    elif level != "person":
        raise ValueError(f"unknown imputation level {level!r}")
    drawn = hot_deck(recipients, donors, ["ftotval"], seed, FAMILY_INCOME, keys, numbered=numbered)
    out = kernel_noise(drawn, "donor_ftotval", "fincome", seed, "family-income-noise", keys, bandwidth)
    return out.drop("donor_ftotval")


def impute_self_employment(recipients: DataFrame, donors: DataFrame, seed: int, keys,
                           bandwidth: float = config.BANDWIDTH, numbered: DataFrame | None = None) -> DataFrame:
    """Add ``selfemp`` for self-employed recipients: largest income source of a self-employed donor.

    The draw is independent of the family-income draw (another purpose). Only
    self-employed recipients draw; the others get NULL.
    """
    drawn = hot_deck(recipients, self_employed_donors(donors), ["se_income"], seed, SELF_EMPLOYMENT, keys,
                     eligible=F.col("se_status"), numbered=numbered)
    drawn = kernel_noise(drawn, "donor_se_income", "selfemp", seed, "self-employment-noise", keys, bandwidth)
    return drawn.drop("donor_se_income")


def with_replicates(df: DataFrame, n: int = config.REPLICATES, text: str | None = None) -> DataFrame:
    """One copy of every row per replicate 1..n (after all deterministic steps).

    ``text`` names a further column with the replicate as text, as the draws
    hash it, so that they needn't write each row's number out again.
    """
    if text is None:
        return df.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(n))))
    each = F.create_map(*[F.lit(part) for r in range(1, n + 1) for part in (r, str(r))])
    return df.select("*", F.explode(each).alias("replicate", text))


def cell_coverage(recipients: DataFrame, donors: DataFrame, cell=CELL) -> DataFrame:
    """Donors and recipients per (year, cell), 0 for none; NULL key parts match NULL."""
    key = ["year", *cell]
    r = recipients.groupBy(*key).agg(F.count(F.lit(1)).alias("recipients"),
                                     F.count_if(F.col("se_status")).alias("se_recipients"))
    d = donors.groupBy(*key).agg(F.count(F.lit(1)).alias("donors"),
                                 F.count_if(C.in_list(F.col("clswkr"), config.ANNUAL_SELF_EMPLOYED))
                                 .alias("se_donors"))
    joined = join_null_safe(d, r, key, "full")
    return joined.select(*key, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                 for c in ("donors", "recipients", "se_donors", "se_recipients")])
