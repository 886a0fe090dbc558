"""Reading the stored input tables, and storing tables by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveyspark.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a new table below the shared checkpoint folder.

    For results that several later steps read, so that they are computed once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_IN_TASK = 100_000  # rows that ``spread`` gives a task on average, at most


def spread(df: DataFrame, *keys: str, rows: int = ROWS_IN_TASK) -> DataFrame:
    """Distribute a stored table by ``keys``, over more tasks the more rows it has.

    Adaptive execution merges tasks until there are about as many as cores, by
    the size of their compressed rows. Steps that repeat each row per replicate
    or hold a sum for each household then need memory that grows with the
    table. It leaves a given number of tasks alone. The rows are counted, so
    ``df`` should come straight from a table.
    """
    tasks = -(-df.count() // rows)
    few = tasks <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(*keys) if few else df.repartition(tasks, *keys)


def by_period(df: DataFrame, keys=("year", "month")) -> DataFrame:
    """Distribute rows by period for a partitioned write, with adaptive rebalancing.

    The rebalance hint hashes rows by period and lets adaptive execution split
    a period that is larger than a task's target size over several tasks (and
    merge small ones), so one oversized month never lands in a single task and
    each task writes few, evenly sized files.
    """
    return df.hint("rebalance", *keys)


def write_periods(df: DataFrame, path: str, keys=("year", "month"), mode: str = "overwrite") -> None:
    """Store a table partitioned by period.

    With dynamic partition overwrite, an overwrite replaces exactly the
    periods present in ``df`` and leaves the others.
    """
    (by_period(df, keys).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def read_periods(spark: SparkSession, path: str, schema: StructType, start=None, end=None,
                 year: str = "year", month: str = "month") -> DataFrame:
    """Read a period-partitioned table back, keeping only periods in [start, end].

    ``start`` and ``end`` are ``(year, month)`` pairs. The filter is on the
    partition columns, so only the requested folders are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.filter((F.col(year) > start[0]) | ((F.col(year) == start[0]) & (F.col(month) >= start[1])))
    if end is not None:
        df = df.filter((F.col(year) < end[0]) | ((F.col(year) == end[0]) & (F.col(month) <= end[1])))
    return df.select(*schema.fieldNames())
