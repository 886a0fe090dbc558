"""Dealing rows out by ranges of an id, with the ranges known before the rows are moved."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NULL = -2**63


def range_starts(ids: DataFrame, column: str, times: int = 1) -> np.ndarray:
    """Smallest id of each of several ranges that hold about as many rows each; NULL counts as the smallest id.

    There are ``times`` ranges for every shuffle partition. Only the ids are read.
    """
    parts = times * int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = ids.select(F.coalesce(F.col(column).cast("long"), F.lit(_NULL)).alias("at"))
    heads = at.repartitionByRange(parts, "at").groupBy(F.spark_partition_id()).agg(F.min("at").alias("head")).collect()
    return np.array(sorted(r["head"] for r in heads) or [_NULL], np.int64)


def range_of(ids: pa.Array, starts: np.ndarray) -> pa.Array:
    """The range that each id lies in."""
    at = ids.fill_null(_NULL).to_numpy(zero_copy_only=False)
    return pa.array((np.searchsorted(starts, at, side="right") - 1).astype(np.int32))
