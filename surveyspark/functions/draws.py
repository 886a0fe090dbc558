"""Repeatable random draws keyed on row identity.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on another
cluster would draw differently. Here every draw is a pure function of the seed,
a purpose label, the replicate and the row's natural key: Spark's 64-bit
xxHash of those values, each written as text with a marker for NULL so that
the position of a missing part still counts. The same inputs give the same
draws whatever the partitioning or row order, and different purposes (and
the two halves of a normal draw) hash different labels, so they are
independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)
_NULL = "\\N"


def key_text(key: Column) -> Column:
    """A key part as it is hashed."""
    return F.coalesce(key.cast("string"), F.lit(_NULL))


def _parts(seed: int, purpose: str, keys) -> list[Column]:
    return [F.lit(str(seed)), F.lit(purpose)] + [key_text(k) for k in keys]


def hash_int(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform 52-bit non-negative integer per key."""
    return F.shiftrightunsigned(F.xxhash64(*_parts(seed, purpose, keys)), 12)


def _unit_interval(seed: int, purpose: str, keys) -> Column:
    """A uniform value in (0, 1) per key."""
    return (hash_int(seed, purpose, *keys).cast("double") + 0.5) / _TWO_52


def uniform_pick(seed: int, purpose: str, n: Column, *keys: Column) -> Column:
    """A uniform rank 1..n per key; NULL when n is NULL or 0."""
    return F.when(n > 0, F.pmod(hash_int(seed, purpose, *keys), n) + 1).cast("int")


def standard_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A standard normal draw per key by the Box-Muller transform."""
    u1 = _unit_interval(seed, purpose + "|radius", keys)
    u2 = _unit_interval(seed, purpose + "|angle", keys)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


# Coefficients of a rational approximation of the error function (absolute error below 1.5e-7).
_ERROR_FUNCTION = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
_ERROR_FUNCTION_SLOPE = 0.3275911


def normal_share_below(z: Column) -> Column:
    """Share of a standard normal distribution below ``z``, exact to 1e-7; NULL stays NULL."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + _ERROR_FUNCTION_SLOPE * x)
    series = F.lit(0.0)
    for c in reversed(_ERROR_FUNCTION):
        series = (series + c) * t
    tail = 0.5 * series * F.exp(-x * x)
    return F.when(z > 0, 1.0 - tail).otherwise(tail)
