"""The delivery merge against a brute-force pick on generated rows, in any order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from surveyspark.operators import deliveries

SCHEMA = ("source_file string, hrhhid string, hrhhid2 string, hrsersuf string, pulineno int, hryear4 int, "
          "hrmonth int, pwsswgt double, pworwgt double, loaded_at timestamp")
KEY = (1, 2, 3, 4, 5, 6)

rows = st.lists(st.tuples(
    st.sampled_from(["cpsjan05.dat", "cpsfeb05.dat"]),
    st.sampled_from(["000000000000001", "000000000000002"]),
    st.sampled_from([None, "00001"]),
    st.sampled_from(["-1", "A"]),
    st.integers(1, 3),
    st.just(2005),
    st.integers(1, 2),
    st.sampled_from([None, 0.0, 5.5, 9.0]),
    st.sampled_from([None, 1.0, 2.0]),
    st.sampled_from([dt.datetime(2005, 3, 1), dt.datetime(2005, 4, 1)]),
), min_size=1, max_size=25)


def _brute_force(values):
    """Latest load, then larger final weight, then larger rotation weight (NULL lowest), then the rest."""
    def rank(row):
        rest = tuple((v is not None, v if v is not None else "") for v in (row[0],))
        return (row[9], row[7] is not None, row[7] or 0.0, row[8] is not None, row[8] or 0.0, rest)
    best = {}
    for row in values:
        key = tuple(row[i] for i in KEY)
        if key not in best or rank(row) > rank(best[key]):
            best[key] = row
    return sorted(best.values(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=rows, seed=st.randoms())
def test_merge_matches_brute_force(spark, values, seed):
    shuffled = list(values)
    seed.shuffle(shuffled)
    df = spark.createDataFrame(shuffled + shuffled[: len(shuffled) // 2], SCHEMA)
    got = sorted((tuple(r) for r in deliveries.merge_late_deliveries(df).collect()), key=repr)
    assert got == _brute_force(values)
