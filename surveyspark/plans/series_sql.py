"""Reference SQL (DuckDB dialect) for result series and reweighting jobs.

Written independently of the Spark plans; each constant is one statement over
the input tables registered as views under their own names.
"""

from surveyspark.plans.annual_sql import ANNUAL_RATES_CTE
from surveyspark.plans.monthly_sql import MERGED_CTE, UNIT_PERSONS_CTE, unit_persons_cte

CHILD_RATES_CTE = UNIT_PERSONS_CTE + """,
child_rates AS (
    SELECT year, month, (year - 2000) * 12 + month - 1 AS k,
           CASE WHEN coalesce(sum(CASE WHEN nw IS NOT NULL THEN weight_fn END), 0) <> 0
                THEN coalesce(sum(CASE WHEN nw THEN weight_fn END), 0)
                     / sum(CASE WHEN nw IS NOT NULL THEN weight_fn END) END AS rate
    FROM unit_persons WHERE peage < 18 AND bracket > 0 GROUP BY year, month)"""

# Stand-in replicates: the child rate of each rotation-group pair (r, r + 4).
ROTATION_SUMMARY_CTE = unit_persons_cte("rot") + """,
rotation_rates AS (
    SELECT year, month, rot AS replicate,
           CASE WHEN coalesce(sum(CASE WHEN nw IS NOT NULL THEN weight_fn END), 0) <> 0
                THEN coalesce(sum(CASE WHEN nw THEN weight_fn END), 0)
                     / sum(CASE WHEN nw IS NOT NULL THEN weight_fn END) END AS rate
    FROM unit_persons WHERE peage < 18 AND bracket > 0 GROUP BY year, month, rot),
summary AS (
    SELECT make_date(year, month, 1) AS period, 'child_nonwork' AS measure, avg(rate) AS mean,
           CASE WHEN count(rate) > 1 THEN stddev_samp(rate) END AS sd, count(rate) AS n
    FROM rotation_rates WHERE rate IS NOT NULL GROUP BY year, month)"""

ROTATION_SUMMARY = "WITH" + ROTATION_SUMMARY_CTE + "\nSELECT * FROM summary"

ROTATION_BANDS = "WITH" + ROTATION_SUMMARY_CTE + """
SELECT period, measure, mean, sd, mean - 2 * sd AS lower, mean + 2 * sd AS upper FROM summary"""

LATEST_ROTATION_VALUES = "WITH" + ROTATION_SUMMARY_CTE + """
SELECT measure, period, round_even(mean, 3) AS value, sd FROM (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY period DESC) AS _pick
    FROM summary WHERE mean IS NOT NULL)
WHERE _pick = 1"""

EXPORTED_ROTATION_SUMMARY = "WITH" + ROTATION_SUMMARY_CTE + """
SELECT period AS date, mean AS child_nonwork_mean, sd AS child_nonwork_sd FROM summary"""

CHILD_RATE_MOVING_AVERAGE = "WITH" + CHILD_RATES_CTE + """
SELECT year, month, rate,
       CASE WHEN count(rate) OVER w = 12 THEN avg(rate) OVER w END AS avg12
FROM child_rates
WINDOW w AS (ORDER BY k RANGE BETWEEN 5 PRECEDING AND 6 FOLLOWING)"""

CHILD_RATE_DECOMPOSITION = "WITH" + CHILD_RATES_CTE + """,
trended AS (
    SELECT c.year, c.month, c.rate,
           CASE WHEN (SELECT count(o.rate) FROM child_rates o WHERE o.k BETWEEN c.k - 6 AND c.k + 6) = 13
                THEN ((SELECT sum(o.rate) FROM child_rates o WHERE o.k BETWEEN c.k - 5 AND c.k + 5)
                      + 0.5 * (SELECT o.rate FROM child_rates o WHERE o.k = c.k - 6)
                      + 0.5 * (SELECT o.rate FROM child_rates o WHERE o.k = c.k + 6)) / 12 END AS trend
    FROM child_rates c),
by_month AS (SELECT month, avg(rate - trend) AS s FROM trended WHERE trend IS NOT NULL GROUP BY month),
seasonal AS (
    SELECT month, CASE WHEN (SELECT count(*) FROM by_month) = 12 THEN s - (SELECT avg(s) FROM by_month) END AS seasonal
    FROM by_month)
SELECT t.year, t.month, t.rate, t.trend, s.seasonal, t.rate - s.seasonal AS adjusted
FROM trended t LEFT JOIN seasonal s USING (month)"""

ANNUAL_RATE_STEPS = ANNUAL_RATES_CTE + "," + CHILD_RATES_CTE + """,
known AS (SELECT income_year, rate FROM annual_rates WHERE rate IS NOT NULL),
chosen AS (
    SELECT c.year, c.month, c.rate AS monthly_rate,
           coalesce((SELECT max(income_year) FROM known WHERE income_year <= c.year),
                    (SELECT min(income_year) FROM known)) AS annual_year
    FROM child_rates c)
SELECT c.year, c.month, c.monthly_rate, CAST(c.annual_year AS INTEGER) AS annual_year, k.rate AS annual_rate
FROM chosen c LEFT JOIN known k ON k.income_year = c.annual_year"""

REVISED_WEIGHTS_ATTACHED = "WITH" + MERGED_CTE + """,
counted AS (
    SELECT year, hrmonth, qstnum, occurnum, count(*) AS copies, min(nwsswgt) AS nwsswgt, min(nworwgt) AS nworwgt
    FROM revised_weights GROUP BY year, hrmonth, qstnum, occurnum),
single AS (SELECT * FROM counted WHERE copies = 1)
SELECT m.hryear4, m.hrmonth, m.hrhhid, m.hrhhid2, m.hrsersuf, m.pulineno, m.qstnum, m.occurnum,
       coalesce(m.pwsswgt, 0) AS weight_fn, coalesce(m.pworwgt, 0) AS weight_or, s.nwsswgt, s.nworwgt,
       s.copies IS NOT NULL AS matched
FROM merged m LEFT JOIN single s
  ON s.year = m.hryear4 AND s.hrmonth = m.hrmonth AND s.qstnum = m.qstnum AND s.occurnum = m.occurnum
WHERE m.hryear4 BETWEEN 2000 AND 2002"""

DECEMBER_2007_WEIGHTS = "WITH" + MERGED_CTE + """,
base AS (SELECT * FROM merged WHERE hryear4 = 2007 AND hrmonth = 12)
SELECT b.hrhhid, b.hrhhid2, b.hrsersuf, b.pulineno, coalesce(b.qstnum, d.qstnum) AS qstnum,
       coalesce(b.occurnum, d.occurnum) AS occurnum, d.decwgt AS weight_fn, d.declfwgt AS weight_or,
       b.hrhhid IS NOT NULL AS has_base, d.qstnum IS NOT NULL AS has_revision
FROM base b FULL JOIN december_weights d ON b.qstnum = d.qstnum AND b.occurnum = d.occurnum"""

STACKED_REWEIGHTS = """
SELECT 'revised' AS source, year, hrmonth, qstnum, occurnum, nwsswgt, nworwgt,
       CAST(NULL AS DOUBLE) AS decwgt, CAST(NULL AS DOUBLE) AS declfwgt
FROM revised_weights
UNION ALL
SELECT 'december', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), qstnum, occurnum, CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), decwgt, declfwgt
FROM december_weights"""

REPEATED_REVISION_KEYS = """
SELECT year, hrmonth, qstnum, occurnum, count(*) AS copies
FROM revised_weights GROUP BY year, hrmonth, qstnum, occurnum HAVING count(*) > 1"""
