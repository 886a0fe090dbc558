"""Reference SQL (DuckDB dialect) for the cross-source checks of March respondents.

Written independently of the Spark plans; each constant is one statement over
the input tables registered as views under their own names.
"""

from surveyspark.plans.annual_sql import FAMILY_GROUP
from surveyspark.plans.monthly_sql import CLEAN_CTE

# Annual persons with their family's wage, business and farm income and a self-employment flag.
ANNUAL_EARNINGS_CTE = """
annual_people AS (
    SELECT *, CASE WHEN year < 2005 THEN h_idnum ELSE h_idnum1 || h_idnum2 END AS hid, """ + FAMILY_GROUP + """,
           wsal_val + semp_val + frse_val AS amount
    FROM asec_persons),
annual_families AS (
    SELECT year, fh_seq, g_type, g_pos,
           CASE WHEN count(amount) = count(*) THEN sum(amount) END AS annual_family_earn
    FROM annual_people GROUP BY year, fh_seq, g_type, g_pos),
annual_earnings AS (
    SELECT p.year, p.hid AS hrhhid, p.a_lineno AS pulineno, f.annual_family_earn,
           coalesce(p.a_clswkr IN (5, 6), false) AS annual_se
    FROM annual_people p JOIN annual_families f
      ON p.year = f.year AND p.fh_seq = f.fh_seq AND p.g_type IS NOT DISTINCT FROM f.g_type
     AND p.g_pos IS NOT DISTINCT FROM f.g_pos)"""


SELF_EMPLOYMENT_AGREEMENT = "WITH" + CLEAN_CTE + "," + ANNUAL_EARNINGS_CTE + """
SELECT c.se_status AS monthly_se, a.annual_se, count(*) AS count
FROM clean c JOIN annual_earnings a USING (year, hrhhid, pulineno)
WHERE c.month = 3
GROUP BY c.se_status, a.annual_se"""
