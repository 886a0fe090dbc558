"""Reference SQL (DuckDB dialect) for monthly thresholds, imputation cells and the annual link.

Written independently of the Spark plans; each constant is one statement over
the input tables registered as views under their own names.
"""

from surveyspark.plans.annual_sql import DONORS_CTE, PRICES_CTE
from surveyspark.plans.monthly_sql import CLEAN_CTE, UNIT_PERSONS_CTE

SURVEY_MONTHS_CTE = """
survey_months AS (SELECT DISTINCT CAST(hryear4 AS INTEGER) AS year, CAST(hrmonth AS INTEGER) AS month
                  FROM cps_persons)"""

MONTHLY_THRESHOLDS_CTE = PRICES_CTE + "," + SURVEY_MONTHS_CTE + """,
monthly_thresholds AS (
    SELECT m.year, m.month, g.idoutotal, g.idouchildtotal, g.outhresh * p.cpi AS threshold
    FROM survey_months m CROSS JOIN threshold_grid g
    JOIN prices p ON p.year = m.year - 1 AND p.month = m.month)"""

# Cells on the recipient side: capping leaves NULL alone.
RECIPIENT_CELLS_CTE = """
recipients AS (
    SELECT year, month, hrhhid, pulineno, prfamtyp BETWEEN 1 AND 3 AS "primary", bracket, size_code, children,
           CAST(CASE WHEN size_code > 4 THEN 4 ELSE size_code END AS INTEGER) AS size_cell,
           CAST(CASE WHEN children > 2 THEN 2 ELSE children END AS INTEGER) AS kids_cell, se_status, weight_fn
    FROM unit_persons)"""

DONOR_CELLS_CTE = """
donor_cells AS (
    SELECT *, famtyp BETWEEN 1 AND 3 AS "primary", hufaminc AS bracket,
           CAST(CASE WHEN nppl > 4 THEN 4 ELSE nppl END AS INTEGER) AS size_cell,
           CAST(CASE WHEN nkid > 2 THEN 2 ELSE nkid END AS INTEGER) AS kids_cell
    FROM donors)"""

PERIOD_ALIGNMENT = "WITH" + SURVEY_MONTHS_CTE + """
SELECT year, month, make_date(year, month, 1) AS period, CAST((year - 2000) * 12 + month - 1 AS INTEGER) AS month_index,
       CAST(year - 1 AS INTEGER) AS price_year, month AS price_month, year AS donor_year,
       year + (month - 1) / 12.0 AS decimal_year
FROM survey_months"""

MONTHLY_THRESHOLDS = "WITH" + MONTHLY_THRESHOLDS_CTE + "\nSELECT * FROM monthly_thresholds"

UNIT_THRESHOLDS = "WITH" + UNIT_PERSONS_CTE + "," + MONTHLY_THRESHOLDS_CTE + """
SELECT u.year, u.month, u.hrhhid, u.unit_type, u.unit_no, u.size_code, u.children, t.threshold
FROM coded_units u LEFT JOIN monthly_thresholds t
  ON t.year = u.year AND t.month = u.month AND t.idoutotal = u.size_code AND t.idouchildtotal = u.children"""

MATCH_CELLS = "WITH" + UNIT_PERSONS_CTE + "," + RECIPIENT_CELLS_CTE + """
SELECT year, month, hrhhid, pulineno, "primary", bracket, size_code, children, size_cell, kids_cell
FROM recipients"""

CELL_COVERAGE = "WITH" + UNIT_PERSONS_CTE + "," + RECIPIENT_CELLS_CTE + "," + DONORS_CTE + "," + DONOR_CELLS_CTE + """,
r AS (SELECT year, "primary", bracket, size_cell, kids_cell, count(*) AS recipients,
             count(*) FILTER (WHERE se_status) AS se_recipients
      FROM recipients GROUP BY ALL),
d AS (SELECT year, "primary", bracket, size_cell, kids_cell, count(*) AS donors,
             count(*) FILTER (WHERE clswkr IN (5, 6)) AS se_donors
      FROM donor_cells GROUP BY ALL)
SELECT CAST(coalesce(d.year, r.year) AS INTEGER) AS year,
       CASE WHEN d.year IS NOT NULL THEN d."primary" ELSE r."primary" END AS "primary",
       CASE WHEN d.year IS NOT NULL THEN d.bracket ELSE r.bracket END AS bracket,
       CASE WHEN d.year IS NOT NULL THEN d.size_cell ELSE r.size_cell END AS size_cell,
       CASE WHEN d.year IS NOT NULL THEN d.kids_cell ELSE r.kids_cell END AS kids_cell,
       coalesce(d.donors, 0) AS donors, coalesce(r.recipients, 0) AS recipients,
       coalesce(d.se_donors, 0) AS se_donors, coalesce(r.se_recipients, 0) AS se_recipients
FROM d FULL JOIN r
  ON d.year = r.year AND d."primary" IS NOT DISTINCT FROM r."primary" AND d.bracket IS NOT DISTINCT FROM r.bracket
 AND d.size_cell IS NOT DISTINCT FROM r.size_cell AND d.kids_cell IS NOT DISTINCT FROM r.kids_cell"""

MARCH_ANNUAL_LINKS = "WITH" + CLEAN_CTE + "," + DONORS_CTE + """
SELECT c.year, c.hrhhid, c.pulineno, d.ftotval, d.wsalval, d.sempval, d.farmval
FROM clean c JOIN donors d ON c.year = d.year AND c.hrhhid = d.h_idnum AND c.pulineno = d.a_lineno
WHERE c.month = 3"""

MONTHLY_IMPUTATION_COVERAGE = "WITH" + UNIT_PERSONS_CTE + "," + RECIPIENT_CELLS_CTE + "," + DONORS_CTE + "," + \
    DONOR_CELLS_CTE + """,
filled AS (SELECT DISTINCT year, "primary", bracket, size_cell, kids_cell FROM donor_cells),
marked AS (
    SELECT r.year, r.month, r.weight_fn,
           NOT EXISTS (SELECT 1 FROM filled f
                       WHERE f.year = r.year AND f."primary" IS NOT DISTINCT FROM r."primary"
                         AND f.bracket IS NOT DISTINCT FROM r.bracket AND f.size_cell IS NOT DISTINCT FROM r.size_cell
                         AND f.kids_cell IS NOT DISTINCT FROM r.kids_cell) AS none
    FROM recipients r)
SELECT year, month, count(*) AS persons, count(*) FILTER (WHERE none) AS persons_without_donor,
       sum(weight_fn) AS weight, coalesce(sum(CASE WHEN none THEN weight_fn ELSE 0 END), 0) AS weight_without_donor,
       CASE WHEN sum(weight_fn) <> 0
            THEN coalesce(sum(CASE WHEN none THEN weight_fn ELSE 0 END), 0) / sum(weight_fn) END AS share_without_donor
FROM marked GROUP BY year, month"""
