"""Reference SQL (DuckDB dialect) for the annual supplement, price and threshold jobs.

Written independently of the Spark plans; each constant is one statement over
the input tables registered as views under their own names.
"""

MONTH_NAMES = ("['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', "
               "'october', 'november', 'december']")

# Monthly price factor: the latest response's value of each month over the grid's base level.
PRICES_CTE = """
price_points AS (
    SELECT request_id, fetched_at, unnest(series.data) AS point
    FROM (SELECT request_id, fetched_at, unnest(Results.series) AS series
          FROM price_responses WHERE Results IS NOT NULL)),
price_values AS (
    SELECT request_id, fetched_at, TRY_CAST(trim(point.year) AS INTEGER) AS year,
           CAST(list_position(""" + MONTH_NAMES + """, lower(trim(point.periodName))) AS INTEGER) AS month,
           TRY_CAST(trim(point.value) AS DOUBLE) AS value
    FROM price_points),
prices AS (
    SELECT year, month, value / 165.4 AS cpi FROM (
        SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY fetched_at DESC, request_id DESC) AS _pick
        FROM price_values WHERE month > 0 AND value IS NOT NULL AND year IS NOT NULL)
    WHERE _pick = 1)"""

SIZE_CODE_EXPR = """CAST(CASE
        WHEN {head} IS NULL THEN least({size} + 2, 11)
        WHEN {size} = 1 THEN CASE WHEN {head} >= 65 THEN 2 ELSE 1 END
        WHEN {size} = 2 THEN CASE WHEN {head} >= 65 THEN 4 ELSE 3 END
        ELSE least({size} + 2, 11) END AS INTEGER)"""

# Related subfamilies join the primary family; other family types group by position.
FAMILY_GROUP = """CASE WHEN ftype IN (1, 3) THEN 1 ELSE ftype END AS g_type,
           CASE WHEN ftype IN (1, 3) THEN 0 ELSE ffpos END AS g_pos"""

ANNUAL_UNITS_CTE = """
annual AS (SELECT *, """ + FAMILY_GROUP + """ FROM asec_persons),
annual_units AS (
    SELECT year, fh_seq, g_type, g_pos,
           CASE WHEN count(ptotval) = count(*) THEN sum(ptotval) END AS resource,
           count(*) AS size, CASE WHEN count(a_age) = count(*) THEN least(count(*) FILTER (WHERE a_age < 18), 8) END AS children, max(a_age) AS oldest
    FROM annual GROUP BY year, fh_seq, g_type, g_pos),
annual_heads AS (
    SELECT year, fh_seq, max(CASE WHEN perrp IN (1, 2) AND ftype BETWEEN 1 AND 3 THEN a_age END) AS family_head
    FROM annual GROUP BY year, fh_seq),
annual_people AS (
    SELECT a.*, u.resource, u.size, CAST(u.children AS INTEGER) AS children,
           CASE WHEN a.ftype BETWEEN 1 AND 3 THEN h.family_head ELSE u.oldest END AS head_age
    FROM annual a
    JOIN annual_units u ON a.year = u.year AND a.fh_seq = u.fh_seq AND a.g_type IS NOT DISTINCT FROM u.g_type
                       AND a.g_pos IS NOT DISTINCT FROM u.g_pos
    JOIN annual_heads h ON a.year = h.year AND a.fh_seq = h.fh_seq),
annual_flags AS (
    SELECT p.year, p.fh_seq, p.a_lineno, """ + SIZE_CODE_EXPR.format(head="p.head_age", size="p.size") + """
               AS size_code, p.children, p.resource, p.a_fnlwgt
    FROM annual_people p),
flagged AS (
    SELECT f.year, f.fh_seq, f.a_lineno, f.size_code, f.children, f.resource, g.outhresh * c.cpi AS threshold,
           f.resource < g.outhresh * c.cpi AS poor, f.a_fnlwgt AS weight
    FROM annual_flags f
    LEFT JOIN threshold_grid g ON g.idoutotal = f.size_code AND g.idouchildtotal = f.children
    LEFT JOIN prices c ON c.year = f.year AND c.month = 2)"""

ANNUAL_RATES_CTE = "WITH" + PRICES_CTE + "," + ANNUAL_UNITS_CTE + """,
annual_rates AS (
    SELECT CAST(year - 1 AS INTEGER) AS income_year,
           CASE WHEN sum(CASE WHEN poor IS NOT NULL THEN coalesce(weight, 0) END) <> 0
                THEN sum(CASE WHEN poor THEN coalesce(weight, 0) WHEN poor IS NOT NULL THEN 0 END)
                     / sum(CASE WHEN poor IS NOT NULL THEN coalesce(weight, 0) END) END AS rate,
           count(*) AS persons
    FROM flagged GROUP BY year)"""

PRICE_FACTORS = "WITH" + PRICES_CTE + "\nSELECT year, month, cpi FROM prices"

THRESHOLD_GRID = "SELECT idoutotal, idouchildtotal, outhresh FROM threshold_grid"

ANNUAL_POVERTY_FLAGS = "WITH" + PRICES_CTE + "," + ANNUAL_UNITS_CTE + """
SELECT * FROM flagged"""

ANNUAL_POVERTY_RATES = ANNUAL_RATES_CTE + "\nSELECT * FROM annual_rates"

RATES_BESIDE_PUBLISHED = ANNUAL_RATES_CTE + """
SELECT CAST(coalesce(r.income_year, p.year) AS INTEGER) AS year, r.rate, p.pct / 100 AS published,
       r.rate - p.pct / 100 AS gap
FROM annual_rates r FULL JOIN published_rates p ON r.income_year = p.year"""

# Donor table: family income over the household sequence, size units over the household id.
DONORS_CTE = """
donor_rows AS (
    SELECT *, CASE WHEN year < 2005 THEN h_idnum ELSE h_idnum1 || h_idnum2 END AS hid, """ + FAMILY_GROUP + """,
           CASE WHEN ftype = 5 THEN a_lineno END AS alone
    FROM asec_persons),
kept_donors AS (SELECT * FROM donor_rows WHERE year IS NOT NULL AND hid IS NOT NULL AND a_lineno IS NOT NULL),
donor_income AS (
    SELECT year, fh_seq, g_type, g_pos, CASE WHEN count(ptotval) = count(*) THEN sum(ptotval) END AS ftotval
    FROM kept_donors GROUP BY year, fh_seq, g_type, g_pos),
donor_units AS (
    SELECT year, hid, g_type, g_pos, alone, count(*) AS size,
           CASE WHEN count(a_age) = count(*) THEN least(count(*) FILTER (WHERE a_age < 18), 8) END AS nkid, max(a_age) AS oldest
    FROM kept_donors GROUP BY year, hid, g_type, g_pos, alone),
donor_heads AS (
    SELECT year, hid, max(CASE WHEN perrp IN (1, 2) AND ftype BETWEEN 1 AND 3 THEN a_age END) AS family_head
    FROM kept_donors GROUP BY year, hid),
donors AS (
    SELECT d.year, d.hid AS h_idnum, d.a_lineno, d.h_faminc AS hufaminc, i.ftotval, d.ftype AS famtyp,
           """ + SIZE_CODE_EXPR.format(
               head="CASE WHEN d.ftype BETWEEN 1 AND 3 THEN h.family_head ELSE u.oldest END", size="u.size") + """
               AS nppl,
           CAST(u.nkid AS INTEGER) AS nkid, d.wsal_val AS wsalval, d.semp_val AS sempval, d.frse_val AS farmval,
           d.a_clswkr AS clswkr
    FROM kept_donors d
    JOIN donor_income i ON d.year = i.year AND d.fh_seq = i.fh_seq AND d.g_type IS NOT DISTINCT FROM i.g_type
                       AND d.g_pos IS NOT DISTINCT FROM i.g_pos
    JOIN donor_units u ON d.year = u.year AND d.hid = u.hid AND d.g_type IS NOT DISTINCT FROM u.g_type
                      AND d.g_pos IS NOT DISTINCT FROM u.g_pos AND d.alone IS NOT DISTINCT FROM u.alone
    JOIN donor_heads h ON d.year = h.year AND d.hid = h.hid)"""

DONOR_POOL = "WITH" + DONORS_CTE + "\nSELECT * FROM donors"

LARGEST_INCOME_SOURCE = "WITH" + DONORS_CTE + """
SELECT year, h_idnum, a_lineno, clswkr,
       CASE WHEN wsalval IS NOT NULL AND sempval IS NOT NULL AND farmval IS NOT NULL
            THEN greatest(wsalval, sempval, farmval) END AS se_income
FROM donors"""
