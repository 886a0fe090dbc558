"""Reference SQL (DuckDB dialect) for the monthly person jobs, written independently of the Spark plans.

Each constant is one statement over the input tables registered as views
under their own names. Shared steps are common table expressions: the latest
delivery per person-month, the cleaned table, the private-household persons
with their units, and unit values written back to every member.
"""

PERSON_MONTH = "hryear4, hrmonth, hrhhid, hrhhid2, hrsersuf, pulineno"

# Preference among deliveries of a person-month: latest load, larger weights,
# then every other column, NULL lowest, so distinct rows never tie.
DELIVERY_ORDER = """loaded_at DESC, pwsswgt DESC NULLS LAST, pworwgt DESC NULLS LAST,
                     hrmis DESC NULLS LAST, hrhtype DESC NULLS LAST,
                     hufaminc DESC NULLS LAST, hefaminc DESC NULLS LAST, prfamtyp DESC NULLS LAST,
                     prfamnum DESC NULLS LAST, perrp DESC NULLS LAST, peage DESC NULLS LAST,
                     prtage DESC NULLS LAST, pemlr DESC NULLS LAST, penlfact DESC NULLS LAST,
                     prwntjob DESC NULLS LAST, peio1cow DESC NULLS LAST, pternwa DESC NULLS LAST,
                     prernwa DESC NULLS LAST, gestfips DESC NULLS LAST, qstnum DESC NULLS LAST,
                     occurnum DESC NULLS LAST, source_file DESC NULLS LAST"""

MERGED_CTE = """
merged AS (
    SELECT * EXCLUDE (_pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY """ + PERSON_MONTH + """ ORDER BY """ + DELIVERY_ORDER + """) AS _pick
        FROM cps_persons)
    WHERE _pick = 1)"""

# Labor status: the first matching rule wins; a NULL condition never matches.
NOTWORK_EXPR = """CASE
        WHEN prwntjob = 1 AND penlfact NOT IN (1, 3) AND pemlr <> 6 THEN 1
        WHEN pemlr = 7 AND penlfact IN (6, -1) THEN 1
        WHEN {age} < 14 OR pemlr BETWEEN 5 AND 7 THEN NULL
        WHEN pemlr IN (3, 4) THEN 1
        WHEN pemlr IN (1, 2) THEN 0
    END"""

AGE_EXPR = "CASE WHEN hryear4 * 100 + hrmonth < 201205 THEN peage ELSE prtage END"
BRACKET_EXPR = "CASE WHEN hryear4 * 100 + hrmonth < 201001 THEN hufaminc ELSE hefaminc END"
EARN_EXPR = "CASE WHEN hryear4 * 100 + hrmonth < 200301 THEN pternwa ELSE prernwa END"
HOUSEHOLD_EXPR = "CASE WHEN hryear4 >= 2005 THEN hrhhid || coalesce(hrhhid2, '') ELSE hrhhid END"

# Monthly bracket in the annual coding, by survey year.
RECODE_EXPR = """CASE
        WHEN {y} BETWEEN 2000 AND 2001 THEN CASE WHEN {b} > 0 THEN {b} - 1 ELSE {b} END
        WHEN {y} BETWEEN 2002 AND 2004 THEN CASE
            WHEN {b} BETWEEN -3 AND -1 THEN 0
            WHEN {b} - 1 IN (14, 15) THEN 13
            WHEN {b} > 0 THEN {b} - 1
            ELSE {b} END
        ELSE {b} END"""

CLEAN_CTE = MERGED_CTE + """,
clean AS (
    SELECT CAST(hryear4 AS INTEGER) AS year, CAST(hrmonth AS INTEGER) AS month,
           """ + HOUSEHOLD_EXPR + """ AS hrhhid, hrmis, pulineno,
           """ + BRACKET_EXPR + """ AS hufaminc, hrhtype, prfamtyp, prfamnum,
           """ + AGE_EXPR + """ AS peage, perrp, pemlr,
           """ + EARN_EXPR + """ AS earn,
           coalesce(pwsswgt, 0) AS weight_fn, coalesce(pworwgt, 0) AS weight_or,
           CAST(""" + NOTWORK_EXPR.format(age=AGE_EXPR) + """ AS INTEGER) AS notwork,
           coalesce(peio1cow IN (6, 7), false) AS se_status,
           gestfips, hrhhid AS src_hrhhid
    FROM merged)"""

def unit_persons_cte(part: str = "") -> str:
    """Private-household persons with units, unit values and the recoded bracket.

    ``part`` names an extra column that splits households (for example a
    rotation group), so units form only among people sharing its value.
    """
    extra = f", {part}" if part else ""
    on = f" AND m.{part} = u.{part}" if part else ""
    on_h = f" AND s.{part} = h.{part}" if part else ""
    rot = ", ((hrmis - 1) % 4) + 1 AS rot" if part == "rot" else ""
    return CLEAN_CTE + f""",
members AS (
    SELECT *,
           CAST(CASE WHEN prfamtyp IN (1, 3) THEN 1 WHEN prfamtyp IN (2, 4) THEN prfamtyp ELSE 5 END AS INTEGER)
               AS unit_type,
           CAST(CASE WHEN prfamtyp IN (1, 3) THEN 0 WHEN prfamtyp IN (2, 4) THEN prfamnum ELSE pulineno END
               AS INTEGER) AS unit_no,
           CAST({RECODE_EXPR.format(y="year", b="hufaminc")} AS INTEGER) AS bracket{rot}
    FROM clean WHERE hrhtype BETWEEN 1 AND 8),
unit_stats AS (
    SELECT year, month, hrhhid{extra}, unit_type, unit_no,
           CAST(count(*) AS INTEGER) AS size,
           CAST(CASE WHEN count(peage) = count(*)
                     THEN least(sum(CASE WHEN peage < 18 THEN 1 ELSE 0 END), 8) END AS INTEGER) AS children,
           count(notwork) AS eligible,
           CASE WHEN count(notwork) > 0 THEN bool_and(notwork = 1) END AS nw,
           max(peage) AS oldest
    FROM members GROUP BY year, month, hrhhid{extra}, unit_type, unit_no),
household_heads AS (
    SELECT year, month, hrhhid{extra},
           max(CASE WHEN perrp IN (1, 2) AND prfamtyp BETWEEN 1 AND 3 THEN peage END) AS family_head
    FROM members GROUP BY year, month, hrhhid{extra}),
units AS (
    SELECT s.*, CAST(CASE WHEN s.unit_type IN (1, 2) THEN h.family_head ELSE s.oldest END AS INTEGER) AS head_age
    FROM unit_stats s JOIN household_heads h ON s.year = h.year AND s.month = h.month AND s.hrhhid = h.hrhhid{on_h}),
coded_units AS (
    SELECT *, CAST(CASE
            WHEN head_age IS NULL THEN least(size + 2, 11)
            WHEN size = 1 THEN CASE WHEN head_age >= 65 THEN 2 ELSE 1 END
            WHEN size = 2 THEN CASE WHEN head_age >= 65 THEN 4 ELSE 3 END
            ELSE least(size + 2, 11) END AS INTEGER) AS size_code
    FROM units),
unit_persons AS (
    SELECT m.*, u.size, u.children, u.head_age, u.size_code, u.eligible, u.nw
    FROM members m JOIN coded_units u
      ON m.year = u.year AND m.month = u.month AND m.hrhhid = u.hrhhid AND m.unit_type = u.unit_type
     AND m.unit_no IS NOT DISTINCT FROM u.unit_no{on})"""


UNIT_PERSONS_CTE = unit_persons_cte()

# Timestamps are returned as UTC wall-clock times without a zone, as Spark shows them in UTC.
UTC_LOADED_AT = "timezone('UTC', loaded_at) AS loaded_at"
ROW_ID = "hryear4, hrmonth, hrhhid, hrhhid2, hrsersuf, pulineno, " + UTC_LOADED_AT

MERGED_DELIVERIES = "WITH" + MERGED_CTE + "\nSELECT * REPLACE (" + UTC_LOADED_AT + ") FROM merged"

CLEANED_PERSONS = "WITH" + CLEAN_CTE + """
SELECT year, month, hrhhid, hrmis, pulineno, hufaminc, hrhtype, prfamtyp, prfamnum, peage, perrp, pemlr, earn,
       weight_fn, weight_or, notwork, se_status
FROM clean"""

CLEANED_PERSONS_2004_05_TO_2010_12 = CLEANED_PERSONS + " WHERE year * 100 + month BETWEEN 200405 AND 201012"

PRIVATE_HOUSEHOLD_ROWS = "SELECT * REPLACE (" + UTC_LOADED_AT + ") FROM cps_persons WHERE hrhtype BETWEEN 1 AND 8"

HARMONIZED_COLUMNS = f"""
SELECT {ROW_ID}, {BRACKET_EXPR} AS faminc, {AGE_EXPR} AS age, {EARN_EXPR} AS earn,
       pwsswgt AS final_weight, pworwgt AS rotation_weight
FROM cps_persons"""

HOUSEHOLD_KEYS = f"""
SELECT {ROW_ID}, {HOUSEHOLD_EXPR} AS household,
       CASE WHEN hrsersuf IS NULL OR hrsersuf = '-1' THEN {HOUSEHOLD_EXPR}
            ELSE {HOUSEHOLD_EXPR} || hrsersuf END AS household_sfx
FROM cps_persons"""

ZERO_FILLED_WEIGHTS = f"""
SELECT {ROW_ID}, coalesce(pwsswgt, 0) AS weight_fn, coalesce(pworwgt, 0) AS weight_or FROM cps_persons"""

RECODED_BRACKETS = f"""
SELECT {ROW_ID}, {BRACKET_EXPR} AS bracket,
       CAST({RECODE_EXPR.format(y="hryear4", b="(" + BRACKET_EXPR + ")")} AS INTEGER) AS recoded
FROM cps_persons"""

LABOR_STATUS = f"""
SELECT {ROW_ID}, coalesce(peio1cow IN (6, 7), false) AS se_status,
       CAST({NOTWORK_EXPR.format(age="(" + AGE_EXPR + ")")} AS INTEGER) AS notwork
FROM cps_persons"""

PERSON_UNITS = "WITH" + UNIT_PERSONS_CTE + """
SELECT year, month, hrhhid, pulineno, prfamtyp, unit_type, unit_no FROM unit_persons"""

UNIT_SIZES = "WITH" + UNIT_PERSONS_CTE + """
SELECT year, month, hrhhid, unit_type, unit_no, size, children FROM coded_units"""

UNIT_HEAD_AGES = "WITH" + UNIT_PERSONS_CTE + """
SELECT year, month, hrhhid, unit_type, unit_no, head_age FROM coded_units"""

UNIT_SIZE_CODES = "WITH" + UNIT_PERSONS_CTE + """
SELECT year, month, hrhhid, unit_type, unit_no, size, head_age, size_code FROM coded_units"""

NONWORKING_UNITS = "WITH" + UNIT_PERSONS_CTE + """
SELECT year, month, hrhhid, unit_type, unit_no, eligible, nw FROM coded_units"""

NOT_WORKING_RATE = "WITH" + CLEAN_CTE + """
SELECT year, month,
       coalesce(sum(CASE WHEN notwork = 1 THEN weight_fn WHEN notwork IS NOT NULL THEN 0 END), 0) AS numerator,
       coalesce(sum(CASE WHEN notwork IS NOT NULL THEN weight_fn END), 0) AS denominator,
       CASE WHEN sum(CASE WHEN notwork IS NOT NULL THEN weight_fn END) <> 0
            THEN sum(CASE WHEN notwork = 1 THEN weight_fn ELSE 0 END)
                 / sum(CASE WHEN notwork IS NOT NULL THEN weight_fn END) END AS rate
FROM clean GROUP BY year, month"""

_CHILD_RATE_SELECT = """
SELECT {by},
       coalesce(sum(CASE WHEN nw THEN weight_fn END), 0) AS numerator,
       coalesce(sum(CASE WHEN nw IS NOT NULL THEN weight_fn END), 0) AS denominator,
       CASE WHEN coalesce(sum(CASE WHEN nw IS NOT NULL THEN weight_fn END), 0) <> 0
            THEN coalesce(sum(CASE WHEN nw THEN weight_fn END), 0)
                 / sum(CASE WHEN nw IS NOT NULL THEN weight_fn END) END AS rate
FROM unit_persons WHERE peage < 18 AND bracket > 0
GROUP BY {by}"""

CHILDREN_NONWORKING_RATE = "WITH" + UNIT_PERSONS_CTE + _CHILD_RATE_SELECT.format(by="year, month")

CHILDREN_NONWORKING_RATE_BY_STATE = "WITH" + UNIT_PERSONS_CTE + _CHILD_RATE_SELECT.format(
    by="year, month, gestfips")

NONWORKING_PROFILE = "WITH" + UNIT_PERSONS_CTE + """,
per_unit AS (
    SELECT year, month, count(*) FILTER (WHERE nw IS NOT NULL) AS units_kept,
           count(*) FILTER (WHERE nw IS NULL) AS units_ignored, count(*) FILTER (WHERE nw) AS nw_units
    FROM coded_units GROUP BY year, month),
per_person AS (
    SELECT year, month, count(*) AS persons, count(notwork) AS eligible,
           count(*) FILTER (WHERE notwork = 1) AS nonworkers,
           sum(CASE WHEN nw AND peage < 18 THEN weight_fn ELSE 0 END) AS child_w,
           sum(CASE WHEN nw THEN weight_fn ELSE 0 END) AS nw_w
    FROM unit_persons GROUP BY year, month)
SELECT p.year, p.month, p.persons, p.eligible, p.nonworkers, u.units_kept, u.units_ignored, u.nw_units,
       CASE WHEN p.nw_w <> 0 THEN p.child_w / p.nw_w END AS child_share
FROM per_person p JOIN per_unit u USING (year, month)"""

PERSON_EARNINGS_WITH_STAND_IN = "WITH" + CLEAN_CTE + """,
stand_in AS (SELECT *, CASE WHEN se_status AND hrmis = 4 THEN 5000.0 END AS selfemp FROM clean)
SELECT year, month, hrhhid, pulineno, se_status, earn, selfemp,
       CASE WHEN se_status THEN coalesce(50 * earn, 0) + selfemp ELSE 50 * earn END AS annual_earn
FROM stand_in"""

UNIT_EARNINGS_TOTALS = "WITH" + UNIT_PERSONS_CTE + """,
earning AS (
    SELECT *, CASE WHEN se_status THEN coalesce(50 * earn, 0) + (CASE WHEN se_status AND hrmis = 4 THEN 5000.0 END)
                   ELSE 50 * earn END AS annual_earn
    FROM unit_persons),
totals AS (
    SELECT year, month, hrhhid, unit_type, unit_no, coalesce(sum(annual_earn), 0) AS unit_earn,
           CASE WHEN count(annual_earn) = count(*) THEN sum(annual_earn) END AS unit_earn_strict
    FROM earning GROUP BY year, month, hrhhid, unit_type, unit_no)
SELECT e.year, e.month, e.hrhhid, e.pulineno, e.unit_type, e.unit_no, t.unit_earn, t.unit_earn_strict
FROM earning e JOIN totals t
  ON e.year = t.year AND e.month = t.month AND e.hrhhid = t.hrhhid AND e.unit_type = t.unit_type
 AND e.unit_no IS NOT DISTINCT FROM t.unit_no"""

LATE_DELIVERED_MONTHS = """
SELECT CAST(hryear4 AS INTEGER) AS year, CAST(hrmonth AS INTEGER) AS month, count(*) AS new_rows,
       count(DISTINCT (hryear4, hrmonth, hrhhid, hrhhid2, hrsersuf, pulineno)) AS new_keys,
       timezone('UTC', min(loaded_at)) AS first_seen
FROM cps_persons WHERE loaded_at > TIMESTAMPTZ '2012-01-01 00:00:00+00'
GROUP BY hryear4, hrmonth"""

SUPERSEDED_ROWS = """
WITH ranked AS (
    SELECT *, row_number() OVER w AS _pick, first_value(loaded_at) OVER w AS kept_loaded_at
    FROM (SELECT DISTINCT * FROM cps_persons)
    WINDOW w AS (PARTITION BY """ + PERSON_MONTH + """ ORDER BY """ + DELIVERY_ORDER + """))
SELECT hryear4, hrmonth, hrhhid, hrhhid2, hrsersuf, pulineno, timezone('UTC', loaded_at) AS loaded_at, pwsswgt,
       pworwgt, timezone('UTC', kept_loaded_at) AS kept_loaded_at
FROM ranked WHERE _pick > 1"""

MISSING_REQUIRED_COLUMNS = """
WITH counts AS (
    SELECT hryear4, hrmonth, count(*) AS rows,
           count(hrhhid2) AS hrhhid2, count(hufaminc) AS hufaminc, count(hefaminc) AS hefaminc,
           count(peage) AS peage, count(prtage) AS prtage, count(pternwa) AS pternwa, count(prernwa) AS prernwa,
           count(pwsswgt) AS pwsswgt, count(pworwgt) AS pworwgt, count(penlfact) AS penlfact,
           count(prwntjob) AS prwntjob
    FROM cps_persons GROUP BY hryear4, hrmonth)
SELECT CAST(hryear4 AS INTEGER) AS year, CAST(hrmonth AS INTEGER) AS month, column_name, rows
FROM (UNPIVOT counts ON hrhhid2, hufaminc, hefaminc, peage, prtage, pternwa, prernwa, pwsswgt, pworwgt, penlfact,
      prwntjob INTO NAME column_name VALUE non_null)
WHERE non_null = 0"""

# Columns of the monthly person table, in order.
MONTHLY_COLUMNS = ("source_file", "hrhhid", "hrhhid2", "hrsersuf", "pulineno", "hryear4", "hrmonth", "hrmis",
                   "hrhtype", "gestfips", "qstnum", "occurnum", "hufaminc", "hefaminc", "prfamtyp", "prfamnum",
                   "perrp", "peage", "prtage", "pemlr", "penlfact", "prwntjob", "peio1cow", "pternwa", "prernwa",
                   "pwsswgt", "pworwgt", "loaded_at")

COLUMN_PROFILE = "WITH counts AS (SELECT count(*) AS rows, " + ", ".join(
    f"count({c}) AS nn_{c}, count(DISTINCT {c}) AS nd_{c}" for c in MONTHLY_COLUMNS) + """ FROM cps_persons)
SELECT column_name, non_null, distinct_values,
       distinct_values <= 1 OR (rows - non_null) > 0.5 * rows AS dropped
FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, nn_{c} AS non_null, nd_{c} AS distinct_values, rows FROM counts"
    for c in MONTHLY_COLUMNS) + ")"
