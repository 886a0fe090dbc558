"""Reference SQL (DuckDB dialect) stating what jobs return, for comparison in tests.

The statements live beside the plans they check (``*_sql`` modules) and read
the input tables as views named after them. This maps job names to them.
"""

from __future__ import annotations

from surveyspark.plans import annual_sql as A
from surveyspark.plans import imputation_sql as I
from surveyspark.plans import monthly_sql as M
from surveyspark.plans import revisions_sql as R
from surveyspark.plans import series_sql as S

STATEMENTS = {
    "merge_late_deliveries": M.MERGED_DELIVERIES,
    "clean_monthly_persons": M.CLEANED_PERSONS,
    "round_trip_periods": M.CLEANED_PERSONS_2004_05_TO_2010_12,
    "select_universe": M.PRIVATE_HOUSEHOLD_ROWS,
    "harmonize_columns": M.HARMONIZED_COLUMNS,
    "household_key": M.HOUSEHOLD_KEYS,
    "fill_weights": M.ZERO_FILLED_WEIGHTS,
    "harmonize_brackets": M.RECODED_BRACKETS,
    "labor_status": M.LABOR_STATUS,
    "family_units": M.PERSON_UNITS,
    "unit_composition": M.UNIT_SIZES,
    "head_age": M.UNIT_HEAD_AGES,
    "size_code": M.UNIT_SIZE_CODES,
    "nonworking_unit": M.NONWORKING_UNITS,
    "weighted_rate": M.NOT_WORKING_RATE,
    "children_nonworking_rate": M.CHILDREN_NONWORKING_RATE,
    "children_nonworking_by_state": M.CHILDREN_NONWORKING_RATE_BY_STATE,
    "nonworking_profile": M.NONWORKING_PROFILE,
    "person_earnings": M.PERSON_EARNINGS_WITH_STAND_IN,
    "unit_total": M.UNIT_EARNINGS_TOTALS,
    "affected_periods": M.LATE_DELIVERED_MONTHS,
    "superseded_deliveries": M.SUPERSEDED_ROWS,
    "audit_columns": M.MISSING_REQUIRED_COLUMNS,
    "drop_uninformative_columns": M.COLUMN_PROFILE,
    "price_index_from_responses": A.PRICE_FACTORS,
    "read_threshold_grid": A.THRESHOLD_GRID,
    "annual_poverty_flags": A.ANNUAL_POVERTY_FLAGS,
    "annual_poverty_rate": A.ANNUAL_POVERTY_RATES,
    "compare_to_published": A.RATES_BESIDE_PUBLISHED,
    "build_donor_pool": A.DONOR_POOL,
    "combine_sources": A.LARGEST_INCOME_SOURCE,
    "align_periods": I.PERIOD_ALIGNMENT,
    "monthly_thresholds": I.MONTHLY_THRESHOLDS,
    "attach_threshold": I.UNIT_THRESHOLDS,
    "match_cell": I.MATCH_CELLS,
    "cell_coverage": I.CELL_COVERAGE,
    "link_annual": I.MARCH_ANNUAL_LINKS,
    "imputation_coverage": I.MONTHLY_IMPUTATION_COVERAGE,
    "summarize_replicates": S.ROTATION_SUMMARY,
    "uncertainty_band": S.ROTATION_BANDS,
    "latest_values": S.LATEST_ROTATION_VALUES,
    "export_series": S.EXPORTED_ROTATION_SUMMARY,
    "rolling_mean": S.CHILD_RATE_MOVING_AVERAGE,
    "decompose_trend": S.CHILD_RATE_DECOMPOSITION,
    "overlay_annual": S.ANNUAL_RATE_STEPS,
    "attach_revisions": S.REVISED_WEIGHTS_ATTACHED,
    "override_weights": S.DECEMBER_2007_WEIGHTS,
    "stack_periods": S.STACKED_REWEIGHTS,
    "restart_after_stop": M.CLEANED_PERSONS,
    "repeated_revision_keys": S.REPEATED_REVISION_KEYS,
    "agreement_table": R.SELF_EMPLOYMENT_AGREEMENT,
}


def reference_sql() -> dict[str, str]:
    return dict(STATEMENTS)
