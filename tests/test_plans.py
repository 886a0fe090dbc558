"""Physical plans: one exchange of person rows, no Python in the measures, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

from frames import data_dir
from surveyspark.plans import imputation, monthly, series


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_flagship_plan_shape(spark):
    plan = _plan(series.monthly_poverty_series_job(spark, data_dir("sf0.01")))
    for node in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                 "SortMergeJoin"):
        assert node not in plan, node
    # People are dealt by household once, before they are stored; afterwards only units that draws change are gathered.
    stored = _plan(imputation.recipients(spark, data_dir("sf0.01")))
    household = r"Arguments: hashpartitioning\(hryear4#\d+, hrmonth#\d+, hrhhid#\d+"
    assert len(re.findall(household, stored)) == 1 and "SortMergeJoin" not in stored
    assert not re.findall(household, plan)
    assert len(re.findall(r"Arguments: hashpartitioning\([^)]*unit_no#", plan)) == 1


def test_monthly_scan_reads_only_needed_columns(spark):
    plan = _plan(monthly.children_nonworking_rate_job(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 1
    columns = {part.split(":")[0] for part in schemas[0].split(",")}
    assert not columns & {"source_file", "gestfips", "qstnum", "occurnum"}
    assert "Window" in plan and re.search(r"Arguments: hashpartitioning\(hryear4", plan)
