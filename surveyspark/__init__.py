"""surveyspark: household-survey microdata to poverty and labor statistics on Spark.

The library reads monthly labor-force person records and the annual income
supplement, harmonizes their era-dependent layouts, groups people into poverty
units, imputes dollar incomes from annual donors with repeatable hash-keyed
draws, and reports weighted monthly and annual rates with replicate spreads.

Every operator is a plain function from DataFrame to DataFrame; periods and
replicates are columns, never driver-side loops.
"""

from surveyspark.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
