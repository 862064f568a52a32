"""navlytics: mutual-fund analytics as Spark DataFrame jobs.

Raw fund tables (NAV price files, transaction logs, supplied performance
sheets, holdings, index levels and industry series) are cleaned into a
Parquet star schema, then turned into return and risk metrics, fund
scorecards, investor analytics, portfolio analysis and dashboard reports.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so the work is planned by Catalyst, runs inside
whole-stage code generation and scales with the number of funds, days and
investors.
"""

import sys

from pyspark import cloudpickle

# Tasks get the library's functions with their code, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
