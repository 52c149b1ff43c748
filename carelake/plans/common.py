"""Shared pieces of the run functions: reporting date, load time and silver inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from carelake.operators.cleaning import clean_all
from carelake.sources.tables import Layer, read_bronze

# Reporting date and load time used by the run functions, so that repeated runs give
# identical rows.  The DataFrame functions themselves take both as parameters.
REPORTING_DATE = dt.date(2025, 6, 30)
LOAD_TIME = dt.datetime(2025, 6, 30, 0, 0, 0)
LOAD_TIME_SQL = "TIMESTAMP '2025-06-30 00:00:00'"


def silver_from(spark: SparkSession, tables_dir: str, loaded_at: dt.datetime = LOAD_TIME) -> Layer:
    return clean_all(read_bronze(spark, tables_dir), loaded_at)
