"""Gold views: the three reports published as catalog views over stored silver.

Views are not materialized, so reading one after a silver reload returns
the report over the new rows without publishing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from carelake.jobs.storage import Warehouse
from carelake.plans.gold import conditions_view_sql, costs_view_sql, demographics_view_sql

VIEW_REPORT_SCHEMA = "view_name string, column_count int, row_count bigint"


def publish_gold_views(wh: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """Create or replace vw_demographics, vw_costs and vw_conditions; report their shape."""
    silver = wh.db("silver")
    views = {
        "vw_demographics": demographics_view_sql(silver, as_of),
        "vw_costs": costs_view_sql(silver),
        "vw_conditions": conditions_view_sql(silver),
    }
    rows = []
    for name, sql in views.items():
        full = wh.table("gold", name)
        wh.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {sql}")
        view = wh.spark.table(full)
        rows.append((name, len(view.columns), view.count()))
    return wh.spark.createDataFrame(rows, VIEW_REPORT_SCHEMA)
