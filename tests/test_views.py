"""The published views (SQL text) equal the DataFrame reports over the same stored silver tables."""

import datetime as dt

from carelake.jobs.storage import Warehouse
from carelake.jobs.views import publish_gold_views
from carelake.operators.cleaning import clean_all
from carelake.plans.gold import report_conditions, report_costs, report_demographics
from carelake.schemas import TABLE_ORDER
from carelake.sources.tables import read_bronze
from carelake.testing import assert_same_rows

AS_OF = dt.date(2025, 6, 30)


def test_views_equal_dataframe_reports(spark, tables, scratch):
    wh = Warehouse(spark, scratch, prefix="v" + scratch.rsplit("-", 1)[-1])
    wh.create()
    silver = clean_all(read_bronze(spark, tables("odd")), dt.datetime(2025, 6, 30))
    for name in TABLE_ORDER:
        path = wh.version_path("silver", name, "fixture")
        silver[name].write.parquet(path)
        wh.point_table("silver", name, path)
    publish_gold_views(wh, AS_OF)
    stored = {n: wh.read("silver", n) for n in TABLE_ORDER}
    assert_same_rows(spark.table(wh.table("gold", "vw_demographics")),
                     report_demographics(stored["patients"], AS_OF).toPandas())
    assert_same_rows(spark.table(wh.table("gold", "vw_costs")),
                     report_costs(stored["encounters"], stored["payers"], stored["organizations"]).toPandas())
    assert_same_rows(spark.table(wh.table("gold", "vw_conditions")),
                     report_conditions(stored["conditions"], stored["patients"]).toPandas())
