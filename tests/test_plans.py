"""Plan-level properties: no Python per row, no shuffle in cleaning, results independent of partitioning."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from carelake.operators.cleaning import clean_all
from carelake.plans.gold import report_conditions, report_costs, report_demographics
from carelake.plans import costs, quality
from carelake.sources.tables import Layer, read_bronze
from carelake.schemas import TABLE_ORDER
from tests.helpers import rows

LOADED_AT = dt.datetime(2025, 6, 30)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_is_one_stage_without_python(spark, tables):
    silver = clean_all(read_bronze(spark, tables("sf0.001")), LOADED_AT)
    for name in TABLE_ORDER:
        text = plan_text(silver[name])
        assert "Exchange" not in text and "EvalPython" not in text


def test_reports_use_no_python_udf(spark, tables):
    s = clean_all(read_bronze(spark, tables("sf0.001")), LOADED_AT)
    for df in (report_costs(s.encounters, s.payers, s.organizations), report_conditions(s.conditions, s.patients),
               report_demographics(s.patients, dt.date(2025, 6, 30)), costs.payer_cost_summary(s.encounters, s.payers)):
        assert "EvalPython" not in plan_text(df) and "PythonUDF" not in plan_text(df)


def test_repartitioning_changes_nothing(spark, tables):
    bronze = read_bronze(spark, tables("sf0.01"))
    a = clean_all(bronze, LOADED_AT)
    b = clean_all(Layer(**{n: bronze[n].repartition(13) for n in TABLE_ORDER}), LOADED_AT)
    assert rows(report_costs(a.encounters, a.payers, a.organizations)) == \
        rows(report_costs(b.encounters, b.payers, b.organizations))
    assert rows(report_conditions(a.conditions, a.patients)) == rows(report_conditions(b.conditions, b.patients))


def test_report_totals_add_up(spark, tables):
    s = clean_all(read_bronze(spark, tables("odd")), LOADED_AT)
    demo = report_demographics(s.patients, dt.date(2025, 6, 30))
    assert demo.agg(F.sum("PATIENT_COUNT")).first()[0] == s.patients.count()
    cond = report_conditions(s.conditions, s.patients)
    assert cond.filter(F.col("UNIQUE_PATIENTS") > F.col("DIAGNOSIS_COUNT")).count() == 0
    counts = {r["table_name"]: r["row_count"] for r in quality.bronze_row_counts(read_bronze(spark, tables("odd"))).collect()}
    assert counts["encounters"] == read_bronze(spark, tables("odd")).encounters.count()


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    s = clean_all(read_bronze(spark, tables("sf0.01")), LOADED_AT)

    def run():
        return (rows(costs.encounter_duration_by_class(s.encounters)), rows(costs.monthly_cost_trend(s.encounters)),
                rows(s.encounters.select("dwh_create_date").limit(1)))

    before = run()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")  # observes daylight saving
    try:
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_cost_report_pre_aggregates_before_joining(spark, tables):
    s = clean_all(read_bronze(spark, tables("sf0.01")), LOADED_AT)
    text = plan_text(report_costs(s.encounters, s.payers, s.organizations))
    # Two aggregation exchanges (pre-aggregation and final); small dimensions are broadcast.
    assert text.count("Exchange hashpartitioning") == 2
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text and "NestedLoop" not in text


def test_scans_read_only_needed_columns_and_push_key_filters(spark, tables):
    s = clean_all(read_bronze(spark, tables("sf0.01")), LOADED_AT)
    text = plan_text(report_demographics(s.patients, dt.date(2025, 6, 30)))
    read_schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "SSN" not in read_schema and "ADDRESS" not in read_schema and "INCOME" in read_schema
    assert "PushedFilters: [IsNotNull(Id)]" in text
