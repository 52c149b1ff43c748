"""Refresh jobs: reject limits, stop at the first failure, audit, repeatability and views.

Deliveries are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.jobs.loads import (
    LoadFailed,
    bulk_load_bronze,
    delivery_outcomes,
    load_bronze,
    load_silver,
    refresh,
    refresh_report,
)
from carelake.jobs.storage import Warehouse
from carelake.jobs.views import publish_gold_views
from carelake.schemas import BRONZE, TABLE_ORDER
from tests.helpers import export_lines

LOADED_AT = dt.datetime(2025, 6, 30)


def blank(kind, **values):
    fields = [""] * len(BRONZE[kind].columns)
    for name, v in values.items():
        fields[BRONZE[kind].names.index(name)] = v
    return ",".join(fields)


def delivery(name="d1", bad_encounters=0, encounters=3, skip=()):
    files = {
        "patients": [blank("patients", Id="p1", GENDER="F", BIRTHDATE="1990-01-01")],
        "encounters": [blank("encounters", Id=f"e{i}", PATIENT="p1", ENCOUNTERCLASS="wellness",
                             START="2020-01-01T00:00:00Z", TOTAL_CLAIM_COST="10.00", PAYER_COVERAGE="4.00",
                             PAYER="y1", ORGANIZATION="o1")
                       for i in range(encounters)] + ["bad,line"] * bad_encounters,
        "conditions": [blank("conditions", PATIENT="p1", ENCOUNTER="e0", CODE="100", DESCRIPTION="Cough")],
        "organizations": [blank("organizations", Id="o1", NAME="North")],
        "payers": [blank("payers", Id="y1", NAME="Plan")],
    }
    return {f"{name}/{k}.csv": [",".join(BRONZE[k].names)] + v for k, v in files.items() if k not in skip}


@pytest.fixture()
def wh(spark, scratch):
    w = Warehouse(spark, scratch, prefix="t" + scratch.rsplit("-", 1)[-1])
    w.create()
    return w


def statuses(df):
    return {r["table_name"]: r["status"] for r in df.collect()}


def test_ten_rejects_load_and_eleven_fail_keeping_old_rows(spark, wh):
    ok = load_bronze(wh, export_lines(spark, delivery(bad_encounters=10)), "d1")
    assert statuses(ok) == dict.fromkeys(TABLE_ORDER, "loaded")
    assert wh.read("bronze", "encounters").count() == 3
    with pytest.raises(LoadFailed) as err:
        load_bronze(wh, export_lines(spark, delivery(bad_encounters=11, encounters=5)), "d1")
    assert statuses(err.value.report) == {"patients": "loaded", "encounters": "failed", "conditions": "skipped",
                                          "organizations": "skipped", "payers": "skipped"}
    assert wh.read("bronze", "encounters").count() == 3  # previous contents kept
    assert wh.read("ops", "export_rejects").count() == 21


def test_missing_file_is_audited_and_later_tables_skipped(spark, wh):
    lines = export_lines(spark, delivery(skip=("conditions",)))
    with pytest.raises(LoadFailed) as err:
        refresh(wh, lines, "d1", loaded_at=LOADED_AT)
    report = {(r["layer"], r["table_name"]): r["status"] for r in err.value.report.collect()}
    assert report[("bronze", "conditions")] == "failed" and report[("bronze", "payers")] == "skipped"
    assert all(report[("silver", t)] == "skipped" for t in TABLE_ORDER)
    audit = wh.read("ops", "load_audit").collect()
    assert len(audit) == 10 and len({r["run_id"] for r in audit}) == 1
    failed = [r for r in audit if r["status"] == "failed"]
    assert len(failed) == 1 and failed[0]["error_message"] and failed[0]["rows_in"] is None
    assert all(r["error_message"] is None for r in audit if r["status"] != "failed")


def test_refresh_twice_equals_once_and_audit_appends(spark, wh):
    lines = export_lines(spark, delivery())
    first = {tuple(r) for r in refresh(wh, lines, "d1", loaded_at=LOADED_AT).collect()}
    second = {tuple(r) for r in refresh(wh, lines, "d1", loaded_at=LOADED_AT).collect()}
    assert first == second
    assert ("silver", "encounters", "loaded", 3) in first
    assert wh.read("ops", "load_audit").count() == 20


def test_rerun_after_stop_reaches_clean_state(spark, wh):
    partial = export_lines(spark, delivery(skip=("conditions",)))
    full = export_lines(spark, delivery())
    first = refresh_report(wh, partial, "d1", loaded_at=LOADED_AT)
    assert statuses(first.filter(F.col("layer") == "silver")) == dict.fromkeys(TABLE_ORDER, "skipped")
    second = {(r["layer"], r["table_name"]): r["row_count"] for r in
              refresh_report(wh, full, "d1", loaded_at=LOADED_AT).collect()}
    assert second[("silver", "encounters")] == 3 and second[("bronze", "conditions")] == 1


def test_silver_width_failure_keeps_old_table(spark, wh):
    lines = export_lines(spark, delivery())
    refresh(wh, lines, "d1", loaded_at=LOADED_AT)
    long_class = blank("encounters", Id="e9", PATIENT="p1", ENCOUNTERCLASS="x" * 31)
    bad = delivery()
    bad["d1/encounters.csv"].append(long_class)
    with pytest.raises(LoadFailed) as err:
        refresh(wh, export_lines(spark, bad), "d1", loaded_at=LOADED_AT)
    report = {(r["layer"], r["table_name"]): (r["status"], r["row_count"]) for r in err.value.report.collect()}
    assert report[("silver", "encounters")] == ("failed", 3) and report[("silver", "conditions")][0] == "skipped"


def test_views_follow_silver_reloads(spark, wh):
    lines = export_lines(spark, delivery())
    refresh(wh, lines, "d1", loaded_at=LOADED_AT)
    shapes = {r["view_name"]: (r["column_count"], r["row_count"]) for r in
              publish_gold_views(wh, dt.date(2025, 6, 30)).collect()}
    assert shapes == {"vw_demographics": (8, 1), "vw_costs": (10, 1), "vw_conditions": (7, 1)}
    refresh(wh, export_lines(spark, delivery(encounters=5)), "d1", loaded_at=LOADED_AT)
    (row,) = spark.table(wh.table("gold", "vw_costs")).collect()
    assert row["ENCOUNTER_COUNT"] == 5 and row["TOTAL_UNCOVERED_COST"] == 30.0


def test_bulk_load_leaves_out_failed_files(spark, wh):
    files = {**delivery("d1"), **delivery("d2", bad_encounters=11)}
    report = {r["file_name"]: (r["status"], r["rows_loaded"]) for r in
              bulk_load_bronze(wh, export_lines(spark, files)).collect()}
    assert report["d2/encounters.csv"] == ("failed", 0) and report["d1/encounters.csv"] == ("loaded", 3)
    assert wh.read("bronze", "encounters").count() == 3 and wh.read("bronze", "patients").count() == 2
    audit = wh.read("ops", "load_audit").collect()
    assert len(audit) == 10  # one row per delivered file
    assert [r["status"] for r in audit if r["error_message"]] == ["failed"]


def test_load_silver_from_given_tables(spark, wh):
    bronze = {n: spark.createDataFrame([], BRONZE[n].schema) for n in TABLE_ORDER}
    assert statuses(load_silver(wh, bronze, loaded_at=LOADED_AT)) == dict.fromkeys(TABLE_ORDER, "loaded")


def test_quarantine_appends_each_run(spark, wh):
    from carelake.jobs.loads import quarantine_export_rejects

    lines = export_lines(spark, delivery(bad_encounters=2))
    first = quarantine_export_rejects(wh, lines)
    assert [(r["reason"], r["column_name"]) for r in first.collect()] == [("field_count", None)] * 2
    quarantine_export_rejects(wh, lines)
    assert wh.read("ops", "export_rejects").count() == 4


def test_recreate_table_empties_it(spark, wh):
    refresh(wh, export_lines(spark, delivery()), "d1", loaded_at=LOADED_AT)
    assert wh.read("silver", "encounters").count() == 3
    wh.recreate_table("silver", "encounters")
    assert wh.read("silver", "encounters").count() == 0
    assert wh.read("silver", "encounters").columns[-1] == "dwh_create_date"


def test_refresh_history_summarises_each_run(spark, wh):
    from carelake.jobs.loads import refresh_history

    refresh_report(wh, export_lines(spark, delivery()), "d1", loaded_at=LOADED_AT)
    refresh_report(wh, export_lines(spark, delivery(skip=("conditions",))), "d1", loaded_at=LOADED_AT)
    runs = refresh_history(wh).orderBy("started_at").collect()
    assert [(r["outcome"], r["failed_table"], r["bronze_tables_loaded"], r["silver_tables_loaded"]) for r in runs] \
        == [("loaded", None, 5, 5), ("failed", "bronze.conditions", 2, 0)]
    assert runs[0]["silver_rows_loaded"] == 7 and runs[0]["finished_at"] >= runs[0]["started_at"]


def test_tables_replaced_before_a_crash_are_audited(spark, wh, monkeypatch):
    replace = wh.point_table

    def stop_at_conditions(layer, name, path):
        if name == TABLE_ORDER[2]:
            raise KeyboardInterrupt
        replace(layer, name, path)

    monkeypatch.setattr(wh, "point_table", stop_at_conditions)
    with pytest.raises(KeyboardInterrupt):
        load_bronze(wh, export_lines(spark, delivery()), "d1")
    audited = {r["table_name"]: r["status"] for r in wh.read("ops", "load_audit").collect()}
    assert audited == dict.fromkeys(TABLE_ORDER[:2], "loaded")


def test_outcome_of_every_delivery(spark):
    files = delivery("a") | delivery("b", bad_encounters=11) | delivery("c", skip=("conditions",))
    found = {r["delivery"]: (r["outcome"], r["failed_table"]) for r in delivery_outcomes(export_lines(spark, files)).collect()}
    assert found == {"a": ("loaded", None), "b": ("failed", "encounters"), "c": ("failed", "conditions")}
