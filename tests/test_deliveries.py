"""Jobs over several deliveries, and tables that check direct inserts; all rows are made up for the tests."""

from carelake.jobs.catch_up import catch_up
from carelake.jobs.current_costs import catch_up_costs_report, costs_report_changes, current_costs_report
from carelake.jobs.direct import insert_rows, rebuild_tables
from carelake.jobs.loads import refresh_history
from carelake.jobs.storage import Warehouse, new_run_id
from carelake.plans.gold import report_costs
from carelake.plans.history import patient_history
from carelake.schemas import BRONZE, TABLE_ORDER
from carelake.sources.files import list_delivery_files
from tests.helpers import export_lines, layer, rows


def line(kind, **values):
    return ",".join(values.get(c, "") for c in BRONZE[kind].names)


def delivery(folder, **files):
    """The five files of a delivery, one data line each unless given; None leaves a file out."""
    default = {"patients": [line("patients", Id="p1")], "encounters": [line("encounters", Id="e1", PATIENT="p1")],
               "conditions": [line("conditions", PATIENT="p1", ENCOUNTER="e1")],
               "organizations": [line("organizations", Id="o1")], "payers": [line("payers", Id="y1")]}
    return {f"{folder}/{kind}.csv": ["header", *own] for kind, own in (default | files).items() if own is not None}


def test_each_table_holds_the_last_delivery_that_reached_it(spark):
    wide = line("encounters", Id="e1", PATIENT="p1", ENCOUNTERCLASS="a class of over twenty characters")
    files = (delivery("1 whole")
             | delivery("2 wide class", patients=[line("patients", Id="p1"), line("patients", Id="p2")], encounters=[wide])
             | delivery("3 no conditions", conditions=None, encounters=[line("encounters", Id="e1", PATIENT="p1")] * 3)
             | delivery("4 bad lines", patients=["x"] * 11)
             | {"5 other/notes.txt": ["text"]})
    lines = export_lines(spark, files)
    wh = Warehouse.fresh(spark, "catch_up_test")
    for _ in range(2):  # again with the same result
        held = catch_up(wh, lines.select("file_name").distinct(), lines)
        assert rows(held) == [
            ("bronze", "conditions", "2 wide class", 1), ("bronze", "encounters", "3 no conditions", 3),
            ("bronze", "organizations", "2 wide class", 1), ("bronze", "patients", "3 no conditions", 1),
            ("bronze", "payers", "2 wide class", 1), ("silver", "conditions", "1 whole", 1),
            ("silver", "encounters", "1 whole", 1), ("silver", "organizations", "1 whole", 1),
            ("silver", "patients", "2 wide class", 2), ("silver", "payers", "1 whole", 1)]
    failed = {r["run_id"].split("/")[1]: r["failed_table"] for r in refresh_history(wh).collect()}
    assert failed == {"1 whole": None, "2 wide class": "silver.encounters", "3 no conditions": "bronze.conditions",
                      "4 bad lines": "bronze.patients", "5 other": "bronze.patients"}
    assert wh.read("ops", "export_rejects").where("file_name = '4 bad lines/patients.csv'").count() == 22


def visit(number, claim):
    return line("encounters", Id=f"e{number}", START="2020-01-01T10:00:00Z", PATIENT="p1", PAYER="y1", ORGANIZATION="o1",
                ENCOUNTERCLASS="wellness", TOTAL_CLAIM_COST=str(claim), PAYER_COVERAGE="4")


def test_cost_report_takes_up_all_deliveries_at_once_as_if_one_by_one(spark):
    def names(payer, organization):
        return {"payers": [line("payers", Id="y1", NAME=payer)], "organizations": [line("organizations", Id="o1", NAME=organization)]}

    wide = visit(2, 20).replace("wellness", "a class of over twenty characters")
    files = (delivery("1", encounters=[visit(1, 10)], **names("Plan A", "North"))
             | delivery("2 wide class", encounters=[visit(1, 10), wide], **names("Plan C", "West"))
             | delivery("3 fails", encounters=[visit(3, 30)], patients=None)
             | delivery("4", encounters=[visit(1, 10), visit(2, 20)], **names("Plan B", "North")))
    wh = Warehouse.fresh(spark, "catch_up_costs_test")
    for last_only in (False, True):  # the last delivery again changes nothing
        lines, run_id = export_lines(spark, {n: f for n, f in files.items() if n.startswith("4") or not last_only}), new_run_id()
        catch_up(wh, lines.select("file_name").distinct(), lines, run_id=run_id)
        catch_up_costs_report(wh, run_id)
        if not last_only:
            after = {d: [(r["PAYER_NAME"], r["ENCOUNTER_COUNT"], r["TOTAL_CLAIM_COST"]) for r in current_costs_report(wh, after=d).collect()]
                     for d in ("1", "2 wide class", "3 fails", "4")}
            assert after == {"4": [("Plan B", 2, 30.0)]} | dict.fromkeys(["1", "2 wide class", "3 fails"], [("Plan A", 1, 10.0)])
        assert rows(costs_report_changes(wh).drop("ENCOUNTERCLASS", "ENCOUNTER_MONTH")) == [
            ("1", "Plan A", "North", 1, 10.0, 4.0, 6.0), ("4", "Plan A", "North", -1, -10.0, -4.0, -6.0),
            ("4", "Plan B", "North", 2, 30.0, 8.0, 22.0)]
        silver = [wh.read("silver", t) for t in ("encounters", "payers", "organizations")]
        assert rows(current_costs_report(wh)) == rows(report_costs(*silver)) == rows(current_costs_report(wh, after="4"))


def test_an_empty_file_loads_no_rows_and_no_deliveries_leave_all_tables_empty(spark):
    files = delivery("1", payers=None)
    names = spark.createDataFrame([(n,) for n in [*files, "1/payers.csv"]], "file_name string")
    held = rows(catch_up(Warehouse.fresh(spark, "catch_up_test"), names, export_lines(spark, files)))
    assert ("silver", "payers", "1", 0) in held and ("silver", "patients", "1", 1) in held
    lines = export_lines(spark, files).limit(0)
    held = rows(catch_up(Warehouse.fresh(spark, "catch_up_test"), lines.select("file_name"), lines))
    assert len(held) == 10 and all(r[2:] == (None, 0) for r in held)


def test_empty_files_are_listed_too(spark, tmp_path):
    (tmp_path / "march 2025").mkdir()
    (tmp_path / "march 2025" / "payers.csv").write_text("")
    assert rows(list_delivery_files(spark, str(tmp_path))) == [("march 2025/payers.csv",)]


def test_a_version_of_a_patient_lasts_until_the_details_change(spark):
    def patients(*own):
        return ["header", *(line("patients", **p) for p in own)]

    history = patient_history(export_lines(spark, {
        "a/patients.csv": patients({"Id": "P1", "MARITAL": "S"}, {"Id": "p2", "CITY": "Old"}, {"Id": "p2", "CITY": "New"}),
        "b/patients.csv": patients({"Id": "p1 ", "MARITAL": " s"}, {"Id": "p3", "GENDER": "too long"}, {"CITY": "no id"}),
        "c/patients.csv": patients({"Id": "p1", "MARITAL": "M"}, {"Id": "p2", "CITY": "New "}),
        "d/patients.csv": patients({"Id": "p1", "MARITAL": "S"}),
    }))
    assert rows(history.select("PATIENT_KEY", "VERSION_NO", "VALID_FROM", "VALID_TO", "MARITAL_STATUS", "CITY")) == [
        ("p1", 1, "a", "c", "Single", None), ("p1", 2, "c", "d", "Married", None), ("p1", 3, "d", None, "Single", None),
        ("p2", 1, "a", None, "n/a", "New")]


def test_tables_refuse_text_over_its_width_and_stamp_the_load_time(spark):
    wide = "x" * 31
    bronze = layer(spark, patients="Id,CITY\np1,A\n,B", encounters=f"Id,PATIENT,ENCOUNTERCLASS\ne1,p1,{wide}\ne2,p1,wellness",
                   payers="Id,NAME\ny1," + "·" * 101)
    wh = Warehouse.fresh(spark, "direct_test")
    report = {r[:2]: r[2:] for r in rows(rebuild_tables(wh, {n: getattr(bronze, n) for n in TABLE_ORDER}))}
    assert report["bronze", "patients"] == (28, "stored", 2, None) and report["silver", "patients"] == (16, "stored", 1, 1)
    assert report["bronze", "encounters"] == (15, "stored", 2, None) and report["silver", "encounters"] == (12, "refused", 0, 0)
    assert report["bronze", "payers"] == (22, "stored", 1, None)  # spaces at the end don't count
    assert not insert_rows(wh, "silver", "payers", spark.createDataFrame([("y" * 51,)], "Id string"))
