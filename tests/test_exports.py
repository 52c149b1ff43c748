"""Edge cases of parsing delivered files.  All lines are made up for the test."""

import datetime as dt

from carelake.schemas import BRONZE
from carelake.sources.exports import export_rejects, read_export
from tests.helpers import export_lines

ORG_HEADER = ",".join(BRONZE["organizations"].names)
PAYER_HEADER = "id,name,ownership,a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s"  # names differ: loaded by position


def org(*fields):
    base = ["o1", "Clinic", "", "Town", "ST", "01001", "1.5", "-2", "", "100.25", "7"]
    for i, v in fields:
        base[i] = v
    return ",".join(base)


def _rejects(spark, lines):
    return {(r["line_no"]): (r["reason"], r["column_name"]) for r in export_rejects(lines).collect()}


def test_values_are_typed_by_position_and_kept_verbatim(spark):
    lines = export_lines(spark, {"d/organizations.csv": [ORG_HEADER.lower(), org((2, "  "), (1, " Clinic "))]})
    (row,) = read_export(lines, "organizations").collect()
    assert row["ZIP"] == "01001" and row["ADDRESS"] == "  " and row["NAME"] == " Clinic "
    assert row["PHONE"] is None and row["LAT"] == 1.5 and row["LON"] == -2.0 and row["UTILIZATION"] == 7


def test_header_only_file_gives_no_rows_and_no_rejects(spark):
    lines = export_lines(spark, {"d/organizations.csv": [ORG_HEADER]})
    assert read_export(lines, "organizations").count() == 0 and export_rejects(lines).count() == 0


def test_crlf_and_quotes(spark):
    lines = export_lines(spark, {"d/organizations.csv": [
        ORG_HEADER + "\r", org((10, "7\r")), org((1, '"Clinic"')), org((1, '"A,B"'))]})
    accepted = {r["line_no"]: r for r in read_export(lines, "organizations").collect()}
    assert accepted[2]["UTILIZATION"] == 7
    assert accepted[3]["NAME"] == '"Clinic"'
    assert _rejects(spark, lines) == {4: ("field_count", None)}


def test_bad_values_name_the_first_failing_column(spark):
    cases = [org((6, "NaN")), org((6, "Inf")), org((7, "1d")), org((9, "oops")), org((9, "12,50")),
             org((10, "1.5")), org((10, "99999999999")), org((6, "1e5")), org((1, "x" * 201)),
             org((5, "1" * 21), (6, "bad")), org()]
    lines = export_lines(spark, {"d/organizations.csv": [ORG_HEADER] + cases})
    got = _rejects(spark, lines)
    assert got == {
        2: ("bad_value", "LAT"), 3: ("bad_value", "LAT"), 4: ("bad_value", "LON"), 5: ("bad_value", "REVENUE"),
        6: ("field_count", None), 7: ("bad_value", "UTILIZATION"), 8: ("bad_value", "UTILIZATION"),
        9: ("bad_value", "LAT"), 10: ("too_long", "NAME"), 11: ("too_long", "ZIP"),
    }
    assert read_export(lines, "organizations").count() == 1


def test_dates_timestamps_and_widths(spark):
    pat = ["p1", "2020-01-05"] + [""] * 26
    bad_date = list(pat); bad_date[1] = "2021-02-30"
    year_only = list(pat); year_only[1] = "2020"
    slashed = list(pat); slashed[1] = "2020/01/05"
    gender6 = list(pat); gender6[15] = "female"
    lines = export_lines(spark, {"d/patients.csv": ["h"] + [",".join(x) for x in
                                                            (pat, bad_date, year_only, slashed, gender6)]})
    assert _rejects(spark, lines) == {3: ("bad_value", "BIRTHDATE"), 4: ("bad_value", "BIRTHDATE"),
                                      5: ("bad_value", "BIRTHDATE"), 6: ("too_long", "GENDER")}
    enc = ["e1", "2020-01-31T23:30:00Z", "2020-01-31T23:45:00.5", "p1"] + [""] * 11
    lines = export_lines(spark, {"d/encounters.csv": ["h", ",".join(enc)]})
    (row,) = read_export(lines, "encounters").collect()
    assert row["START"] == dt.datetime(2020, 1, 31, 23, 30)
    assert row["STOP"] == dt.datetime(2020, 1, 31, 23, 45, 0, 500000)


def test_payer_header_names_do_not_matter(spark):
    line = ",".join(["y1", "Plan", "PRIVATE"] + [""] * 5 + ["1.00", "2.00", "3.00"] + ["1"] * 9 + ["0.5", "12"])
    lines = export_lines(spark, {"d/payers.csv": [PAYER_HEADER, line]})
    (row,) = read_export(lines, "payers").collect()
    assert row["Id"] == "y1" and row["MEMBER_MONTHS"] == 12 and row["QOLS_AVG"] == 0.5
