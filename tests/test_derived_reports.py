"""Hand-worked cases of the derived reports and quality checks.

All rows are made up for the tests.  Expected rows were worked out by hand.
"""

import datetime as dt

import pytest

from carelake.operators.cleaning import clean_all
from carelake.plans import conditions, costs, quality
from tests.helpers import layer, rows

PATIENTS = """
Id,MARITAL,GENDER,STATE
p1,M,F,Ohio
P1·,S,F,Utah
p2,,M,Ohio
p3,m,X,
p3,m,X,
,M,F,Ohio
"""

PAYERS = """
Id,NAME,OWNERSHIP
y1,Plan A,PRIVATE
y2,NO_INSURANCE,NO_INSURANCE
"""

ORGANIZATIONS = """
Id,NAME,STATE
o1,North,OH
o2,North,OH
o3,North,UT
"""

ENCOUNTERS = """
Id,START,STOP,PATIENT,ORGANIZATION,PAYER,ENCOUNTERCLASS,DESCRIPTION,BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE
e1,2020-01-01T10:00:00Z,2020-01-01T10:30:00Z,p1,o1,y1,wellness,Check,10,100,80
e2,2020-01-31T10:00:00Z,2020-01-31T11:30:00Z,P1·,o2,Y1,wellness,Check,10,50,
e3,2021-02-01T10:00:00Z,2021-02-01T09:00:00Z,p2,o3,y2,urgent,Visit,10,40,0
e4,2021-02-02T10:00:00Z,,p9,o9,y9,urgent,Visit,-5,20,30
e5,,,p2,,,urgent,,,,
"""

CONDITIONS = """
START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2020-01-01,2020-01-11,p1,e1,100,Cough
2020-01-05,,P1,e2,100·,Cough
2020-01-05,,p2,e3,100,Cough
2020-02-01,2020-01-31,p2,e8,200,Fever
2020-02-01,,p9,E4·,200,Fever
"""


@pytest.fixture(scope="module")
def bronze(spark):
    return layer(spark, patients=PATIENTS, payers=PAYERS, organizations=ORGANIZATIONS, encounters=ENCOUNTERS,
                 conditions=CONDITIONS)


@pytest.fixture(scope="module")
def silver(bronze):
    return clean_all(bronze, dt.datetime(2025, 6, 30))


def assert_rows(report, expected):
    assert rows(report) == sorted(expected, key=lambda t: tuple((v is None, str(v)) for v in t))


def at(*parts):
    return dt.datetime(*parts)


def test_payer_cost_summary(silver):
    assert_rows(costs.payer_cost_summary(silver.encounters, silver.payers), [
        ("Plan A", 2, 1, 150.0, 80.0, 20.0, 0.8),
        ("NO_INSURANCE", 1, 1, 40.0, 0.0, 40.0, 0.0),
        (None, 2, 2, 20.0, 30.0, -10.0, 1.5),
    ])


def test_facility_cost_summary(silver):
    assert_rows(costs.facility_cost_summary(silver.encounters, silver.organizations), [
        ("North", "OH", 2, 1, 150.0, 20.0), ("North", "UT", 1, 1, 40.0, 40.0), (None, None, 2, 2, 20.0, -10.0)])


def test_ownership_cost_summary(silver):
    assert_rows(costs.ownership_cost_summary(silver.encounters, silver.payers), [
        ("PRIVATE", 2020, 2, 150.0, 80.0, 20.0), ("NO_INSURANCE", 2021, 1, 40.0, 0.0, 40.0),
        (None, 2021, 1, 20.0, 30.0, -10.0), (None, None, 1, None, None, None)])


def test_monthly_cost_trend(silver):
    assert_rows(costs.monthly_cost_trend(silver.encounters), [
        ("2020-01", 2, 150.0, 80.0, 20.0), ("2021-02", 2, 60.0, 30.0, 30.0), (None, 1, None, None, None)])


def test_patient_cost_totals(silver):
    assert_rows(costs.patient_cost_totals(silver.encounters, silver.patients), [
        ("p1", 2, at(2020, 1, 1, 10), at(2020, 1, 31, 10), 150.0, 20.0, True),
        ("p2", 2, at(2021, 2, 1, 10), at(2021, 2, 1, 10), 40.0, 40.0, True),
        ("p9", 1, at(2021, 2, 2, 10), at(2021, 2, 2, 10), 20.0, -10.0, False)])


def test_payer_mix_by_facility(silver):
    assert_rows(costs.payer_mix_by_facility(silver.encounters, silver.payers, silver.organizations), [
        ("North", "Plan A", 2, 3, 2 / 3), ("North", "NO_INSURANCE", 1, 3, 1 / 3), (None, None, 2, 2, 1.0)])


def test_uninsured_uncovered_share(silver):
    assert_rows(costs.uninsured_uncovered_share(silver.encounters, silver.payers, silver.organizations), [
        ("Wellness", 20.0, 0.0, 0.0), ("Urgent", 30.0, 40.0, 4 / 3)])


def test_encounter_duration_by_class(silver):
    assert_rows(costs.encounter_duration_by_class(silver.encounters), [
        ("Wellness", 2, 60.0, 90.0, 0, 0), ("Urgent", 0, None, None, 1, 2)])


def test_cost_anomalies(silver):
    e3 = ("e3", "p2", at(2021, 2, 1, 10), at(2021, 2, 1, 9), 40.0, 0.0)
    e4 = ("e4", "p9", at(2021, 2, 2, 10), None, 20.0, 30.0)
    assert_rows(costs.cost_anomalies(silver.encounters), [
        ("stop_before_start", *e3), ("coverage_above_claim", *e4), ("negative_amount", *e4)])


def test_condition_prevalence_by_state(silver):
    # p1 lives in Ohio and, by its second row, in Utah; p9 is unknown.
    assert_rows(conditions.condition_prevalence_by_state(silver.conditions, silver.patients), [
        ("Ohio", "Cough", "100", 2, 2, 1.0), ("Ohio", "Fever", "200", 1, 2, 0.5), ("Utah", "Cough", "100", 1, 1, 1.0)])


def test_active_conditions_per_patient(silver):
    assert_rows(conditions.active_conditions_per_patient(silver.conditions), [
        ("p1", 1, 1, dt.date(2020, 1, 1)), ("p2", 1, 2, dt.date(2020, 1, 5)), ("p9", 1, 1, dt.date(2020, 2, 1))])


def test_condition_onsets_by_month(silver):
    assert_rows(conditions.condition_onsets_by_month(silver.conditions), [
        ("2020-01", "Cough", "100", 3, 2), ("2020-02", "Fever", "200", 2, 2)])


def test_resolved_condition_duration(silver):
    assert_rows(conditions.resolved_condition_duration(silver.conditions), [
        ("Cough", "100", 1, 10.0, 10, 10), ("Fever", "200", 1, -1.0, -1, -1)])


def test_orphan_references(silver):
    assert_rows(quality.orphan_references(silver), [
        ("encounters", "PATIENT", "patients", 5, 1, 1, 0),
        ("encounters", "ORGANIZATION", "organizations", 4, 1, 1, 1),
        ("encounters", "PAYER", "payers", 4, 1, 1, 1),
        ("conditions", "PATIENT", "patients", 5, 1, 1, 0),
        ("conditions", "ENCOUNTER", "encounters", 5, 1, 1, 0)])


def test_duplicate_dimension_ids(silver):
    assert_rows(quality.duplicate_dimension_ids(silver), [("patients", "p1", 2, 2), ("patients", "p3", 2, 1)])


def test_duplicate_rows_report(bronze):
    assert_rows(quality.duplicate_rows_report(bronze), [
        ("patients", 6, 5, 1, 1), ("encounters", 5, 5, 0, 0), ("conditions", 5, 5, 0, 0),
        ("organizations", 3, 3, 0, 0), ("payers", 2, 2, 0, 0)])


def test_silver_drop_report(bronze):
    found = {r[:2]: r[2:] for r in rows(quality.silver_drop_report(bronze))}
    assert len(found) == 7
    assert found["patients", "Id"] == (1, 6, 1)
    assert found["encounters", "PATIENT"] == (0, 5, 0)


def test_code_value_report(bronze):
    found = [r for r in rows(quality.code_value_report(bronze)) if r[0] == "MARITAL"]
    assert sorted(found, key=str) == sorted([
        ("MARITAL", "M", "Married", 2), ("MARITAL", "m", "Married", 2), ("MARITAL", "S", "Single", 1),
        ("MARITAL", None, "n/a", 1)], key=str)


def test_column_profile(bronze):
    found = {r[:2]: r[2:] for r in rows(quality.column_profile(bronze))}
    assert len(found) == 83
    assert found["patients", "Id"][1:] == ("string", 6, 1, 4, 2, 3)
    assert found["encounters", "TOTAL_CLAIM_COST"][1:] == ("double", 5, 1, 4, None, None)
    assert found["conditions", "STOP"][1:] == ("date", 5, 3, 2, None, None)


def test_preview_returns_rows_of_the_table(bronze):
    everything = rows(bronze.encounters)
    shown = rows(quality.bronze_preview(bronze.encounters, 3))
    assert len(shown) == 3 and all(r in everything for r in shown)
