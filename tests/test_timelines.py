"""Reports over patients' timelines; all rows are made up for the tests and the expected rows worked out by hand."""

import datetime as dt

import pytest

from carelake.operators.cleaning import clean_all
from carelake.plans import timelines
from tests.helpers import layer, rows


def at(day, hour=0, minute=0):
    return dt.datetime(2020, 1, day, hour, minute)


def day(n):
    return dt.date(2020, 1, n)


def silver(spark, **tables):
    return clean_all(layer(spark, **tables), dt.datetime(2025, 6, 30))


def test_a_gap_lasts_until_the_next_insured_visit(spark):
    s = silver(spark, payers="Id,NAME\ny1,Plan A\ny2,NO_INSURANCE\ny3,Plan B\ny3,NO_INSURANCE", encounters="""
Id,START,PATIENT,PAYER,TOTAL_CLAIM_COST,PAYER_COVERAGE
e0,2020-01-01T00:00:00Z,p1,y2,1,0
e1,2020-01-02T00:00:00Z,P1·,y1,5,5
e2,2020-01-03T00:00:00Z,p1,Y2·,10,0
e2,2020-01-03T00:00:00Z,p1,Y2·,10,0
e3,2020-01-04T00:00:00Z,p1,y9,7,0
e4,2020-01-05T00:00:00Z,p1,y3,20.5,
e5,2020-01-06T00:00:00Z,p1,y1,5,5
e6,2020-01-06T00:00:00Z,p1,y2,9,0
e7,2020-01-07T00:00:00Z,p1,y2,,
e8,,p1,y2,3,0
e9,2020-01-01T00:00:00Z,p2,y1,5,5
""")
    # e0 has no insured visit before it, e3 no known payer, and e6 starts together with an insured visit.
    assert rows(timelines.expiring_coverage_gaps(s.encounters, s.payers)) == [
        ("p1", at(2), at(3), at(6), 3, 20.0), ("p1", at(6), at(7), None, 1, None)]


def test_visits_count_once_for_a_condition_however_often_it_was_diagnosed(spark):
    s = silver(spark, conditions="""
START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2020-01-02,2020-01-04,p1,x,100,Cough
2020-01-03,2020-01-05,P1,x,100·,Cough
2020-01-09,,p1,x,100,Cough
2020-01-08,2020-01-07,p1,x,100,Cough
2020-01-05,2020-01-05,p2,x,100,Cough
2020-01-01,2020-01-01,p2,x,200,Fever
""", encounters="""
Id,START,PATIENT,TOTAL_CLAIM_COST,PAYER_COVERAGE
e1,2020-01-01T23:00:00Z,p1,1,1
e2,2020-01-02T00:00:00Z,p1,10,4
e3,2020-01-04T12:00:00Z,p1,20,
e4,2020-01-05T23:59:59Z,P1·,,8
e4,2020-01-05T23:59:59Z,P1·,,8
e5,2020-01-08T00:00:00Z,p1,100,0
e6,2020-06-01T00:00:00Z,p1,0.5,0.25
e7,2020-01-05T00:00:00Z,p2,,
e8,,p2,7,7
""")
    assert rows(timelines.costs_while_condition_active(s.conditions, s.encounters)) == [
        ("Cough", "100", 2, 6, 30.5, 20.25, 6.25)]


def test_latest_earlier_diagnosis_with_ties(spark):
    s = silver(spark, conditions="""
START,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2020-01-01,p1,x,9,Old
2020-01-03,p1,x,30,Zoster
2020-01-03,P1·,x,30·,Asthma
2020-01-03,p1,x,,Aaa
,p1,x,1,Undated
""", encounters="""
Id,START,PATIENT
e1,2020-01-01T10:00:00Z,p1
e2,2020-01-03T10:00:00Z,P1
e3,2020-01-04T00:00:00Z,p1
e3,2020-01-04T00:00:00Z,p1
e4,,p1
e5,2020-01-04T00:00:00Z,p2
""")
    none, last = (None,) * 4, (day(3), "30", "Asthma", 1)
    assert rows(timelines.last_diagnosis_before_visit(s.encounters, s.conditions)) == [
        ("e1", "p1", at(1, 10), *none), ("e2", "P1", at(3, 10), day(1), "9", "Old", 2), ("e3", "p1", at(4), *last),
        ("e3", "p1", at(4), *last), ("e4", "p1", None, *none), ("e5", "p2", at(4), *none)]


def test_active_conditions_count_as_at_risk_while_they_have_lasted(spark):
    s = silver(spark, conditions="""
START,STOP,PATIENT,ENCOUNTER,CODE
2020-01-01,2020-01-03,p1,x,100
2020-01-01,2020-01-03,P1·,x,100·
2020-01-01,2020-01-03,p2,x,100
2020-01-01,2020-01-06,p3,x,100
2020-01-06,,p4,x,100
2020-01-05,2999-01-01,p5,x,100
2020-01-11,,p6,x,100
2020-01-05,2020-01-04,p7,x,100
2020-01-02,2020-01-02,p1,x,200
""")
    # On 10 January p4's has lasted 4 days and p5's 5; p6's hasn't begun and p7's ends before it starts.
    found = rows(timelines.condition_survival(s.conditions, day(10)))
    assert [r[:4] for r in found] == [("100", 2, 5, 2), ("100", 5, 2, 1), ("200", 0, 1, 1)]
    assert [r[4] for r in found] == pytest.approx([0.6, 0.3, 0.0])


def test_occupancy_counts_people_present_at_one_moment(spark):
    s = silver(spark, organizations="Id,NAME\no1,North\nO1·,East", encounters="""
Id,START,STOP,PATIENT,ORGANIZATION,ENCOUNTERCLASS
e1,2020-01-01T00:00:00Z,2020-01-02T00:00:00Z,p1,o1,inpatient
e2,2020-01-01T12:00:00Z,2020-01-02T12:00:00Z,P1·,O1,INPATIENT
e3,2020-01-02T12:00:00Z,2020-01-03T12:00:00Z,p2,o1,inpatient
e4,2020-01-03T00:00:00Z,2020-01-03T12:00:00Z,p3,o1,inpatient
e5,2020-01-04T00:00:00Z,2020-01-04T00:00:00Z,p4,o1,inpatient
e6,2020-01-01T00:00:00Z,2020-01-09T00:00:00Z,p5,o1,wellness
e7,2020-01-01T00:00:00Z,2020-01-01T06:00:00Z,p5,o2,inpatient
""")
    assert rows(timelines.peak_occupancy_by_facility(s.encounters, s.organizations)) == [
        ("o1", "East", 2, at(3), 3.0), ("o2", None, 1, at(1), 0.25)]
