"""Patients per period and sequences of conditions; all rows are made up for the tests."""

import datetime as dt

import pytest

from carelake.jobs.monthly_patients import add_months, patients_over_any_period
from carelake.operators.cleaning import clean_all
from carelake.plans.sequences import care_sequences
from tests.helpers import layer, rows


def silver(spark, **tables):
    return clean_all(layer(spark, **tables), dt.datetime(2025, 6, 30))


def test_periods_are_answered_from_summaries_added_month_by_month(spark, scratch):
    head = "Id,START,PATIENT\n"
    path = f"{scratch}/months"
    add_months(silver(spark, encounters=head + "e1,2020-01-05T00:00:00Z,p1\ne2,2020-01-06T00:00:00Z,P1·\ne3,2020-01-07T00:00:00Z,p2\ne4,,p9").encounters, path)
    add_months(silver(spark, encounters=head + "e5,2020-03-01T00:00:00Z,p2\ne6,2020-03-01T00:00:00Z,p3").encounters, path)
    # Late visits of a month that has a summary, one of them sent before.
    add_months(silver(spark, encounters=head + "e1,2020-01-05T00:00:00Z,p1\ne7,2020-01-31T00:00:00Z,p3").encounters, path)
    assert rows(patients_over_any_period(spark, path)) == [
        ("2020-01", "2020-01", 3, 0), ("2020-01", "2020-03", 3, 0), ("2020-03", "2020-03", 2, 2)]


def test_many_patients_are_estimated_closely(spark, scratch):
    visits = spark.sql("SELECT concat('p', id) AS PATIENT, make_date(2020, 1 + cast(id >= 40000 as int), 1) AS START FROM range(60000) "
                       "UNION ALL SELECT concat('p', id), DATE '2020-02-01' FROM range(10000)")
    add_months(visits, f"{scratch}/many")
    found = {r[:2]: r[2:] for r in rows(patients_over_any_period(spark, f"{scratch}/many"))}
    assert found["2020-01", "2020-02"][0] == pytest.approx(60_000, rel=0.05)
    assert found["2020-02", "2020-02"] == (pytest.approx(30_000, rel=0.05), pytest.approx(10_000, abs=3_000))


def test_sequences_need_later_days_and_enough_patients(spark):
    s = silver(spark, conditions="""
START,PATIENT,ENCOUNTER,CODE
2020-01-01,p1,x,A
2020-01-02,P1·,x,B·
2020-01-03,p1,x,A
2020-01-01,p2,x,A
2020-01-01,p2,x,C
2020-01-09,p2,x,B
2020-01-09,p2,x,A
2020-01-09,p2,x,A
2020-01-01,p3,x,A
2020-01-01,p3,x,B
,p3,x,A
2020-01-02,p4,x,
""")
    found = care_sequences(s.conditions, min_share=0.5, min_patients=2)
    assert rows(found) == [(["A", "A"], 2, pytest.approx(2 / 3)), (["A", "B"], 2, pytest.approx(2 / 3))]
    assert rows(care_sequences(s.conditions, min_share=0, min_patients=3)) == []
    assert rows(care_sequences(s.conditions.limit(0))) == []
