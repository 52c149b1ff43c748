"""A hand-worked case covering the cleaning rules and the three reports.

All rows are made up for the test.  Expected rows were worked out by hand.
"""

import datetime as dt

import pytest

from carelake.operators.cleaning import clean_all
from carelake.plans.gold import report_conditions, report_costs, report_demographics
from tests.helpers import layer, rows

AS_OF = dt.date(2025, 6, 30)

PATIENTS = """
Id,BIRTHDATE,DEATHDATE,MARITAL,RACE,ETHNICITY,GENDER,STATE,ZIP,INCOME
p1,2007-12-31,,·m·,white·,nonhispanic,f,Ohio,00000,100
p2,1991-01-01,2020-05-05,M,white,nonhispanic,F,·Ohio,01001,
p3,,,X,asian,hispanic,,Ohio,01002,50
p4,2008-01-01,,,black,nonhispanic,M,Utah,00000·,
p5,1990-12-31,,S,black,nonhispanic,M,Utah,·00000,10
p6,1971-01-01,,s,black,nonhispanic,m,Utah,,30
p7,1970-12-31,,D,white,hispanic,F,Utah,,70
p8,1951-01-01,,D,white,hispanic,F,Utah,,80
p10,1950-12-31,,W,white,hispanic,F,Utah,,90
,1980-01-01,,M,white,hispanic,F,Utah,,999
"""

PAYERS = """
Id,NAME,OWNERSHIP
y1,·Plan·A,PRIVATE·
y2,NO_INSURANCE,NO_INSURANCE
,Ghost,PRIVATE
"""

ORGANIZATIONS = """
Id,NAME,ZIP
o1,North,00000
o2,North·,01001
o3,South,01002
o3,South,01002
,Ghost,01003
"""

ENCOUNTERS = """
Id,START,PATIENT,ORGANIZATION,PAYER,ENCOUNTERCLASS,BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE
e1,2020-01-31T23:30:00Z,p1,o1,y1,·urgent·CARE,10,100,80
e2,2020-01-01T00:00:00Z,p2,o2,Y1·,URGENT·care,20,50,
e3,2020-02-01T00:00:00Z,p9,o9,y9,··,5,30,40
e4,,p3,o3,y2,wellness,7,70,0
e5,2020-03-01T00:00:00Z,,o1,y1,wellness,1,1,1
,2020-03-01T00:00:00Z,p1,o1,y1,wellness,1,1,1
"""

CONDITIONS = """
START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2025-01-01,,p1,e1,100,·Cough
2025-03-01,,P1,e9,100·,Cough
2010-01-01,,p2,e2,100,Cough
2000-01-01,2999-01-01,p1,e1,100,Cough
2020-01-01,,p9,e3,200,Fever
2020-01-01,,p3,e4,200,Fever
2020-01-01,,p1,,200,Fever
2020-01-01,,,e1,200,Fever
"""


@pytest.fixture(scope="module")
def silver(spark):
    bronze = layer(spark, patients=PATIENTS, payers=PAYERS, organizations=ORGANIZATIONS,
                   encounters=ENCOUNTERS, conditions=CONDITIONS)
    return clean_all(bronze, dt.datetime(2025, 6, 30))


def test_silver_row_counts_and_zip(silver):
    assert [silver[n].count() for n in ("patients", "payers", "organizations", "encounters", "conditions")] \
        == [9, 2, 4, 4, 6]
    zips = dict(silver.patients.select("Id", "ZIP").collect())
    assert zips["p1"] is None and zips["p4"] is None and zips["p5"] == " 00000"
    assert dict(silver.organizations.select("Id", "ZIP").collect())["o1"] == "00000"


def test_demographics(silver):
    assert rows(report_demographics(silver.patients, AS_OF)) == sorted([
        ("Female", "white", "nonhispanic", "Married", "18-34", "Ohio", 2, 100.0),
        ("n/a", "asian", "hispanic", "n/a", "75+", "Ohio", 1, 50.0),
        ("Male", "black", "nonhispanic", "n/a", "Under 18", "Utah", 1, None),
        ("Male", "black", "nonhispanic", "Single", "35-54", "Utah", 2, 20.0),
        ("Female", "white", "hispanic", "Divorced", "55-74", "Utah", 2, 75.0),
        ("Female", "white", "hispanic", "Widowed", "75+", "Utah", 1, 90.0),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_costs(silver):
    assert rows(report_costs(silver.encounters, silver.payers, silver.organizations)) == sorted([
        ("Urgent care", "2020-01", "Plan A", "North", 2, 15.0, 75.0, 150.0, 80.0, 20.0),
        ("n/a", "2020-02", None, None, 1, 5.0, 30.0, 30.0, 40.0, -10.0),
        ("Wellness", None, "NO_INSURANCE", "South", 2, 7.0, 70.0, 140.0, 0.0, 140.0),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))


def test_conditions(silver):
    assert rows(report_conditions(silver.conditions, silver.patients)) == sorted([
        ("Cough", "100", "Female", "18-34", "Active", 3, 2),
        ("Cough", "100", "Female", "Under 18", "Resolved", 1, 1),
        ("Fever", "200", None, "75+", "Active", 1, 1),
        ("Fever", "200", "n/a", "75+", "Active", 1, 1),
    ], key=lambda t: tuple((v is None, str(v)) for v in t))
