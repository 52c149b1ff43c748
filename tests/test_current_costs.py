"""The cost report kept current from changes; all rows are made up for the tests."""

import datetime as dt

from carelake.jobs.current_costs import costs_report_changes, current_costs_report, update_costs_report
from carelake.jobs.storage import Warehouse, new_run_id
from carelake.operators.cleaning import clean_all
from carelake.plans.gold import report_costs
from tests.helpers import layer, rows

VISITS = "Id,START,PATIENT,PAYER,ORGANIZATION,ENCOUNTERCLASS,BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE\n"
STATES = [
    {"payers": "Id,NAME\ny1,Plan A\ny2,Plan B", "organizations": "Id,NAME\no1,North\no2,South", "encounters": VISITS + """
e1,2020-01-01T10:00:00Z,p1,y1,o1,wellness,1,10,4
e2,2020-01-02T10:00:00Z,p1,Y1·,o1,wellness,2,20,
e3,2020-02-01T10:00:00Z,p1,y2,o2,urgent,3,30,30
e4,,p1,,o9,,4,,""".strip()},
    # Plan A gets another name and South a second row; a visit goes, one comes and one costs more.
    {"payers": "Id,NAME\ny1,Plan C\ny2,Plan B", "organizations": "Id,NAME\no1,North\no2,South\nO2,South", "encounters": VISITS + """
e1,2020-01-01T10:00:00Z,p1,y1,o1,wellness,1,10,4
e3,2020-02-01T10:00:00Z,p1,y2,o2,urgent,3,30,30
e4,,p1,,o9,,4,5.5,
e5,2020-03-01T10:00:00Z,p1,y1,o2,wellness,1,1,1""".strip()},
    {"payers": "Id,NAME", "organizations": "Id,NAME\no1,North", "encounters": VISITS + "e1,2020-01-01T10:00:00Z,p1,y1,o1,wellness,1,10,4"},
]


def test_updated_report_equals_a_rebuild_and_changes_add_up_to_it(spark):
    wh = Warehouse.fresh(spark, "current_costs_test")
    sums = {}
    for number, state in enumerate([*STATES, STATES[-1]]):
        silver = clean_all(layer(spark, **state), dt.datetime(2025, 6, 30))
        for name in ("encounters", "payers", "organizations"):
            path = wh.version_path("silver", name, new_run_id())
            silver[name].write.parquet(path)
            wh.point_table("silver", name, path)
        update_costs_report(wh, f"delivery {number}")
        report = rows(current_costs_report(wh))
        assert report == rows(report_costs(silver.encounters, silver.payers, silver.organizations))
        for change in costs_report_changes(wh).where(f"DELIVERY = 'delivery {number}'").collect():
            sums[change[1:5]] = [a + b for a, b in zip(sums.get(change[1:5], [0] * 4), change[5:])]
        # Counts and totals stand at the fifth and the last three places.
        assert {k: v for k, v in sums.items() if v[0]} == {r[:4]: [r[4], *(t or 0 for t in r[-3:])] for r in report}
    found = costs_report_changes(wh)
    assert found.where("DELIVERY = 'delivery 3'").count() == 0
    assert found.where("DELIVERY = 'delivery 1' and PAYER_NAME = 'Plan B'").collect()[0][5:] == (1, 30.0, 30.0, 0.0)
