"""Approximate reports stay within their stated error; ranks match a brute-force ordering."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.operators.ranking import global_rank, top_k
from carelake.plans.conditions import approx_unique_patients_by_condition
from carelake.plans.costs import approx_claim_cost_quantiles
from carelake.plans.gold import CONDITION_KEYS, report_conditions
from carelake.plans.common import silver_from


def test_unique_patient_estimates_within_five_percent(spark, tables):
    s = silver_from(spark, tables("sf0.1"))
    exact = {tuple(r[k] for k in CONDITION_KEYS): (r["DIAGNOSIS_COUNT"], r["UNIQUE_PATIENTS"])
             for r in report_conditions(s.conditions, s.patients).collect()}
    approx = {tuple(r[k] for k in CONDITION_KEYS): (r["DIAGNOSIS_COUNT"], r["UNIQUE_PATIENTS"])
              for r in approx_unique_patients_by_condition(s.conditions, s.patients).collect()}
    assert exact.keys() == approx.keys()
    for key, (n, u) in exact.items():
        an, au = approx[key]
        assert an == n and 1 <= au <= n
        if u <= 20:
            assert au == u
        else:
            assert math.floor(u * 0.95) <= au <= math.ceil(u * 1.05)


def test_claim_quantiles_within_rank_error(spark, tables):
    s = silver_from(spark, tables("sf0.01"))
    got = {r["ENCOUNTERCLASS"]: r for r in approx_claim_cost_quantiles(s.encounters).collect()}
    values = {}
    for r in s.encounters.select("ENCOUNTERCLASS", "TOTAL_CLAIM_COST").collect():
        if r[1] is not None:
            values.setdefault(r[0], []).append(r[1])
    for cls, row in got.items():
        vs = sorted(values.get(cls, []))
        assert row["ENCOUNTER_COUNT"] == len(vs)
        for q, col in ((0.5, "MEDIAN_CLAIM"), (0.9, "P90_CLAIM")):
            if not vs:
                assert row[col] is None
                continue
            exact_pos = math.ceil(q * len(vs))
            slack = max(1, int(0.01 * len(vs)))
            window = vs[max(0, exact_pos - 1 - slack): exact_pos + slack]
            assert row[col] in window


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up rows with many ties in the measure and NULLs in both columns.
    data = [(rng.choice([None, 1.0, 2.0, 2.0, 3.5]), rng.choice([None, "a", "b", "c", "d"]), i) for i in range(3000)]
    df = spark.createDataFrame(data, "v double, s string, i int")
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_first(), F.col("i").asc()]
    ranked = global_rank(df, order, "r", num_partitions=7).collect()
    assert [r["r"] for r in ranked] == list(range(1, len(data) + 1))  # returned in rank order
    mine = {r["i"]: r["r"] for r in ranked}
    brute = {r["i"]: r["b"] for r in df.withColumn("b", F.row_number().over(Window.orderBy(*order))).collect()}
    assert mine == brute
    top = [r["i"] for r in top_k(df, order, 25, "r").collect()]
    assert top == sorted(brute, key=brute.get)[:25]
