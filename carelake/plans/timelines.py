"""What happened to patients over time: gaps in insurance, costs during conditions, and how long conditions last.

Each patient's events are put in one row of time and read once from front to back with running values, so
visits and diagnoses are never paired with each other, however many a patient has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import cents, from_cents, id_key, wall_clock_minutes
from carelake.operators.cleaning import SILVER_TABLES_SQL
from carelake.plans.common import REPORTING_DATE, silver_from
from carelake.plans.conditions import condition_code, condition_name

UNINSURED = "NO_INSURANCE"


def expiring_coverage_gaps(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Every time a patient's visits change from insured to uninsured, with the visits and uncovered cost until they change back.

    A visit is uninsured if any payer of its id is called NO_INSURANCE; visits without a known payer or a
    START are left out.  Visits that start together count as uninsured only if all of them are.
    """
    uninsured = F.coalesce(F.col("NAME") == UNINSURED, F.lit(False))
    plans = payers.groupBy(id_key("Id").alias("_payer_key")).agg(F.max(uninsured).alias("_uninsured"))
    visits = encounters.where("START is not null").withColumn("_payer_key", id_key("PAYER")).join(plans, "_payer_key")
    starts = visits.groupBy(id_key("PATIENT").alias("PATIENT_KEY"), "START").agg(
        F.min("_uninsured").alias("_uninsured"), F.count(F.lit(1)).alias("_n"),
        F.sum(cents("TOTAL_CLAIM_COST") - cents("PAYER_COVERAGE")).alias("_unc_c"))
    insured_before = F.count_if(~F.col("_uninsured")).over(Window.partitionBy("PATIENT_KEY").orderBy("START"))
    since, gap = F.col("_uninsured"), ["PATIENT_KEY", "_period"]
    periods = starts.withColumn("_period", insured_before).groupBy(*gap).agg(
        F.max(F.when(~since, F.col("START"))).alias("LAST_INSURED"), F.min(F.when(since, F.col("START"))).alias("GAP_START"),
        F.sum(F.when(since, F.col("_n"))).alias("ENCOUNTER_COUNT"), F.sum(F.when(since, F.col("_unc_c"))).alias("_unc_c"))
    next_insured = F.lead("LAST_INSURED").over(Window.partitionBy("PATIENT_KEY").orderBy("_period"))
    return (periods.withColumn("GAP_END", next_insured).where("LAST_INSURED is not null and GAP_START is not null")
            .select("PATIENT_KEY", "LAST_INSURED", "GAP_START", "GAP_END", "ENCOUNTER_COUNT",
                    from_cents("_unc_c").alias("TOTAL_UNCOVERED_COST")))


_VISIT_SUMS = ("_n", "_claim_c", "_claim_n", "_cover_c", "_cover_n", "_unc_c", "_unc_n")


def _spells(conditions: DataFrame) -> DataFrame:
    """The days on which a patient has a condition, as spans (_from, _to) that don't overlap."""
    last = F.coalesce("STOP", F.lit(dt.date(9999, 12, 31)))
    active = conditions.where("START is not null").select(
        condition_name(), condition_code(), id_key("PATIENT").alias("_patient"), F.col("START").alias("_from"), last.alias("_to"))
    mine = Window.partitionBy("_patient", "CONDITION_NAME", "CODE").orderBy("_from", "_to")
    before = F.max("_to").over(mine.rowsBetween(Window.unboundedPreceding, -1))
    active = active.where("_from <= _to").withColumn("_new", (before.isNull() | (F.col("_from") > before)).cast("int"))
    spelled = active.withColumn("_spell", F.sum("_new").over(mine))
    return spelled.groupBy("_patient", "CONDITION_NAME", "CODE", "_spell").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))


def costs_while_condition_active(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Visits, patients and costs per condition over all visits made while the patient had it, whatever they were for.

    The visits during a span are those up to its last day less those before its first, read off the
    running totals of the patient's visits.
    """
    claim, cover = cents("TOTAL_CLAIM_COST"), cents("PAYER_COVERAGE")
    sums = [F.count(F.lit(1)), F.sum(claim), F.count(claim), F.sum(cover), F.count(cover), F.sum(claim - cover), F.count(claim - cover)]
    visits = encounters.where("START is not null").groupBy(id_key("PATIENT").alias("_patient"), F.to_date("START").alias("_day")).agg(
        *[F.coalesce(s, F.lit(0)).alias(name) for s, name in zip(sums, _VISIT_SUMS)])
    spells = _spells(conditions)
    # On one day, spans that start come before the visits and spans that end after them.
    bounds = spells.select("_patient", F.struct("CONDITION_NAME", "CODE").alias("_condition"), F.explode(F.array(
        F.struct(F.col("_from").alias("_day"), F.lit(0).alias("_turn"), F.lit(-1).alias("_sign")),
        F.struct(F.col("_to").alias("_day"), F.lit(2).alias("_turn"), F.lit(1).alias("_sign")))).alias("_bound"))
    events = visits.withColumn("_turn", F.lit(1)).unionByName(bounds.select("_patient", "_condition", "_bound.*"), allowMissingColumns=True)
    so_far = Window.partitionBy("_patient").orderBy("_day", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    totals = events.select("_patient", "_condition", "_sign", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _VISIT_SUMS])
    during = (totals.where("_sign is not null").groupBy("_patient", "_condition")
              .agg(*[F.sum(F.col("_sign") * F.col(c)).alias(c) for c in _VISIT_SUMS]).where("_n > 0"))
    found = during.groupBy("_condition").agg(F.count(F.lit(1)).alias("PATIENT_COUNT"), *[F.sum(c).alias(c) for c in _VISIT_SUMS])

    def total(kind: str, name: str) -> Column:
        return F.when(F.col(f"_{kind}_n") > 0, from_cents(f"_{kind}_c")).alias(name)

    return found.select("_condition.*", "PATIENT_COUNT", F.col("_n").alias("ENCOUNTER_COUNT"), total("claim", "TOTAL_CLAIM_COST"),
                        total("cover", "TOTAL_PAYER_COVERAGE"), total("unc", "TOTAL_UNCOVERED_COST"))


def last_diagnosis_before_visit(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every visit with the patient's latest diagnosis of an earlier day and the days since, NULL where there is none.

    Of diagnoses made on the same day the one with the smallest code counts, then the smallest name, NULL last.
    """
    one = F.struct("START", F.col("CODE").isNull(), "CODE", F.col("CONDITION_NAME").isNull(), "CONDITION_NAME")
    diagnoses = (conditions.where("START is not null").select(id_key("PATIENT").alias("_patient"), "START", condition_code(), condition_name())
                 .groupBy("_patient", F.col("START").alias("_day")).agg(F.min(one).alias("_diagnosis")))
    visits = encounters.select(id_key("PATIENT").alias("_patient"), F.to_date("START").alias("_day"), F.struct("Id", "PATIENT", "START").alias("_visit"))
    events = visits.unionByName(diagnoses, allowMissingColumns=True)
    # A day's visits come before its diagnoses, so these count from the next day on; visits without a START come first of all.
    order = [F.col("_day").asc_nulls_first(), F.col("_visit").isNull()]
    latest = F.last("_diagnosis", ignorenulls=True).over(
        Window.partitionBy("_patient").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = events.select("_visit", "_day", latest.alias("_last")).where("_visit is not null")
    return found.select("_visit.*", F.col("_last.START").alias("DIAGNOSED_ON"), "_last.CODE", "_last.CONDITION_NAME",
                        F.datediff("_day", "_last.START").alias("DAYS_SINCE"))


def condition_survival(conditions: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each code's diagnoses that are not yet resolved after so many days (Kaplan-Meier).

    Diagnoses still active at `as_of` count as at risk for as long as they have lasted, and never as resolved.
    """
    day = F.lit(as_of)
    diagnoses = (conditions.where("CODE is not null and START is not null and (STOP is null or STOP >= START)").where(F.col("START") <= day)
                 .select(condition_code(), id_key("PATIENT").alias("_patient"), "START", "STOP").distinct())
    resolved = F.coalesce(F.col("STOP") <= day, F.lit(False))
    lasted = F.datediff(F.when(resolved, F.col("STOP")).otherwise(day), "START")
    days = diagnoses.groupBy("CODE", lasted.alias("DAYS")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(resolved).alias("RESOLVED_COUNT"))
    own = Window.partitionBy("CODE")
    risk = days.withColumn("AT_RISK_COUNT", F.sum("_n").over(own.orderBy(F.desc("DAYS")))).where("RESOLVED_COUNT > 0")
    # The logarithm has no value once all have resolved, which is on a code's last row at the earliest.
    stay = F.log(1 - F.col("RESOLVED_COUNT") / F.col("AT_RISK_COUNT"))
    share = F.when(F.col("RESOLVED_COUNT") == F.col("AT_RISK_COUNT"), 0.0).otherwise(F.exp(F.sum(stay).over(own.orderBy("DAYS"))))
    return risk.select("CODE", "DAYS", "AT_RISK_COUNT", "RESOLVED_COUNT", share.alias("ACTIVE_SHARE"))


def peak_occupancy_by_facility(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """The most inpatients present in each facility at one moment, the earliest such moment, and its days of care.

    Someone who leaves as another arrives doesn't meet them, and stays of one patient that touch or overlap are one stay.
    """
    stays = encounters.where("ENCOUNTERCLASS = 'Inpatient' and ORGANIZATION is not null and STOP > START").select(
        id_key("ORGANIZATION").alias("ORGANIZATION_KEY"), id_key("PATIENT").alias("_patient"), "START", "STOP")
    mine = Window.partitionBy("ORGANIZATION_KEY", "_patient").orderBy("START", "STOP")
    before = F.max("STOP").over(mine.rowsBetween(Window.unboundedPreceding, -1))
    stays = stays.withColumn("_new", (before.isNull() | (F.col("START") > before)).cast("int")).withColumn("_stay", F.sum("_new").over(mine))
    stays = stays.groupBy("ORGANIZATION_KEY", "_patient", "_stay").agg(F.min("START").alias("START"), F.max("STOP").alias("STOP"))
    changes = stays.select("ORGANIZATION_KEY", F.explode(F.array(
        F.struct(F.col("START").alias("_at"), F.lit(1).alias("_change")), F.struct(F.col("STOP").alias("_at"), F.lit(-1).alias("_change")))).alias("_c"))
    moments = changes.groupBy("ORGANIZATION_KEY", "_c._at").agg(F.sum("_c._change").alias("_change"))
    present = F.sum("_change").over(Window.partitionBy("ORGANIZATION_KEY").orderBy("_at"))
    upto = F.lead("_at").over(Window.partitionBy("ORGANIZATION_KEY").orderBy("_at"))
    minutes = wall_clock_minutes(F.col("_at"), F.col("_until"))
    levels = moments.select("ORGANIZATION_KEY", "_at", present.alias("_present"), upto.alias("_until"))
    peaks = levels.groupBy("ORGANIZATION_KEY").agg(
        F.max("_present").alias("PEAK_PATIENTS"), F.min_by("_at", F.struct(-F.col("_present"), F.col("_at"))).alias("PEAK_START"),
        (F.sum(F.col("_present") * minutes) / 1440).alias("PATIENT_DAYS"))
    names = organizations.groupBy(id_key("Id").alias("ORGANIZATION_KEY")).agg(F.min("NAME").alias("ORGANIZATION_NAME"))
    return peaks.join(names, "ORGANIZATION_KEY", "left").select(
        "ORGANIZATION_KEY", "ORGANIZATION_NAME", "PEAK_PATIENTS", "PEAK_START", "PATIENT_DAYS")


# ---------------------------------------------------------------------------- run functions

def run_expiring_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return expiring_coverage_gaps(s.encounters, s.payers)


def run_costs_while_condition_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return costs_while_condition_active(s.conditions, s.encounters)


def run_last_diagnosis_before_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return last_diagnosis_before_visit(s.encounters, s.conditions)


def run_condition_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition_survival(silver_from(spark, tables_dir).conditions, REPORTING_DATE)


def run_peak_occupancy_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return peak_occupancy_by_facility(s.encounters, s.organizations)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

EXPIRING_COVERAGE_GAPS_SQL = SILVER_TABLES_SQL + """, plans AS (
  SELECT lower(rtrim(Id, ' ')) AS plan, bool_or(coalesce(NAME = 'NO_INSURANCE', false)) AS uninsured FROM silver_payers GROUP BY 1
), v AS (
  SELECT lower(rtrim(PATIENT, ' ')) AS patient, START, uninsured, TOTAL_CLAIM_COST - PAYER_COVERAGE AS unc
  FROM silver_encounters JOIN plans ON plan = lower(rtrim(PAYER, ' ')) WHERE START IS NOT NULL
), insured AS (SELECT DISTINCT patient, START FROM v WHERE NOT uninsured), bare AS (
  SELECT v.patient, v.START, v.unc, (SELECT max(i.START) FROM insured i WHERE i.patient = v.patient AND i.START < v.START) AS before,
    (SELECT min(i.START) FROM insured i WHERE i.patient = v.patient AND i.START > v.START) AS after
  FROM v ANTI JOIN insured i ON i.patient = v.patient AND i.START = v.START
)
SELECT patient AS PATIENT_KEY, before AS LAST_INSURED, min(START) AS GAP_START, after AS GAP_END, count(*) AS ENCOUNTER_COUNT,
  sum(unc) AS TOTAL_UNCOVERED_COST
FROM bare WHERE before IS NOT NULL GROUP BY patient, before, after
"""

COSTS_WHILE_CONDITION_ACTIVE_SQL = SILVER_TABLES_SQL + """, v AS (
  SELECT row_number() OVER () AS n, lower(rtrim(PATIENT, ' ')) AS patient, CAST(START AS DATE) AS day, TOTAL_CLAIM_COST, PAYER_COVERAGE
  FROM silver_encounters WHERE START IS NOT NULL
), during AS (
  SELECT DISTINCT c.DESCRIPTION AS CONDITION_NAME, rtrim(c.CODE, ' ') AS CODE, v.*
  FROM v JOIN silver_conditions c ON v.patient = lower(rtrim(c.PATIENT, ' ')) AND v.day >= c.START AND (c.STOP IS NULL OR v.day <= c.STOP)
)
SELECT CONDITION_NAME, CODE, count(DISTINCT patient) AS PATIENT_COUNT, count(*) AS ENCOUNTER_COUNT, sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST,
  sum(PAYER_COVERAGE) AS TOTAL_PAYER_COVERAGE, sum(TOTAL_CLAIM_COST - PAYER_COVERAGE) AS TOTAL_UNCOVERED_COST
FROM during GROUP BY CONDITION_NAME, CODE
"""

LAST_DIAGNOSIS_BEFORE_VISIT_SQL = SILVER_TABLES_SQL + """, v AS (SELECT row_number() OVER () AS n, * FROM silver_encounters), ranked AS (
  SELECT v.n, v.Id, v.PATIENT, v.START, c.START AS DIAGNOSED_ON, rtrim(c.CODE, ' ') AS CODE, c.DESCRIPTION AS CONDITION_NAME,
    CAST(CAST(v.START AS DATE) - c.START AS INTEGER) AS DAYS_SINCE,
    row_number() OVER (PARTITION BY v.n ORDER BY c.START DESC NULLS LAST, rtrim(c.CODE, ' ') NULLS LAST, c.DESCRIPTION NULLS LAST) AS place
  FROM v LEFT JOIN silver_conditions c ON lower(rtrim(v.PATIENT, ' ')) = lower(rtrim(c.PATIENT, ' ')) AND c.START < CAST(v.START AS DATE)
)
SELECT * EXCLUDE (n, place) FROM ranked WHERE place = 1
"""

CONDITION_SURVIVAL_SQL = SILVER_TABLES_SQL + """, d AS (
  SELECT DISTINCT rtrim(CODE, ' ') AS CODE, lower(rtrim(PATIENT, ' ')) AS patient, START, STOP FROM silver_conditions
  WHERE CODE IS NOT NULL AND START <= DATE '2025-06-30' AND (STOP IS NULL OR STOP >= START)
), lasted AS (
  SELECT CODE, coalesce(STOP <= DATE '2025-06-30', false) AS resolved, least(coalesce(STOP, DATE '2025-06-30'), DATE '2025-06-30') - START AS days FROM d
), steps AS (
  SELECT CODE, days, count(*) FILTER (WHERE resolved) AS gone FROM lasted GROUP BY CODE, days HAVING gone > 0
), risk AS (SELECT s.*, (SELECT count(*) FROM lasted l WHERE l.CODE = s.CODE AND l.days >= s.days) AS n FROM steps s)
SELECT a.CODE, CAST(a.days AS INTEGER) AS DAYS, any_value(a.n) AS AT_RISK_COUNT, any_value(a.gone) AS RESOLVED_COUNT,
  product(1 - b.gone / b.n) AS ACTIVE_SHARE
FROM risk a JOIN risk b ON a.CODE = b.CODE AND b.days <= a.days GROUP BY a.CODE, a.days
"""

PEAK_OCCUPANCY_BY_FACILITY_SQL = SILVER_TABLES_SQL + """, s AS (
  SELECT DISTINCT lower(rtrim(ORGANIZATION, ' ')) AS org, lower(rtrim(PATIENT, ' ')) AS patient, START, STOP FROM silver_encounters
  WHERE ENCOUNTERCLASS = 'Inpatient' AND ORGANIZATION IS NOT NULL AND STOP > START
), moments AS (SELECT DISTINCT org, t FROM (SELECT org, START AS t FROM s UNION ALL SELECT org, STOP FROM s)),
spans AS (SELECT org, t, lead(t) OVER (PARTITION BY org ORDER BY t) AS until FROM moments),
present AS (
  SELECT m.org, m.t, any_value(m.until) AS until, count(DISTINCT s.patient) AS n
  FROM spans m JOIN s ON s.org = m.org AND s.START <= m.t AND m.t < s.STOP GROUP BY m.org, m.t
), names AS (SELECT lower(rtrim(Id, ' ')) AS org, min(NAME) AS name FROM silver_organizations GROUP BY 1)
SELECT p.org AS ORGANIZATION_KEY, any_value(name) AS ORGANIZATION_NAME, max(n) AS PEAK_PATIENTS, arg_min(t, (-n, t)) AS PEAK_START,
  sum(n * epoch(until - t)) / 86400 AS PATIENT_DAYS
FROM present p LEFT JOIN names ON names.org = p.org GROUP BY p.org
"""
