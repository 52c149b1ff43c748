"""The three gold reports: demographics, visit costs and diagnosed conditions.

Each report is a DataFrame function over silver tables (the primary
definition) with a Spark SQL twin used to publish it as a catalog view that
always reads the latest silver tables, and a DuckDB reference query over
bronze tables used as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import age_band, calendar_years, id_key, month_label
from carelake.functions.money import cents, mean_from_cents
from carelake.operators import measures as M
from carelake.operators.cleaning import SILVER_TABLES_SQL
from carelake.operators.dimensions import attach_dimension
from carelake.plans.common import REPORTING_DATE, silver_from

DEMOGRAPHIC_KEYS = ["GENDER", "RACE", "ETHNICITY", "MARITAL_STATUS", "AGE_GROUP", "STATE"]
COST_KEYS = ["ENCOUNTERCLASS", "ENCOUNTER_MONTH", "PAYER_NAME", "ORGANIZATION_NAME"]
CONDITION_KEYS = ["CONDITION_NAME", "CODE", "GENDER", "AGE_AT_DIAGNOSIS", "CONDITION_STATUS"]


def as_of_date(as_of: dt.date | None) -> Column:
    """The reporting date as a column: the given date, or today when None."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def condition_status(stop: Column) -> Column:
    """'Active' while a condition has no STOP date, else 'Resolved' (even for a future date)."""
    return F.when(stop.isNull(), "Active").otherwise("Resolved")


# ---------------------------------------------------------------------------- demographics

def report_demographics(patients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Patients and average income by gender, race, ethnicity, marital status, age band and state.

    Age is in calendar years at `as_of` (today when None); dead patients keep ageing.
    """
    income = cents("INCOME")
    return (patients
            .groupBy("GENDER", "RACE", "ETHNICITY", "MARITAL_STATUS",
                     age_band(calendar_years(as_of_date(as_of), F.col("BIRTHDATE"))).alias("AGE_GROUP"),
                     "STATE")
            .agg(F.count(F.lit(1)).alias("PATIENT_COUNT"),
                 F.sum(income).alias("_income_c"), F.count(income).alias("_income_n"))
            .select(*DEMOGRAPHIC_KEYS, "PATIENT_COUNT",
                    mean_from_cents("_income_c", "_income_n").alias("AVG_INCOME")))


def run_report_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_demographics(silver_from(spark, tables_dir).patients, REPORTING_DATE)


# ---------------------------------------------------------------------------- costs

def paired_visit_partials(encounters: DataFrame, payers: DataFrame, organizations: DataFrame,
                          keys: list[Column], *, with_payer: bool = True, with_organization: bool = True) -> DataFrame:
    """Visit measures pre-aggregated on `keys` and the folded payer and facility ids, then
    paired with every payer and facility row of a matching id (PAYER_NAME, OWNERSHIP,
    ORGANIZATION_NAME, ORGANIZATION_STATE; NULL without a match)."""
    dim_keys = []
    if with_payer:
        dim_keys.append(id_key("PAYER").alias("_payer_key"))
    if with_organization:
        dim_keys.append(id_key("ORGANIZATION").alias("_org_key"))
    facts = encounters.groupBy(*keys, *dim_keys).agg(*M.visit_partials())
    if with_payer:
        payer_dim = payers.select(id_key("Id").alias("_payer_key"), F.col("NAME").alias("PAYER_NAME"),
                                  "OWNERSHIP")
        facts = attach_dimension(facts, payer_dim, "_payer_key")
    if with_organization:
        org_dim = organizations.select(id_key("Id").alias("_org_key"),
                                       F.col("NAME").alias("ORGANIZATION_NAME"),
                                       F.col("STATE").alias("ORGANIZATION_STATE"))
        facts = attach_dimension(facts, org_dim, "_org_key")
    return facts


def report_costs(encounters: DataFrame, payers: DataFrame, organizations: DataFrame) -> DataFrame:
    """Visit counts and costs by class, month, payer name and facility name.

    Uncovered cost sums claim minus coverage over rows holding both, so it may
    differ from the difference of the totals and may be negative.
    """
    paired = paired_visit_partials(
        encounters, payers, organizations,
        [F.col("ENCOUNTERCLASS"), month_label(F.col("START")).alias("ENCOUNTER_MONTH")])
    return (paired.groupBy(*COST_KEYS).agg(*M.merge_partials())
            .select(*COST_KEYS, M.ENCOUNTER_COUNT(), M.AVG_BASE_COST(), M.AVG_TOTAL_CLAIM_COST(),
                    M.TOTAL_CLAIM_COST(), M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST()))


def run_report_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return report_costs(s.encounters, s.payers, s.organizations)


# ---------------------------------------------------------------------------- conditions

def paired_condition_counts(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Diagnoses counted per condition, code, status, start year and folded patient id, then
    paired with every silver patient of that id (GENDER and birth year; NULL without a match)."""
    facts = (conditions
             .groupBy(F.col("DESCRIPTION").alias("CONDITION_NAME"), F.rtrim("CODE").alias("CODE"),
                      condition_status(F.col("STOP")).alias("CONDITION_STATUS"),
                      F.year("START").alias("_start_year"), id_key("PATIENT").alias("_patient_key"))
             .agg(F.count(F.lit(1)).alias("_n")))
    people = patients.select(id_key("Id").alias("_patient_key"), "GENDER",
                             F.year("BIRTHDATE").alias("_birth_year"))
    return attach_dimension(facts, people, "_patient_key")


def report_conditions(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Diagnoses and distinct patients by condition, code, gender, age band at diagnosis and status.

    Distinct patients are counted on the condition's own folded patient id, so
    diagnoses of unknown patients count too (with a NULL gender, unlike 'n/a').
    """
    paired = paired_condition_counts(conditions, patients)
    return (paired
            .groupBy("CONDITION_NAME", "CODE", "GENDER",
                     age_band(F.col("_start_year") - F.col("_birth_year")).alias("AGE_AT_DIAGNOSIS"),
                     "CONDITION_STATUS")
            .agg(F.sum("_n").alias("DIAGNOSIS_COUNT"),
                 F.count_distinct("_patient_key").alias("UNIQUE_PATIENTS"))
            .select(*CONDITION_KEYS, "DIAGNOSIS_COUNT", "UNIQUE_PATIENTS"))


def run_report_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return report_conditions(s.conditions, s.patients)


# ---------------------------------------------------------------------------- view text

def _age_band_sql(years: str) -> str:
    return (f"CASE WHEN {years} < 18 THEN 'Under 18' WHEN {years} < 35 THEN '18-34' "
            f"WHEN {years} < 55 THEN '35-54' WHEN {years} < 75 THEN '55-74' ELSE '75+' END")


def demographics_view_sql(silver_db: str, as_of: dt.date | None = None) -> str:
    """Spark SQL of report_demographics over stored silver (today's date unless as_of is given)."""
    when = "current_date()" if as_of is None else f"DATE '{as_of.isoformat()}'"
    return f"""
SELECT GENDER, RACE, ETHNICITY, MARITAL_STATUS,
  {_age_band_sql(f"(year({when}) - year(BIRTHDATE))")} AS AGE_GROUP, STATE,
  count(1) AS PATIENT_COUNT,
  try_divide(CAST(sum(CAST(rint(INCOME * 100) AS BIGINT)) AS DOUBLE),
             CAST(count(INCOME) AS DOUBLE) * 100) AS AVG_INCOME
FROM {silver_db}.patients
GROUP BY ALL"""


def costs_view_sql(silver_db: str) -> str:
    """Spark SQL of report_costs over stored silver: visits are summed per payer and facility id before the joins."""
    return f"""
WITH visits AS (
  SELECT ENCOUNTERCLASS,
    concat(lpad(CAST(year(START) AS STRING), 4, '0'), '-', lpad(CAST(month(START) AS STRING), 2, '0'))
      AS ENCOUNTER_MONTH,
    lower(rtrim(PAYER)) AS payer_key, lower(rtrim(ORGANIZATION)) AS org_key,
    CAST(rint(BASE_ENCOUNTER_COST * 100) AS BIGINT) AS base,
    CAST(rint(TOTAL_CLAIM_COST * 100) AS BIGINT) AS claim,
    CAST(rint(PAYER_COVERAGE * 100) AS BIGINT) AS cover
  FROM {silver_db}.encounters
), sums AS (
  SELECT ENCOUNTERCLASS, ENCOUNTER_MONTH, payer_key, org_key, count(1) AS n,
    sum(base) AS base, count(base) AS base_n, sum(claim) AS claim, count(claim) AS claim_n,
    sum(cover) AS cover, sum(claim - cover) AS uncovered
  FROM visits GROUP BY ENCOUNTERCLASS, ENCOUNTER_MONTH, payer_key, org_key
)
SELECT s.ENCOUNTERCLASS, s.ENCOUNTER_MONTH, p.NAME AS PAYER_NAME, o.NAME AS ORGANIZATION_NAME,
  sum(s.n) AS ENCOUNTER_COUNT,
  try_divide(CAST(sum(s.base) AS DOUBLE), CAST(sum(s.base_n) AS DOUBLE) * 100) AS AVG_BASE_COST,
  try_divide(CAST(sum(s.claim) AS DOUBLE), CAST(sum(s.claim_n) AS DOUBLE) * 100) AS AVG_TOTAL_CLAIM_COST,
  CAST(sum(s.claim) AS DOUBLE) / 100 AS TOTAL_CLAIM_COST,
  CAST(sum(s.cover) AS DOUBLE) / 100 AS TOTAL_PAYER_COVERAGE,
  CAST(sum(s.uncovered) AS DOUBLE) / 100 AS TOTAL_UNCOVERED_COST
FROM sums s
LEFT JOIN {silver_db}.payers p ON s.payer_key = lower(rtrim(p.Id))
LEFT JOIN {silver_db}.organizations o ON s.org_key = lower(rtrim(o.Id))
GROUP BY s.ENCOUNTERCLASS, s.ENCOUNTER_MONTH, p.NAME, o.NAME"""


def conditions_view_sql(silver_db: str) -> str:
    """Spark SQL of report_conditions over stored silver."""
    return f"""
SELECT c.DESCRIPTION AS CONDITION_NAME, rtrim(c.CODE) AS CODE, p.GENDER,
  {_age_band_sql("(year(c.START) - year(p.BIRTHDATE))")} AS AGE_AT_DIAGNOSIS,
  CASE WHEN c.STOP IS NULL THEN 'Active' ELSE 'Resolved' END AS CONDITION_STATUS,
  count(1) AS DIAGNOSIS_COUNT, count(DISTINCT lower(rtrim(c.PATIENT))) AS UNIQUE_PATIENTS
FROM {silver_db}.conditions c
LEFT JOIN {silver_db}.patients p ON lower(rtrim(c.PATIENT)) = lower(rtrim(p.Id))
GROUP BY ALL"""


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

REPORT_DEMOGRAPHICS_SQL = SILVER_TABLES_SQL + """
SELECT GENDER, RACE, ETHNICITY, MARITAL_STATUS,
  CASE WHEN 2025 - year(BIRTHDATE) < 18 THEN 'Under 18' WHEN 2025 - year(BIRTHDATE) < 35 THEN '18-34'
       WHEN 2025 - year(BIRTHDATE) < 55 THEN '35-54' WHEN 2025 - year(BIRTHDATE) < 75 THEN '55-74'
       ELSE '75+' END AS AGE_GROUP,
  STATE, count(*) AS PATIENT_COUNT, avg(INCOME) AS AVG_INCOME
FROM silver_patients GROUP BY ALL
"""

PAIRED_VISITS_SQL = """, paired_visits AS (
  SELECT e.*, strftime(e.START, '%Y-%m') AS ENCOUNTER_MONTH, p.NAME AS PAYER_NAME, p.OWNERSHIP,
    o.NAME AS ORGANIZATION_NAME, o.STATE AS ORGANIZATION_STATE,
    e.TOTAL_CLAIM_COST - e.PAYER_COVERAGE AS UNCOVERED
  FROM silver_encounters e
  LEFT JOIN silver_payers p ON lower(rtrim(e.PAYER, ' ')) = lower(rtrim(p.Id, ' '))
  LEFT JOIN silver_organizations o ON lower(rtrim(e.ORGANIZATION, ' ')) = lower(rtrim(o.Id, ' '))
)
"""

REPORT_COSTS_SQL = SILVER_TABLES_SQL + PAIRED_VISITS_SQL + """
SELECT ENCOUNTERCLASS, ENCOUNTER_MONTH, PAYER_NAME, ORGANIZATION_NAME, count(*) AS ENCOUNTER_COUNT,
  avg(BASE_ENCOUNTER_COST) AS AVG_BASE_COST, avg(TOTAL_CLAIM_COST) AS AVG_TOTAL_CLAIM_COST,
  sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, sum(PAYER_COVERAGE) AS TOTAL_PAYER_COVERAGE,
  sum(UNCOVERED) AS TOTAL_UNCOVERED_COST
FROM paired_visits GROUP BY ALL
"""

PAIRED_CONDITIONS_SQL = """, paired_conditions AS (
  SELECT c.DESCRIPTION AS CONDITION_NAME, rtrim(c.CODE, ' ') AS CODE, p.GENDER,
    year(c.START) - year(p.BIRTHDATE) AS AGE,
    CASE WHEN c.STOP IS NULL THEN 'Active' ELSE 'Resolved' END AS CONDITION_STATUS,
    lower(rtrim(c.PATIENT, ' ')) AS PATIENT_KEY
  FROM silver_conditions c
  LEFT JOIN silver_patients p ON lower(rtrim(c.PATIENT, ' ')) = lower(rtrim(p.Id, ' '))
)
"""

REPORT_CONDITIONS_SQL = SILVER_TABLES_SQL + PAIRED_CONDITIONS_SQL + """
SELECT CONDITION_NAME, CODE, GENDER,
  CASE WHEN AGE < 18 THEN 'Under 18' WHEN AGE < 35 THEN '18-34' WHEN AGE < 55 THEN '35-54'
       WHEN AGE < 75 THEN '55-74' ELSE '75+' END AS AGE_AT_DIAGNOSIS,
  CONDITION_STATUS, count(*) AS DIAGNOSIS_COUNT, count(DISTINCT PATIENT_KEY) AS UNIQUE_PATIENTS
FROM paired_conditions GROUP BY ALL
"""
