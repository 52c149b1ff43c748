"""Variants of the demographics report: living patients, case folding, small-group suppression,
largest segments, and expenses and coverage by segment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import age_band, calendar_years
from carelake.functions.money import cents, mean_from_cents
from carelake.operators.cleaning import SILVER_TABLES_SQL
from carelake.operators.ranking import top_k
from carelake.plans.common import REPORTING_DATE, silver_from
from carelake.plans.gold import DEMOGRAPHIC_KEYS, REPORT_DEMOGRAPHICS_SQL, as_of_date, report_demographics

FOLDED_KEYS = ["GENDER", "RACE", "ETHNICITY", "MARITAL_STATUS", "STATE"]


def living_patient_demographics(patients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The demographics report over patients alive at as_of (no death date, or a later one)."""
    alive = patients.filter(F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > as_of_date(as_of)))
    return report_demographics(alive, as_of)


def demographics_case_folded(patients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The demographics report with text groups compared ignoring case; each label shown is the
    smallest (by code point) spelling in its group."""
    income = cents("INCOME")
    age = age_band(calendar_years(as_of_date(as_of), F.col("BIRTHDATE"))).alias("AGE_GROUP")
    grouped = patients.groupBy(*[F.lower(c).alias(f"_k_{c}") for c in FOLDED_KEYS], age).agg(
        *[F.min(c).alias(c) for c in FOLDED_KEYS],
        F.count(F.lit(1)).alias("PATIENT_COUNT"), F.sum(income).alias("_c"), F.count(income).alias("_n"))
    return grouped.select(*DEMOGRAPHIC_KEYS, "PATIENT_COUNT", mean_from_cents("_c", "_n").alias("AVG_INCOME"))


def demographics_min_group_size(patients: DataFrame, as_of: dt.date | None = None,
                                min_group_size: int = 5) -> DataFrame:
    """Demographics groups with at least min_group_size patients, so averages are not shown for tiny groups."""
    return report_demographics(patients, as_of).filter(F.col("PATIENT_COUNT") >= min_group_size)


def largest_patient_segments(patients: DataFrame, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    """The k largest demographic segments (ties by the group columns, NULL first)."""
    order = [F.col("PATIENT_COUNT").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in DEMOGRAPHIC_KEYS]
    return top_k(report_demographics(patients, as_of), order, k, "SEGMENT_RANK")


def patient_expense_coverage_by_segment(patients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Average lifetime healthcare expenses and coverage by gender, age band and state."""
    exp, cov = cents("HEALTHCARE_EXPENSES"), cents("HEALTHCARE_COVERAGE")
    age = age_band(calendar_years(as_of_date(as_of), F.col("BIRTHDATE"))).alias("AGE_GROUP")
    return (patients.groupBy("GENDER", age, "STATE")
            .agg(F.count(F.lit(1)).alias("PATIENT_COUNT"), F.sum(exp).alias("_e"), F.count(exp).alias("_en"),
                 F.sum(cov).alias("_c"), F.count(cov).alias("_cn"))
            .select("GENDER", "AGE_GROUP", "STATE", "PATIENT_COUNT",
                    mean_from_cents("_e", "_en").alias("AVG_EXPENSES"),
                    mean_from_cents("_c", "_cn").alias("AVG_COVERAGE")))


def run_living_patient_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return living_patient_demographics(silver_from(spark, tables_dir).patients, REPORTING_DATE)


def run_demographics_case_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics_case_folded(silver_from(spark, tables_dir).patients, REPORTING_DATE)


def run_demographics_min_group_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics_min_group_size(silver_from(spark, tables_dir).patients, REPORTING_DATE)


def run_largest_patient_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_patient_segments(silver_from(spark, tables_dir).patients, REPORTING_DATE)


def run_patient_expense_coverage_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_expense_coverage_by_segment(silver_from(spark, tables_dir).patients, REPORTING_DATE)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

_BAND = ("CASE WHEN 2025 - year(BIRTHDATE) < 18 THEN 'Under 18' WHEN 2025 - year(BIRTHDATE) < 35 THEN '18-34' "
         "WHEN 2025 - year(BIRTHDATE) < 55 THEN '35-54' WHEN 2025 - year(BIRTHDATE) < 75 THEN '55-74' ELSE '75+' END")

LIVING_PATIENT_DEMOGRAPHICS_SQL = REPORT_DEMOGRAPHICS_SQL.replace(
    "FROM silver_patients GROUP BY ALL",
    "FROM silver_patients WHERE DEATHDATE IS NULL OR DEATHDATE > DATE '2025-06-30' GROUP BY ALL")

DEMOGRAPHICS_CASE_FOLDED_SQL = SILVER_TABLES_SQL + f"""
SELECT min(GENDER) AS GENDER, min(RACE) AS RACE, min(ETHNICITY) AS ETHNICITY, min(MARITAL_STATUS) AS MARITAL_STATUS,
  {_BAND} AS AGE_GROUP, min(STATE) AS STATE, count(*) AS PATIENT_COUNT, avg(INCOME) AS AVG_INCOME
FROM silver_patients
GROUP BY lower(GENDER), lower(RACE), lower(ETHNICITY), lower(MARITAL_STATUS), {_BAND}, lower(STATE)
"""

DEMOGRAPHICS_MIN_GROUP_SIZE_SQL = f"SELECT * FROM ({REPORT_DEMOGRAPHICS_SQL}) r WHERE PATIENT_COUNT >= 5"

LARGEST_PATIENT_SEGMENTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY PATIENT_COUNT DESC, GENDER ASC NULLS FIRST, RACE ASC NULLS FIRST,
    ETHNICITY ASC NULLS FIRST, MARITAL_STATUS ASC NULLS FIRST, AGE_GROUP ASC NULLS FIRST, STATE ASC NULLS FIRST)
    AS SEGMENT_RANK
  FROM ({REPORT_DEMOGRAPHICS_SQL}) r
) WHERE SEGMENT_RANK <= 10 ORDER BY SEGMENT_RANK
"""

PATIENT_EXPENSE_COVERAGE_BY_SEGMENT_SQL = SILVER_TABLES_SQL + f"""
SELECT GENDER, {_BAND} AS AGE_GROUP, STATE, count(*) AS PATIENT_COUNT, avg(HEALTHCARE_EXPENSES) AS AVG_EXPENSES,
  avg(HEALTHCARE_COVERAGE) AS AVG_COVERAGE
FROM silver_patients GROUP BY ALL
"""
