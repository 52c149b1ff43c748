"""Bronze to silver cleaning.

Each job is one filter and one projection: no shuffle, one generated code
stage.  Rows missing a required key are dropped (a key of spaces is kept);
repeated rows and repeated keys are kept; sensitive and unused columns are
dropped; text is trimmed of outer spaces (U+0020 only) and codes decoded.
Every row is stamped with the load time `loaded_at`.  Columns named in `keep` come first, unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import GENDER_CODES, MARITAL_CODES, decode, sentence_case_or_na
from carelake.schemas import SILVER
from carelake.sources.tables import Layer

ZIP_PLACEHOLDER = "00000"


def load_time(loaded_at: dt.datetime | None) -> Column:
    """The load timestamp as a wall-clock literal; the session's local time when None.

    Built from its text, so neither the Python process's nor the session's time zone shifts it.
    """
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")


def _keyed(df: DataFrame, *keys: str) -> DataFrame:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.filter(cond)


def clean_patients(df: DataFrame, loaded_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed patients with names and places trimmed, codes decoded and the placeholder ZIP cleared."""
    zip_ = F.col("ZIP")
    return _keyed(df, "Id").select(
        *keep, "Id", "BIRTHDATE", "DEATHDATE",
        F.trim("FIRST").alias("FIRST"), F.trim("LAST").alias("LAST"),
        decode("MARITAL", MARITAL_CODES).alias("MARITAL_STATUS"),
        F.trim("RACE").alias("RACE"), F.trim("ETHNICITY").alias("ETHNICITY"),
        decode("GENDER", GENDER_CODES).alias("GENDER"),
        F.trim("CITY").alias("CITY"), F.trim("STATE").alias("STATE"),
        F.when(F.rtrim(zip_) == ZIP_PLACEHOLDER, F.lit(None).cast("string")).otherwise(zip_).alias("ZIP"),
        "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", "INCOME",
        load_time(loaded_at).alias("dwh_create_date"),
    )


def clean_encounters(df: DataFrame, loaded_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visits with both ids, the class in sentence case (or 'n/a') and the description trimmed."""
    return _keyed(df, "Id", "PATIENT").select(
        *keep, "Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PAYER",
        sentence_case_or_na("ENCOUNTERCLASS").alias("ENCOUNTERCLASS"),
        F.trim("DESCRIPTION").alias("DESCRIPTION"),
        "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE",
        load_time(loaded_at).alias("dwh_create_date"),
    )


def clean_conditions(df: DataFrame, loaded_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Diagnoses with patient and visit ids and the description trimmed; the coding system dropped."""
    return _keyed(df, "PATIENT", "ENCOUNTER").select(
        *keep, "START", "STOP", "PATIENT", "ENCOUNTER", "CODE",
        F.trim("DESCRIPTION").alias("DESCRIPTION"),
        load_time(loaded_at).alias("dwh_create_date"),
    )


def clean_organizations(df: DataFrame, loaded_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed facilities with name, city and state trimmed; address, location, phone and revenue dropped."""
    return _keyed(df, "Id").select(
        *keep, "Id", F.trim("NAME").alias("NAME"), F.trim("CITY").alias("CITY"),
        F.trim("STATE").alias("STATE"), "ZIP", "UTILIZATION",
        load_time(loaded_at).alias("dwh_create_date"),
    )


def clean_payers(df: DataFrame, loaded_at: dt.datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed insurers with name and ownership trimmed, keeping the amounts and counts."""
    return _keyed(df, "Id").select(
        *keep, "Id", F.trim("NAME").alias("NAME"), F.trim("OWNERSHIP").alias("OWNERSHIP"),
        "AMOUNT_COVERED", "AMOUNT_UNCOVERED", "COVERED_ENCOUNTERS", "UNCOVERED_ENCOUNTERS",
        "UNIQUE_CUSTOMERS", load_time(loaded_at).alias("dwh_create_date"),
    )


CLEANERS = {
    "patients": clean_patients,
    "encounters": clean_encounters,
    "conditions": clean_conditions,
    "organizations": clean_organizations,
    "payers": clean_payers,
}


def clean_all(bronze: Layer, loaded_at: dt.datetime | None = None) -> Layer:
    """The silver layer as lazy DataFrames over a bronze layer."""
    return Layer(**{name: CLEANERS[name](df, loaded_at) for name, df in bronze.items()})


# DuckDB text of the same cleaning, used as the shared prelude of reference SQL
# (the bronze tables are registered as views under their own names).
SILVER_TABLES_SQL = """
WITH silver_patients AS (
  SELECT Id, BIRTHDATE, DEATHDATE, trim(FIRST, ' ') AS FIRST, trim(LAST, ' ') AS LAST,
    CASE upper(trim(MARITAL, ' ')) WHEN 'M' THEN 'Married' WHEN 'D' THEN 'Divorced'
      WHEN 'S' THEN 'Single' WHEN 'W' THEN 'Widowed' ELSE 'n/a' END AS MARITAL_STATUS,
    trim(RACE, ' ') AS RACE, trim(ETHNICITY, ' ') AS ETHNICITY,
    CASE upper(trim(GENDER, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS GENDER,
    trim(CITY, ' ') AS CITY, trim(STATE, ' ') AS STATE,
    CASE WHEN rtrim(ZIP, ' ') = '00000' THEN NULL ELSE ZIP END AS ZIP,
    HEALTHCARE_EXPENSES, HEALTHCARE_COVERAGE, INCOME
  FROM patients WHERE Id IS NOT NULL
), silver_encounters AS (
  SELECT Id, START, STOP, PATIENT, ORGANIZATION, PAYER,
    CASE WHEN ENCOUNTERCLASS IS NULL OR trim(ENCOUNTERCLASS, ' ') = '' THEN 'n/a'
      ELSE upper(left(trim(ENCOUNTERCLASS, ' '), 1)) || lower(substr(trim(ENCOUNTERCLASS, ' '), 2)) END
      AS ENCOUNTERCLASS,
    trim(DESCRIPTION, ' ') AS DESCRIPTION, BASE_ENCOUNTER_COST, TOTAL_CLAIM_COST, PAYER_COVERAGE
  FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL
), silver_conditions AS (
  SELECT START, STOP, PATIENT, ENCOUNTER, CODE, trim(DESCRIPTION, ' ') AS DESCRIPTION
  FROM conditions WHERE PATIENT IS NOT NULL AND ENCOUNTER IS NOT NULL
), silver_organizations AS (
  SELECT Id, trim(NAME, ' ') AS NAME, trim(CITY, ' ') AS CITY, trim(STATE, ' ') AS STATE, ZIP, UTILIZATION
  FROM organizations WHERE Id IS NOT NULL
), silver_payers AS (
  SELECT Id, trim(NAME, ' ') AS NAME, trim(OWNERSHIP, ' ') AS OWNERSHIP, AMOUNT_COVERED, AMOUNT_UNCOVERED,
    COVERED_ENCOUNTERS, UNCOVERED_ENCOUNTERS, UNIQUE_CUSTOMERS
  FROM payers WHERE Id IS NOT NULL
)
"""

# Reference SQL of each cleaning job (without the load timestamp column).
CLEAN_PATIENTS_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_patients"
CLEAN_ENCOUNTERS_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_encounters"
CLEAN_CONDITIONS_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_conditions"
CLEAN_ORGANIZATIONS_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_organizations"
CLEAN_PAYERS_SQL = SILVER_TABLES_SQL + "SELECT * FROM silver_payers"
