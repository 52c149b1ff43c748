"""Run functions of the five cleaning jobs, and their reference SQL (with the pinned load time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import cleaning
from carelake.plans.common import LOAD_TIME, LOAD_TIME_SQL
from carelake.sources.tables import read_bronze_table


def run_clean_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_patients(read_bronze_table(spark, tables_dir, "patients"), LOAD_TIME)


def run_clean_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_encounters(read_bronze_table(spark, tables_dir, "encounters"), LOAD_TIME)


def run_clean_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_conditions(read_bronze_table(spark, tables_dir, "conditions"), LOAD_TIME)


def run_clean_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_organizations(read_bronze_table(spark, tables_dir, "organizations"), LOAD_TIME)


def run_clean_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_payers(read_bronze_table(spark, tables_dir, "payers"), LOAD_TIME)


def _stamped(sql: str) -> str:
    head, tail = sql.rsplit("SELECT * FROM", 1)
    return f"{head}SELECT *, {LOAD_TIME_SQL} AS dwh_create_date FROM{tail}"


CLEAN_PATIENTS_SQL = _stamped(cleaning.CLEAN_PATIENTS_SQL)
CLEAN_ENCOUNTERS_SQL = _stamped(cleaning.CLEAN_ENCOUNTERS_SQL)
CLEAN_CONDITIONS_SQL = _stamped(cleaning.CLEAN_CONDITIONS_SQL)
CLEAN_ORGANIZATIONS_SQL = _stamped(cleaning.CLEAN_ORGANIZATIONS_SQL)
CLEAN_PAYERS_SQL = _stamped(cleaning.CLEAN_PAYERS_SQL)
