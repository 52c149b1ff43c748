"""Run functions of the refresh jobs: each builds a fresh warehouse under the session's
shared folder from the tables stored in `tables_dir` and returns what the job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.jobs.direct import rebuild_tables
from carelake.jobs.loads import (
    LoadFailed,
    audit_of_run,
    bulk_load_bronze,
    delivery_outcomes,
    load_bronze,
    load_silver,
    quarantine_export_rejects,
    refresh_report,
)
from carelake.jobs.storage import Warehouse, new_run_id
from carelake.jobs.views import publish_gold_views
from carelake.plans.common import LOAD_TIME, REPORTING_DATE
from carelake.schemas import TABLE_ORDER
from carelake.sources.exports import delivery_of
from carelake.sources.tables import read_bronze, read_export_lines

AUDIT_COLUMNS = ["run_id", "layer", "table_name", "status", "rows_in", "rows_out", "started_at", "seconds",
                 "error_class", "sql_state", "error_message"]


def first_delivery(lines: DataFrame) -> str:
    """The delivery folder first in name order (one aggregate; partial minimums combine map-side)."""
    found = lines.agg(F.min(delivery_of(F.col("file_name")))).first()[0]
    if found is None:
        raise ValueError("no delivery folder in the export lines")
    return found


def run_load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file outcome of loading the first delivery folder into a new warehouse."""
    wh = Warehouse.fresh(spark, "bronze_load")
    lines = read_export_lines(spark, tables_dir)
    try:
        return load_bronze(wh, lines, first_delivery(lines))
    except LoadFailed as exc:
        return exc.report


def run_load_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-table outcome of building silver from the given tables as bronze."""
    wh = Warehouse.fresh(spark, "silver_load")
    bronze = read_bronze(spark, tables_dir)
    try:
        return load_silver(wh, {n: bronze[n] for n in TABLE_ORDER}, loaded_at=LOAD_TIME)
    except LoadFailed as exc:
        return exc.report


def run_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of one refresh of the first delivery (bronze, then silver if bronze passed)."""
    wh = Warehouse.fresh(spark, "audit")
    lines = read_export_lines(spark, tables_dir)
    run_id = new_run_id()
    refresh_report(wh, lines, first_delivery(lines), loaded_at=LOAD_TIME, run_id=run_id)
    return audit_of_run(wh, run_id).select(*AUDIT_COLUMNS)


def run_refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows (layer, table, status, row_count) after refreshing from the first delivery."""
    wh = Warehouse.fresh(spark, "refresh")
    lines = read_export_lines(spark, tables_dir)
    return refresh_report(wh, lines, first_delivery(lines), loaded_at=LOAD_TIME)


def run_publish_gold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built from the given tables, then the gold views published and counted."""
    wh = Warehouse.fresh(spark, "gold")
    bronze = read_bronze(spark, tables_dir)
    try:
        load_silver(wh, {n: bronze[n] for n in TABLE_ORDER}, loaded_at=LOAD_TIME)
    except LoadFailed:
        pass  # a failed table keeps its previous (here: empty) contents; the views read what is stored
    return publish_gold_views(wh, REPORTING_DATE)


def run_bulk_load_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file outcome of loading every delivered file into a new warehouse at once."""
    wh = Warehouse.fresh(spark, "bulk")
    return bulk_load_bronze(wh, read_export_lines(spark, tables_dir)).orderBy(F.col("file_name"))


def run_quarantine_export_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected delivered lines written to a new warehouse's rejects table and read back."""
    wh = Warehouse.fresh(spark, "rejects")
    return quarantine_export_rejects(wh, read_export_lines(spark, tables_dir))


def run_delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of a bronze load for every delivery folder."""
    return delivery_outcomes(read_export_lines(spark, tables_dir))


def run_create_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tables created anew and filled by direct inserts, which the declared widths may refuse."""
    bronze = read_bronze(spark, tables_dir)
    return rebuild_tables(Warehouse.fresh(spark, "tables"), {n: bronze[n] for n in TABLE_ORDER})
