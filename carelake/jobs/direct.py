"""Direct inserts into the bronze and silver tables, which check widths and stamp the load time themselves."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.jobs.storage import Warehouse
from carelake.operators.cleaning import CLEANERS
from carelake.schemas import BRONZE, LOAD_TIME_COLUMN, SILVER, TABLE_ORDER

REPORT_SCHEMA = "layer string, table_name string, column_count int, status string, row_count bigint, stamped_count bigint"


def insert_rows(wh: Warehouse, layer: str, name: str, rows: DataFrame) -> bool:
    """Insert `rows` by column name; False when the table refuses them all because a text exceeds its width.

    Columns that `rows` lacks get the table's default.
    """
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    try:
        wh.spark.sql(f"INSERT INTO {wh.table(layer, name)} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)
    except PySparkException as exc:
        if "EXCEED_LIMIT_LENGTH" not in str(exc):
            raise
        return False
    return True


def rebuild_tables(wh: Warehouse, bronze: dict[str, DataFrame]) -> DataFrame:
    """Create the ten tables anew and insert the given bronze rows and their cleaned form, each table on its own.

    Returns a row per table: its columns, whether the rows were stored or refused, the rows it holds, and
    for silver those with a load time.
    """
    report = []
    for layer, specs in (("bronze", BRONZE), ("silver", SILVER)):
        for name in TABLE_ORDER:
            wh.recreate_table(layer, name)
            rows = bronze[name].select(BRONZE[name].names)
            if layer == "silver":
                rows = CLEANERS[name](rows).drop(LOAD_TIME_COLUMN)
            kept = insert_rows(wh, layer, name, rows)
            stamped = F.count(LOAD_TIME_COLUMN) if layer == "silver" else F.lit(None)
            held = wh.read(layer, name).agg(F.count(F.lit(1)), stamped).first()
            report.append((layer, name, len(specs[name].columns), "stored" if kept else "refused", *held))
    return wh.spark.createDataFrame(report, REPORT_SCHEMA)
