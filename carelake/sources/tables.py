"""Read the five bronze tables (and the delivered export lines) from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import BRONZE, TABLE_ORDER, TableSpec

EXPORT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


@dataclass(frozen=True)
class Layer:
    """The five tables of one layer, by name."""

    patients: DataFrame
    encounters: DataFrame
    conditions: DataFrame
    organizations: DataFrame
    payers: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self[name]) for name in TABLE_ORDER]


def read_bronze_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A bronze table stored as Parquet, read with its declared schema (no footer inference)."""
    spec = BRONZE[name]
    return spark.read.schema(spec.schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, tables_dir: str) -> Layer:
    """The bronze layer stored as `<tables_dir>/<table>.parquet`."""
    return Layer(**{name: read_bronze_table(spark, tables_dir, name) for name in TABLE_ORDER})


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of delivered CSV files: (line_id, file_name, line_no, line)."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/export_lines.parquet")
