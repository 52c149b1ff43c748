"""Where the warehouse keeps its tables, and how a table is replaced.

Tables live in three Spark databases (bronze, silver, gold) plus an `ops`
database for the load audit and rejected lines, all under one root folder
on shared storage.  A table is never overwritten in place: each load writes
a new version folder, checks it, then points the table at it with
`ALTER TABLE ... SET LOCATION`.  A failed or interrupted load therefore
leaves the previous contents readable; earlier version folders are kept for
rollback and can be expired by the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.schemas import BRONZE, SILVER, TABLE_ORDER

AUDIT_SCHEMA = ("run_id string, layer string, table_name string, status string, rows_in bigint, "
                "rows_out bigint, started_at timestamp_ntz, seconds double, error_class string, "
                "sql_state string, error_message string")
REJECTS_SCHEMA = ("run_id string, file_name string, line_no int, line string, reason string, "
                  "column_name string")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (spark.checkpoint.dir)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex


class Warehouse:
    """The catalog databases and storage folders of one warehouse."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "carelake"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own folder under the session's shared root."""
        tag = new_run_id()[:12]
        wh = cls(spark, f"{shared_root(spark)}/carelake/{name}-{tag}", prefix=f"{name}_{tag}")
        wh.create()
        return wh

    def db(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.db(layer)}.{name}"

    def create(self) -> None:
        """Create the databases and the empty tables that do not exist yet."""
        for layer in ("bronze", "silver", "gold", "ops"):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} LOCATION '{self.root}/{layer}'")
        for name in TABLE_ORDER:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table('bronze', name)} "
                           f"({BRONZE[name].table_ddl()}) USING parquet")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table('silver', name)} "
                           f"({SILVER[name].table_ddl()}) USING parquet")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table('ops', 'load_audit')} ({AUDIT_SCHEMA}) USING parquet")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table('ops', 'export_rejects')} "
                       f"({REJECTS_SCHEMA}) USING parquet")

    def recreate_table(self, layer: str, name: str) -> None:
        """Drop a bronze or silver table if it exists and create it again, empty, with its declared schema.

        Used when a table's definition changes; the dropped table's folders are left on storage.
        """
        spec = (BRONZE if layer == "bronze" else SILVER)[name]
        full = self.table(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.sql(f"CREATE TABLE {full} ({spec.table_ddl()}) USING parquet "
                       f"LOCATION '{self.version_path(layer, name, 'empty-' + new_run_id())}'")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def version_path(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.root}/versions/{layer}/{name}/{run_id}"

    def staging_path(self, run_id: str, what: str) -> str:
        return f"{self.root}/staging/{run_id}/{what}"

    def point_table(self, layer: str, name: str, path: str) -> None:
        """Make `path` (a complete Parquet folder) the contents of a table, in one catalog change."""
        full = self.table(layer, name)
        self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {full}")

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        df.write.insertInto(self.table(layer, name))
