"""Continuous ingest of delivered encounter lines into bronze, with a quarantine for rejects.

Lines land as Parquet files of (line_id, file_name, line_no, line) in a
landing folder.  Each micro-batch is parsed with the same stateless rules as
the batch readers (a line's header status comes from its own line_no) and
written to two tables: typed rows to the bronze folder, rejected lines to
the quarantine folder, each batch into its own `batch_id=N` partition.
A batch replayed after a crash (same id, same input files, as recorded in the
checkpoint) overwrites its own partition, also a half-written one; the
checkpoint records which landing files were read, so a restart neither loses
nor repeats rows.  No reject limit applies to a stream.  Batches are bounded
by `max_files_per_trigger`, which also bounds the memory of the cached batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.schemas import BRONZE
from carelake.sources.exports import REJECT_COLUMNS, lines_of_kind, parse_lines
from carelake.sources.tables import EXPORT_LINES_SCHEMA

DEFAULT_FILES_PER_BATCH = 100


def _write_batch(bronze_dir: str, quarantine_dir: str):
    spec = BRONZE["encounters"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(F.col("is_accepted")).select("file_name", "line_no", *spec.names)
             .write.mode("overwrite").parquet(f"{bronze_dir}/batch_id={batch_id}"))
            (batch.filter(~F.col("is_header") & ~F.col("is_accepted")).select(*REJECT_COLUMNS)
             .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def start_encounter_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, quarantine_dir: str,
                           checkpoint_dir: str, *, max_files_per_trigger: int = DEFAULT_FILES_PER_BATCH,
                           available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with available_now it stops once the landed files are processed."""
    lines = lines_of_kind(spark.readStream.schema(EXPORT_LINES_SCHEMA)
                          .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir), "encounters")
    parsed = parse_lines(lines, BRONZE["encounters"])
    writer = (parsed.writeStream.foreachBatch(_write_batch(bronze_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Typed bronze rows written by the ingest stream: file_name, line_no, then the encounter columns."""
    schema = f"file_name string, line_no int, {BRONZE['encounters'].ddl()}, batch_id bigint"
    return spark.read.schema(schema).parquet(bronze_dir).select("file_name", "line_no", *BRONZE["encounters"].names)


def quarantined_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected lines written by the ingest stream, with reason and first failing column."""
    schema = ("file_name string, line_no int, line string, reason string, column_name string, batch_id bigint")
    return spark.read.schema(schema).parquet(quarantine_dir).select(*REJECT_COLUMNS)
