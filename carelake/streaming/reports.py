"""Continuously updated cost and conditions reports.

Rows land as bronze Parquet files.  Each stream cleans the new rows, and
every micro-batch appends its sums to a change log, with the batch id, per
grouping values of the report and folded dimension ids (cost report) or
folded patient id (conditions report).  Rows for any past month are accepted
and counted.  The report is read from the change log by adding up each key's
sums, joining the small dimension tables and summing by name - so distinct
patients stay exact across batches.  A replayed batch repeats its keys under
the same id, and they count once.  Nothing is kept in a state store, so a
batch costs what its own rows cost, however many came before.

`compact_changes` bounds what a read scans on a long-running stream: it
writes each key's totals up to the newest batch as a snapshot
(`upto=N`); later reads combine the newest snapshot with batches after N
only.  Each change-log file holds one batch, so Parquet statistics let the
scan skip the older files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions import age_band, id_key, month_label
from carelake.operators import measures as M
from carelake.operators.cleaning import clean_conditions, clean_encounters
from carelake.operators.dimensions import attach_dimension
from carelake.plans.gold import CONDITION_KEYS, COST_KEYS, condition_status
from carelake.schemas import BRONZE

COST_CHANGE_KEYS = ["ENCOUNTERCLASS", "ENCOUNTER_MONTH", "_payer_key", "_org_key"]
CONDITION_CHANGE_KEYS = ["CONDITION_NAME", "CODE", "CONDITION_STATUS", "_start_year", "_patient_key"]


def start_change_log(rows: DataFrame, keys: list[str], sums: list[Column], changes_dir: str, checkpoint_dir: str,
                     available_now: bool) -> StreamingQuery:
    """Append each micro-batch's sums per key, with the batch id, to the change log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*keys).agg(*sums).withColumn("_batch", F.lit(batch_id).cast("long"))
        added.write.mode("append").parquet(changes_dir)

    return start_batches(rows, write, checkpoint_dir, available_now)


def start_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Pass each micro-batch and its id to `write`: those that wait now, or one a minute from now on."""
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def arriving_rows(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE[table].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def snapshot_dir(changes_dir: str) -> str:
    return changes_dir.rstrip("/") + "_snapshots"


def finished_writes(spark: SparkSession, folders: str) -> list[str]:
    """Those of the folders matching a pattern whose write finished; a killed write leaves no success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folders}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return [f.getPath().getParent().toString() for f in found or []]


def newest_snapshot(spark: SparkSession, changes_dir: str) -> int | None:
    """Last batch of the newest finished snapshot."""
    return max((int(f.rpartition("upto=")[2]) for f in finished_writes(spark, f"{snapshot_dir(changes_dir)}/upto=*")), default=None)


def _current_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The change log, reduced to the newest snapshot plus the batches written after it."""
    changes = spark.read.parquet(changes_dir)
    upto = newest_snapshot(spark, changes_dir)
    if upto is None:
        return changes
    base = spark.read.parquet(f"{snapshot_dir(changes_dir)}/upto={upto}")
    return base.unionByName(changes.filter(F.col("_batch") > upto))


def summed_changes(spark: SparkSession, changes_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's totals over all that the stream has processed, and the last batch that changed it."""
    once = _current_changes(spark, changes_dir).dropDuplicates([*keys, "_batch"])
    return once.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values], F.max("_batch").alias("_batch"))


def compact_changes(spark: SparkSession, changes_dir: str, keys: list[str], values: list[str]) -> int | None:
    """Write each key's totals as a snapshot up to the newest batch; return that batch id."""
    totals = summed_changes(spark, changes_dir, keys, values)
    upto = _current_changes(spark, changes_dir).agg(F.max("_batch")).first()[0]
    if upto is not None:
        (totals.withColumn("_batch", F.lit(upto).cast("long"))
         .write.mode("overwrite").parquet(f"{snapshot_dir(changes_dir)}/upto={upto}"))
    return upto


def compact_costs_changes(spark: SparkSession, changes_dir: str) -> int | None:
    return compact_changes(spark, changes_dir, COST_CHANGE_KEYS, list(M.PARTIALS))


def compact_conditions_changes(spark: SparkSession, changes_dir: str) -> int | None:
    return compact_changes(spark, changes_dir, CONDITION_CHANGE_KEYS, ["_n"])


# ---------------------------------------------------------------------------- costs

def start_costs_stream(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str, *,
                       loaded_at: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    visits = clean_encounters(arriving_rows(spark, landing_dir, "encounters", max_files_per_trigger), loaded_at)
    keyed = visits.select("ENCOUNTERCLASS", month_label(F.col("START")).alias("ENCOUNTER_MONTH"), id_key("PAYER").alias("_payer_key"),
                          id_key("ORGANIZATION").alias("_org_key"), "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE")
    return start_change_log(keyed, COST_CHANGE_KEYS, M.visit_partials(), changes_dir, checkpoint_dir, available_now)


def costs_report_from_changes(spark: SparkSession, changes_dir: str, payers: DataFrame,
                              organizations: DataFrame) -> DataFrame:
    """The cost report over every row the stream has processed (silver payers and organizations)."""
    partials = summed_changes(spark, changes_dir, COST_CHANGE_KEYS, list(M.PARTIALS))
    payer_dim = payers.select(id_key("Id").alias("_payer_key"), F.col("NAME").alias("PAYER_NAME"))
    org_dim = organizations.select(id_key("Id").alias("_org_key"), F.col("NAME").alias("ORGANIZATION_NAME"))
    paired = attach_dimension(attach_dimension(partials, payer_dim, "_payer_key"), org_dim, "_org_key")
    return (paired.groupBy(*COST_KEYS).agg(*M.merge_partials())
            .select(*COST_KEYS, M.ENCOUNTER_COUNT(), M.AVG_BASE_COST(), M.AVG_TOTAL_CLAIM_COST(), M.TOTAL_CLAIM_COST(),
                    M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST()))


# ---------------------------------------------------------------------------- conditions

def start_conditions_stream(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str, *,
                            loaded_at: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    diagnoses = clean_conditions(arriving_rows(spark, landing_dir, "conditions", max_files_per_trigger), loaded_at)
    keyed = diagnoses.select(F.col("DESCRIPTION").alias("CONDITION_NAME"), F.rtrim("CODE").alias("CODE"),
                             condition_status(F.col("STOP")).alias("CONDITION_STATUS"),
                             F.year("START").alias("_start_year"), id_key("PATIENT").alias("_patient_key"))
    return start_change_log(keyed, CONDITION_CHANGE_KEYS, [F.count(F.lit(1)).alias("_n")], changes_dir, checkpoint_dir, available_now)


def conditions_report_from_changes(spark: SparkSession, changes_dir: str, patients: DataFrame) -> DataFrame:
    """The conditions report over every row the stream has processed, with exact distinct patients."""
    counts = summed_changes(spark, changes_dir, CONDITION_CHANGE_KEYS, ["_n"])
    people = patients.select(id_key("Id").alias("_patient_key"), "GENDER", F.year("BIRTHDATE").alias("_birth_year"))
    paired = attach_dimension(counts, people, "_patient_key")
    return (paired.groupBy("CONDITION_NAME", "CODE", "GENDER",
                           age_band(F.col("_start_year") - F.col("_birth_year")).alias("AGE_AT_DIAGNOSIS"),
                           "CONDITION_STATUS")
            .agg(F.sum("_n").alias("DIAGNOSIS_COUNT"), F.count_distinct("_patient_key").alias("UNIQUE_PATIENTS"))
            .select(*CONDITION_KEYS, "DIAGNOSIS_COUNT", "UNIQUE_PATIENTS"))
