"""Costs by condition, kept current while diagnoses and visits arrive as two streams.

A diagnosis may arrive before its visit, with it or long after.  So neither stream waits for the
other: every batch appends the costs of its visits and the conditions recorded at visits to a change
log.  No row is late, and no state is kept between batches.  Hardly any two rows of a batch share a
visit, so a batch is written as it comes, without a shuffle to sum it first.

Each write of a batch has its own folder (`batch=N/write=...`), and one finished write of each batch is read:
a batch that is replayed after a crash counts once, and a half-written one doesn't count.

The report brings visits and conditions together: it adds each visit's costs to every different
condition recorded at it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions import id_key
from carelake.operators import measures as M
from carelake.operators.cleaning import clean_conditions, clean_encounters
from carelake.plans.conditions import condition_code, condition_name, sum_by_condition
from carelake.streaming.reports import arriving_rows, finished_writes, newest_snapshot, snapshot_dir, start_batches

# A row of the log is either a visit's costs or, where _recorded is true, a condition recorded at a visit.
CHANGE_KEYS = ["_visit_key", "_recorded", "CONDITION_NAME", "CODE"]
CHANGES_SCHEMA = ("_visit_key string, _recorded boolean, CONDITION_NAME string, CODE string, "
                  + ", ".join(f"{name} bigint" for name in M.PARTIALS))


def start_condition_costs_stream(spark: SparkSession, conditions_dir: str, encounters_dir: str, changes_dir: str,
                                 checkpoint_dir: str, *, loaded_at: dt.datetime | None = None,
                                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Read bronze diagnoses and visits that land in two folders; both folders must exist."""
    diagnoses = clean_conditions(arriving_rows(spark, conditions_dir, "conditions", max_files_per_trigger), loaded_at)
    visits = clean_encounters(arriving_rows(spark, encounters_dir, "encounters", max_files_per_trigger), loaded_at)
    recorded = diagnoses.select(id_key("ENCOUNTER").alias("_visit_key"), F.lit(True).alias("_recorded"), condition_name(), condition_code())
    costs = visits.select(id_key("Id").alias("_visit_key"), F.lit(False).alias("_recorded"), *M.single_visit_partials())

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{changes_dir}/batch={batch_id}/write={uuid.uuid4().hex}"))

    return start_batches(costs.unionByName(recorded, allowMissingColumns=True), write, checkpoint_dir, available_now)


def _finished_batches(spark: SparkSession, changes_dir: str) -> dict[int, str]:
    """One finished write of each batch."""
    return {int(f.rpartition("/batch=")[2].partition("/")[0]): f for f in finished_writes(spark, f"{changes_dir}/batch=*/write=*")}


def _current_changes(spark: SparkSession, changes_dir: str, batches: dict[int, str]) -> DataFrame:
    """The newest snapshot and the batches after it."""
    upto = newest_snapshot(spark, changes_dir)
    folders = [f for n, f in batches.items() if upto is None or n > upto]
    if upto is not None:
        folders.append(f"{snapshot_dir(changes_dir)}/upto={upto}")
    return spark.read.schema(CHANGES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CHANGES_SCHEMA)


def condition_costs_from_changes(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Costs by condition over every row that has arrived; diagnoses without a visit so far don't count yet."""
    changes = _current_changes(spark, changes_dir, _finished_batches(spark, changes_dir))
    recorded = changes.where("_recorded").select("_visit_key", "CONDITION_NAME", "CODE").distinct()
    costs = changes.where("not _recorded").select("_visit_key", *M.PARTIALS)
    return sum_by_condition(recorded.join(costs, "_visit_key"))


def compact_condition_costs_changes(spark: SparkSession, changes_dir: str) -> int | None:
    """Write each visit's costs and conditions as a snapshot up to the newest batch; return that batch id."""
    batches = _finished_batches(spark, changes_dir)
    upto = max(batches, default=None)
    if upto is not None and upto != newest_snapshot(spark, changes_dir):
        totals = _current_changes(spark, changes_dir, batches).groupBy(*CHANGE_KEYS).agg(*M.merge_partials())
        totals.write.mode("overwrite").parquet(f"{snapshot_dir(changes_dir)}/upto={upto}")
    return upto
