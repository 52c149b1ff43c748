"""How many different patients came in any range of months, from one small summary per month.

A summary is a theta sketch of the month's patients: of limited size however many they are, and the
sketch of several months is made from theirs.  Visits are read once, when their month is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import id_key, month_label
from carelake.jobs.storage import new_run_id, shared_root
from carelake.plans.common import silver_from

# A sketch keeps 2 ** LOG_ENTRIES patients at most (8 bytes each) and is exact up to there; the error beyond is about 0.8%.
LOG_ENTRIES = 14
SUMMARY_SCHEMA = "MONTH string, PATIENTS binary"


def add_months(encounters: DataFrame, path: str) -> None:
    """Add the summaries of these visits' months to those stored at `path`; visits without a START are left out.

    Only new visits have to be given.  Visits that come late for a month, or again, are taken up as well.
    """
    # The sketch skips empty text, which an id of spaces folds to; the letter in front keeps such a patient.
    patient = F.concat(F.lit("p"), id_key("PATIENT"))
    months = encounters.where("START is not null").groupBy(month_label(F.col("START")).alias("MONTH"))
    months.agg(F.theta_sketch_agg(patient, LOG_ENTRIES).alias("PATIENTS")).write.mode("append").parquet(path)


def patients_over_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Patients from FIRST_MONTH to LAST_MONTH, and those of them who had also come before, for every pair of months.

    Both numbers are estimates made from the summaries at `path`.
    """
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    months = stored.groupBy("MONTH").agg(F.theta_union_agg("PATIENTS", LOG_ENTRIES).alias("PATIENTS"))
    earlier = F.theta_union_agg("PATIENTS", LOG_ENTRIES).over(  # one row per month there has been
        Window.orderBy("MONTH").rowsBetween(Window.unboundedPreceding, -1))
    firsts = months.select(F.col("MONTH").alias("FIRST_MONTH"), earlier.alias("_before"))
    every = months.agg(F.collect_list("MONTH")).scalar()
    periods = months.withColumn("_every", every).select(
        F.explode(F.filter("_every", lambda m: m <= F.col("MONTH"))).alias("FIRST_MONTH"), F.col("MONTH").alias("LAST_MONTH"), "PATIENTS")
    since = F.theta_union_agg("PATIENTS", LOG_ENTRIES).over(Window.partitionBy("FIRST_MONTH").orderBy("LAST_MONTH"))
    found = periods.select("FIRST_MONTH", "LAST_MONTH", since.alias("_patients")).join(firsts, "FIRST_MONTH")
    count = F.theta_sketch_estimate("_patients")
    both = F.when(F.col("_before").isNull(), 0).otherwise(F.theta_sketch_estimate(F.theta_intersection("_patients", "_before")))
    return found.select("FIRST_MONTH", "LAST_MONTH", count.alias("PATIENT_COUNT"), F.least(count, both).cast("long").alias("RETURNING_COUNT"))


def run_patients_over_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{shared_root(spark)}/carelake/monthly-patients-{new_run_id()[:12]}"
    add_months(silver_from(spark, tables_dir).encounters, path)
    return patients_over_any_period(spark, path)
