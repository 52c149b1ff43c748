"""Versions of patients' details across deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.cleaning import clean_patients
from carelake.schemas import LOAD_TIME_COLUMN, SILVER
from carelake.sources.exports import delivery_of, read_export


def patient_history(lines: DataFrame) -> DataFrame:
    """Every version of each patient's cleaned details, from the lines of all delivered patient files.

    Deliveries follow each other by folder name.  A version starts where the details differ from those of
    the delivery before that has the patient; within a delivery the last accepted line counts.  VALID_TO
    is the folder where the next version starts, null for the latest.  PATIENT_KEY is the id in lower case
    without spaces at its end.
    """
    details = [c for c in SILVER["patients"].names if c not in ("Id", LOAD_TIME_COLUMN)]
    cleaned = clean_patients(read_export(lines, "patients"), keep=("file_name", "line_no"))
    seen = (cleaned.groupBy(F.lower(F.rtrim("Id")).alias("PATIENT_KEY"), delivery_of(F.col("file_name")).alias("VALID_FROM"))
            .agg(F.max_by(F.struct(*details), "line_no").alias("details")))
    order = Window.partitionBy("PATIENT_KEY").orderBy("VALID_FROM")
    starts = (seen.withColumn("before", F.lag("details").over(order))
              .where(~F.col("details").eqNullSafe(F.col("before"))))
    return starts.select("PATIENT_KEY", F.row_number().over(order).alias("VERSION_NO"), "VALID_FROM",
                         F.lead("VALID_FROM").over(order).alias("VALID_TO"), "details.*")
