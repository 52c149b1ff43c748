"""Which conditions follow one another in many patients."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import id_key
from carelake.plans.common import silver_from
from carelake.plans.conditions import condition_code

LONGEST = 1000  # codes in a sequence; longer ones are never shared by many patients


def care_sequences(conditions: DataFrame, min_share: float = 0.005, min_patients: int = 5) -> DataFrame:
    """Every sequence of two or more codes, each diagnosed on a later day than the one before, that many patients have.

    A sequence needs `min_patients` patients and `min_share` of all; other diagnoses may lie between its codes.
    """
    dated = conditions.where("CODE is not null and START is not null").select(id_key("PATIENT").alias("_patient"), "START", condition_code())
    days = dated.groupBy("_patient", "START").agg(F.sort_array(F.collect_set("CODE")).alias("_codes"))
    histories = days.groupBy("_patient").agg(F.sort_array(F.collect_list(F.struct("START", "_codes"))).alias("_days"))
    histories = histories.select(F.col("_days._codes").alias("sequence")).checkpoint()
    total = histories.count()
    needed = max(min_patients, math.ceil(min_share * total - 1e-9))
    # Half a patient less keeps rounding from asking for one more.
    found = PrefixSpan(minSupport=min(1.0, (needed - 0.5) / max(total, 1)), maxPatternLength=LONGEST).findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda codes: F.size(codes) == 1)
    return found.where(single & (F.size("sequence") > 1) & (F.col("freq") >= needed)).select(
        F.flatten("sequence").alias("SEQUENCE"), F.col("freq").alias("PATIENT_COUNT"), (F.col("freq") / total).alias("PATIENT_SHARE"))


def run_care_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return care_sequences(silver_from(spark, tables_dir).conditions)
