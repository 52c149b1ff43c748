"""Condition reports: by visit class, prevalence by state, per patient, onsets, durations, top-k.

Distinct-patient counts are computed as two-level aggregations: first one
row per (group, folded patient id), then counts per group.  Both levels
combine map-side, so a condition code or patient holding a large share of
the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import age_band, id_key, month_label
from carelake.operators import measures as M
from carelake.operators.cleaning import SILVER_TABLES_SQL
from carelake.operators.dimensions import attach_dimension
from carelake.operators.ranking import top_k
from carelake.plans.common import silver_from
from carelake.plans.gold import CONDITION_KEYS, condition_status


def condition_name() -> Column:
    return F.col("DESCRIPTION").alias("CONDITION_NAME")


def condition_code() -> Column:
    return F.rtrim("CODE").alias("CODE")


def conditions_by_encounter_class(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Diagnoses and distinct patients by condition, code and the class of the visit that recorded it."""
    facts = conditions.select(condition_name(), condition_code(), id_key("ENCOUNTER").alias("_visit_key"),
                              id_key("PATIENT").alias("_patient_key"))
    visits = encounters.select(id_key("Id").alias("_visit_key"), "ENCOUNTERCLASS")
    return (attach_dimension(facts, visits, "_visit_key").groupBy("CONDITION_NAME", "CODE", "ENCOUNTERCLASS")
            .agg(F.count(F.lit(1)).alias("DIAGNOSIS_COUNT"), F.count_distinct("_patient_key").alias("UNIQUE_PATIENTS")))


def condition_prevalence_by_state(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Share of each state's patients who ever had each condition."""
    people = patients.select(id_key("Id").alias("_patient_key"), "STATE")
    state_sizes = people.groupBy("STATE").agg(F.count_distinct("_patient_key").alias("STATE_PATIENTS"))
    had = conditions.select(id_key("PATIENT").alias("_patient_key"), condition_name(), condition_code()).distinct()
    located = had.join(people, "_patient_key", "inner")
    counts = (located.groupBy("STATE", "CONDITION_NAME", "CODE")
              .agg(F.count_distinct("_patient_key").alias("PATIENTS_WITH_CONDITION")))
    # NULL is a state of its own, so state sizes (one row per state) join null-safely.
    sizes = state_sizes.withColumnRenamed("STATE", "_state")
    joined = counts.join(sizes, counts["STATE"].eqNullSafe(sizes["_state"]), "left")
    return joined.select("STATE", "CONDITION_NAME", "CODE", "PATIENTS_WITH_CONDITION", "STATE_PATIENTS",
                         (F.col("PATIENTS_WITH_CONDITION") / F.col("STATE_PATIENTS")).alias("PREVALENCE"))


def active_conditions_per_patient(conditions: DataFrame) -> DataFrame:
    """Per folded patient id: distinct active codes, distinct codes ever, first diagnosis."""
    per_code = (conditions.groupBy(id_key("PATIENT").alias("PATIENT_KEY"), condition_code())
                .agg(F.max(F.col("STOP").isNull().cast("int")).alias("_active"), F.min("START").alias("_first")))
    return per_code.groupBy("PATIENT_KEY").agg(
        F.count(F.when((F.col("_active") == 1) & F.col("CODE").isNotNull(), 1)).alias("ACTIVE_CONDITIONS"),
        F.count("CODE").alias("TOTAL_CONDITIONS"),
        F.min("_first").alias("FIRST_DIAGNOSIS"))


def condition_onsets_by_month(conditions: DataFrame) -> DataFrame:
    """New diagnoses and distinct newly diagnosed patients per month and condition."""
    return (conditions.groupBy(month_label(F.col("START")).alias("ONSET_MONTH"), condition_name(), condition_code())
            .agg(F.count(F.lit(1)).alias("NEW_DIAGNOSES"), F.count_distinct(id_key("PATIENT")).alias("NEW_PATIENTS")))


def resolved_condition_duration(conditions: DataFrame) -> DataFrame:
    """Duration in days of conditions with both dates, per condition."""
    days = F.datediff(F.col("STOP"), F.col("START"))
    return (conditions.filter(F.col("START").isNotNull() & F.col("STOP").isNotNull())
            .groupBy(condition_name(), condition_code())
            .agg(F.count(F.lit(1)).alias("RESOLVED_COUNT"), F.avg(days).alias("AVG_DAYS"),
                 F.min(days).alias("MIN_DAYS"), F.max(days).alias("MAX_DAYS")))


def condition_patient_counts(conditions: DataFrame) -> DataFrame:
    """Per condition and code: active and resolved diagnoses and distinct patients."""
    active = F.col("STOP").isNull()
    per_patient = (conditions.groupBy(condition_name(), condition_code(), id_key("PATIENT").alias("_patient_key"))
                   .agg(F.count(F.when(active, 1)).alias("_na"), F.count(F.when(~active, 1)).alias("_nr")))
    return per_patient.groupBy("CONDITION_NAME", "CODE").agg(
        F.sum("_na").alias("ACTIVE_DIAGNOSES"), F.sum("_nr").alias("RESOLVED_DIAGNOSES"),
        F.count(F.when((F.col("_na") > 0) & F.col("_patient_key").isNotNull(), 1)).alias("ACTIVE_PATIENTS"),
        F.count(F.when((F.col("_nr") > 0) & F.col("_patient_key").isNotNull(), 1)).alias("RESOLVED_PATIENTS"),
        F.count("_patient_key").alias("TOTAL_PATIENTS"))


def top_conditions_by_status(conditions: DataFrame, k: int = 20) -> DataFrame:
    """The k conditions with the most distinct patients, active and resolved shown apart."""
    order = [F.col("TOTAL_PATIENTS").desc_nulls_last(), F.col("CONDITION_NAME").asc_nulls_first(),
             F.col("CODE").asc_nulls_first()]
    return top_k(condition_patient_counts(conditions), order, k, "PATIENT_RANK")


def approx_unique_patients_by_condition(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """report_conditions with distinct patients estimated by theta sketches in one aggregation.

    A sketch of 2^14 entries is exact for groups up to that many patients and within about 1% beyond.
    """
    diagnoses = conditions.select(condition_name(), condition_code(), condition_status(F.col("STOP")).alias("CONDITION_STATUS"),
                                  F.year("START").alias("_start_year"), id_key("PATIENT").alias("_patient_key"))
    people = patients.select(id_key("Id").alias("_patient_key"), "GENDER", F.year("BIRTHDATE").alias("_birth_year"))
    paired = attach_dimension(diagnoses, people, "_patient_key")
    band = age_band(F.col("_start_year") - F.col("_birth_year")).alias("AGE_AT_DIAGNOSIS")
    # The sketch skips empty text, which an id of spaces folds to; the letter in front keeps such a patient.
    sketch = F.theta_sketch_agg(F.concat(F.lit("p"), "_patient_key"), 14)
    estimated = (paired.groupBy("CONDITION_NAME", "CODE", "GENDER", band, "CONDITION_STATUS")
                 .agg(F.count(F.lit(1)).alias("DIAGNOSIS_COUNT"), F.theta_sketch_estimate(sketch).alias("_patients")))
    return estimated.select(*CONDITION_KEYS, "DIAGNOSIS_COUNT",
                            F.least("_patients", "DIAGNOSIS_COUNT").cast("long").alias("UNIQUE_PATIENTS"))


def costs_by_condition(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Visits and their costs per condition recorded at them; a visit counts in full under each of its conditions."""
    recorded = conditions.select(condition_name(), condition_code(), id_key("ENCOUNTER").alias("_visit_key")).distinct()
    visits = encounters.groupBy(id_key("Id").alias("_visit_key")).agg(*M.visit_partials())
    return sum_by_condition(recorded.join(visits, "_visit_key"))


def sum_by_condition(visits: DataFrame) -> DataFrame:
    """Costs per condition from partial sums of visits, one row per visit and condition."""
    return (visits.groupBy("CONDITION_NAME", "CODE").agg(*M.merge_partials())
            .select("CONDITION_NAME", "CODE", M.ENCOUNTER_COUNT(), M.AVG_TOTAL_CLAIM_COST(), M.TOTAL_CLAIM_COST(),
                    M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST()))


def conditions_occurring_together(conditions: DataFrame) -> DataFrame:
    """Every pair of codes that a patient has both of, with its patients and how far they exceed chance (lift).

    A patient's codes meet only among themselves, so a code that most patients have doesn't crowd a task.
    """
    had = conditions.select(id_key("PATIENT").alias("_patient_key"), condition_code()).where("CODE is not null").distinct()
    codes = had.groupBy("_patient_key").agg(F.sort_array(F.collect_list("CODE")).alias("_codes"))
    firsts = codes.select("_codes", F.posexplode("_codes").alias("_at", "CODE_A"))
    later = F.slice("_codes", F.col("_at") + 2, F.size("_codes"))
    pairs = (firsts.select("CODE_A", F.explode(later).alias("CODE_B")).groupBy("CODE_A", "CODE_B")
             .agg(F.count(F.lit(1)).alias("PATIENTS_BOTH")))
    sizes = had.groupBy("CODE").agg(F.count(F.lit(1)).alias("_n"))
    total = codes.agg(F.count(F.lit(1)).alias("_total"))
    out = (pairs.join(sizes.select(F.col("CODE").alias("CODE_A"), F.col("_n").alias("PATIENTS_A")), "CODE_A")
           .join(sizes.select(F.col("CODE").alias("CODE_B"), F.col("_n").alias("PATIENTS_B")), "CODE_B"))
    lift = (F.col("PATIENTS_BOTH").cast("double") * total.scalar()
            / (F.col("PATIENTS_A").cast("double") * F.col("PATIENTS_B")))
    return out.select("CODE_A", "CODE_B", "PATIENTS_BOTH", "PATIENTS_A", "PATIENTS_B", lift.alias("LIFT"))


# ---------------------------------------------------------------------------- run functions

def run_conditions_by_encounter_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return conditions_by_encounter_class(s.conditions, s.encounters)


def run_costs_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return costs_by_condition(s.conditions, s.encounters)


def run_conditions_occurring_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conditions_occurring_together(silver_from(spark, tables_dir).conditions)


def run_condition_prevalence_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return condition_prevalence_by_state(s.conditions, s.patients)


def run_active_conditions_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_conditions_per_patient(silver_from(spark, tables_dir).conditions)


def run_condition_onsets_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return condition_onsets_by_month(silver_from(spark, tables_dir).conditions)


def run_resolved_condition_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolved_condition_duration(silver_from(spark, tables_dir).conditions)


def run_top_conditions_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_conditions_by_status(silver_from(spark, tables_dir).conditions)


def run_approx_unique_patients_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return approx_unique_patients_by_condition(s.conditions, s.patients)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

CONDITIONS_BY_ENCOUNTER_CLASS_SQL = SILVER_TABLES_SQL + """
SELECT c.DESCRIPTION AS CONDITION_NAME, rtrim(c.CODE, ' ') AS CODE, e.ENCOUNTERCLASS, count(*) AS DIAGNOSIS_COUNT,
  count(DISTINCT lower(rtrim(c.PATIENT, ' '))) AS UNIQUE_PATIENTS
FROM silver_conditions c LEFT JOIN silver_encounters e ON lower(rtrim(c.ENCOUNTER, ' ')) = lower(rtrim(e.Id, ' '))
GROUP BY ALL
"""

CONDITION_PREVALENCE_BY_STATE_SQL = SILVER_TABLES_SQL + """
, sizes AS (SELECT STATE, count(DISTINCT lower(rtrim(Id, ' '))) AS STATE_PATIENTS FROM silver_patients GROUP BY 1)
, hits AS (
  SELECT p.STATE, c.DESCRIPTION AS CONDITION_NAME, rtrim(c.CODE, ' ') AS CODE,
    count(DISTINCT lower(rtrim(c.PATIENT, ' '))) AS PATIENTS_WITH_CONDITION
  FROM silver_conditions c JOIN silver_patients p ON lower(rtrim(c.PATIENT, ' ')) = lower(rtrim(p.Id, ' '))
  GROUP BY ALL
)
SELECT h.STATE, h.CONDITION_NAME, h.CODE, h.PATIENTS_WITH_CONDITION, s.STATE_PATIENTS,
  h.PATIENTS_WITH_CONDITION / s.STATE_PATIENTS AS PREVALENCE
FROM hits h LEFT JOIN sizes s ON h.STATE IS NOT DISTINCT FROM s.STATE
"""

ACTIVE_CONDITIONS_PER_PATIENT_SQL = SILVER_TABLES_SQL + """
SELECT lower(rtrim(PATIENT, ' ')) AS PATIENT_KEY,
  count(DISTINCT rtrim(CODE, ' ')) FILTER (WHERE STOP IS NULL) AS ACTIVE_CONDITIONS,
  count(DISTINCT rtrim(CODE, ' ')) AS TOTAL_CONDITIONS, min(START) AS FIRST_DIAGNOSIS
FROM silver_conditions GROUP BY 1
"""

CONDITION_ONSETS_BY_MONTH_SQL = SILVER_TABLES_SQL + """
SELECT strftime(START, '%Y-%m') AS ONSET_MONTH, DESCRIPTION AS CONDITION_NAME, rtrim(CODE, ' ') AS CODE,
  count(*) AS NEW_DIAGNOSES, count(DISTINCT lower(rtrim(PATIENT, ' '))) AS NEW_PATIENTS
FROM silver_conditions GROUP BY ALL
"""

RESOLVED_CONDITION_DURATION_SQL = SILVER_TABLES_SQL + """
SELECT DESCRIPTION AS CONDITION_NAME, rtrim(CODE, ' ') AS CODE, count(*) AS RESOLVED_COUNT,
  avg(STOP - START) AS AVG_DAYS, CAST(min(STOP - START) AS INTEGER) AS MIN_DAYS,
  CAST(max(STOP - START) AS INTEGER) AS MAX_DAYS
FROM silver_conditions WHERE START IS NOT NULL AND STOP IS NOT NULL GROUP BY ALL
"""

TOP_CONDITIONS_BY_STATUS_SQL = SILVER_TABLES_SQL + """
, g AS (
  SELECT DESCRIPTION AS CONDITION_NAME, rtrim(CODE, ' ') AS CODE,
    count(*) FILTER (WHERE STOP IS NULL) AS ACTIVE_DIAGNOSES,
    count(*) FILTER (WHERE STOP IS NOT NULL) AS RESOLVED_DIAGNOSES,
    count(DISTINCT lower(rtrim(PATIENT, ' '))) FILTER (WHERE STOP IS NULL) AS ACTIVE_PATIENTS,
    count(DISTINCT lower(rtrim(PATIENT, ' '))) FILTER (WHERE STOP IS NOT NULL) AS RESOLVED_PATIENTS,
    count(DISTINCT lower(rtrim(PATIENT, ' '))) AS TOTAL_PATIENTS
  FROM silver_conditions GROUP BY ALL
)
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY TOTAL_PATIENTS DESC, CONDITION_NAME ASC NULLS FIRST, CODE ASC NULLS FIRST)
    AS PATIENT_RANK FROM g
) WHERE PATIENT_RANK <= 20 ORDER BY PATIENT_RANK
"""

COSTS_BY_CONDITION_SQL = SILVER_TABLES_SQL + """, recorded AS (
  SELECT DISTINCT DESCRIPTION AS CONDITION_NAME, rtrim(CODE, ' ') AS CODE, lower(rtrim(ENCOUNTER, ' ')) AS visit
  FROM silver_conditions
)
SELECT CONDITION_NAME, CODE, count(*) AS ENCOUNTER_COUNT, avg(TOTAL_CLAIM_COST) AS AVG_TOTAL_CLAIM_COST,
  sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, sum(PAYER_COVERAGE) AS TOTAL_PAYER_COVERAGE,
  sum(TOTAL_CLAIM_COST - PAYER_COVERAGE) AS TOTAL_UNCOVERED_COST
FROM recorded JOIN silver_encounters e ON visit = lower(rtrim(e.Id, ' ')) GROUP BY ALL
"""

CONDITIONS_OCCURRING_TOGETHER_SQL = SILVER_TABLES_SQL + """, had AS (
  SELECT DISTINCT lower(rtrim(PATIENT, ' ')) AS patient, rtrim(CODE, ' ') AS code FROM silver_conditions WHERE CODE IS NOT NULL
), sizes AS (SELECT code, count(*) AS n FROM had GROUP BY code)
SELECT a.code AS CODE_A, b.code AS CODE_B, count(*) AS PATIENTS_BOTH, any_value(x.n) AS PATIENTS_A, any_value(y.n) AS PATIENTS_B,
  count(*)::DOUBLE * (SELECT count(DISTINCT patient) FROM had) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS LIFT
FROM had a JOIN had b ON a.patient = b.patient AND a.code < b.code JOIN sizes x ON x.code = a.code JOIN sizes y ON y.code = b.code
GROUP BY a.code, b.code
"""
