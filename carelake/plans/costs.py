"""Cost reports derived from visits: by payer, facility, ownership, month, patient and more.

Every report pre-aggregates silver visits on its grouping keys and the
folded dimension ids (see operators.measures), joins the small partial
rows to the dimensions, then sums again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import age_band, id_key, month_label, wall_clock_minutes
from carelake.functions.money import cents, from_cents
from carelake.operators import measures as M
from carelake.operators.cleaning import SILVER_TABLES_SQL
from carelake.operators.dimensions import attach_dimension
from carelake.operators.ranking import global_rank, top_k
from carelake.plans.common import silver_from
from carelake.plans.gold import (
    COST_KEYS,
    PAIRED_VISITS_SQL,
    REPORT_COSTS_SQL,
    paired_visit_partials,
    report_costs,
)

NO_INSURANCE = "NO_INSURANCE"


def costs_by_patient_demographics(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Visits and costs by the patient's gender, age band at the visit and home state."""
    facts = (encounters.groupBy(id_key("PATIENT").alias("_patient_key"), F.year("START").alias("_year"))
             .agg(*M.visit_partials()))
    people = patients.select(id_key("Id").alias("_patient_key"), "GENDER", "STATE",
                             F.year("BIRTHDATE").alias("_birth_year"))
    paired = attach_dimension(facts, people, "_patient_key")
    return (paired.groupBy("GENDER", age_band(F.col("_year") - F.col("_birth_year")).alias("AGE_AT_VISIT"),
                           "STATE")
            .agg(*M.merge_partials())
            .select("GENDER", "AGE_AT_VISIT", "STATE", M.ENCOUNTER_COUNT(), M.TOTAL_CLAIM_COST(),
                    M.TOTAL_UNCOVERED_COST()))


def _micros(time: Column) -> Column:
    """Wall-clock microseconds since 1970, the same in every session time zone."""
    minutes = F.datediff(time, F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def readmissions_by_facility(encounters: DataFrame, organizations: DataFrame, days: int = 30) -> DataFrame:
    """Per facility name, inpatient stays and those followed by another stay of the patient within `days` days."""
    begin, end = _micros(F.col("START")), _micros(F.col("STOP"))
    stays = (encounters.where("ENCOUNTERCLASS = 'Inpatient' and STOP >= START")
             .select(id_key("PATIENT").alias("_patient_key"), id_key("ORGANIZATION").alias("_org_key"),
                     begin.alias("_begin"), end.alias("_end")).distinct())
    # Each stay is met twice in its patient's time line: where it begins, and where it ends and looks ahead.
    marks = stays.withColumn("_mark", F.explode(F.array(F.struct(F.col("_begin").alias("at"), F.lit(1).alias("begins")),
                                                        F.struct(F.col("_end").alias("at"), F.lit(0).alias("begins")))))
    marks = marks.withColumn("_at", F.col("_mark.at"))
    ahead = Window.partitionBy("_patient_key").orderBy("_at").rangeBetween(0, days * 86_400_000_000)
    itself = (F.col("_begin") == F.col("_end")).cast("int")
    followed = (marks.withColumn("_next", F.sum("_mark.begins").over(ahead) - itself).where("_mark.begins = 0")
                .groupBy("_org_key").agg(F.count(F.lit(1)).alias("_stays"), F.count_if(F.col("_next") > 0).alias("_again")))
    names = organizations.select(id_key("Id").alias("_org_key"), F.col("NAME").alias("ORGANIZATION_NAME")).distinct()
    out = (attach_dimension(followed, names, "_org_key").groupBy("ORGANIZATION_NAME")
           .agg(F.sum("_stays").alias("STAY_COUNT"), F.sum("_again").alias("READMITTED_COUNT")))
    return out.withColumn("READMISSION_RATE", F.col("READMITTED_COUNT") / F.col("STAY_COUNT"))


def run_readmissions_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return readmissions_by_facility(s.encounters, s.organizations)


READMISSIONS_BY_FACILITY_SQL = SILVER_TABLES_SQL + """, stays AS (
  SELECT DISTINCT lower(rtrim(PATIENT, ' ')) AS patient, lower(rtrim(ORGANIZATION, ' ')) AS org, START AS s, STOP AS e
  FROM silver_encounters WHERE ENCOUNTERCLASS = 'Inpatient' AND STOP >= START
), numbered AS (SELECT *, row_number() OVER () AS id FROM stays), marked AS (
  SELECT *, EXISTS (SELECT 1 FROM numbered b WHERE b.patient = a.patient AND b.id <> a.id AND b.s >= a.e
                    AND b.s <= a.e + INTERVAL 720 HOUR) AS again FROM numbered a
), names AS (SELECT DISTINCT lower(rtrim(Id, ' ')) AS org, NAME FROM silver_organizations)
SELECT NAME AS ORGANIZATION_NAME, count(*) AS STAY_COUNT, count(*) FILTER (again) AS READMITTED_COUNT,
  count(*) FILTER (again) / count(*) AS READMISSION_RATE
FROM marked LEFT JOIN names ON marked.org = names.org GROUP BY NAME
"""


def payer_cost_summary(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per payer name: visits, distinct patients, billed, covered and uncovered cost, covered fraction."""
    paired = paired_visit_partials(encounters, payers, None, [id_key("PATIENT").alias("_patient_key")],
                                   with_organization=False)
    return (paired.groupBy("PAYER_NAME")
            .agg(*M.merge_partials(), F.count_distinct("_patient_key").alias("DISTINCT_PATIENTS"))
            .select("PAYER_NAME", M.ENCOUNTER_COUNT(), "DISTINCT_PATIENTS", M.TOTAL_CLAIM_COST(),
                    M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST(), M.COVERAGE_RATIO()))


def facility_cost_summary(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per facility name and state: visits, distinct patients, billed and uncovered cost."""
    paired = paired_visit_partials(encounters, None, organizations, [id_key("PATIENT").alias("_patient_key")],
                                   with_payer=False)
    return (paired.groupBy("ORGANIZATION_NAME", "ORGANIZATION_STATE")
            .agg(*M.merge_partials(), F.count_distinct("_patient_key").alias("DISTINCT_PATIENTS"))
            .select("ORGANIZATION_NAME", "ORGANIZATION_STATE", M.ENCOUNTER_COUNT(), "DISTINCT_PATIENTS",
                    M.TOTAL_CLAIM_COST(), M.TOTAL_UNCOVERED_COST()))


def ownership_cost_summary(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Yearly billed, covered and uncovered cost by payer ownership."""
    paired = paired_visit_partials(encounters, payers, None, [F.year("START").alias("ENCOUNTER_YEAR")],
                                   with_organization=False)
    return (paired.groupBy("OWNERSHIP", "ENCOUNTER_YEAR").agg(*M.merge_partials())
            .select("OWNERSHIP", F.col("ENCOUNTER_YEAR").cast("int"), M.ENCOUNTER_COUNT(), M.TOTAL_CLAIM_COST(),
                    M.TOTAL_PAYER_COVERAGE(), M.TOTAL_UNCOVERED_COST()))


def monthly_cost_trend(encounters: DataFrame) -> DataFrame:
    """Visits and billed, covered and uncovered cost per month of START."""
    return (encounters.groupBy(month_label(F.col("START")).alias("ENCOUNTER_MONTH")).agg(*M.visit_partials())
            .select("ENCOUNTER_MONTH", M.ENCOUNTER_COUNT(), M.TOTAL_CLAIM_COST(), M.TOTAL_PAYER_COVERAGE(),
                    M.TOTAL_UNCOVERED_COST()))


def costs_by_visit_description(encounters: DataFrame) -> DataFrame:
    """Visits and costs per visit type (class and description)."""
    return (encounters.groupBy("ENCOUNTERCLASS", "DESCRIPTION").agg(*M.visit_partials())
            .select("ENCOUNTERCLASS", "DESCRIPTION", M.ENCOUNTER_COUNT(), M.AVG_TOTAL_CLAIM_COST(),
                    M.TOTAL_CLAIM_COST(), M.TOTAL_UNCOVERED_COST()))


def patient_cost_totals(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Per folded patient id: visits, first and last visit, billed and uncovered cost, known or not."""
    totals = (encounters.groupBy(id_key("PATIENT").alias("PATIENT_KEY"))
              .agg(*M.visit_partials(), F.min("START").alias("FIRST_VISIT"), F.max("START").alias("LAST_VISIT")))
    known = patients.select(id_key("Id").alias("PATIENT_KEY")).distinct().withColumn("_known", F.lit(True))
    return (totals.join(known, "PATIENT_KEY", "left")
            .select("PATIENT_KEY", M.ENCOUNTER_COUNT(), "FIRST_VISIT", "LAST_VISIT", M.TOTAL_CLAIM_COST(),
                    M.TOTAL_UNCOVERED_COST(), F.coalesce("_known", F.lit(False)).alias("KNOWN_PATIENT")))


def top_patients_by_uncovered_cost(encounters: DataFrame, patients: DataFrame, k: int = 100) -> DataFrame:
    """The k patients with the most uncovered cost (NULL last, ties by key)."""
    order = [F.col("TOTAL_UNCOVERED_COST").desc_nulls_last(), F.col("PATIENT_KEY").asc_nulls_first()]
    return top_k(patient_cost_totals(encounters, patients), order, k, "PATIENT_RANK")


def uncovered_order() -> list:
    """TOTAL_UNCOVERED_COST descending (NULL last), then the group columns ascending (NULL first)."""
    return [F.col("TOTAL_UNCOVERED_COST").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in COST_KEYS]


def costs_by_uncovered(encounters: DataFrame, payers: DataFrame, organizations: DataFrame) -> DataFrame:
    """The cost report ranked by uncovered cost, largest first (rank order, distributed ranking)."""
    return global_rank(report_costs(encounters, payers, organizations), uncovered_order(), "UNCOVERED_RANK")


def top_uncovered_cost_groups(encounters: DataFrame, payers: DataFrame, organizations: DataFrame,
                              k: int = 10) -> DataFrame:
    """The k cost-report groups with the largest uncovered cost."""
    return top_k(report_costs(encounters, payers, organizations), uncovered_order(), k, "UNCOVERED_RANK")


def encounter_duration_by_class(encounters: DataFrame) -> DataFrame:
    """Visit length in minutes per class, with counts of negative and untimed visits."""
    minutes = wall_clock_minutes(F.col("START"), F.col("STOP"))
    timed = F.when(minutes >= 0, minutes)
    return (encounters.groupBy("ENCOUNTERCLASS").agg(
        F.count(timed).alias("TIMED_VISITS"), F.avg(timed).alias("AVG_MINUTES"), F.max(timed).alias("MAX_MINUTES"),
        F.count(F.when(F.col("STOP") < F.col("START"), 1)).alias("NEGATIVE_DURATIONS"),
        F.count(F.when(F.col("START").isNull() | F.col("STOP").isNull(), 1)).alias("UNTIMED_VISITS")))


def payer_mix_by_facility(encounters: DataFrame, payers: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per facility name, the number and share of its visits paid by each payer name."""
    paired = paired_visit_partials(encounters, payers, organizations, [])
    counts = paired.groupBy("ORGANIZATION_NAME", "PAYER_NAME").agg(F.sum("_n").alias("ENCOUNTER_COUNT"))
    # After aggregation a facility name has at most one row per payer, so this window is small.
    facility = F.sum("ENCOUNTER_COUNT").over(Window.partitionBy("ORGANIZATION_NAME"))
    return counts.select("ORGANIZATION_NAME", "PAYER_NAME", "ENCOUNTER_COUNT",
                         facility.alias("FACILITY_COUNT"),
                         (F.col("ENCOUNTER_COUNT") / facility).alias("PAYER_SHARE"))


def uninsured_uncovered_share(encounters: DataFrame, payers: DataFrame, organizations: DataFrame) -> DataFrame:
    """Per visit class: uncovered cost on uninsured visits and its share of all uncovered cost."""
    paired = paired_visit_partials(encounters, payers, organizations, [F.col("ENCOUNTERCLASS")])
    out = paired.groupBy("ENCOUNTERCLASS").agg(
        F.sum("_unc_c").alias("_unc_c"),
        F.coalesce(F.sum(F.when(F.col("PAYER_NAME") == NO_INSURANCE, F.col("_unc_c"))), F.lit(0)).alias("_uni_c"))
    return out.select("ENCOUNTERCLASS", from_cents("_unc_c").alias("TOTAL_UNCOVERED_COST"),
                      from_cents("_uni_c").alias("UNINSURED_UNCOVERED_COST"),
                      F.when(F.col("_unc_c") != 0, F.col("_uni_c").cast("double") / F.col("_unc_c").cast("double"))
                      .alias("UNINSURED_SHARE"))


def ownership_share_by_month(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per month and payer ownership: visits and uncovered cost, and their shares of the month.

    Shows how much of each month's uncovered cost falls on uninsured visits over time.  Visits
    pair with payers as in report_costs; a visit without a payer match has a NULL ownership.
    """
    paired = paired_visit_partials(encounters, payers, None, [month_label(F.col("START")).alias("ENCOUNTER_MONTH")],
                                   with_organization=False)
    per_owner = paired.groupBy("ENCOUNTER_MONTH", "OWNERSHIP").agg(F.sum("_n").alias("_n"),
                                                                   F.sum("_unc_c").alias("_unc_c"))
    # After aggregation a month has one row per ownership value, so this window is small.
    month = Window.partitionBy("ENCOUNTER_MONTH")
    month_unc = F.sum("_unc_c").over(month)
    return per_owner.select(
        "ENCOUNTER_MONTH", "OWNERSHIP", F.col("_n").alias("ENCOUNTER_COUNT"),
        (F.col("_n") / F.sum("_n").over(month)).alias("VISIT_SHARE"),
        from_cents("_unc_c").alias("TOTAL_UNCOVERED_COST"),
        F.when(month_unc != 0, F.col("_unc_c").cast("double") / month_unc.cast("double")).alias("UNCOVERED_SHARE"))


def cost_anomalies(encounters: DataFrame) -> DataFrame:
    """One row per visit and implausible trait: coverage above claim, a negative amount, stop before start."""
    claim, cover, base = F.col("TOTAL_CLAIM_COST"), F.col("PAYER_COVERAGE"), F.col("BASE_ENCOUNTER_COST")
    flags = F.array(
        F.when(cover > claim, F.lit("coverage_above_claim")),
        F.when((base < 0) | (claim < 0) | (cover < 0), F.lit("negative_amount")),
        F.when(F.col("STOP") < F.col("START"), F.lit("stop_before_start")))
    return (encounters.select("*", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"))
            .select("anomaly", "Id", "PATIENT", "START", "STOP", "TOTAL_CLAIM_COST", "PAYER_COVERAGE"))


def payer_stats_reconciliation(payers: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each payer's reported visits, coverage and customers against what the visits show."""
    cover = cents("PAYER_COVERAGE")
    observed = (encounters.groupBy(id_key("PAYER").alias("_payer_key"))
                .agg(F.count(F.lit(1)).alias("_visits"), F.sum(cover).alias("_cover_c"),
                     F.count_distinct(id_key("PATIENT")).alias("_customers")))
    return (payers.withColumn("_payer_key", id_key("Id"))
            .join(observed, "_payer_key", "left")
            .select("Id", "NAME",
                    (F.col("COVERED_ENCOUNTERS").cast("long") + F.col("UNCOVERED_ENCOUNTERS").cast("long"))
                    .alias("REPORTED_ENCOUNTERS"),
                    F.coalesce("_visits", F.lit(0)).cast("long").alias("OBSERVED_ENCOUNTERS"),
                    F.col("AMOUNT_COVERED").alias("REPORTED_COVERED"),
                    from_cents("_cover_c").alias("OBSERVED_COVERED"),
                    F.col("UNIQUE_CUSTOMERS").cast("long").alias("REPORTED_CUSTOMERS"),
                    F.coalesce("_customers", F.lit(0)).cast("long").alias("OBSERVED_CUSTOMERS")))


def organization_utilization_reconciliation(organizations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each facility's reported utilization against the visits recorded for it."""
    observed = encounters.groupBy(id_key("ORGANIZATION").alias("_org_key")).agg(F.count(F.lit(1)).alias("_visits"))
    visits = F.coalesce("_visits", F.lit(0)).cast("long")
    return (organizations.withColumn("_org_key", id_key("Id"))
            .join(observed, "_org_key", "left")
            .select("Id", "NAME", "UTILIZATION", visits.alias("OBSERVED_ENCOUNTERS"),
                    (F.col("UTILIZATION").cast("long") - visits).alias("DIFFERENCE")))


def approx_claim_cost_quantiles(encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile claim per class; rank error at most 1/accuracy of the count."""
    q = F.percentile_approx("TOTAL_CLAIM_COST", [0.5, 0.9], accuracy)
    return (encounters.groupBy("ENCOUNTERCLASS")
            .agg(F.count("TOTAL_CLAIM_COST").alias("ENCOUNTER_COUNT"), q.alias("_q"))
            .select("ENCOUNTERCLASS", "ENCOUNTER_COUNT", F.col("_q")[0].alias("MEDIAN_CLAIM"),
                    F.col("_q")[1].alias("P90_CLAIM")))


# ---------------------------------------------------------------------------- run functions

def run_costs_by_patient_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return costs_by_patient_demographics(s.encounters, s.patients)


def run_payer_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return payer_cost_summary(s.encounters, s.payers)


def run_facility_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return facility_cost_summary(s.encounters, s.organizations)


def run_ownership_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return ownership_cost_summary(s.encounters, s.payers)


def run_monthly_cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_cost_trend(silver_from(spark, tables_dir).encounters)


def run_costs_by_visit_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs_by_visit_description(silver_from(spark, tables_dir).encounters)


def run_patient_cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return patient_cost_totals(s.encounters, s.patients)


def run_top_patients_by_uncovered_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return top_patients_by_uncovered_cost(s.encounters, s.patients)


def run_costs_by_uncovered(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return costs_by_uncovered(s.encounters, s.payers, s.organizations)


def run_top_uncovered_cost_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return top_uncovered_cost_groups(s.encounters, s.payers, s.organizations)


def run_encounter_duration_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encounter_duration_by_class(silver_from(spark, tables_dir).encounters)


def run_payer_mix_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return payer_mix_by_facility(s.encounters, s.payers, s.organizations)


def run_uninsured_uncovered_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return uninsured_uncovered_share(s.encounters, s.payers, s.organizations)


def run_ownership_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return ownership_share_by_month(s.encounters, s.payers)


def run_cost_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_anomalies(silver_from(spark, tables_dir).encounters)


def run_payer_stats_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return payer_stats_reconciliation(s.payers, s.encounters)


def run_organization_utilization_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = silver_from(spark, tables_dir)
    return organization_utilization_reconciliation(s.organizations, s.encounters)


def run_approx_claim_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_claim_cost_quantiles(silver_from(spark, tables_dir).encounters)


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

_VISITS = SILVER_TABLES_SQL + PAIRED_VISITS_SQL
_UNCOVERED = "sum(TOTAL_CLAIM_COST - PAYER_COVERAGE)"

COSTS_BY_PATIENT_DEMOGRAPHICS_SQL = SILVER_TABLES_SQL + f"""
, v AS (
  SELECT p.GENDER, p.STATE, year(e.START) - year(p.BIRTHDATE) AS AGE, e.TOTAL_CLAIM_COST, e.PAYER_COVERAGE
  FROM silver_encounters e LEFT JOIN silver_patients p ON lower(rtrim(e.PATIENT, ' ')) = lower(rtrim(p.Id, ' '))
)
SELECT GENDER, CASE WHEN AGE < 18 THEN 'Under 18' WHEN AGE < 35 THEN '18-34' WHEN AGE < 55 THEN '35-54'
    WHEN AGE < 75 THEN '55-74' ELSE '75+' END AS AGE_AT_VISIT, STATE,
  count(*) AS ENCOUNTER_COUNT, sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, {_UNCOVERED} AS TOTAL_UNCOVERED_COST
FROM v GROUP BY ALL
"""

PAYER_COST_SUMMARY_SQL = SILVER_TABLES_SQL + f"""
, v AS (
  SELECT p.NAME AS PAYER_NAME, e.* FROM silver_encounters e
  LEFT JOIN silver_payers p ON lower(rtrim(e.PAYER, ' ')) = lower(rtrim(p.Id, ' '))
)
SELECT PAYER_NAME, count(*) AS ENCOUNTER_COUNT, count(DISTINCT lower(rtrim(PATIENT, ' '))) AS DISTINCT_PATIENTS,
  sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, sum(PAYER_COVERAGE) AS TOTAL_PAYER_COVERAGE,
  {_UNCOVERED} AS TOTAL_UNCOVERED_COST,
  sum(CASE WHEN TOTAL_CLAIM_COST IS NOT NULL THEN PAYER_COVERAGE END)
    / nullif(sum(CASE WHEN PAYER_COVERAGE IS NOT NULL THEN TOTAL_CLAIM_COST END), 0) AS COVERAGE_RATIO
FROM v GROUP BY ALL
"""

FACILITY_COST_SUMMARY_SQL = _VISITS + f"""
SELECT o.NAME AS ORGANIZATION_NAME, o.STATE AS ORGANIZATION_STATE, count(*) AS ENCOUNTER_COUNT,
  count(DISTINCT lower(rtrim(e.PATIENT, ' '))) AS DISTINCT_PATIENTS, sum(e.TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST,
  sum(e.TOTAL_CLAIM_COST - e.PAYER_COVERAGE) AS TOTAL_UNCOVERED_COST
FROM silver_encounters e LEFT JOIN silver_organizations o ON lower(rtrim(e.ORGANIZATION, ' ')) = lower(rtrim(o.Id, ' '))
GROUP BY ALL
"""

OWNERSHIP_COST_SUMMARY_SQL = SILVER_TABLES_SQL + f"""
SELECT p.OWNERSHIP, CAST(year(e.START) AS INTEGER) AS ENCOUNTER_YEAR, count(*) AS ENCOUNTER_COUNT,
  sum(e.TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, sum(e.PAYER_COVERAGE) AS TOTAL_PAYER_COVERAGE,
  sum(e.TOTAL_CLAIM_COST - e.PAYER_COVERAGE) AS TOTAL_UNCOVERED_COST
FROM silver_encounters e LEFT JOIN silver_payers p ON lower(rtrim(e.PAYER, ' ')) = lower(rtrim(p.Id, ' '))
GROUP BY ALL
"""

MONTHLY_COST_TREND_SQL = SILVER_TABLES_SQL + f"""
SELECT strftime(START, '%Y-%m') AS ENCOUNTER_MONTH, count(*) AS ENCOUNTER_COUNT,
  sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, sum(PAYER_COVERAGE) AS TOTAL_PAYER_COVERAGE,
  {_UNCOVERED} AS TOTAL_UNCOVERED_COST
FROM silver_encounters GROUP BY ALL
"""

COSTS_BY_VISIT_DESCRIPTION_SQL = SILVER_TABLES_SQL + f"""
SELECT ENCOUNTERCLASS, DESCRIPTION, count(*) AS ENCOUNTER_COUNT, avg(TOTAL_CLAIM_COST) AS AVG_TOTAL_CLAIM_COST,
  sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, {_UNCOVERED} AS TOTAL_UNCOVERED_COST
FROM silver_encounters GROUP BY ALL
"""

_PATIENT_TOTALS = f"""
, totals AS (
  SELECT lower(rtrim(PATIENT, ' ')) AS PATIENT_KEY, count(*) AS ENCOUNTER_COUNT, min(START) AS FIRST_VISIT,
    max(START) AS LAST_VISIT, sum(TOTAL_CLAIM_COST) AS TOTAL_CLAIM_COST, {_UNCOVERED} AS TOTAL_UNCOVERED_COST
  FROM silver_encounters GROUP BY 1
), known AS (SELECT DISTINCT lower(rtrim(Id, ' ')) AS PATIENT_KEY FROM silver_patients)
, patient_totals AS (
  SELECT t.*, k.PATIENT_KEY IS NOT NULL AS KNOWN_PATIENT FROM totals t LEFT JOIN known k USING (PATIENT_KEY)
)
"""

PATIENT_COST_TOTALS_SQL = SILVER_TABLES_SQL + _PATIENT_TOTALS + "SELECT * FROM patient_totals"

TOP_PATIENTS_BY_UNCOVERED_COST_SQL = SILVER_TABLES_SQL + _PATIENT_TOTALS + """
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY TOTAL_UNCOVERED_COST DESC NULLS LAST, PATIENT_KEY ASC NULLS FIRST)
    AS PATIENT_RANK FROM patient_totals
) WHERE PATIENT_RANK <= 100
"""

_RANKED_COSTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY round(TOTAL_UNCOVERED_COST, 2) DESC NULLS LAST, ENCOUNTERCLASS ASC NULLS FIRST,
    ENCOUNTER_MONTH ASC NULLS FIRST, PAYER_NAME ASC NULLS FIRST, ORGANIZATION_NAME ASC NULLS FIRST) AS UNCOVERED_RANK
  FROM ({report}) r
)"""

ENCOUNTER_DURATION_BY_CLASS_SQL = SILVER_TABLES_SQL + """
, d AS (SELECT ENCOUNTERCLASS, START, STOP, epoch_us(STOP) - epoch_us(START) AS us FROM silver_encounters)
SELECT ENCOUNTERCLASS, count(*) FILTER (WHERE us >= 0) AS TIMED_VISITS,
  avg(us / 60000000.0) FILTER (WHERE us >= 0) AS AVG_MINUTES, max(us / 60000000.0) FILTER (WHERE us >= 0) AS MAX_MINUTES,
  count(*) FILTER (WHERE STOP < START) AS NEGATIVE_DURATIONS,
  count(*) FILTER (WHERE START IS NULL OR STOP IS NULL) AS UNTIMED_VISITS
FROM d GROUP BY ALL
"""

PAYER_MIX_BY_FACILITY_SQL = _VISITS + """
, c AS (SELECT ORGANIZATION_NAME, PAYER_NAME, count(*) AS ENCOUNTER_COUNT FROM paired_visits GROUP BY ALL)
SELECT ORGANIZATION_NAME, PAYER_NAME, ENCOUNTER_COUNT,
  CAST(sum(ENCOUNTER_COUNT) OVER (PARTITION BY ORGANIZATION_NAME) AS BIGINT) AS FACILITY_COUNT,
  ENCOUNTER_COUNT / sum(ENCOUNTER_COUNT) OVER (PARTITION BY ORGANIZATION_NAME) AS PAYER_SHARE
FROM c
"""

UNINSURED_UNCOVERED_SHARE_SQL = _VISITS + """
SELECT ENCOUNTERCLASS, sum(UNCOVERED) AS TOTAL_UNCOVERED_COST,
  coalesce(sum(UNCOVERED) FILTER (WHERE PAYER_NAME = 'NO_INSURANCE'), 0) AS UNINSURED_UNCOVERED_COST,
  coalesce(sum(UNCOVERED) FILTER (WHERE PAYER_NAME = 'NO_INSURANCE'), 0) / nullif(sum(UNCOVERED), 0) AS UNINSURED_SHARE
FROM paired_visits GROUP BY ALL
"""

COST_ANOMALIES_SQL = SILVER_TABLES_SQL + """
SELECT 'coverage_above_claim' AS anomaly, Id, PATIENT, START, STOP, TOTAL_CLAIM_COST, PAYER_COVERAGE
FROM silver_encounters WHERE PAYER_COVERAGE > TOTAL_CLAIM_COST
UNION ALL
SELECT 'negative_amount', Id, PATIENT, START, STOP, TOTAL_CLAIM_COST, PAYER_COVERAGE
FROM silver_encounters WHERE BASE_ENCOUNTER_COST < 0 OR TOTAL_CLAIM_COST < 0 OR PAYER_COVERAGE < 0
UNION ALL
SELECT 'stop_before_start', Id, PATIENT, START, STOP, TOTAL_CLAIM_COST, PAYER_COVERAGE
FROM silver_encounters WHERE STOP < START
"""

PAYER_STATS_RECONCILIATION_SQL = SILVER_TABLES_SQL + """
, o AS (
  SELECT lower(rtrim(PAYER, ' ')) AS k, count(*) AS n, sum(PAYER_COVERAGE) AS cov,
    count(DISTINCT lower(rtrim(PATIENT, ' '))) AS c
  FROM silver_encounters GROUP BY 1
)
SELECT p.Id, p.NAME, CAST(p.COVERED_ENCOUNTERS AS BIGINT) + p.UNCOVERED_ENCOUNTERS AS REPORTED_ENCOUNTERS,
  coalesce(o.n, 0) AS OBSERVED_ENCOUNTERS, p.AMOUNT_COVERED AS REPORTED_COVERED, o.cov AS OBSERVED_COVERED,
  CAST(p.UNIQUE_CUSTOMERS AS BIGINT) AS REPORTED_CUSTOMERS, coalesce(o.c, 0) AS OBSERVED_CUSTOMERS
FROM silver_payers p LEFT JOIN o ON lower(rtrim(p.Id, ' ')) = o.k
"""

ORGANIZATION_UTILIZATION_RECONCILIATION_SQL = SILVER_TABLES_SQL + """
, o AS (SELECT lower(rtrim(ORGANIZATION, ' ')) AS k, count(*) AS n FROM silver_encounters GROUP BY 1)
SELECT g.Id, g.NAME, g.UTILIZATION, coalesce(o.n, 0) AS OBSERVED_ENCOUNTERS,
  CAST(g.UTILIZATION AS BIGINT) - coalesce(o.n, 0) AS DIFFERENCE
FROM silver_organizations g LEFT JOIN o ON lower(rtrim(g.Id, ' ')) = o.k
"""

COSTS_BY_UNCOVERED_SQL = _RANKED_COSTS.format(report=REPORT_COSTS_SQL) + " ORDER BY UNCOVERED_RANK"
TOP_UNCOVERED_COST_GROUPS_SQL = _RANKED_COSTS.format(report=REPORT_COSTS_SQL) + \
    " WHERE UNCOVERED_RANK <= 10 ORDER BY UNCOVERED_RANK"

OWNERSHIP_SHARE_BY_MONTH_SQL = SILVER_TABLES_SQL + """
, v AS (
  SELECT strftime(e.START, '%Y-%m') AS ENCOUNTER_MONTH, p.OWNERSHIP, e.TOTAL_CLAIM_COST - e.PAYER_COVERAGE AS UNCOVERED
  FROM silver_encounters e LEFT JOIN silver_payers p ON lower(rtrim(e.PAYER, ' ')) = lower(rtrim(p.Id, ' '))
), g AS (
  SELECT ENCOUNTER_MONTH, OWNERSHIP, count(*) AS ENCOUNTER_COUNT, sum(UNCOVERED) AS TOTAL_UNCOVERED_COST FROM v GROUP BY ALL
)
SELECT ENCOUNTER_MONTH, OWNERSHIP, ENCOUNTER_COUNT,
  ENCOUNTER_COUNT / sum(ENCOUNTER_COUNT) OVER (PARTITION BY ENCOUNTER_MONTH) AS VISIT_SHARE, TOTAL_UNCOVERED_COST,
  TOTAL_UNCOVERED_COST / nullif(sum(TOTAL_UNCOVERED_COST) OVER (PARTITION BY ENCOUNTER_MONTH), 0) AS UNCOVERED_SHARE
FROM g
"""
