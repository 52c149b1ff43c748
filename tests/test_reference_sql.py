"""Each report equals its DuckDB reference query over the same bronze tables."""

import pytest

from carelake.plans import conditions, costs, demographics, gold, quality, silver_runs, timelines
from carelake.sources import exports
from carelake.testing import assert_same_rows, duckdb_result

PAIRS = [
    (silver_runs.run_clean_patients, silver_runs.CLEAN_PATIENTS_SQL),
    (silver_runs.run_clean_encounters, silver_runs.CLEAN_ENCOUNTERS_SQL),
    (silver_runs.run_clean_conditions, silver_runs.CLEAN_CONDITIONS_SQL),
    (silver_runs.run_clean_organizations, silver_runs.CLEAN_ORGANIZATIONS_SQL),
    (silver_runs.run_clean_payers, silver_runs.CLEAN_PAYERS_SQL),
    (gold.run_report_demographics, gold.REPORT_DEMOGRAPHICS_SQL),
    (gold.run_report_costs, gold.REPORT_COSTS_SQL),
    (gold.run_report_conditions, gold.REPORT_CONDITIONS_SQL),
    (costs.run_costs_by_patient_demographics, costs.COSTS_BY_PATIENT_DEMOGRAPHICS_SQL),
    (costs.run_payer_cost_summary, costs.PAYER_COST_SUMMARY_SQL),
    (costs.run_facility_cost_summary, costs.FACILITY_COST_SUMMARY_SQL),
    (costs.run_ownership_cost_summary, costs.OWNERSHIP_COST_SUMMARY_SQL),
    (costs.run_monthly_cost_trend, costs.MONTHLY_COST_TREND_SQL),
    (costs.run_costs_by_visit_description, costs.COSTS_BY_VISIT_DESCRIPTION_SQL),
    (costs.run_patient_cost_totals, costs.PATIENT_COST_TOTALS_SQL),
    (costs.run_top_patients_by_uncovered_cost, costs.TOP_PATIENTS_BY_UNCOVERED_COST_SQL),
    (costs.run_encounter_duration_by_class, costs.ENCOUNTER_DURATION_BY_CLASS_SQL),
    (costs.run_payer_mix_by_facility, costs.PAYER_MIX_BY_FACILITY_SQL),
    (costs.run_uninsured_uncovered_share, costs.UNINSURED_UNCOVERED_SHARE_SQL),
    (costs.run_cost_anomalies, costs.COST_ANOMALIES_SQL),
    (costs.run_ownership_share_by_month, costs.OWNERSHIP_SHARE_BY_MONTH_SQL),
    (costs.run_payer_stats_reconciliation, costs.PAYER_STATS_RECONCILIATION_SQL),
    (costs.run_organization_utilization_reconciliation, costs.ORGANIZATION_UTILIZATION_RECONCILIATION_SQL),
    (costs.run_costs_by_uncovered, costs.COSTS_BY_UNCOVERED_SQL),
    (costs.run_top_uncovered_cost_groups, costs.TOP_UNCOVERED_COST_GROUPS_SQL),
    (conditions.run_conditions_by_encounter_class, conditions.CONDITIONS_BY_ENCOUNTER_CLASS_SQL),
    (conditions.run_costs_by_condition, conditions.COSTS_BY_CONDITION_SQL),
    (conditions.run_conditions_occurring_together, conditions.CONDITIONS_OCCURRING_TOGETHER_SQL),
    (costs.run_readmissions_by_facility, costs.READMISSIONS_BY_FACILITY_SQL),
    (timelines.run_expiring_coverage_gaps, timelines.EXPIRING_COVERAGE_GAPS_SQL),
    (timelines.run_costs_while_condition_active, timelines.COSTS_WHILE_CONDITION_ACTIVE_SQL),
    (timelines.run_last_diagnosis_before_visit, timelines.LAST_DIAGNOSIS_BEFORE_VISIT_SQL),
    (timelines.run_condition_survival, timelines.CONDITION_SURVIVAL_SQL),
    (timelines.run_peak_occupancy_by_facility, timelines.PEAK_OCCUPANCY_BY_FACILITY_SQL),
    (conditions.run_condition_prevalence_by_state, conditions.CONDITION_PREVALENCE_BY_STATE_SQL),
    (conditions.run_active_conditions_per_patient, conditions.ACTIVE_CONDITIONS_PER_PATIENT_SQL),
    (conditions.run_condition_onsets_by_month, conditions.CONDITION_ONSETS_BY_MONTH_SQL),
    (conditions.run_resolved_condition_duration, conditions.RESOLVED_CONDITION_DURATION_SQL),
    (conditions.run_top_conditions_by_status, conditions.TOP_CONDITIONS_BY_STATUS_SQL),
    (demographics.run_living_patient_demographics, demographics.LIVING_PATIENT_DEMOGRAPHICS_SQL),
    (demographics.run_demographics_case_folded, demographics.DEMOGRAPHICS_CASE_FOLDED_SQL),
    (demographics.run_demographics_min_group_size, demographics.DEMOGRAPHICS_MIN_GROUP_SIZE_SQL),
    (demographics.run_largest_patient_segments, demographics.LARGEST_PATIENT_SEGMENTS_SQL),
    (demographics.run_patient_expense_coverage_by_segment, demographics.PATIENT_EXPENSE_COVERAGE_BY_SEGMENT_SQL),
    (quality.run_bronze_row_counts, quality.BRONZE_ROW_COUNTS_SQL),
    (quality.run_duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (quality.run_duplicate_dimension_ids, quality.DUPLICATE_DIMENSION_IDS_SQL),
    (quality.run_silver_drop_report, quality.SILVER_DROP_REPORT_SQL),
    (quality.run_code_value_report, quality.CODE_VALUE_REPORT_SQL),
    (quality.run_orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.run_silver_width_check, quality.SILVER_WIDTH_CHECK_SQL),
    (quality.run_column_profile, quality.COLUMN_PROFILE_SQL),
    (exports.run_read_patients_export, exports.READ_PATIENTS_EXPORT_SQL),
    (exports.run_read_encounters_export, exports.READ_ENCOUNTERS_EXPORT_SQL),
    (exports.run_read_conditions_export, exports.READ_CONDITIONS_EXPORT_SQL),
    (exports.run_read_organizations_export, exports.READ_ORGANIZATIONS_EXPORT_SQL),
    (exports.run_read_payers_export, exports.READ_PAYERS_EXPORT_SQL),
    (exports.run_export_rejects, exports.EXPORT_REJECTS_SQL),
]


@pytest.mark.parametrize("run,sql", PAIRS, ids=[p[0].__name__.removeprefix("run_") for p in PAIRS])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, tables, run, sql, dataset):
    folder = tables(dataset)
    assert_same_rows(run(spark, folder), duckdb_result(sql, folder))
