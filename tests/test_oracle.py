"""Each query against its DuckDB statement, on the small tables and on the odd ones."""

import pytest

from aqualake.jobs import analytics_jobs, api_jobs, file_jobs, io_jobs, stream_jobs
from aqualake.plans import api_sql, star_sql

from .oracle import assert_same

CASES = {
    "bronze_samples_load": (file_jobs.bronze_samples_load, star_sql.BRONZE_SAMPLES_SQL),
    "bronze_results_load": (file_jobs.bronze_results_load, star_sql.BRONZE_RESULTS_SQL),
    "bronze_stations_load": (file_jobs.bronze_stations_load, star_sql.BRONZE_STATIONS_SQL),
    "silver_samples": (file_jobs.silver_samples, star_sql.SILVER_SAMPLES_SQL),
    "silver_results": (file_jobs.silver_results, star_sql.SILVER_RESULTS_SQL),
    "silver_stations": (file_jobs.silver_stations, star_sql.SILVER_STATIONS_SQL),
    "gold_dim_time": (file_jobs.gold_dim_time, star_sql.GOLD_DIM_TIME_SQL),
    "gold_fact_analyses": (file_jobs.gold_fact_analyses, star_sql.GOLD_FACT_ANALYSES_SQL),
    "kpi_analyses_by_year_commune": (file_jobs.kpi_analyses_by_year_commune, star_sql.KPI_ANALYSES_BY_YEAR_COMMUNE_SQL),
    "kpi_compliance_by_year": (file_jobs.kpi_compliance_by_year, star_sql.KPI_COMPLIANCE_BY_YEAR_SQL),
    "kpi_top_noncompliant_communes": (file_jobs.kpi_top_noncompliant_communes, star_sql.KPI_TOP_NONCOMPLIANT_COMMUNES_SQL),
    "compliance_by_parameter": (analytics_jobs.compliance_by_parameter, star_sql.COMPLIANCE_BY_PARAMETER_SQL),
    "compliance_by_commune": (analytics_jobs.compliance_by_commune, star_sql.COMPLIANCE_BY_COMMUNE_SQL),
    "sample_compliance_by_department": (analytics_jobs.sample_compliance_by_department, star_sql.SAMPLE_COMPLIANCE_BY_DEPARTMENT_SQL),
    "monthly_compliance_trend": (analytics_jobs.monthly_compliance_trend, star_sql.MONTHLY_COMPLIANCE_TREND_SQL),
    "parameter_monthly_trend": (analytics_jobs.parameter_monthly_trend, star_sql.PARAMETER_MONTHLY_TREND_SQL),
    "compliance_year_over_year": (analytics_jobs.compliance_year_over_year, star_sql.COMPLIANCE_YEAR_OVER_YEAR_SQL),
    "status_by_year": (analytics_jobs.status_by_year, star_sql.STATUS_BY_YEAR_SQL),
    "top_noncompliant_networks": (analytics_jobs.top_noncompliant_networks, star_sql.TOP_NONCOMPLIANT_NETWORKS_SQL),
    "limit_exceedances": (analytics_jobs.limit_exceedances, star_sql.LIMIT_EXCEEDANCES_SQL),
    "noncompliance_causes": (analytics_jobs.noncompliance_causes, star_sql.NONCOMPLIANCE_CAUSES_SQL),
    "commune_annual_bulletin": (analytics_jobs.commune_annual_bulletin, star_sql.COMMUNE_ANNUAL_BULLETIN_SQL),
    "file_parameter_catalog": (analytics_jobs.file_parameter_catalog, star_sql.FILE_PARAMETER_CATALOG_SQL),
    "latest_status_by_commune": (analytics_jobs.latest_status_by_commune, star_sql.LATEST_STATUS_BY_COMMUNE_SQL),
    "duplicate_surplus_check": (analytics_jobs.duplicate_surplus_check, star_sql.DUPLICATE_SURPLUS_CHECK_SQL),
    "date_column_check": (analytics_jobs.date_column_check, star_sql.DATE_COLUMN_CHECK_SQL),
    "samples_without_results": (analytics_jobs.samples_without_results, star_sql.SAMPLES_WITHOUT_RESULTS_SQL),
    "orphan_results": (analytics_jobs.orphan_results, star_sql.ORPHAN_RESULTS_SQL),
    "multi_network_samples": (analytics_jobs.multi_network_samples, star_sql.MULTI_NETWORK_SAMPLES_SQL),
    "commune_name_conflicts": (analytics_jobs.commune_name_conflicts, star_sql.COMMUNE_NAME_CONFLICTS_SQL),
    "late_sample_reports": (analytics_jobs.late_sample_reports, star_sql.LATE_SAMPLE_REPORTS_SQL),
    "unparsed_values_by_parameter": (analytics_jobs.unparsed_values_by_parameter, star_sql.UNPARSED_VALUES_BY_PARAMETER_SQL),
    "station_validity_ranges": (analytics_jobs.station_validity_ranges, star_sql.STATION_VALIDITY_RANGES_SQL),
    "unmatched_station_samples": (analytics_jobs.unmatched_station_samples, star_sql.UNMATCHED_STATION_SAMPLES_SQL),
    "sample_quarantine": (analytics_jobs.sample_quarantine, star_sql.SAMPLE_QUARANTINE_SQL),
    "result_quarantine": (analytics_jobs.result_quarantine, star_sql.RESULT_QUARANTINE_SQL),
    "file_year_lineage": (analytics_jobs.file_year_lineage, star_sql.FILE_YEAR_LINEAGE_SQL),
    "titlecase_names": (io_jobs.titlecase_names, star_sql.TITLECASE_NAMES_SQL),
    "stations_history_merge": (io_jobs.stations_history_merge, star_sql.STATIONS_HISTORY_MERGE_SQL),
    "parameter_limit_changes": (analytics_jobs.parameter_limit_changes, star_sql.PARAMETER_LIMIT_CHANGES_SQL),
    "value_outliers": (analytics_jobs.value_outliers, star_sql.VALUE_OUTLIERS_SQL),
    "monthly_request_windows": (api_jobs.monthly_request_windows, api_sql.MONTHLY_REQUEST_WINDOWS_SQL),
    "api_request_plan": (api_jobs.api_request_plan, api_sql.API_REQUEST_PLAN_SQL),
    "api_fetch_audit": (api_jobs.api_fetch_audit, api_sql.API_FETCH_AUDIT_SQL),
    "api_dim_parameters": (api_jobs.api_dim_parameters, api_sql.API_DIM_PARAMETERS_SQL),
    "orphan_parameter_keys": (api_jobs.orphan_parameter_keys, api_sql.ORPHAN_PARAMETER_KEYS_SQL),
    "api_silver_stations": (api_jobs.api_silver_stations, api_sql.API_SILVER_STATIONS_SQL),
    "api_dim_stations": (api_jobs.api_dim_stations, api_sql.API_DIM_STATIONS_SQL),
    "api_silver_results": (api_jobs.api_silver_results, api_sql.API_SILVER_RESULTS_SQL),
    "api_dim_time": (api_jobs.api_dim_time, api_sql.API_DIM_TIME_SQL),
    "api_fact_analyses": (api_jobs.api_fact_analyses, api_sql.API_FACT_ANALYSES_SQL),
    "api_compliance_by_month": (api_jobs.api_compliance_by_month, api_sql.API_COMPLIANCE_BY_MONTH_SQL),
    "api_results_dedup": (api_jobs.api_results_dedup, api_sql.API_RESULTS_DEDUP_SQL),
    "file_api_sample_reconciliation": (api_jobs.file_api_sample_reconciliation, api_sql.FILE_API_SAMPLE_RECONCILIATION_SQL),
    "stream_daily_api_status": (stream_jobs.stream_daily_api_status, api_sql.STREAM_DAILY_API_STATUS_SQL),
    "stream_noncompliance_alerts": (stream_jobs.stream_noncompliance_alerts, api_sql.STREAM_NONCOMPLIANCE_ALERTS_SQL),
}

# Queries also checked on the tables with nulls, repeated rows and repeated keys.
ODD_CASES = (
    "silver_samples", "silver_results", "silver_stations", "gold_fact_analyses", "kpi_compliance_by_year",
    "duplicate_surplus_check", "date_column_check", "sample_quarantine", "api_fetch_audit", "api_silver_results",
    "api_silver_stations", "api_results_dedup", "monthly_request_windows", "multi_network_samples",
    "stream_daily_api_status", "stream_noncompliance_alerts", "limit_exceedances", "noncompliance_causes",
    "commune_annual_bulletin",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement_on_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_statement_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
