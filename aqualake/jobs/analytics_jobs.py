"""Job entry points of the analytical queries and checks, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs.common import file_feeds, file_star, store_for
from aqualake.plans import analytics, checks, estimates, outliers, risk, streaks
from aqualake.session import read_feed


def compliance_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of measurements taken in compliant samples, per parameter and year."""
    star = file_star(spark, data_dir)
    return analytics.compliance_by_parameter(star.wide_fact, star.result_rows, star.dim_time)


def compliance_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample status counts and compliance rate per commune code and year."""
    star = file_star(spark, data_dir)
    return analytics.compliance_by_commune(star.wide_fact, star.dim_time)


def sample_compliance_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bacteriological and chemical non-compliance of samples per department and year."""
    return analytics.sample_compliance_by_department(file_star(spark, data_dir).silver_samples)


def monthly_compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bacteriological compliance rate and its rolling twelve-month rate."""
    star = file_star(spark, data_dir)
    return analytics.monthly_compliance_trend(star.wide_fact, star.dim_time)


def parameter_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics of measured values per parameter."""
    star = file_star(spark, data_dir)
    return analytics.parameter_monthly_trend(star.wide_fact, star.result_rows, star.dim_time)


def compliance_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commune's measurement compliance rate in 2023 against 2024."""
    star = file_star(spark, data_dir)
    return analytics.compliance_year_over_year(star.wide_fact, star.dim_time, 2023, 2024)


def status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and measurements per compliance status and year."""
    star = file_star(spark, data_dir)
    return analytics.status_by_year(star.wide_fact, star.dim_time)


def top_noncompliant_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten networks with the most non-compliant samples."""
    return analytics.top_noncompliant_networks(file_star(spark, data_dir).wide_fact)


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements breaking the numeric quality limit of their parameter."""
    star = file_star(spark, data_dir)
    return analytics.limit_exceedances(star.numbered_wide_fact, star.dim_parameters)


def noncompliance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters over their limit in non-compliant samples, per year, and samples left unexplained."""
    return analytics.noncompliance_causes(file_star(spark, data_dir).wide_fact)


def commune_annual_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """A yearly water-quality sheet per commune."""
    star = file_star(spark, data_dir)
    return analytics.commune_annual_bulletin(star.silver_samples, star.wide_fact)


def file_parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parameter code with its usual label, unit and limit."""
    return analytics.file_parameter_catalog(file_star(spark, data_dir).result_rows)


def latest_status_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commune's most recent sample and its status."""
    return analytics.latest_status_by_commune(file_star(spark, data_dir).silver_samples)


def duplicate_surplus_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus repeated lines per raw feed, whole rows and raw keys."""
    return checks.duplicate_surplus_check(file_feeds(spark, data_dir))


def date_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date values that are not real calendar days."""
    feeds = file_feeds(spark, data_dir)
    return checks.date_column_check([("samples", feeds["samples"], "dateprel"), ("stations", feeds["stations"], "debutalim")])


def samples_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver samples with no silver result."""
    star = file_star(spark, data_dir)
    return checks.samples_without_results(star.silver_samples, star.result_rows)


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver results whose sample is in no sample extract, per file year and parameter."""
    star = file_star(spark, data_dir)
    return checks.orphan_results(star.silver_samples, star.result_rows)


def multi_network_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples recorded on several networks."""
    return checks.multi_network_samples(file_star(spark, data_dir).silver_samples)


def commune_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namesake communes and communes with several names."""
    return checks.commune_name_conflicts(file_star(spark, data_dir).silver_stations)


def late_sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples reported in another year's extract than the year they were taken."""
    return checks.late_sample_reports(file_star(spark, data_dir).silver_samples)


def unparsed_values_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable measured values per parameter."""
    return checks.unparsed_values_by_parameter(file_star(spark, data_dir).result_rows)


def station_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity ranges of the station versions."""
    return checks.station_validity_ranges(file_star(spark, data_dir).silver_stations)


def unmatched_station_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with no station version, per commune and network."""
    return checks.unmatched_station_samples(file_star(spark, data_dir).wide_fact)


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample lines dropped by the silver cleaning, with the reason; written next to silver."""
    df = checks.sample_quarantine(read_feed(spark, data_dir, "plv_samples"))
    return store_for(spark, data_dir, "sample_quarantine").write(df, "silver", "samples_quarantine")


def result_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result lines dropped by the silver cleaning, with the reason; written next to silver."""
    df = checks.result_quarantine(read_feed(spark, data_dir, "plv_results"))
    return store_for(spark, data_dir, "result_quarantine").write(df, "silver", "results_quarantine")


def file_year_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source extracts of the three feeds with their year and line counts."""
    return checks.file_year_lineage(file_feeds(spark, data_dir))



def approx_distinct_samples_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct samples with results per department."""
    return estimates.approx_distinct_samples_by_department(read_feed(spark, data_dir, "plv_results"))


def approx_value_quantiles_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of values per parameter."""
    return estimates.approx_value_quantiles_by_parameter(file_star(spark, data_dir).result_rows)


def supply_zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply zones: communes connected through shared networks."""
    return estimates.supply_zone_components(file_star(spark, data_dir).silver_stations)


def noncompliance_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 2024 samples with the learned risk of bacteriological non-compliance."""
    star = file_star(spark, data_dir)
    return risk.train_and_score(risk.risk_features(star.silver_samples, star.silver_stations), 2024)


def parameter_limit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters whose usual quality limit changes between consecutive file years."""
    return analytics.parameter_limit_changes(file_star(spark, data_dir).result_rows)


def network_compliance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive non-compliant samples per network, and the open run."""
    return streaks.network_compliance_streaks(file_star(spark, data_dir).silver_samples)


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured values far outside their parameter's usual range."""
    return outliers.value_outliers(file_star(spark, data_dir).result_rows)
