"""Plan shapes: what the optimizer is expected to produce for the main jobs."""

import pytest

from aqualake.jobs import analytics_jobs, api_jobs, file_jobs
from aqualake.jobs.common import file_star
from aqualake.plans.quality_rules import silver_quality_report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [file_jobs.kpi_compliance_by_year, analytics_jobs.compliance_by_parameter, analytics_jobs.limit_exceedances,
     analytics_jobs.duplicate_surplus_check, api_jobs.api_fact_analyses, api_jobs.api_fetch_audit],
)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_quality_suite_scans_each_table_once(spark, small_dir):
    star = file_star(spark, small_dir)
    samples = star.silver_samples.select("id_prelevement", "code_commune", "code_reseau", "date_prelevement",
                                         "conformite_bacterio", "conformite_chimique")
    text = silver_quality_report(samples, star.silver_results, star.silver_stations)._jdf.queryExecution().optimizedPlan().toString()
    # One aggregate per table: three Aggregate nodes over the rule expressions.
    assert text.count("Aggregate [count(1)") + text.count("Aggregate [cast(count(1)") >= 3


def test_analytics_by_parameter_avoid_second_fact_join(spark, small_dir):
    star = file_star(spark, small_dir)
    from aqualake.plans import analytics

    wide = plan_text(analytics.compliance_by_parameter(star.wide_fact, star.dim_parameters, star.dim_time))
    narrow = plan_text(analytics.compliance_by_parameter(star.fact, star.dim_parameters, star.dim_time))
    assert wide.count("Join") < narrow.count("Join")


def test_fact_broadcasts_the_calendar(spark, small_dir):
    text = file_star(spark, small_dir).fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in text
