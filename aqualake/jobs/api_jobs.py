"""Job entry points of the API chain, each taking ``(spark, data_dir)``.

``data_dir`` holds ``page_responses`` (raw HTTP responses of the paged API,
one row per attempt), ``load_requests`` (requested loads), and the records
already landed in bronze: ``landed_results`` and ``landed_communes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.jobs.common import file_star, landed_star, store_for
from aqualake.plans import api_star as api
from aqualake.plans.api_run import CatalogTables, run_api_chain
from aqualake.session import dataset_root, read_feed
from aqualake.sources import api as pages
from aqualake.sources.tables import LayerStore


def _landed_star(spark: SparkSession, data_dir: str) -> api.ApiStar:
    return landed_star(spark, data_dir)


def _report_failures(store: LayerStore, responses: DataFrame, endpoint: str) -> None:
    """Write the requests of ``endpoint`` that failed, with page, attempts and last status."""
    audit = pages.fetch_audit(responses).where((F.col("endpoint") == endpoint) & (F.col("issue") == "echec"))
    store.write(audit, "bronze_api", f"{endpoint}_failed_requests")


def api_stations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load commune-network records from the page responses (attempt 1, no retry) into bronze.

    The bronze table is replaced whole; failed requests are written beside it.
    """
    responses = read_feed(spark, data_dir, "page_responses")
    store = store_for(spark, data_dir, "api_stations_load")
    _report_failures(store, responses, pages.STATIONS_ENDPOINT)
    return store.write(pages.load_stations(responses), "bronze_api", "communes_udi")


def api_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load result records from the page responses (with retries) into bronze.

    All windows of the load land in one write that replaces the table (the
    same end state as dropping it and appending page by page); failed
    requests are written beside it.
    """
    responses = read_feed(spark, data_dir, "page_responses")
    store = store_for(spark, data_dir, "api_results_load")
    _report_failures(store, responses, pages.RESULTS_ENDPOINT)
    return store.write(pages.load_results(responses), "bronze_api", "resultats_dis")


def api_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: pages accepted, attempts, records and outcome."""
    return pages.fetch_audit(read_feed(spark, data_dir, "page_responses"))


def monthly_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month windows of every requested date range."""
    return pages.monthly_windows(read_feed(spark, data_dir, "load_requests")).select(
        "request_id", "window_no", "periode_debut", "periode_fin"
    )


def api_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One call series per request, department and monthly window."""
    return pages.request_plan(read_feed(spark, data_dir, "load_requests"))


def api_bronze_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nine-field parameter definitions of the landed results."""
    return store_for(spark, data_dir, "api_bronze_parameters").write(_landed_star(spark, data_dir).bronze_parameters, "bronze_api", "parametres")


def api_silver_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered and tidied parameter definitions."""
    return store_for(spark, data_dir, "api_silver_parameters").write(_landed_star(spark, data_dir).silver_parameters, "silver_api", "parametres")


def api_silver_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated and numbered commune-network records per year."""
    return store_for(spark, data_dir, "api_silver_stations").write(_landed_star(spark, data_dir).silver_stations, "silver_api", "stations")


def api_silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed results with parameter id, first network, clean text, typed time and value."""
    return store_for(spark, data_dir, "api_silver_results").write(_landed_star(spark, data_dir).silver_results, "silver_api", "analyses")


def orphan_parameter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed results whose definition has no parameter id."""
    results = read_feed(spark, data_dir, "landed_results")
    numbered = api.numbered_parameters(api.bronze_parameters(results))
    return api.orphan_parameter_keys(results, numbered)


def api_dim_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API parameter dimension."""
    return store_for(spark, data_dir, "api_dim_parameters").write(_landed_star(spark, data_dir).dim_parameters, "gold_api", "dim_parametres")


def api_dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API station dimension."""
    return store_for(spark, data_dir, "api_dim_stations").write(_landed_star(spark, data_dir).dim_stations, "gold_api", "dim_stations")


def api_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API calendar at day grain."""
    return store_for(spark, data_dir, "api_dim_time").write(_landed_star(spark, data_dir).dim_time, "gold_api", "dim_temps")


def api_fact_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API measurement fact."""
    return store_for(spark, data_dir, "api_fact_analyses").write(_landed_star(spark, data_dir).fact, "gold_api", "fact_analyses")


def api_compliance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly measurement counts per status over the API star."""
    star = _landed_star(spark, data_dir)
    return api.compliance_by_month(star.fact, star.dim_time)


def api_results_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed results without repeated loads, keeping the earliest load."""
    return api.dedup_loaded_results(read_feed(spark, data_dir, "landed_results"))


def file_api_sample_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per commune and month of 2024, file extracts against the API."""
    return api.sample_reconciliation(file_star(spark, data_dir).silver_samples, _landed_star(spark, data_dir).silver_results)


def api_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the API chain from the page responses to the API star; return the fact."""
    tables = CatalogTables(spark, "aqualake_api", dataset_root(spark, data_dir) + "/api_catalog")
    return run_api_chain(read_feed(spark, data_dir, "page_responses"), tables)
