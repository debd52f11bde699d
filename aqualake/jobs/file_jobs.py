"""Job entry points of the file chain, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw feeds as tables: ``plv_samples`` (lines of the
yearly sample extracts), ``plv_results`` (result extracts) and ``udi_links``
(commune-network extracts), each row carrying its ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.jobs.common import file_feeds, file_star, store_for
from aqualake.operators.quality import enforce
from aqualake.plans import file_star as fs
from aqualake.plans import kpis
from aqualake.plans.file_run import run_file_chain
from aqualake.plans.quality_rules import silver_quality_report
from aqualake.session import read_feed


def bronze_samples_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sample extracts into bronze (all text, file lineage), partitioned by file year.

    A file without a year has the empty string as its year; partition
    folders store it as the default partition, read back as null, so it is
    restored on read.
    """
    df = fs.bronze_samples(read_feed(spark, data_dir, "plv_samples"))
    written = store_for(spark, data_dir, "bronze_samples_load").write(df, "bronze", "samples", partition_by=["annee_fichier"])
    return written.withColumn("annee_fichier", F.coalesce("annee_fichier", F.lit("")))


def bronze_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result extracts into bronze (all text, file lineage)."""
    df = fs.bronze_results(read_feed(spark, data_dir, "plv_results"))
    return store_for(spark, data_dir, "bronze_results_load").write(df, "bronze", "results")


def bronze_stations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the commune-network extracts into bronze (all text, file lineage)."""
    df = fs.bronze_stations(read_feed(spark, data_dir, "udi_links"))
    return store_for(spark, data_dir, "bronze_stations_load").write(df, "bronze", "stations")


def silver_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, type and deduplicate samples; write the silver sample table."""
    return store_for(spark, data_dir, "silver_samples").write(file_star(spark, data_dir).silver_samples, "silver", "samples")


def silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and number measurements; write the silver result table."""
    return store_for(spark, data_dir, "silver_results").write(file_star(spark, data_dir).silver_results, "silver", "results")


def silver_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and number commune-network versions; write the silver station table."""
    return store_for(spark, data_dir, "silver_stations").write(file_star(spark, data_dir).silver_stations, "silver", "stations")


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the eighteen silver rules (written to the quality layer); then raise naming every failed rule."""
    star = file_star(spark, data_dir)
    report = silver_quality_report(star.silver_samples, star.result_rows, star.silver_stations)
    written = store_for(spark, data_dir, "silver_quality_gate").write(report, "quality", "silver_report")
    return enforce(written)


def gold_dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the station dimension."""
    star = file_star(spark, data_dir)
    return store_for(spark, data_dir, "gold_dim_stations").write(star.dim_stations, "gold", "dim_stations")


def gold_dim_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the measurement dimension."""
    star = file_star(spark, data_dir)
    return store_for(spark, data_dir, "gold_dim_parameters").write(star.dim_parameters, "gold", "dim_parametres")


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar of observed sample days."""
    star = file_star(spark, data_dir)
    return store_for(spark, data_dir, "gold_dim_time").write(star.dim_time, "gold", "dim_temps")


def gold_fact_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the measurement fact."""
    star = file_star(spark, data_dir)
    return store_for(spark, data_dir, "gold_fact_analyses").write(star.fact, "gold", "fact_analyses")


def file_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver, the quality gate and gold with writes; return the fact."""
    return run_file_chain(spark, file_feeds(spark, data_dir), store_for(spark, data_dir, "file_star_run"))


def kpi_analyses_by_year_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements per year and commune name."""
    star = file_star(spark, data_dir)
    return kpis.analyses_by_year_commune(star.wide_fact, star.dim_stations, star.dim_time)


def kpi_compliance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bacteriological compliance rate of measurements per year."""
    star = file_star(spark, data_dir)
    return kpis.compliance_by_year(star.wide_fact, star.dim_time)


def kpi_top_noncompliant_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commune names with the most non-compliant measurements."""
    star = file_star(spark, data_dir)
    return kpis.top_noncompliant_communes(star.wide_fact, star.dim_stations)
