"""Run the file chain with writes at layer boundaries.

Every stage replaces its table whole. A stage can be skipped, in which case
the next one reads the table an earlier run left; a failing stage (the
quality gate included) stops the run before later tables are written. Since
every table is rebuilt from its inputs with total orderings, rerunning from any
stage gives the same rows and ids as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.operators.quality import enforce
from aqualake.plans import file_star as fs
from aqualake.plans.quality_rules import quality_by_year, report_by_year
from aqualake.sources.files import csv_glob_scan
from aqualake.sources.tables import LayerStore

# File name patterns of the three yearly extracts.
SAMPLE_FILES = "DIS_PLV_*.txt"
RESULT_FILES = "DIS_RESULT_*.txt"
STATION_FILES = "DIS_COM_UDI_*.txt"


def extract_feeds(spark: SparkSession, raw_dir: str, sep: str = ",") -> dict[str, DataFrame]:
    """Scan the yearly extracts of ``raw_dir`` as text, bound by column name, with lineage.

    Sample files may hold quoted multi-line conclusions, so they are read
    with multi-line parsing (one task per file); the result and station
    files are split normally.
    """
    root = raw_dir.rstrip("/")
    return {
        "samples": csv_glob_scan(spark, f"{root}/{SAMPLE_FILES}", sep=sep, multiline=True),
        "results": csv_glob_scan(spark, f"{root}/{RESULT_FILES}", sep=sep),
        "stations": csv_glob_scan(spark, f"{root}/{STATION_FILES}", sep=sep),
    }

STAGES = (
    "bronze_samples", "bronze_results", "bronze_stations",
    "silver_samples", "silver_results", "silver_stations",
    "quality_gate",
    "dim_stations", "dim_parameters", "dim_time", "fact_analyses",
)


def run_file_chain(
    spark: SparkSession,
    feeds: dict[str, DataFrame] | None,
    store: LayerStore,
    skip: Iterable[str] = (),
) -> DataFrame:
    """Run the stages not in ``skip`` and return the fact table as written.

    ``feeds`` maps ``samples``, ``results`` and ``stations`` to the raw feeds
    (needed only when a bronze stage runs).
    """
    skipped = set(skip)
    unknown = skipped - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")

    def stage(name: str, layer: str, table: str, build, partition_by=None) -> DataFrame:
        if name in skipped:
            kept = store.read(layer, table)
            # A partition column read without its schema would come back as a number.
            return kept.withColumns({c: F.col(c).cast("string") for c in partition_by or ()})
        return store.write(build(), layer, table, partition_by=partition_by)

    b_samples = stage("bronze_samples", "bronze", "samples", lambda: fs.bronze_samples(fs.require_feed(feeds["samples"], fs.SAMPLES)), ["annee_fichier"])
    b_results = stage("bronze_results", "bronze", "results", lambda: fs.bronze_results(fs.require_feed(feeds["results"], fs.RESULTS)), ["annee_fichier"])
    b_stations = stage("bronze_stations", "bronze", "stations", lambda: fs.bronze_stations(fs.require_feed(feeds["stations"], fs.STATIONS)), ["annee_fichier"])
    s_samples = stage("silver_samples", "silver", "samples", lambda: fs.silver_samples(b_samples))
    s_results = stage("silver_results", "silver", "results", lambda: fs.silver_results(b_results))
    s_stations = stage("silver_stations", "silver", "stations", lambda: fs.silver_stations(b_stations))
    if "quality_gate" not in skipped:
        # Results are kept per file year for later extracts. The report is written
        # first, so a failing gate still leaves it behind.
        counts = quality_by_year({"samples": s_samples, "results": s_results, "stations": s_stations})
        enforce(store.write(report_by_year(store.write(counts, "quality", "by_year")), "quality", "silver_report"))
    d_stations = stage("dim_stations", "gold", "dim_stations", lambda: fs.dim_stations(s_stations))
    d_params = stage("dim_parameters", "gold", "dim_parametres", lambda: fs.dim_parameters(s_results))
    d_time = stage("dim_time", "gold", "dim_temps", lambda: fs.dim_time(s_samples))
    return stage(
        "fact_analyses", "gold", "fact_analyses",
        lambda: fs.fact_analyses(s_samples, s_results, d_time, d_stations),
    )
