"""Job entry points for storage formats, ids and table maintenance, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.functions.text import clean_text, titlecase_letter_runs
from aqualake.jobs.common import file_star, store_for
from aqualake.operators.ids import surrogate_key
from aqualake.plans import file_star as fs
from aqualake.plans import history, kpis
from aqualake.session import read_feed
from aqualake.sources.files import read_delimited, write_delimited
from aqualake.sources.tables import sql_over_views


def semicolon_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sample feed as semicolon-separated text with a header and read it back as text."""
    samples = read_feed(spark, data_dir, "plv_samples")
    path = store_for(spark, data_dir, "semicolon_csv_export").path("export", "plv_samples_csv")
    # The export folder belongs to this job's layer store and is replaced on each run.
    write_delimited(samples, path, sep=";", mode="overwrite")
    return read_delimited(spark, path, sep=";", schema=samples.schema)


def sequential_ids_input_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number sample lines 1..n in stored order (file, then row index inside the file).

    The row index comes from the Parquet reader's metadata, so the ids do not
    depend on how files are split into tasks.
    """
    samples = read_feed(spark, data_dir, "plv_samples")
    cols = samples.columns
    located = samples.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return surrogate_key(located, "line_id", ["_file", "_row"]).select("line_id", *cols)


def titlecase_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw commune and network names with their title-cased form."""
    links = read_feed(spark, data_dir, "udi_links")
    frames = [
        links.select(F.lit(kind).alias("kind"), F.col(kind).alias("raw_name")).where(F.col(kind).isNotNull()).distinct()
        for kind in ("nomcommune", "nomreseau")
    ]
    names = frames[0].unionByName(frames[1])
    return names.withColumn("name_clean", titlecase_letter_runs(clean_text("raw_name")))


def stations_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of commune-network supply versions with first and last year seen.

    The folder's yearly extracts are merged into the stored history; years that
    an earlier run merged stay, whether or not the folder still holds them.
    """
    bronze = fs.bronze_stations(read_feed(spark, data_dir, "udi_links"))
    return history.merge_station_extracts(store_for(spark, data_dir, "stations_history_merge"), bronze)


def kpi_sql_over_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold star as Parquet and as semicolon text; run the KPI SQL over the text form.

    Views are declared with the gold schemas, so no type is guessed.
    """
    star = file_star(spark, data_dir)
    store = store_for(spark, data_dir, "kpi_sql_over_star")
    dims = {"dim_stations": star.dim_stations, "dim_parametres": star.dim_parameters, "dim_temps": star.dim_time}
    tables = {name: store.write(df, "gold_sql", name) for name, df in dims.items()}
    # The fact takes the stored dimensions, so measurements are cleaned and numbered once.
    fact = fs.fact_analyses(star.silver_samples, tables["dim_parametres"], tables["dim_temps"], tables["dim_stations"])
    tables["fact_analyses"] = store.write(fact, "gold_sql", "fact_analyses")
    views = {}
    for name, written in tables.items():
        path = store.path("gold_csv", name)
        write_delimited(written, path, sep=";", mode="overwrite")
        views[name] = read_delimited(spark, path, sep=";", schema=written.schema)
    return sql_over_views(spark, views, kpis.ANALYSES_BY_YEAR_COMMUNE_SQL)


def kpi_sql_over_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same KPI SQL over the Parquet form of the gold star built from the feeds on every run."""
    star = file_star(spark, data_dir)
    store = store_for(spark, data_dir, "kpi_sql_over_parquet")
    tables = {"fact_analyses": star.fact, "dim_stations": star.dim_stations, "dim_temps": star.dim_time}
    views = {name: store.write(df, "gold_parquet", name) for name, df in tables.items()}
    return sql_over_views(spark, views, kpis.ANALYSES_BY_YEAR_COMMUNE_SQL)
