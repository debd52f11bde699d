"""Incremental table maintenance: station history and silver result upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.operators.dedup import dedup_by_key
from aqualake.operators.ids import lasting_ids, surrogate_key
from aqualake.plans import file_star as fs
from aqualake.session import checkpoint_dir
from aqualake.sources.tables import LayerStore

STATION_VERSION_KEY = ("code_commune", "code_reseau", "debut_alim")


def station_version_years(bronze_stations: DataFrame) -> DataFrame:
    """Distinct (commune, network, supply start, file year) of cleaned station rows.

    Rows without a four-digit file year are ignored.
    """
    cleaned = fs.clean_stations(bronze_stations).where(
        F.col("code_commune").isNotNull() & F.col("code_reseau").isNotNull()
    )
    return (
        cleaned.where(F.col("annee_fichier").rlike("^[0-9]{4}$"))
        .select(*STATION_VERSION_KEY, F.col("annee_fichier").cast("int").alias("annee"))
        .distinct()
    )


def merge_station_extracts(store: LayerStore, bronze_stations: DataFrame) -> DataFrame:
    """Merge yearly extracts into the stored history and return the history.

    The store keeps the versions seen in each file year, one partition a year.
    An extract replaces its own year only: earlier files are not read again, and
    merging the files one at a time, in any order or twice, gives the same table.
    """
    seen = store.write_partitions(station_version_years(bronze_stations), "silver", "station_version_years", ["annee"])
    known = [latest_file_year(bronze_stations), seen.agg(F.max("annee")).first()[0]]
    latest = max((year for year in known if year is not None), default=None)
    return store.write(station_history(seen, latest), "silver", "stations_history")


def latest_file_year(bronze_stations: DataFrame) -> int | None:
    """The largest four-digit file year of the whole feed (one number)."""
    years = bronze_stations.where(F.col("annee_fichier").rlike("^[0-9]{4}$"))
    return years.agg(F.max(F.col("annee_fichier").cast("int"))).first()[0]


def station_history(version_years: DataFrame, latest: int | None = None) -> DataFrame:
    """One row per version: first and last year seen, distinct years, and whether
    it is still listed in the latest file year of the feed (``latest``, by
    default the latest year among the versions)."""
    per_version = version_years.groupBy(*STATION_VERSION_KEY).agg(
        F.min("annee").alias("premiere_annee"),
        F.max("annee").alias("derniere_annee"),
        F.count(F.lit(1)).alias("nb_annees"),
    )
    # The latest file year is one number: compute it once and inline it.
    if latest is None:
        latest = version_years.agg(F.max("annee")).first()[0]
    return per_version.select(
        *STATION_VERSION_KEY,
        "premiere_annee",
        "derniere_annee",
        F.col("nb_annees").cast("long"),
        (F.col("derniere_annee") == F.lit(latest)).alias("actif"),
    )


RESULT_KEY = ("id_prelevement", "code_parametre", "reference_analyse")
RESULT_ID_SCHEMA = "parametres_id bigint, " + ", ".join(f"{k} string" for k in RESULT_KEY)


def clean_result_batch(bronze_results: DataFrame) -> DataFrame:
    """A batch cleaned, filtered and deduplicated by the silver result rules, without ids."""
    out = fs.clean_results(bronze_results)
    out = out.dropna(subset=list(fs.RESULTS.required))
    out = out.select(*fs._output_order(out, fs.RESULTS))
    return dedup_by_key(out, RESULT_KEY)


def upsert_results(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a cleaned batch into a silver result table by key, keeping existing ids.

    Matching keys take the batch's values and keep their id; new keys get ids
    after the current maximum, in ascending key order; rows absent from the
    batch are unchanged. One full outer join on the key does the matching; its
    result is checkpointed, as old and new keys are then read separately.
    Applying the same batch twice gives the same table.
    """
    checkpoint_dir(existing.sparkSession)
    value_cols = [c for c in existing.columns if c not in RESULT_KEY and c != "parametres_id"]
    b = batch.select(*RESULT_KEY, *[F.col(c).alias(f"_b_{c}") for c in value_cols]).withColumn("_in_batch", F.lit(True))
    merged = existing.join(b, list(RESULT_KEY), "full_outer")
    merged = merged.select(
        "parametres_id",
        *RESULT_KEY,
        *[F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in value_cols],
    ).checkpoint()
    kept = merged.where(F.col("parametres_id").isNotNull())
    new = merged.where(F.col("parametres_id").isNull()).drop("parametres_id")
    # The current maximum id is one number: compute it once and inline it.
    top = existing.agg(F.max("parametres_id")).first()[0] or 0
    numbered = surrogate_key(new, "_rank", list(RESULT_KEY)).withColumn(
        "parametres_id", (F.lit(top) + F.col("_rank")).cast("long")
    )
    return kept.unionByName(numbered.drop("_rank")).select(*existing.columns)


def update_results(store: LayerStore, bronze_results: DataFrame) -> DataFrame:
    """Upsert a batch of bronze results into the stored silver result table itself."""
    batch = clean_result_batch(bronze_results)
    return store.update("silver", "results", lambda existing: upsert_results(existing, batch))


def rebuild_results(store: LayerStore, bronze_results: DataFrame) -> DataFrame:
    """Rebuild the silver result table from the extracts given, without renumbering any measurement.

    ``silver/result_ids`` keeps the id of every measurement ever seen, vanished
    ones included; a build only adds to it. Returns the table with
    ``deja_connu``: whether an earlier build had numbered the measurement.
    """
    rows = fs.result_rows(bronze_results)
    if store.exists("silver", "result_ids"):
        known = store.read("silver", "result_ids")
    else:
        known = store.spark.createDataFrame([], RESULT_ID_SCHEMA)
    seen = known.select(*RESULT_KEY, F.lit(True).alias("_seen"))
    numbered = lasting_ids(rows, known, "parametres_id", fs.RESULTS.id_order)
    marked = numbered.join(seen, list(RESULT_KEY), "left").withColumn("deja_connu", F.coalesce("_seen", F.lit(False))).drop("_seen").checkpoint()
    marked.where("not deja_connu").select("parametres_id", *RESULT_KEY).write.mode("append").parquet(store.path("silver", "result_ids"))
    return store.write(marked, "silver", "results")
