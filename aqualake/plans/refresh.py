"""Bring an existing file star up to date with new yearly extracts.

Earlier extracts are not read again. The new lines are merged into the stored
silver tables, where the survivor among copies of a key is the smallest row, so
merging gives the survivor of all lines together. Only samples that something
new touches get new fact rows: another survivor of the sample or of one of its
results, or a new version of its commune-network link.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.operators.dedup import merge_by_key
from aqualake.operators.ids import continue_ids
from aqualake.operators.quality import enforce
from aqualake.plans import file_star as fs
from aqualake.plans.quality_rules import SILVER_RULES, merge_quality, quality_by_year, report_by_year
from aqualake.session import checkpoint_dir
from aqualake.sources.tables import LayerStore


def merge_silver(feeds: Mapping[str, DataFrame], star: LayerStore, into: LayerStore) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Merge the extracts of ``feeds`` into the silver tables of ``star``, written to ``into``.

    Bronze keeps one partition per file year in ``star``; an extract replaces
    its own. Returns the new tables and, of each, the rows that are new or have
    taken the place of another row with their key.
    """
    checkpoint_dir(star.spark)
    bronze = {
        "samples": fs.bronze_samples(fs.require_feed(feeds["samples"], fs.SAMPLES)),
        "results": fs.bronze_results(fs.require_feed(feeds["results"], fs.RESULTS)),
        "stations": fs.bronze_stations(fs.require_feed(feeds["stations"], fs.STATIONS)),
    }
    for name, df in bronze.items():
        star.write_partitions(df, "bronze", name, ["annee_fichier"])
    samples = merge_by_key(star.read("silver", "samples"), fs.silver_samples(bronze["samples"]), fs.SAMPLES.key).checkpoint()
    results = merge_by_key(star.read("silver", "results"), fs.result_rows(bronze["results"]), fs.RESULTS.key, fs.RESULTS.id_col)
    versions = fs.silver_stations(bronze["stations"]).drop(fs.STATIONS.id_col)
    stations = merge_by_key(star.read("silver", "stations"), versions, fs.STATIONS.key, fs.STATIONS.id_col)
    merged = {
        "samples": samples,
        "results": continue_ids(results, fs.RESULTS.id_col, fs.RESULTS.id_order),
        "stations": continue_ids(stations, fs.STATIONS.id_col, fs.STATIONS.id_order),
    }
    tables = {name: into.write(df.drop("changed"), "silver", name) for name, df in merged.items()}
    return tables, {name: df.where("changed").drop("changed") for name, df in merged.items()}


def refresh_file_star(feeds: Mapping[str, DataFrame], star: LayerStore, into: LayerStore) -> DataFrame:
    """Merge the extracts of ``feeds`` (``samples``, ``results``, ``stations``) into ``star`` and return the new fact.

    The new silver and gold tables go to ``into``, another folder, so the old
    star stays whole until the new one is done. Measurements, station versions
    and days keep their ids. Adding the same extracts twice changes nothing.
    The quality gate runs before gold, on the rows that changed, and stops the
    refresh.
    """
    silver, changed = merge_silver(feeds, star, into)
    enforce(update_quality(changed, star, into))
    samples, results, stations = silver["samples"], silver["results"], silver["stations"]

    into.write(fs.dim_stations(stations), "gold", "dim_stations")
    into.write(fs.dim_parameters(results), "gold", "dim_parametres")
    known = star.read("gold", "dim_temps").select("date", "date_id")
    days = fs.dim_time(samples).drop("date_id").join(known, "date", "left")
    calendar = into.write(continue_ids(days, "date_id", ["date"]), "gold", "dim_temps")

    links = changed["stations"].select("code_commune", "code_reseau").distinct()
    supplied = samples.join(links, ["code_commune", "code_reseau"], "left_semi")
    ids = [df.select(F.col("id_prelevement").alias("code_prelevement")) for df in (changed["samples"], changed["results"], supplied)]
    touched = ids[0].union(ids[1]).union(ids[2]).distinct().checkpoint()
    of_touched = lambda df: df.join(touched, F.col("id_prelevement") == F.col("code_prelevement"), "left_semi")
    renewed = fs.fact_analyses(of_touched(samples), of_touched(results), calendar, stations)
    kept = star.read("gold", "fact_analyses").join(touched, "code_prelevement", "left_anti")
    return into.write(kept.select(*fs.FACT_COLUMNS).unionByName(renewed), "gold", "fact_analyses")


def refresh_quality_gate(feeds: Mapping[str, DataFrame], star: LayerStore, into: LayerStore) -> DataFrame:
    """Merge the extracts of ``feeds`` into the silver tables alone, and return the report of the gate per file year."""
    _, changed = merge_silver(feeds, star, into)
    report = update_quality(changed, star, into)
    enforce(report)
    return report


def update_quality(changed: Mapping[str, DataFrame], star: LayerStore, into: LayerStore) -> DataFrame:
    """Carry the results per file year of ``star`` on to ``into`` and return the gate's report.

    Only ``changed`` silver rows and those they replace are checked. A star
    without such results is counted whole, once.
    """
    before = {name: star.read("silver", name) for name in SILVER_RULES}
    if star.exists("quality", "by_year"):
        counts = star.read("quality", "by_year")
    else:
        counts = star.write(quality_by_year(before), "quality", "by_year")
    replaced = {}
    for name, spec in (("samples", fs.SAMPLES), ("results", fs.RESULTS), ("stations", fs.STATIONS)):
        keys = changed[name].select(*[F.col(c).alias(f"_{c}") for c in spec.key])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in spec.key]
        replaced[name] = before[name].join(keys, same, "left_semi")
    counts = into.write(merge_quality(counts, quality_by_year(changed), quality_by_year(replaced)), "quality", "by_year")
    return into.write(report_by_year(counts), "quality", "silver_report")


def described_fact(star: LayerStore) -> DataFrame:
    """The fact with what its ids stand for: measurement, day and the start of the matched station version."""
    fact = star.read("gold", "fact_analyses")
    measurement = star.read("gold", "dim_parametres").select("parametres_id", "code_parametre", "reference_analyse")
    version = star.read("gold", "dim_stations").select("stations_id", "debut_alim")
    day = F.broadcast(star.read("gold", "dim_temps").select("date_id", "date"))  # bounded by the calendar
    found = fact.join(measurement, "parametres_id", "left").join(version, "stations_id", "left").join(day, "date_id")
    return found.select(
        "code_prelevement", "code_parametre", "reference_analyse", "date", "code_commune", "code_reseau", "resultat_numerique",
        "statut_conformite", "conformite_bacterio", F.col("stations_id").isNotNull().alias("station_trouvee"), "debut_alim",
    )
