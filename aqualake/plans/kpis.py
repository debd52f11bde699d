"""The three compliance KPIs over the file star schema.

They count fact rows (measurements, not samples), test the bacteriological
flag, and group communes by name, so namesakes merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.operators.aggregates import conditional_rate, top_k

# The KPI "measurements per year and commune name" as SQL text over the
# views fact_analyses, dim_stations and dim_temps.
ANALYSES_BY_YEAR_COMMUNE_SQL = """
WITH par_jour AS (
  SELECT date_id, stations_id, count(*) AS mesures FROM fact_analyses GROUP BY date_id, stations_id
)
SELECT annee, nom_commune, sum(mesures) AS nb_analyses
FROM par_jour JOIN dim_temps USING (date_id) JOIN dim_stations USING (stations_id)
GROUP BY annee, nom_commune
ORDER BY annee, nb_analyses DESC, nom_commune NULLS LAST
"""


def analyses_by_year_commune(fact: DataFrame, stations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Measurements per (year, commune name); rows without station or day drop out."""
    joined = fact.join(stations.select("stations_id", "nom_commune"), "stations_id")
    if "annee" not in joined.columns:
        joined = joined.join(calendar.select("date_id", "annee"), "date_id")
    return (
        joined.groupBy("annee", "nom_commune")
        .agg(F.count(F.lit(1)).alias("nb_analyses"))
        .orderBy(F.col("annee").asc(), F.col("nb_analyses").desc(), F.col("nom_commune").asc_nulls_last())
    )


def compliance_by_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year: measurements, those whose bacteriological flag is ``C``, and the rate."""
    joined = fact if "annee" in fact.columns else fact.join(calendar.select("date_id", "annee"), "date_id")
    return conditional_rate(
        joined, ["annee"], F.col("conformite_bacterio") == "C", "total_analyses", "conformes", "taux_conformite"
    ).orderBy("annee")


def top_noncompliant_communes(fact: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commune names with most measurements flagged ``N`` (ties by name)."""
    nc = fact.where(F.col("conformite_bacterio") == "N").join(stations.select("stations_id", "nom_commune"), "stations_id")
    counts = nc.groupBy("nom_commune").agg(F.count(F.lit(1)).alias("nb_non_conformes"))
    return top_k(counts, "nb_non_conformes", k, [F.col("nom_commune").asc_nulls_last()])
