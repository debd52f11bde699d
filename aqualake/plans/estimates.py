"""Cheap approximate statistics, for dashboards over very large result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.numbers import parse_decimal
from aqualake.functions.text import clean_text, upper_code
from aqualake.operators.graph import bipartite_components

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_samples_by_department(raw_results: DataFrame) -> DataFrame:
    """Estimated distinct cleaned sample ids per cleaned department (HyperLogLog++ sketches)."""
    cleaned = raw_results.select(
        upper_code(clean_text("cddept")).alias("code_departement"),
        upper_code(clean_text("referenceprel")).alias("_id"),
    ).where(F.col("_id").isNotNull())
    return cleaned.groupBy("code_departement").agg(
        F.approx_count_distinct("_id", DISTINCT_RSD).cast("long").alias("nb_prelevements_estime")
    )


def approx_value_quantiles_by_parameter(results: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of parsed values per parameter.

    Mergeable quantile sketches are built per partition and combined, so a
    parameter holding a large share of the rows needs no single-task sort.
    """
    values = results.select("code_parametre", parse_decimal("valeur_traduite").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("code_parametre").agg(F.count(F.lit(1)).alias("nb_valeurs"), q.alias("_q")).select(
        "code_parametre",
        F.col("nb_valeurs").cast("long"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def supply_zone_components(stations: DataFrame) -> DataFrame:
    """Communes linked directly or through shared networks form one supply zone.

    ``zone_id`` is the smallest commune code of the zone; the zone's distinct
    communes and networks are counted.
    """
    edges = stations.select("code_commune", "code_reseau").where(
        F.col("code_commune").isNotNull() & F.col("code_reseau").isNotNull()
    )
    zones = bipartite_components(edges, "code_commune", "code_reseau").withColumnRenamed("component", "zone_id")
    sizes = (
        edges.join(zones, "code_commune")
        .groupBy("zone_id")
        .agg(F.count_distinct("code_commune").alias("nb_communes"), F.count_distinct("code_reseau").alias("nb_reseaux"))
    )
    return zones.join(sizes, "zone_id").select(
        "code_commune", "zone_id", F.col("nb_communes").cast("long"), F.col("nb_reseaux").cast("long")
    )
