"""Longest runs of consecutive non-compliant samples per network.

One network may hold a large share of the samples, so a window per network
would put it in a single task. Instead all evaluated samples are numbered in
(network, date, sample) order over the whole cluster, and then the
non-compliant ones among them. Within a run both numbers rise together, so
their difference names the run, and plain grouping does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.operators.ids import surrogate_key


def network_compliance_streaks(samples: DataFrame) -> DataFrame:
    """Per network: evaluated samples, longest run of ``N`` samples (first such run on
    ties, with its first and last sample dates) and the run still open at the end.

    Evaluated samples are those flagged ``C`` or ``N``, ordered by date then id;
    a sample listed twice on one network counts once (non-compliant if any row is).
    """
    evaluated = (
        samples.where(F.col("conformite_bacterio").isin("C", "N"))
        .groupBy("code_reseau", "date_prelevement", "id_prelevement")
        .agg(F.max(F.col("conformite_bacterio") == "N").alias("non_compliant"))
    )
    numbered = surrogate_key(evaluated, "place", ["code_reseau", "date_prelevement", "id_prelevement"])
    failed = surrogate_key(numbered.where("non_compliant"), "failed_place", ["place"])
    runs = failed.groupBy("code_reseau", F.col("place") - F.col("failed_place")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.min("date_prelevement").alias("start"),
        F.max("date_prelevement").alias("end"),
    )
    per_network = runs.groupBy(F.col("code_reseau").alias("_network")).agg(
        F.max(F.struct("length", -F.col("first_place"), "start", "end")).alias("longest"),
        F.max(F.struct("last_place", "length")).alias("latest"),
    )
    totals = numbered.groupBy("code_reseau").agg(F.count(F.lit(1)).alias("nb_prelevements"), F.max("place").alias("end_place"))
    still_open = F.when(F.col("latest.last_place") == F.col("end_place"), F.col("latest.length"))
    return totals.join(per_network, F.col("code_reseau").eqNullSafe(F.col("_network")), "left").select(
        "code_reseau",
        "nb_prelevements",
        F.coalesce("longest.length", F.lit(0)).cast("long").alias("plus_longue_serie"),
        F.col("longest.start").alias("debut_serie"),
        F.col("longest.end").alias("fin_serie"),
        F.coalesce(still_open, F.lit(0)).cast("long").alias("serie_en_cours"),
    )
