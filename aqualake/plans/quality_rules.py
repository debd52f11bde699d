"""The silver quality gate: eighteen rules over the three silver tables.

The results can be kept per file year. Those of new rows are then added to them
and those of replaced rows taken off, so earlier data is not checked again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.operators.columns import union_by_name
from aqualake.operators.quality import Rule, evaluate_rules, in_set, not_null, observe_by, row_count

# Compliance flag values allowed in silver samples.
BACTERIO_FLAGS = ("C", "N", "S")
CHEMICAL_FLAGS = ("C", "N", "S", "D")

SAMPLE_RULES: tuple[Rule, ...] = (
    row_count(1),
    not_null("id_prelevement"),
    not_null("code_commune"),
    not_null("code_reseau"),
    not_null("date_prelevement"),
    in_set("conformite_bacterio", BACTERIO_FLAGS),
    in_set("conformite_chimique", CHEMICAL_FLAGS),
)
RESULT_RULES: tuple[Rule, ...] = (
    row_count(1),
    not_null("id_prelevement"),
    not_null("code_parametre"),
    not_null("code_parametresiseeaux"),
    not_null("libelle_parametre_maj"),
    not_null("libelle_parametre_min"),
)
STATION_RULES: tuple[Rule, ...] = (
    row_count(1),
    not_null("stations_id"),
    not_null("code_commune"),
    not_null("nom_commune"),
    not_null("code_reseau"),
)
SILVER_RULES: dict[str, tuple[Rule, ...]] = {"samples": SAMPLE_RULES, "results": RESULT_RULES, "stations": STATION_RULES}


def silver_quality_report(samples: DataFrame, results: DataFrame, stations: DataFrame) -> DataFrame:
    """One report row per rule (18), each table scanned once."""
    return union_by_name(
        [
            evaluate_rules(samples, "samples", SAMPLE_RULES),
            evaluate_rules(results, "results", RESULT_RULES),
            evaluate_rules(stations, "stations", STATION_RULES),
        ]
    )


def quality_by_year(silver: Mapping[str, DataFrame]) -> DataFrame:
    """What each rule observes in the rows of each file year: a row per rule and year found in its table."""
    return union_by_name([observe_by(silver[name], name, rules, "annee_fichier") for name, rules in SILVER_RULES.items()])


def merge_quality(stored: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Results per file year after rows were added and removed; a year without rows left is dropped."""
    change = stored.unionByName(added).unionByName(removed.withColumn("observed", -F.col("observed")))
    rule = ["table_name", "check_name", "column_name", "annee_fichier"]
    # A handful of rows per file year.
    rows = F.max(F.when(F.col("check_name") == "row_count", F.col("observed"))).over(Window.partitionBy("table_name", "annee_fichier"))
    return change.groupBy(*rule).agg(F.sum("observed").alias("observed")).withColumn("_rows", rows).where("_rows > 0").drop("_rows")


def report_by_year(counts: DataFrame) -> DataFrame:
    """One report row per rule, with its results per file year in ``par_annee`` (rows without a year first)."""
    rules = [(name, r.kind, r.column, r.min_rows, r.severity) for name, rules in SILVER_RULES.items() for r in rules]
    every = counts.sparkSession.createDataFrame(rules, "table_name string, check_name string, column_name string, _min int, severity string")
    year = F.struct("annee_fichier", "observed")
    found = every.select("*", F.lit(None).cast("string").alias("annee_fichier"), F.lit(None).cast("long").alias("observed")).unionByName(
        counts, allowMissingColumns=True
    )
    total = F.col("observed")
    return (
        found.groupBy("table_name", "check_name", "column_name")
        .agg(
            F.coalesce(F.sum("observed"), F.lit(0)).cast("long").alias("observed"),
            F.max("severity").alias("severity"),
            F.max("_min").alias("_min"),
            F.sort_array(F.collect_list(F.when(F.col("observed").isNotNull(), year))).alias("par_annee"),
        )
        .withColumn("passed", F.when(F.col("check_name") == "row_count", total >= F.col("_min")).otherwise(total == 0))
        .select("table_name", "check_name", "column_name", "observed", "severity", "passed", "par_annee")
    )
