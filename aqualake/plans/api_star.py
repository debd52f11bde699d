"""The API chain: landed API records -> silver -> gold star schema.

Parameter definitions are numbered on their raw values and results are
matched to them on those raw values (null matching null) before any tidying,
so tidying can never break the lookup. Calendars are at day grain, so the
day lookup never multiplies fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.dates import calendar_parts, parse_day, parse_iso_date_time, utc_day
from aqualake.functions.nested import first_network_code
from aqualake.functions.numbers import parse_decimal, parse_integer, percent_half_up
from aqualake.functions.status import COMPLIANT, NON_COMPLIANT, NOT_EVALUATED, compliance_status
from aqualake.functions.text import capitalize_words, clean_text, comma_to_dot, trim_spaces
from aqualake.operators.aggregates import count_if
from aqualake.operators.columns import clean_text_columns, drop_columns, drop_missing_required
from aqualake.operators.dedup import dedup_by_key
from aqualake.operators.ids import bounded_surrogate_key
from aqualake.operators.joins import null_safe_lookup, orphan_count
from aqualake.sources.api import RESULT_FIELDS

# The nine fields that define a parameter, in key order.
PARAMETER_FIELDS = (
    "code_parametre", "code_parametre_se", "code_parametre_cas", "libelle_parametre",
    "libelle_parametre_maj", "libelle_parametre_web", "code_type_parametre",
    "limite_qualite_parametre", "reference_qualite_parametre",
)
STATUS_FLAGS = (
    "conformite_limites_bact_prelevement", "conformite_limites_pc_prelevement",
    "conformite_references_bact_prelevement", "conformite_references_pc_prelevement",
)
API_STATION_TEXT = ("code_commune", "nom_commune", "nom_quartier", "code_reseau", "nom_reseau")


def bronze_parameters(results: DataFrame) -> DataFrame:
    """Distinct nine-field parameter definitions, compared exactly as stored."""
    return results.select(*PARAMETER_FIELDS).distinct().withColumns(
        {"source_api": F.lit("resultats_dis"), "ingestion_timestamp": F.current_timestamp()}
    )


def numbered_parameters(bronze: DataFrame) -> DataFrame:
    """Definitions numbered 1..n in ascending order of the nine raw fields, nulls first.

    Distinct definitions follow the parameter catalogue, not the results, so
    the numbering is a single ordered window.
    """
    return bounded_surrogate_key(bronze, "parametres_id", list(PARAMETER_FIELDS))


def tidy_parameters(numbered: DataFrame) -> DataFrame:
    """Tidy codes, labels and limits after numbering; no second deduplication."""
    return numbered.withColumns(
        {
            "code_parametre": trim_spaces("code_parametre"),
            "code_parametre_se": trim_spaces("code_parametre_se"),
            "code_parametre_cas": trim_spaces("code_parametre_cas"),
            "libelle_parametre_web": trim_spaces("libelle_parametre_web"),
            "code_type_parametre": trim_spaces("code_type_parametre"),
            "libelle_parametre": capitalize_words(trim_spaces("libelle_parametre")),
            "libelle_parametre_maj": F.upper(trim_spaces("libelle_parametre_maj")),
            "limite_qualite_parametre": comma_to_dot("limite_qualite_parametre"),
            "reference_qualite_parametre": comma_to_dot("reference_qualite_parametre"),
        }
    ).select("parametres_id", *PARAMETER_FIELDS, "source_api", "ingestion_timestamp")


def silver_parameters(bronze: DataFrame) -> DataFrame:
    return tidy_parameters(numbered_parameters(bronze))


def silver_stations(communes: DataFrame) -> DataFrame:
    """Clean, type, deduplicate and number commune-network records per year."""
    out = communes.withColumns({c: clean_text(c) for c in API_STATION_TEXT})
    out = out.withColumns({"annee": parse_integer("annee"), "debut_alim": parse_day(F.col("debut_alim"))})
    out = drop_missing_required(out, ["code_commune", "code_reseau"])
    cols = ["code_commune", "nom_commune", "nom_quartier", "code_reseau", "nom_reseau", "annee", "debut_alim",
            "source_api", "page_api", "ingestion_timestamp"]
    out = dedup_by_key(out.select(*cols), ["code_commune", "code_reseau", "annee"])
    # Commune-network records per year: bounded by the communes.
    return bounded_surrogate_key(out, "stations_id", ["code_commune", "code_reseau", "annee"])


SILVER_RESULT_COLUMNS = (
    "code_departement", "nom_departement", "code_prelevement", "code_lieu_analyse", "resultat_alphanumerique",
    "resultat_numerique", "libelle_unite", "code_unite", "code_commune", "nom_commune", "nom_uge",
    "nom_distributeur", "nom_moa", "reseaux", "date_prelevement", "conclusion_conformite_prelevement",
    *STATUS_FLAGS, "reference_analyse", "code_installation_amont", "nom_installation_amont", "code_reseau",
    "parametres_id", "source_api", "page_api", "ingestion_timestamp", "periode_debut", "periode_fin",
)


def silver_results(results: DataFrame, numbered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Results with their parameter id and first network; clean text, typed time and value.

    The parameter lookup is on the raw nine fields (null-safe). Rows missing
    the sample, the analysis reference, the time or the parameter id are
    dropped; repeated rows stay. ``keep`` names further columns to carry along.
    """
    out = null_safe_lookup(results, numbered, PARAMETER_FIELDS, "parametres_id")
    out = out.withColumn("code_reseau", first_network_code(F.trim(F.col("reseaux"))))
    out = clean_text_columns(out)
    out = out.withColumns(
        {
            "date_prelevement": parse_iso_date_time("date_prelevement"),
            "periode_debut": parse_iso_date_time("periode_debut"),
            "periode_fin": parse_iso_date_time("periode_fin"),
            "resultat_numerique": parse_decimal("resultat_numerique"),
            "resultat_alphanumerique": comma_to_dot("resultat_alphanumerique"),
        }
    )
    out = drop_missing_required(out, ["code_prelevement", "reference_analyse", "date_prelevement", "parametres_id"])
    return out.select(*SILVER_RESULT_COLUMNS, *keep)


def orphan_parameter_keys(results: DataFrame, numbered: DataFrame) -> DataFrame:
    """Results whose raw nine-field definition has no id (null-safe)."""
    return orphan_count(results, numbered, PARAMETER_FIELDS)


def dim_parameters(silver: DataFrame) -> DataFrame:
    return drop_columns(silver, ["source_api", "ingestion_timestamp"])


def dim_stations(silver: DataFrame) -> DataFrame:
    return drop_columns(silver, ["source_api", "page_api", "ingestion_timestamp"])


def dim_time(silver: DataFrame) -> DataFrame:
    """Calendar at day grain of the API sample times."""
    days = silver.where(F.col("date_prelevement").isNotNull()).select(utc_day("date_prelevement").alias("date")).distinct()
    days = days.withColumns(calendar_parts("date"))
    return bounded_surrogate_key(days, "date_id", ["date"]).select("date_id", "date", "annee", "mois", "jour", "trimestre")


def fact_analyses(silver: DataFrame, calendar: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per silver result: four-flag status and day id (calendar broadcast: bounded by days)."""
    cal = F.broadcast(calendar.select(F.col("date").alias("_day"), "date_id"))
    return (
        silver.withColumns({"_day": utc_day("date_prelevement"), "statut_conformite": compliance_status(*STATUS_FLAGS)})
        .join(cal, "_day", "left")
        .select("code_prelevement", "code_commune", "code_reseau", "parametres_id", "resultat_numerique",
                "statut_conformite", "date_id", *keep)
    )


def compliance_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly measurement counts per status and the compliance rate."""
    status = F.col("statut_conformite")
    return (
        fact.join(calendar.select("date_id", "annee", "mois"), "date_id")
        .groupBy("annee", "mois")
        .agg(
            F.count(F.lit(1)).alias("nb_mesures"),
            count_if(status == COMPLIANT).alias("nb_conformes"),
            count_if(status == NON_COMPLIANT).alias("nb_non_conformes"),
            count_if(status == NOT_EVALUATED).alias("nb_non_evalues"),
        )
        .withColumn("taux_conformite", percent_half_up("nb_conformes", "nb_mesures"))
    )


AUDIT_FIELDS = ("source_api", "page_api", "ingestion_timestamp", "periode_debut", "periode_fin")
# Record fields shown first in the deduplicated output; the other record fields follow the audit columns.
DEDUP_LEADING_FIELDS = (
    "code_prelevement", "code_parametre", "reference_analyse", "date_prelevement", "resultat_numerique",
    "code_commune", "reseaux", "conformite_limites_bact_prelevement",
)


def dedup_loaded_results(results: DataFrame) -> DataFrame:
    """One row per distinct 32-field record, audit taken from its earliest load.

    Earliest means smallest load time, then page, then window start. Copies
    are combined map-side, so a page loaded many times stays cheap.
    """
    earliest = F.min(F.struct("ingestion_timestamp", "page_api", "periode_debut", "source_api", "periode_fin"))
    grouped = results.groupBy(*RESULT_FIELDS).agg(earliest.alias("_e"), F.count(F.lit(1)).alias("nb_chargements"))
    rest = [f for f in RESULT_FIELDS if f not in DEDUP_LEADING_FIELDS]
    return grouped.select(
        *DEDUP_LEADING_FIELDS, *[F.col(f"_e.{c}").alias(c) for c in AUDIT_FIELDS], "nb_chargements", *rest
    )


def sample_reconciliation(file_samples: DataFrame, api_results: DataFrame, year: int = 2024) -> DataFrame:
    """Distinct samples per (commune, month) of ``year`` in the file extracts and in the API."""

    def per_month(df: DataFrame, id_col: str, out: str) -> DataFrame:
        day = utc_day("date_prelevement")
        return (
            df.where(F.year(day) == year)
            .select(F.upper(F.trim(F.col("code_commune"))).alias("code_commune"), F.month(day).alias("mois"), F.col(id_col).alias("_id"))
            .distinct()
            .groupBy("code_commune", "mois")
            .agg(F.count(F.lit(1)).alias(out))
        )

    files = per_month(file_samples, "id_prelevement", "nb_fichiers")
    api = per_month(api_results, "code_prelevement", "nb_api")
    both = files.join(api, ["code_commune", "mois"], "full_outer")
    return both.select(
        "code_commune",
        "mois",
        F.coalesce("nb_fichiers", F.lit(0)).cast("long").alias("nb_fichiers"),
        F.coalesce("nb_api", F.lit(0)).cast("long").alias("nb_api"),
        (F.coalesce("nb_api", F.lit(0)) - F.coalesce("nb_fichiers", F.lit(0))).cast("long").alias("ecart"),
    )


class ApiStar:
    """The API silver and gold tables over landed records, each built on first use."""

    def __init__(self, results: DataFrame, communes: DataFrame):
        self._results = results
        self._communes = communes

    @cached_property
    def bronze_parameters(self) -> DataFrame:
        return bronze_parameters(self._results)

    @cached_property
    def numbered_parameters(self) -> DataFrame:
        return numbered_parameters(self.bronze_parameters)

    @cached_property
    def silver_parameters(self) -> DataFrame:
        return tidy_parameters(self.numbered_parameters)

    @cached_property
    def silver_stations(self) -> DataFrame:
        return silver_stations(self._communes)

    @cached_property
    def silver_results(self) -> DataFrame:
        return silver_results(self._results, self.numbered_parameters)

    @cached_property
    def dim_parameters(self) -> DataFrame:
        return dim_parameters(self.silver_parameters)

    @cached_property
    def dim_stations(self) -> DataFrame:
        return dim_stations(self.silver_stations)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time(self.silver_results)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_analyses(self.silver_results, self.dim_time)


def build_api_star(results: DataFrame, communes: DataFrame) -> ApiStar:
    """The API chain over landed records; each table is planned when first used (no writes)."""
    return ApiStar(results, communes)
