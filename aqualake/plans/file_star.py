"""The file chain: yearly extracts -> bronze -> silver -> gold star schema.

Each layer builder is a pure DataFrame-to-DataFrame function; writing is left
to :mod:`aqualake.plans.file_run`. A silver table is described by a small spec
(renames, recasing, required columns, key) and built by generic operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.dates import calendar_parts, parse_day, parse_day_or_day_time, utc_day
from aqualake.functions.numbers import parse_decimal
from aqualake.functions.status import compliance_status
from aqualake.functions.text import capitalize_words, upper_code
from aqualake.operators.columns import (
    clean_text_columns,
    drop_missing_required,
    map_columns,
    rename_columns,
    require_columns,
)
from aqualake.operators.dedup import dedup_by_key
from aqualake.operators.ids import bounded_surrogate_key, surrogate_key
from aqualake.operators.joins import asof_lookup, validity_ranges
from aqualake.sources.files import file_year

# Raw column names of the three feeds.
SAMPLE_RAW_COLUMNS = (
    "referenceprel", "cddept", "cdreseau", "inseecommuneprinc", "nomcommuneprinc", "dateprel",
    "heureprel", "conclusionprel", "plvconformitebacterio", "plvconformitechimique",
)
RESULT_RAW_COLUMNS = (
    "cddept", "referenceprel", "cdparametresiseeaux", "cdparametre", "libmajparametre",
    "libminparametre", "libwebparametre", "qualitparam", "insituana", "rqana",
    "cdunitereferencesiseeaux", "cdunitereference", "limitequal", "refqual", "valtraduite",
    "casparam", "referenceanl",
)
STATION_RAW_COLUMNS = ("inseecommune", "nomcommune", "quartier", "cdreseau", "nomreseau", "debutalim")
LINEAGE_COLUMNS = ("source_file", "annee_fichier")


@dataclass(frozen=True)
class SilverSpec:
    """How one feed becomes a silver table."""

    name: str
    renames: dict[str, str]
    upper: tuple[str, ...]
    capitalize: tuple[str, ...]
    required: tuple[str, ...]
    key: tuple[str, ...]
    id_col: str | None = None
    id_order: tuple[str, ...] = field(default_factory=tuple)


SAMPLES = SilverSpec(
    name="samples",
    renames={
        "referenceprel": "id_prelevement",
        "cddept": "code_departement",
        "cdreseau": "code_reseau",
        "inseecommuneprinc": "code_commune",
        "nomcommuneprinc": "nom_commune",
        "dateprel": "date_prelevement",
        "heureprel": "heureprel",
        "conclusionprel": "conclusion",
        "plvconformitebacterio": "conformite_bacterio",
        "plvconformitechimique": "conformite_chimique",
    },
    upper=("id_prelevement", "code_departement", "code_reseau", "code_commune", "conformite_bacterio", "conformite_chimique"),
    capitalize=("nom_commune",),
    required=("id_prelevement", "code_commune", "code_reseau", "date_prelevement"),
    key=("id_prelevement", "date_prelevement", "code_commune", "code_reseau"),
)

RESULTS = SilverSpec(
    name="results",
    renames={
        "cddept": "code_departement",
        "referenceprel": "id_prelevement",
        "cdparametresiseeaux": "code_parametresiseeaux",
        "cdparametre": "code_parametre",
        "libmajparametre": "libelle_parametre_maj",
        "libminparametre": "libelle_parametre_min",
        "libwebparametre": "libelle_parametre_web",
        "qualitparam": "qualite_parametre",
        "insituana": "insitu_ana",
        "rqana": "rq_ana",
        "cdunitereferencesiseeaux": "code_unite_ref_siseeaux",
        "cdunitereference": "code_unite_ref",
        "limitequal": "limite_qualite_parametre",
        "refqual": "reference_qualite_parametre",
        "valtraduite": "valeur_traduite",
        "casparam": "cas_param",
        "referenceanl": "reference_analyse",
    },
    upper=(
        "code_departement", "id_prelevement", "code_parametresiseeaux", "code_parametre",
        "code_unite_ref_siseeaux", "code_unite_ref", "reference_analyse",
    ),
    capitalize=("libelle_parametre_min", "libelle_parametre_web"),
    required=("id_prelevement", "code_parametre", "reference_analyse"),
    key=("id_prelevement", "code_parametre", "reference_analyse"),
    id_col="parametres_id",
    id_order=("code_parametre", "id_prelevement", "reference_analyse"),
)

STATIONS = SilverSpec(
    name="stations",
    renames={
        "inseecommune": "code_commune",
        "nomcommune": "nom_commune",
        "quartier": "nom_quartier",
        "cdreseau": "code_reseau",
        "nomreseau": "nom_reseau",
        "debutalim": "debut_alim",
    },
    upper=("code_commune", "code_reseau"),
    capitalize=("nom_commune", "nom_quartier", "nom_reseau"),
    required=("code_commune", "code_reseau"),
    key=("code_commune", "code_reseau", "debut_alim"),
    id_col="stations_id",
    id_order=("code_commune", "code_reseau", "debut_alim"),
)


# --------------------------------------------------------------------------- bronze


def with_file_year(df: DataFrame) -> DataFrame:
    """Add ``annee_fichier``: the year of ``source_file`` (``_DDDD.txt``), else ''."""
    return df.withColumn("annee_fichier", file_year("source_file"))


def bronze(feed: DataFrame, raw_columns: tuple[str, ...]) -> DataFrame:
    """Bronze table: every raw value unchanged as text, plus file lineage.

    Columns bind by name; a column a feed lacks is null. Extra columns pass
    through after the known ones.
    """
    cols = [F.col(c).cast("string") if c in feed.columns else F.lit(None).cast("string").alias(c) for c in raw_columns]
    extras = [c for c in feed.columns if c not in raw_columns and c not in LINEAGE_COLUMNS]
    out = feed.select(*cols, *extras, F.col("source_file").cast("string").alias("source_file"))
    return with_file_year(out)


def bronze_samples(feed: DataFrame) -> DataFrame:
    return bronze(feed, SAMPLE_RAW_COLUMNS)


def bronze_results(feed: DataFrame) -> DataFrame:
    return bronze(feed, RESULT_RAW_COLUMNS)


def bronze_stations(feed: DataFrame) -> DataFrame:
    return bronze(feed, STATION_RAW_COLUMNS)


# --------------------------------------------------------------------------- silver


def require_feed(feed: DataFrame, spec: SilverSpec) -> DataFrame:
    """The raw feed itself, or an error naming the required columns it lacks."""
    require_columns(feed, [raw for raw, name in spec.renames.items() if name in spec.required], f"{spec.name} feed")
    return feed


def clean_feed(df: DataFrame, spec: SilverSpec) -> DataFrame:
    """Rename, clean every text value, recase codes and names (no row removed)."""
    out = rename_columns(df, spec.renames)
    out = clean_text_columns(out)
    out = map_columns(out, spec.upper, upper_code)
    out = map_columns(out, spec.capitalize, capitalize_words)
    return out


def _output_order(df: DataFrame, spec: SilverSpec) -> list[str]:
    """Silver columns in spec order, unknown columns next, lineage last."""
    known = [c for c in spec.renames.values() if c in df.columns]
    lineage = [c for c in LINEAGE_COLUMNS if c in df.columns]
    extras = [c for c in df.columns if c not in known and c not in lineage and c != spec.id_col]
    return known + extras + lineage


def clean_samples(bronze_df: DataFrame) -> DataFrame:
    """Samples cleaned and typed, before the required-value filter and dedup."""
    out = clean_feed(bronze_df, SAMPLES)
    require_columns(out, SAMPLES.required, "silver samples")
    return out.withColumn("date_prelevement", parse_day_or_day_time("date_prelevement"))


def silver_samples(bronze_df: DataFrame) -> DataFrame:
    """One clean row per (sample, date, commune, network).

    Text is stripped and placeholder values nulled, codes upper-cased, the
    commune name capitalised per word, the date read as ``yyyy-MM-dd`` with
    an optional ``HH:mm:ss`` (UTC). Rows missing a required value are dropped;
    among rows sharing the key the first by the other columns (ascending,
    nulls last) survives.
    """
    out = clean_samples(bronze_df)
    out = drop_missing_required(out, SAMPLES.required)
    out = out.select(*_output_order(out, SAMPLES))
    return dedup_by_key(out, SAMPLES.key)


def clean_results(bronze_df: DataFrame) -> DataFrame:
    out = clean_feed(bronze_df, RESULTS)
    require_columns(out, RESULTS.required, "silver results")
    return out


def result_rows(bronze_df: DataFrame) -> DataFrame:
    """One clean row per (sample, parameter, analysis), without ids."""
    out = clean_results(bronze_df)
    out = drop_missing_required(out, RESULTS.required)
    out = out.select(*_output_order(out, RESULTS))
    return dedup_by_key(out, RESULTS.key)


def silver_results(bronze_df: DataFrame) -> DataFrame:
    """The result rows numbered ``parametres_id`` 1..n.

    Ids follow (parameter, sample, analysis) order and are computed in
    parallel (see :func:`aqualake.operators.ids.surrogate_key`).
    """
    return surrogate_key(result_rows(bronze_df), RESULTS.id_col, RESULTS.id_order)


def clean_stations(bronze_df: DataFrame) -> DataFrame:
    out = clean_feed(bronze_df, STATIONS)
    require_columns(out, STATIONS.required, "silver stations")
    return out.withColumn("debut_alim", parse_day("debut_alim"))


def silver_stations(bronze_df: DataFrame) -> DataFrame:
    """One clean row per (commune, network, supply start), numbered ``stations_id``."""
    out = clean_stations(bronze_df)
    out = drop_missing_required(out, STATIONS.required)
    out = out.select(*_output_order(out, STATIONS))
    out = dedup_by_key(out, STATIONS.key)
    # Links follow the number of communes, not of samples: a bounded table.
    return bounded_surrogate_key(out, STATIONS.id_col, STATIONS.id_order)


# --------------------------------------------------------------------------- gold


def dim_stations(silver: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Station dimension: the silver rows (ids already unique) minus a drop list."""
    return silver.drop(*drop)


def dim_parameters(silver: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Measurement dimension: the silver result rows. As large as the fact; never broadcast."""
    return silver.drop(*drop)


def dim_time(samples: DataFrame, ts_col: str = "date_prelevement") -> DataFrame:
    """Calendar of observed sample days (UTC), ``date_id`` 1..n in date order, no gap filling."""
    require_columns(samples, [ts_col], "dim_time")
    days = samples.where(F.col(ts_col).isNotNull()).select(utc_day(ts_col).alias("date")).distinct()
    days = days.withColumns(calendar_parts("date"))
    # One row per observed day: bounded by the calendar.
    return bounded_surrogate_key(days, "date_id", ["date"]).select("date_id", "date", "annee", "mois", "jour", "trimestre")


FACT_COLUMNS = (
    "code_prelevement", "code_commune", "code_reseau", "parametres_id", "resultat_numerique",
    "statut_conformite", "date_id", "stations_id", "conformite_bacterio",
)


# Columns the wide fact carries beside the published ones, so analytics by
# parameter or period need no second join of fact-sized tables.
WIDE_FACT_EXTRAS = ("annee", "mois", "code_parametre", "limite_qualite_parametre")


def fact_analyses(
    samples: DataFrame, results: DataFrame, calendar: DataFrame, stations: DataFrame, wide: bool = False
) -> DataFrame:
    """Measurement fact: every sample with each of its results.

    Work is done at sample grain before the one large join: the status, day
    id and station version are attached to samples, and a sample listed on
    several networks keeps its lowest (commune, network) row. That is the
    fact's (sample, measurement, day) dedup, done where the rows are few. The
    station lookup is an as-of join on validity ranges; the calendar is
    bounded by the number of days and is broadcast. With ``wide`` the rows
    also carry year, month, parameter code and limit text.
    """
    s = samples.select(
        F.col("id_prelevement").alias("code_prelevement"),
        "code_commune",
        "code_reseau",
        compliance_status("conformite_bacterio", "conformite_chimique").alias("statut_conformite"),
        "conformite_bacterio",
        utc_day("date_prelevement").alias("_day"),
    ).where(F.col("code_prelevement").isNotNull() & F.col("_day").isNotNull())
    s = dedup_by_key(s, ["code_prelevement", "_day"], ["code_commune", "code_reseau", "statut_conformite", "conformite_bacterio"])
    ranges = validity_ranges(stations, ["code_commune", "code_reseau"], "debut_alim", "stations_id")
    s = asof_lookup(s, ranges, ["code_commune", "code_reseau"], "_day", "stations_id")
    cal = F.broadcast(calendar.select(F.col("date").alias("_day"), "date_id", "annee", "mois"))
    s = s.join(cal, "_day", "inner")
    r = results.select(
        F.col("id_prelevement").alias("code_prelevement"),
        "parametres_id",
        parse_decimal("valeur_traduite").alias("resultat_numerique"),
        "code_parametre",
        "limite_qualite_parametre",
    )
    # A left join would let adaptive execution split hot keys on the sample
    # side only. An inner join (either side can be split) plus the samples
    # without any result (an anti-join against distinct result ids, combined
    # map-side) gives the same rows with no task holding a hot sample's results.
    matched = s.join(r, "code_prelevement", "inner")
    unmatched = s.join(r.select("code_prelevement").distinct(), "code_prelevement", "left_anti").select(
        *s.columns,
        F.lit(None).cast("long").alias("parametres_id"),
        F.lit(None).cast("double").alias("resultat_numerique"),
        F.lit(None).cast("string").alias("code_parametre"),
        F.lit(None).cast("string").alias("limite_qualite_parametre"),
    )
    fact = matched.unionByName(unmatched)
    return fact.select(*FACT_COLUMNS, *(WIDE_FACT_EXTRAS if wide else ()))


class FileStar:
    """The silver tables and the gold star of one run, each built on first use.

    Building is lazy per table: a query that needs only the silver samples
    never numbers the results.
    """

    def __init__(self, samples_feed: DataFrame, results_feed: DataFrame, stations_feed: DataFrame):
        self._feeds = (samples_feed, results_feed, stations_feed)

    @cached_property
    def silver_samples(self) -> DataFrame:
        return silver_samples(bronze_samples(require_feed(self._feeds[0], SAMPLES)))

    @cached_property
    def silver_results(self) -> DataFrame:
        return silver_results(bronze_results(require_feed(self._feeds[1], RESULTS)))

    @cached_property
    def result_rows(self) -> DataFrame:
        """Silver results without ids, for queries that return none: nothing is sorted or stored for them."""
        return result_rows(bronze_results(require_feed(self._feeds[1], RESULTS)))

    @cached_property
    def silver_stations(self) -> DataFrame:
        return silver_stations(bronze_stations(require_feed(self._feeds[2], STATIONS)))

    @cached_property
    def dim_stations(self) -> DataFrame:
        return dim_stations(self.silver_stations)

    @cached_property
    def dim_parameters(self) -> DataFrame:
        return dim_parameters(self.silver_results)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time(self.silver_samples)

    @cached_property
    def fact(self) -> DataFrame:
        return self.numbered_wide_fact.select(*FACT_COLUMNS)

    @cached_property
    def wide_fact(self) -> DataFrame:
        """The fact plus year, month, parameter code and limit text of each row.

        Its measurements are not numbered: ``parametres_id`` is 0 where there
        is a result and null where a sample has none.
        """
        rows = self.result_rows.withColumn("parametres_id", F.lit(0).cast("long"))
        return fact_analyses(self.silver_samples, rows, self.dim_time, self.dim_stations, wide=True)

    @cached_property
    def numbered_wide_fact(self) -> DataFrame:
        """The wide fact with the measurements' own ids; only the columns it needs are sorted and stored for them."""
        rows = self.result_rows.select(*RESULTS.key, "valeur_traduite", "limite_qualite_parametre")
        numbered = surrogate_key(rows, RESULTS.id_col, RESULTS.id_order)
        return fact_analyses(self.silver_samples, numbered, self.dim_time, self.dim_stations, wide=True)


def build_file_star(samples_feed: DataFrame, results_feed: DataFrame, stations_feed: DataFrame) -> FileStar:
    """The file chain over raw feeds; each table is planned when first used (no writes)."""
    return FileStar(samples_feed, results_feed, stations_feed)
