"""Compliance analytics over the file star schema and the silver tables.

Counts of distinct samples are computed in two grouping steps - first one
row per (group, sample) with flags, then sums per group - so each step is
combined map-side and no group ever has to hold its distinct values at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.functions.dates import utc_day
from aqualake.functions.numbers import percent_half_up
from aqualake.functions.status import COMPLIANT, NON_COMPLIANT, NOT_EVALUATED, compliance_status
from aqualake.functions.text import WHITESPACE_CLASS, strip_whitespace
from aqualake.operators.aggregates import count_if, top_k


def _with_calendar(fact: DataFrame, calendar: DataFrame, cols=("annee",)) -> DataFrame:
    """Attach calendar parts, unless the (wide) fact already carries them."""
    if all(c in fact.columns for c in cols):
        return fact
    return fact.join(calendar.select("date_id", *cols), "date_id")


def _with_parameter(fact: DataFrame, parameters: DataFrame, cols=("code_parametre",)) -> DataFrame:
    """Attach measurement attributes, unless the (wide) fact already carries them.

    The measurement dimension is as large as the fact, so the wide fact
    avoids a second fact-sized shuffle join.
    """
    if all(c in fact.columns for c in cols):
        return fact.where(F.col("parametres_id").isNotNull())
    return fact.join(parameters.select("parametres_id", *cols), "parametres_id")


def _flag(predicate: Column) -> Column:
    return F.max(F.coalesce(predicate, F.lit(False)).cast("int"))


def compliance_by_parameter(fact: DataFrame, parameters: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, parameter code): measurements, compliant and non-compliant ones, rate."""
    joined = _with_parameter(_with_calendar(fact, calendar), parameters)
    status = F.col("statut_conformite")
    return (
        joined.groupBy("annee", "code_parametre")
        .agg(
            F.count(F.lit(1)).alias("nb_mesures"),
            count_if(status == COMPLIANT).alias("nb_conformes"),
            count_if(status == NON_COMPLIANT).alias("nb_non_conformes"),
        )
        .withColumn("taux_conformite", percent_half_up("nb_conformes", "nb_mesures"))
    )


def compliance_by_commune(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, commune code): distinct samples by status and the rate among evaluated ones."""
    status = F.col("statut_conformite")
    per_sample = (
        _with_calendar(fact, calendar)
        .groupBy("annee", "code_commune", "code_prelevement")
        .agg(
            _flag(status == COMPLIANT).alias("c"),
            _flag(status == NON_COMPLIANT).alias("n"),
            _flag(status == NOT_EVALUATED).alias("e"),
        )
    )
    return (
        per_sample.groupBy("annee", "code_commune")
        .agg(
            F.count(F.lit(1)).alias("nb_prelevements"),
            F.sum("c").cast("long").alias("nb_conformes"),
            F.sum("n").cast("long").alias("nb_non_conformes"),
            F.sum("e").cast("long").alias("nb_non_evalues"),
        )
        .withColumn("taux_conformite", percent_half_up("nb_conformes", F.col("nb_conformes") + F.col("nb_non_conformes")))
    )


def sample_compliance_by_department(samples: DataFrame) -> DataFrame:
    """Per (year, department): distinct samples, bacteriological and chemical non-compliance."""
    bact = F.col("conformite_bacterio")
    per_sample = (
        samples.withColumn("annee", F.year(utc_day("date_prelevement")))
        .groupBy("annee", "code_departement", "id_prelevement")
        .agg(
            _flag(bact == "N").alias("nb"),
            _flag(F.col("conformite_chimique") == "N").alias("nc"),
            _flag(bact.isin("C", "N")).alias("ev"),
        )
    )
    return per_sample.groupBy("annee", "code_departement").agg(
        F.count(F.lit(1)).alias("nb_prelevements"),
        F.sum("nb").cast("long").alias("nb_nc_bacterio"),
        F.sum("nc").cast("long").alias("nb_nc_chimique"),
        F.sum("ev").cast("long").alias("nb_evalues"),
    )


def monthly_compliance_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month with data: bacteriological compliance rate and its rolling twelve-month rate.

    The rolling window runs over the monthly aggregate (one row per month), so
    its single ordered partition is bounded by the calendar, not by the data.
    """
    monthly = (
        _with_calendar(fact, calendar, ("annee", "mois"))
        .groupBy("annee", "mois")
        .agg(F.count(F.lit(1)).alias("total_analyses"), count_if(F.col("conformite_bacterio") == "C").alias("conformes"))
        .withColumn("_m", F.col("annee") * 12 + F.col("mois") - 1)
    )
    last_year = Window.orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "annee",
        "mois",
        "total_analyses",
        "conformes",
        percent_half_up("conformes", "total_analyses").alias("taux_conformite"),
        percent_half_up(F.sum("conformes").over(last_year), F.sum("total_analyses").over(last_year)).alias("taux_12_mois"),
    )


def parameter_monthly_trend(fact: DataFrame, parameters: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (parameter code, year, month): counts, mean, min, max and sample standard deviation."""
    joined = _with_parameter(_with_calendar(fact, calendar, ("annee", "mois")), parameters)
    v = F.col("resultat_numerique")
    return joined.groupBy("code_parametre", "annee", "mois").agg(
        F.count(F.lit(1)).alias("nb_mesures"),
        F.count(v).alias("nb_valeurs"),
        F.avg(v).alias("moyenne"),
        F.min(v).alias("minimum"),
        F.max(v).alias("maximum"),
        F.stddev_samp(v).alias("ecart_type"),
    )


def compliance_year_over_year(fact: DataFrame, calendar: DataFrame, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Per commune with data in both years: totals, rates and the change in rate."""
    yearly = (
        _with_calendar(fact, calendar)
        .where(F.col("annee").isin(year_a, year_b))
        .groupBy("code_commune", "annee")
        .agg(F.count(F.lit(1)).alias("total"), count_if(F.col("conformite_bacterio") == "C").alias("ok"))
    )
    wide = yearly.groupBy("code_commune").agg(
        F.max(F.when(F.col("annee") == year_a, F.col("total"))).alias("total_a"),
        F.max(F.when(F.col("annee") == year_a, F.col("ok"))).alias("ok_a"),
        F.max(F.when(F.col("annee") == year_b, F.col("total"))).alias("total_b"),
        F.max(F.when(F.col("annee") == year_b, F.col("ok"))).alias("ok_b"),
    )
    wide = wide.where(F.col("total_a").isNotNull() & F.col("total_b").isNotNull())
    rate_a = percent_half_up("ok_a", "total_a")
    rate_b = percent_half_up("ok_b", "total_b")
    # The difference of two rates in hundredths, taken in integers to stay exact.
    diff = (F.round(rate_b * 100).cast("long") - F.round(rate_a * 100).cast("long")) / F.lit(100.0)
    return wide.select(
        "code_commune",
        "total_a",
        rate_a.alias("taux_a"),
        "total_b",
        rate_b.alias("taux_b"),
        diff.alias("ecart"),
    )


def status_by_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, status): distinct samples and measurements."""
    per_sample = (
        _with_calendar(fact, calendar)
        .groupBy("annee", "statut_conformite", "code_prelevement")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_sample.groupBy("annee", "statut_conformite").agg(
        F.count(F.lit(1)).alias("nb_prelevements"), F.sum("n").cast("long").alias("nb_mesures")
    )


def top_noncompliant_networks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` networks with most distinct non-compliant samples (ties by network code)."""
    per_sample = fact.groupBy("code_reseau", "code_prelevement").agg(
        _flag(F.col("statut_conformite") == NON_COMPLIANT).alias("nc")
    )
    counts = per_sample.groupBy("code_reseau").agg(
        F.sum("nc").cast("long").alias("nb_non_conformes"), F.count(F.lit(1)).alias("nb_prelevements")
    )
    return top_k(counts.where(F.col("nb_non_conformes") > 0), "nb_non_conformes", k, [F.col("code_reseau").asc_nulls_last()])


# A readable quality limit: "<=" or "<", then a number with a comma or dot
# decimal mark, then anything (a unit). Whitespace is removed first.
LIMIT_PATTERN = "^(<=|<)([+-]?[0-9]+(?:[.,][0-9]+)?)"


def _limit_check(value: str = "resultat_numerique", limit_text: str = "limite_qualite_parametre") -> tuple[Column, Column]:
    """The bound written in the limit text, and whether the value breaks it (null without a readable limit)."""
    compact = F.regexp_replace(strip_whitespace(limit_text), WHITESPACE_CLASS, "")
    op = F.regexp_extract(compact, LIMIT_PATTERN, 1)
    bound = F.translate(F.regexp_extract(compact, LIMIT_PATTERN, 2), ",", ".").try_cast("double")
    return bound, F.when(op == "<=", F.col(value) > bound).when(op == "<", F.col(value) >= bound)


def limit_exceedances(fact: DataFrame, parameters: DataFrame) -> DataFrame:
    """Measurements whose value breaks the numeric limit written in their limit text."""
    v, lim = F.col("resultat_numerique"), F.col("limite_num")
    measured = _with_parameter(fact.where(v.isNotNull()), parameters, ("code_parametre", "limite_qualite_parametre"))
    bound, exceeds = _limit_check()
    return measured.where(exceeds).withColumn("limite_num", bound).select(
        "code_prelevement",
        "parametres_id",
        "code_parametre",
        "code_commune",
        "date_id",
        "resultat_numerique",
        "limite_num",
        F.when(lim != 0, v / lim - 1).alias("depassement_relatif"),
    )


def noncompliance_causes(wide_fact: DataFrame) -> DataFrame:
    """Per year: the parameters over their limit in non-compliant samples, and the samples that none explains.

    The latter have a null ``code_parametre``. A sample's causes are gathered
    as a set of parameter codes, which the catalogue of parameters bounds.
    """
    _, exceeds = _limit_check()
    samples = (
        wide_fact.where(F.col("statut_conformite") == NON_COMPLIANT)
        .groupBy("annee", "date_id", "code_prelevement")
        .agg(F.collect_set(F.when(exceeds, F.col("code_parametre"))).alias("causes"))
    )
    causes = (
        samples.select("annee", (F.size("causes") == 1).alias("seule"), F.posexplode_outer("causes").alias("k", "code_parametre"))
        .groupBy("annee", "code_parametre")
        .agg(
            F.count(F.lit(1)).alias("nb_prelevements"),
            count_if(F.col("seule")).alias("nb_seule_cause"),
            count_if(F.coalesce("k", F.lit(0)) == 0).alias("_samples"),  # each sample once
        )
    )
    # One row per year and parameter is left: a small table.
    all_of_year = F.sum("_samples").over(Window.partitionBy("annee"))
    return causes.withColumn("_all", all_of_year).select(
        "annee", "code_parametre", "nb_prelevements", "nb_seule_cause", percent_half_up("nb_prelevements", "_all").alias("part")
    )


def commune_annual_bulletin(samples: DataFrame, wide_fact: DataFrame) -> DataFrame:
    """One sheet per year and commune: samples, networks, compliance, latest conclusion and parameters over their limit.

    A sample is non-compliant when any of its rows is. The lists are bounded by
    a commune's networks and by the catalogue of parameters.
    """
    place = ["annee", "code_commune"]
    rows = samples.withColumn("annee", F.year(utc_day("date_prelevement")))
    latest = F.struct("date_prelevement", "id_prelevement", "code_reseau", "nom_commune", "conclusion")
    sheets = rows.groupBy(*place).agg(F.array_sort(F.collect_set("code_reseau")).alias("reseaux"), F.max(latest).alias("_last"))
    flags = {"bacterio": "conformite_bacterio", "chimique": "conformite_chimique"}
    per_sample = rows.groupBy(*place, "id_prelevement").agg(
        *[_flag(F.col(column) == value).alias(f"{name}_{value}") for name, column in flags.items() for value in "CN"]
    )
    refused = {name: F.sum(f"{name}_N") for name in flags}
    accepted = {name: count_if((F.col(f"{name}_C") == 1) & (F.col(f"{name}_N") == 0)) for name in flags}
    rates = per_sample.groupBy(*place).agg(
        F.count(F.lit(1)).alias("nb_prelevements"),
        *[percent_half_up(accepted[name], accepted[name] + refused[name]).alias(f"taux_{name}") for name in flags],
    )
    _, exceeds = _limit_check()
    per_parameter = wide_fact.where(exceeds).groupBy(*place, "code_parametre").agg(
        F.count(F.lit(1)).alias("nb_mesures"), F.max("resultat_numerique").alias("valeur_max")
    )
    over = per_parameter.groupBy(*place).agg(
        F.array_sort(F.collect_list(F.struct("code_parametre", "nb_mesures", "valeur_max"))).alias("depassements")
    )
    return sheets.join(rates, place).join(over, place, "left").select(
        *place,
        F.col("_last.nom_commune").alias("nom_commune"),
        "nb_prelevements",
        "reseaux",
        "taux_bacterio",
        "taux_chimique",
        F.col("_last.date_prelevement").alias("dernier_prelevement"),
        F.col("_last.conclusion").alias("derniere_conclusion"),
        F.coalesce("depassements", F.array().cast(over.schema["depassements"].dataType)).alias("depassements"),
    )


def file_parameter_catalog(results: DataFrame) -> DataFrame:
    """One row per parameter code: its most frequent label, unit and limit, and year span.

    Each most-frequent value is a two-step aggregation (count per value, then
    the best count per code with the smallest value on ties).
    """
    base = results.groupBy("code_parametre").agg(
        F.count(F.lit(1)).alias("nb_mesures"),
        F.count_distinct("libelle_parametre_maj").alias("nb_variantes_libelle"),
        F.min(F.when(F.col("annee_fichier").rlike("^[0-9]{4}$"), F.col("annee_fichier"))).alias("premiere_annee"),
        F.max(F.when(F.col("annee_fichier").rlike("^[0-9]{4}$"), F.col("annee_fichier"))).alias("derniere_annee"),
    )
    out = base
    for col in ("libelle_parametre_maj", "code_unite_ref", "limite_qualite_parametre"):
        counts = results.where(F.col(col).isNotNull()).groupBy("code_parametre", col).agg(F.count(F.lit(1)).alias("_n"))
        best = counts.groupBy("code_parametre").agg(F.min(F.struct((-F.col("_n")).alias("k"), F.col(col).alias("v"))).alias("_b"))
        out = out.join(best.select("code_parametre", F.col("_b.v").alias(col)), "code_parametre", "left")
    return out.select(
        "code_parametre",
        "libelle_parametre_maj",
        "code_unite_ref",
        "limite_qualite_parametre",
        F.col("nb_mesures").cast("long"),
        F.col("nb_variantes_libelle").cast("long"),
        "premiere_annee",
        "derniere_annee",
    )


def latest_status_by_commune(samples: DataFrame) -> DataFrame:
    """Each commune's most recent sample (date, then id, then network, all greatest) and status."""
    latest = samples.groupBy("code_commune").agg(
        F.max(
            F.struct(
                "date_prelevement", "id_prelevement", "code_reseau", "conformite_bacterio", "conformite_chimique"
            )
        ).alias("_l")
    )
    counts = samples.select("code_commune", "id_prelevement").distinct().groupBy("code_commune").agg(
        F.count(F.lit(1)).alias("nb_prelevements_commune")
    )
    return latest.join(counts, "code_commune").select(
        "code_commune",
        F.col("_l.id_prelevement").alias("id_prelevement"),
        F.col("_l.date_prelevement").alias("date_prelevement"),
        F.col("_l.code_reseau").alias("code_reseau"),
        F.col("_l.conformite_bacterio").alias("conformite_bacterio"),
        F.col("_l.conformite_chimique").alias("conformite_chimique"),
        compliance_status("_l.conformite_bacterio", "_l.conformite_chimique").alias("statut_conformite"),
        "nb_prelevements_commune",
    )


def parameter_limit_changes(results: DataFrame) -> DataFrame:
    """Parameters whose usual quality limit changes from one file year to the next.

    Per (parameter code, four-digit file year) the usual limit is the most
    frequent non-null limit text (ties: smallest text). A row is returned for
    every year whose usual limit differs from the previous year's that has
    one. The year table is bounded by parameters times years, so the window
    over a parameter's years is small.
    """
    limited = results.where(F.col("annee_fichier").rlike("^[0-9]{4}$") & F.col("limite_qualite_parametre").isNotNull())
    counts = limited.groupBy("code_parametre", "annee_fichier", "limite_qualite_parametre").agg(F.count(F.lit(1)).alias("_n"))
    usual = counts.groupBy("code_parametre", "annee_fichier").agg(
        F.min(F.struct((-F.col("_n")).alias("k"), F.col("limite_qualite_parametre").alias("v"))).alias("_b")
    )
    by_year = Window.partitionBy("code_parametre").orderBy("annee")
    years = usual.select(
        "code_parametre",
        F.col("annee_fichier").cast("int").alias("annee"),
        F.col("_b.v").alias("limite_qualite_parametre"),
    ).withColumns(
        {
            "annee_precedente": F.lag("annee").over(by_year),
            "limite_precedente": F.lag("limite_qualite_parametre").over(by_year),
        }
    )
    return years.where(
        F.col("limite_precedente").isNotNull() & (F.col("limite_precedente") != F.col("limite_qualite_parametre"))
    ).select("code_parametre", "annee_precedente", "limite_precedente", "annee", "limite_qualite_parametre")
