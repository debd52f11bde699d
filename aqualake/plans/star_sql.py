"""DuckDB statements stating what the file-chain queries return.

They are written from the query definitions, independently of the Spark
plans (for example the fact is deduplicated at fact grain here, at sample
grain in Spark), and run over the raw tables registered as views under their
own names: ``plv_samples``, ``plv_results``, ``udi_links``. The tests run
both and compare.
"""

from __future__ import annotations

# Whitespace characters stripped from text values (Python's str.strip set).
_WS_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
             8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
WS = "(" + "||".join(f"chr({c})" for c in _WS_CODES) + ")"
WS_CLASS = (
    "[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def clean(col: str) -> str:
    return f"(CASE WHEN trim({col}, {WS}) IN ('', 'nan', 'None', 'NaT') THEN NULL ELSE trim({col}, {WS}) END)"


def code(col: str) -> str:
    return f"upper({clean(col)})"


def words(expr: str) -> str:
    return f"array_to_string(list_transform(string_split({expr}, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def day_time(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN coalesce(try_strptime({expr}, '%Y-%m-%d %H:%M:%S'), try_strptime({expr}, '%Y-%m-%d')) END)"
    )


def day(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"


def decimal(expr: str) -> str:
    text = f"replace(regexp_replace({expr}, '{WS_CLASS}', '', 'g'), ',', '.')"
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({text} AS DOUBLE) END)"


def pct(part: str, total: str) -> str:
    return f"(CASE WHEN ({total}) > 0 THEN ((20000 * ({part}) + ({total})) // (2 * ({total}))) / 100.0 END)"


FILE_YEAR = "regexp_extract(source_file, '_([0-9]{4})\\.txt$', 1)"

SILVER_SAMPLES_CTE = f"""
silver_samples AS (
  SELECT * FROM (
    SELECT {code('referenceprel')} AS id_prelevement, {code('cddept')} AS code_departement,
           {code('cdreseau')} AS code_reseau, {code('inseecommuneprinc')} AS code_commune,
           {words(clean('nomcommuneprinc'))} AS nom_commune, {day_time(clean('dateprel'))} AS date_prelevement,
           {clean('heureprel')} AS heureprel, {clean('conclusionprel')} AS conclusion,
           {code('plvconformitebacterio')} AS conformite_bacterio, {code('plvconformitechimique')} AS conformite_chimique,
           {clean('source_file')} AS source_file, {clean(FILE_YEAR)} AS annee_fichier
    FROM plv_samples)
  WHERE id_prelevement IS NOT NULL AND code_commune IS NOT NULL AND code_reseau IS NOT NULL AND date_prelevement IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_prelevement, date_prelevement, code_commune, code_reseau
    ORDER BY code_departement NULLS LAST, nom_commune NULLS LAST, heureprel NULLS LAST, conclusion NULLS LAST,
             conformite_bacterio NULLS LAST, conformite_chimique NULLS LAST, source_file NULLS LAST, annee_fichier NULLS LAST) = 1
)"""

_RESULT_VALUES = [
    "code_departement", "code_parametresiseeaux", "libelle_parametre_maj", "libelle_parametre_min",
    "libelle_parametre_web", "qualite_parametre", "insitu_ana", "rq_ana", "code_unite_ref_siseeaux", "code_unite_ref",
    "limite_qualite_parametre", "reference_qualite_parametre", "valeur_traduite", "cas_param", "source_file", "annee_fichier",
]

SILVER_RESULTS_CTE = f"""
silver_results_raw AS (
  SELECT * FROM (
    SELECT {code('cddept')} AS code_departement, {code('referenceprel')} AS id_prelevement,
           {code('cdparametresiseeaux')} AS code_parametresiseeaux, {code('cdparametre')} AS code_parametre,
           {clean('libmajparametre')} AS libelle_parametre_maj, {words(clean('libminparametre'))} AS libelle_parametre_min,
           {words(clean('libwebparametre'))} AS libelle_parametre_web, {clean('qualitparam')} AS qualite_parametre,
           {clean('insituana')} AS insitu_ana, {clean('rqana')} AS rq_ana,
           {code('cdunitereferencesiseeaux')} AS code_unite_ref_siseeaux, {code('cdunitereference')} AS code_unite_ref,
           {clean('limitequal')} AS limite_qualite_parametre, {clean('refqual')} AS reference_qualite_parametre,
           {clean('valtraduite')} AS valeur_traduite, {clean('casparam')} AS cas_param,
           {code('referenceanl')} AS reference_analyse, {clean('source_file')} AS source_file, {clean(FILE_YEAR)} AS annee_fichier
    FROM plv_results)
  WHERE id_prelevement IS NOT NULL AND code_parametre IS NOT NULL AND reference_analyse IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_prelevement, code_parametre, reference_analyse
    ORDER BY {", ".join(c + " NULLS LAST" for c in _RESULT_VALUES)}) = 1
),
silver_results AS (
  SELECT row_number() OVER (ORDER BY code_parametre, id_prelevement, reference_analyse) AS parametres_id, *
  FROM silver_results_raw
)"""

SILVER_STATIONS_CTE = f"""
silver_stations_raw AS (
  SELECT * FROM (
    SELECT {code('inseecommune')} AS code_commune, {words(clean('nomcommune'))} AS nom_commune,
           {words(clean('quartier'))} AS nom_quartier, {code('cdreseau')} AS code_reseau,
           {words(clean('nomreseau'))} AS nom_reseau, {day(clean('debutalim'))} AS debut_alim,
           {clean('source_file')} AS source_file, {clean(FILE_YEAR)} AS annee_fichier
    FROM udi_links)
  WHERE code_commune IS NOT NULL AND code_reseau IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_commune, code_reseau, debut_alim
    ORDER BY nom_commune NULLS LAST, nom_quartier NULLS LAST, nom_reseau NULLS LAST, source_file NULLS LAST, annee_fichier NULLS LAST) = 1
),
silver_stations AS (
  SELECT row_number() OVER (ORDER BY code_commune NULLS FIRST, code_reseau NULLS FIRST, debut_alim NULLS FIRST) AS stations_id,
         code_commune, nom_commune, nom_quartier, code_reseau, nom_reseau, debut_alim, source_file, annee_fichier
  FROM silver_stations_raw
)"""

DIM_TIME_CTE = """
dim_temps AS (
  SELECT row_number() OVER (ORDER BY d) AS date_id, d AS date, year(d) AS annee, month(d) AS mois,
         day(d) AS jour, quarter(d) AS trimestre
  FROM (SELECT DISTINCT CAST(date_prelevement AS DATE) AS d FROM silver_samples WHERE date_prelevement IS NOT NULL)
)"""

FACT_CTE = f"""
station_ranges AS (
  SELECT stations_id, code_commune, code_reseau, debut_alim AS valide_depuis,
         lead(debut_alim) OVER (PARTITION BY code_commune, code_reseau ORDER BY debut_alim NULLS FIRST) AS valide_jusqua
  FROM silver_stations
),
fact_all AS (
  SELECT s.id_prelevement AS code_prelevement, s.code_commune, s.code_reseau, r.parametres_id,
         {decimal('r.valeur_traduite')} AS resultat_numerique,
         CASE WHEN s.conformite_bacterio = 'N' OR s.conformite_chimique = 'N' THEN 'non_conforme'
              WHEN s.conformite_bacterio = 'C' OR s.conformite_chimique = 'C' THEN 'conforme'
              ELSE 'non_evalue' END AS statut_conformite,
         t.date_id, st.stations_id, s.conformite_bacterio
  FROM silver_samples s
  LEFT JOIN silver_results r ON r.id_prelevement = s.id_prelevement
  LEFT JOIN dim_temps t ON t.date = CAST(s.date_prelevement AS DATE)
  LEFT JOIN station_ranges st ON st.code_commune = s.code_commune AND st.code_reseau = s.code_reseau
       AND (st.valide_depuis IS NULL OR st.valide_depuis <= CAST(s.date_prelevement AS DATE))
       AND (st.valide_jusqua IS NULL OR CAST(s.date_prelevement AS DATE) < st.valide_jusqua)
),
fact_analyses AS (
  SELECT * FROM fact_all WHERE code_prelevement IS NOT NULL AND date_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_prelevement, parametres_id, date_id ORDER BY code_commune, code_reseau) = 1
)"""

STAR_CTES = ",".join([SILVER_SAMPLES_CTE, SILVER_RESULTS_CTE, SILVER_STATIONS_CTE, DIM_TIME_CTE, FACT_CTE])


def with_star(select: str) -> str:
    return f"WITH {STAR_CTES}\n{select}"


SILVER_SAMPLES_SQL = f"WITH {SILVER_SAMPLES_CTE}\nSELECT * FROM silver_samples"
SILVER_RESULTS_SQL = f"WITH {SILVER_RESULTS_CTE}\nSELECT * FROM silver_results"
SILVER_STATIONS_SQL = f"WITH {SILVER_STATIONS_CTE}\nSELECT * FROM silver_stations"
GOLD_DIM_TIME_SQL = f"WITH {SILVER_SAMPLES_CTE},{DIM_TIME_CTE}\nSELECT * FROM dim_temps"
GOLD_FACT_ANALYSES_SQL = with_star("SELECT * FROM fact_analyses")

BRONZE_SAMPLES_SQL = f"SELECT *, {FILE_YEAR} AS annee_fichier FROM plv_samples"
BRONZE_RESULTS_SQL = f"SELECT *, {FILE_YEAR} AS annee_fichier FROM plv_results"
BRONZE_STATIONS_SQL = f"SELECT *, {FILE_YEAR} AS annee_fichier FROM udi_links"

KPI_ANALYSES_BY_YEAR_COMMUNE_SQL = with_star("""
SELECT annee, nom_commune, CAST(sum(mesures) AS BIGINT) AS nb_analyses
FROM (SELECT date_id, stations_id, count(*) AS mesures FROM fact_analyses GROUP BY ALL) par_jour
JOIN dim_temps USING (date_id) JOIN silver_stations USING (stations_id)
GROUP BY ALL ORDER BY annee, nb_analyses DESC, nom_commune NULLS LAST""")

KPI_COMPLIANCE_BY_YEAR_SQL = with_star(f"""
SELECT annee, total_analyses, conformes, {pct('conformes', 'total_analyses')} AS taux_conformite FROM (
  SELECT t.annee, COUNT(*) AS total_analyses, count_if(f.conformite_bacterio = 'C') AS conformes
  FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id GROUP BY t.annee) ORDER BY annee""")

KPI_TOP_NONCOMPLIANT_COMMUNES_SQL = with_star("""
SELECT nom_commune, CAST(sum(refus) AS BIGINT) AS nb_non_conformes
FROM (SELECT stations_id, count_if(conformite_bacterio = 'N') AS refus FROM fact_analyses GROUP BY ALL) par_station
JOIN silver_stations USING (stations_id) WHERE refus > 0
GROUP BY ALL ORDER BY nb_non_conformes DESC, nom_commune NULLS LAST LIMIT 10""")

COMPLIANCE_BY_PARAMETER_SQL = with_star(f"""
SELECT annee, code_parametre, nb_mesures, nb_conformes, nb_non_conformes, {pct('nb_conformes', 'nb_mesures')} AS taux_conformite FROM (
  SELECT t.annee, r.code_parametre, COUNT(*) AS nb_mesures, count_if(f.statut_conformite = 'conforme') AS nb_conformes,
         count_if(f.statut_conformite = 'non_conforme') AS nb_non_conformes
  FROM fact_analyses f JOIN silver_results r ON f.parametres_id = r.parametres_id JOIN dim_temps t ON f.date_id = t.date_id
  GROUP BY t.annee, r.code_parametre)""")

COMPLIANCE_BY_COMMUNE_SQL = with_star(f"""
SELECT *, {pct('nb_conformes', 'nb_conformes + nb_non_conformes')} AS taux_conformite FROM (
  SELECT t.annee, f.code_commune, COUNT(DISTINCT f.code_prelevement) AS nb_prelevements,
         COUNT(DISTINCT CASE WHEN f.statut_conformite = 'conforme' THEN f.code_prelevement END) AS nb_conformes,
         COUNT(DISTINCT CASE WHEN f.statut_conformite = 'non_conforme' THEN f.code_prelevement END) AS nb_non_conformes,
         COUNT(DISTINCT CASE WHEN f.statut_conformite = 'non_evalue' THEN f.code_prelevement END) AS nb_non_evalues
  FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id GROUP BY t.annee, f.code_commune)""")

SAMPLE_COMPLIANCE_BY_DEPARTMENT_SQL = f"""WITH {SILVER_SAMPLES_CTE}
SELECT year(date_prelevement) AS annee, code_departement, COUNT(DISTINCT id_prelevement) AS nb_prelevements,
       COUNT(DISTINCT CASE WHEN conformite_bacterio = 'N' THEN id_prelevement END) AS nb_nc_bacterio,
       COUNT(DISTINCT CASE WHEN conformite_chimique = 'N' THEN id_prelevement END) AS nb_nc_chimique,
       COUNT(DISTINCT CASE WHEN conformite_bacterio IN ('C', 'N') THEN id_prelevement END) AS nb_evalues
FROM silver_samples GROUP BY 1, 2"""

MONTHLY_COMPLIANCE_TREND_SQL = f"""WITH {STAR_CTES},
monthly AS (
  SELECT t.annee, t.mois, COUNT(*) AS total_analyses, count_if(f.conformite_bacterio = 'C') AS conformes
  FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id GROUP BY t.annee, t.mois)
SELECT m.annee, m.mois, m.total_analyses, m.conformes, {pct('m.conformes', 'm.total_analyses')} AS taux_conformite,
       (SELECT {pct('SUM(p.conformes)', 'SUM(p.total_analyses)')} FROM monthly p
        WHERE p.annee * 12 + p.mois BETWEEN m.annee * 12 + m.mois - 11 AND m.annee * 12 + m.mois) AS taux_12_mois
FROM monthly m"""

PARAMETER_MONTHLY_TREND_SQL = with_star("""
SELECT r.code_parametre, t.annee, t.mois, COUNT(*) AS nb_mesures, COUNT(f.resultat_numerique) AS nb_valeurs,
       AVG(f.resultat_numerique) AS moyenne, MIN(f.resultat_numerique) AS minimum, MAX(f.resultat_numerique) AS maximum,
       STDDEV_SAMP(f.resultat_numerique) AS ecart_type
FROM fact_analyses f JOIN silver_results r ON f.parametres_id = r.parametres_id JOIN dim_temps t ON f.date_id = t.date_id
GROUP BY 1, 2, 3""")

COMPLIANCE_YEAR_OVER_YEAR_SQL = with_star(f"""
SELECT a.code_commune, a.total AS total_a, {pct('a.ok', 'a.total')} AS taux_a, b.total AS total_b, {pct('b.ok', 'b.total')} AS taux_b,
       ((20000 * b.ok + b.total) // (2 * b.total) - (20000 * a.ok + a.total) // (2 * a.total)) / 100.0 AS ecart
FROM (SELECT f.code_commune, COUNT(*) AS total, count_if(f.conformite_bacterio = 'C') AS ok
      FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id WHERE t.annee = 2023 GROUP BY 1) a
JOIN (SELECT f.code_commune, COUNT(*) AS total, count_if(f.conformite_bacterio = 'C') AS ok
      FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id WHERE t.annee = 2024 GROUP BY 1) b
  ON a.code_commune = b.code_commune""")

STATUS_BY_YEAR_SQL = with_star("""
SELECT t.annee, f.statut_conformite, COUNT(DISTINCT f.code_prelevement) AS nb_prelevements, COUNT(*) AS nb_mesures
FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id GROUP BY 1, 2""")

TOP_NONCOMPLIANT_NETWORKS_SQL = with_star("""
SELECT code_reseau, COUNT(DISTINCT CASE WHEN statut_conformite = 'non_conforme' THEN code_prelevement END) AS nb_non_conformes,
       COUNT(DISTINCT code_prelevement) AS nb_prelevements
FROM fact_analyses GROUP BY code_reseau HAVING nb_non_conformes > 0
ORDER BY nb_non_conformes DESC, code_reseau LIMIT 10""")

LIMIT_EXCEEDANCES_SQL = with_star(f"""
SELECT f.code_prelevement, f.parametres_id, r.code_parametre, f.code_commune, f.date_id, f.resultat_numerique, l.limite_num,
       CASE WHEN l.limite_num <> 0 THEN f.resultat_numerique / l.limite_num - 1 END AS depassement_relatif
FROM fact_analyses f JOIN silver_results r ON f.parametres_id = r.parametres_id
JOIN (SELECT parametres_id, regexp_extract(t, '^(<=|<)', 1) AS op,
             TRY_CAST(replace(regexp_extract(t, '^(?:<=|<)([+-]?[0-9]+(?:[.,][0-9]+)?)', 1), ',', '.') AS DOUBLE) AS limite_num
      FROM (SELECT parametres_id, regexp_replace(trim(limite_qualite_parametre, {WS}), '{WS_CLASS}', '', 'g') AS t FROM silver_results)) l
  ON l.parametres_id = f.parametres_id
WHERE l.op <> '' AND l.limite_num IS NOT NULL AND f.resultat_numerique IS NOT NULL
  AND ((l.op = '<=' AND f.resultat_numerique > l.limite_num) OR (l.op = '<' AND f.resultat_numerique >= l.limite_num))""")

FILE_PARAMETER_CATALOG_SQL = f"""WITH {SILVER_RESULTS_CTE},
mode_label AS (SELECT code_parametre, arg_min(libelle_parametre_maj, (-n, libelle_parametre_maj)) AS v FROM (
  SELECT code_parametre, libelle_parametre_maj, COUNT(*) AS n FROM silver_results WHERE libelle_parametre_maj IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
mode_unit AS (SELECT code_parametre, arg_min(code_unite_ref, (-n, code_unite_ref)) AS v FROM (
  SELECT code_parametre, code_unite_ref, COUNT(*) AS n FROM silver_results WHERE code_unite_ref IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
mode_limit AS (SELECT code_parametre, arg_min(limite_qualite_parametre, (-n, limite_qualite_parametre)) AS v FROM (
  SELECT code_parametre, limite_qualite_parametre, COUNT(*) AS n FROM silver_results WHERE limite_qualite_parametre IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT b.code_parametre, ml.v AS libelle_parametre_maj, mu.v AS code_unite_ref, mli.v AS limite_qualite_parametre,
       b.nb_mesures, b.nb_variantes_libelle, b.premiere_annee, b.derniere_annee
FROM (SELECT code_parametre, COUNT(*) AS nb_mesures, COUNT(DISTINCT libelle_parametre_maj) AS nb_variantes_libelle,
             MIN(CASE WHEN regexp_full_match(annee_fichier, '[0-9]{{4}}') THEN annee_fichier END) AS premiere_annee,
             MAX(CASE WHEN regexp_full_match(annee_fichier, '[0-9]{{4}}') THEN annee_fichier END) AS derniere_annee
      FROM silver_results GROUP BY 1) b
LEFT JOIN mode_label ml USING (code_parametre) LEFT JOIN mode_unit mu USING (code_parametre) LEFT JOIN mode_limit mli USING (code_parametre)"""

LATEST_STATUS_BY_COMMUNE_SQL = f"""WITH {SILVER_SAMPLES_CTE}
SELECT code_commune, id_prelevement, date_prelevement, code_reseau, conformite_bacterio, conformite_chimique,
       CASE WHEN conformite_bacterio = 'N' OR conformite_chimique = 'N' THEN 'non_conforme'
            WHEN conformite_bacterio = 'C' OR conformite_chimique = 'C' THEN 'conforme' ELSE 'non_evalue' END AS statut_conformite,
       nb_prelevements_commune
FROM (SELECT *, COUNT(DISTINCT id_prelevement) OVER (PARTITION BY code_commune) AS nb_prelevements_commune FROM silver_samples)
QUALIFY row_number() OVER (PARTITION BY code_commune ORDER BY date_prelevement DESC, id_prelevement DESC, code_reseau DESC) = 1"""

DUPLICATE_SURPLUS_CHECK_SQL = """
SELECT 'samples' AS table_name, 'whole_row' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       (SELECT COUNT(*) FROM plv_samples) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plv_samples)) AS observed
UNION ALL SELECT 'samples', 'key', 'referenceprel,dateprel,inseecommuneprinc,cdreseau',
       (SELECT COUNT(*) FROM plv_samples) - (SELECT COUNT(*) FROM (SELECT DISTINCT referenceprel, dateprel, inseecommuneprinc, cdreseau FROM plv_samples))
UNION ALL SELECT 'results', 'whole_row', NULL,
       (SELECT COUNT(*) FROM plv_results) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plv_results))
UNION ALL SELECT 'results', 'key', 'referenceprel,cdparametre,referenceanl',
       (SELECT COUNT(*) FROM plv_results) - (SELECT COUNT(*) FROM (SELECT DISTINCT referenceprel, cdparametre, referenceanl FROM plv_results))
UNION ALL SELECT 'stations', 'whole_row', NULL,
       (SELECT COUNT(*) FROM udi_links) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM udi_links))
UNION ALL SELECT 'stations', 'key', 'inseecommune,cdreseau,debutalim',
       (SELECT COUNT(*) FROM udi_links) - (SELECT COUNT(*) FROM (SELECT DISTINCT inseecommune, cdreseau, debutalim FROM udi_links))
"""
DUPLICATE_SURPLUS_CHECK_SQL = (
    "SELECT table_name, check_name, column_name, observed, 'warning' AS severity, observed = 0 AS passed FROM ("
    + DUPLICATE_SURPLUS_CHECK_SQL
    + ")"
)

DATE_COLUMN_CHECK_SQL = f"""
SELECT table_name, column_name, nb_valeurs, observed, 'error' AS severity, observed = 0 AS passed FROM (
  SELECT 'samples' AS table_name, 'dateprel' AS column_name, COUNT(dateprel) AS nb_valeurs,
         count_if(dateprel IS NOT NULL AND {day_time(f"trim(dateprel, {WS})")} IS NULL) AS observed FROM plv_samples
  UNION ALL
  SELECT 'stations', 'debutalim', COUNT(debutalim),
         count_if(debutalim IS NOT NULL AND {day_time(f"trim(debutalim, {WS})")} IS NULL) FROM udi_links)"""

SAMPLES_WITHOUT_RESULTS_SQL = f"""WITH {SILVER_SAMPLES_CTE},{SILVER_RESULTS_CTE}
SELECT id_prelevement, date_prelevement, code_commune, code_reseau, annee_fichier FROM silver_samples s
WHERE NOT EXISTS (SELECT 1 FROM silver_results r WHERE r.id_prelevement = s.id_prelevement)"""

ORPHAN_RESULTS_SQL = f"""WITH {SILVER_SAMPLES_CTE},{SILVER_RESULTS_CTE}
SELECT annee_fichier, code_parametre, nb_orphelins, nb_resultats FROM (
  SELECT r.annee_fichier, r.code_parametre,
         count_if(NOT EXISTS (SELECT 1 FROM silver_samples s WHERE s.id_prelevement = r.id_prelevement)) AS nb_orphelins,
         COUNT(*) AS nb_resultats
  FROM silver_results r GROUP BY 1, 2) WHERE nb_orphelins > 0"""

MULTI_NETWORK_SAMPLES_SQL = f"""WITH {SILVER_SAMPLES_CTE}
SELECT id_prelevement, date_prelevement, COUNT(DISTINCT code_reseau) AS nb_reseaux,
       list_sort(list_distinct(list(code_reseau))) AS reseaux,
       arg_min(code_reseau, (code_commune, code_reseau)) AS reseau_retenu
FROM silver_samples GROUP BY 1, 2 HAVING COUNT(DISTINCT code_reseau) >= 2"""

COMMUNE_NAME_CONFLICTS_SQL = f"""WITH {SILVER_STATIONS_CTE},
named AS (SELECT DISTINCT code_commune, nom_commune FROM silver_stations WHERE nom_commune IS NOT NULL)
SELECT 'same_name' AS kind, nom_commune AS valeur, COUNT(*) AS nb, list_sort(list(code_commune)) AS autres
FROM named GROUP BY nom_commune HAVING COUNT(*) >= 2
UNION ALL
SELECT 'same_code', code_commune, COUNT(*), list_sort(list(nom_commune)) FROM named GROUP BY code_commune HAVING COUNT(*) >= 2"""

LATE_SAMPLE_REPORTS_SQL = f"""WITH {SILVER_SAMPLES_CTE}
SELECT CAST(annee_fichier AS INTEGER) AS annee_fichier, year(date_prelevement) AS annee_prelevement,
       CAST(annee_fichier AS INTEGER) - year(date_prelevement) AS retard, COUNT(*) AS nb_prelevements
FROM silver_samples WHERE regexp_full_match(annee_fichier, '[0-9]{{4}}') AND CAST(annee_fichier AS INTEGER) <> year(date_prelevement)
GROUP BY 1, 2, 3"""

UNPARSED_VALUES_BY_PARAMETER_SQL = f"""WITH {SILVER_RESULTS_CTE}
SELECT code_parametre, nb_valeurs, nb_illisibles, nb_censurees,
       CASE WHEN nb_valeurs > 0 THEN nb_illisibles * 100.0 / nb_valeurs END AS part_illisible FROM (
  SELECT code_parametre, COUNT(valeur_traduite) AS nb_valeurs,
         count_if(valeur_traduite IS NOT NULL AND {decimal('valeur_traduite')} IS NULL) AS nb_illisibles,
         count_if(valeur_traduite IS NOT NULL AND {decimal('valeur_traduite')} IS NULL
                  AND (starts_with(valeur_traduite, '<') OR starts_with(valeur_traduite, '>'))) AS nb_censurees
  FROM silver_results GROUP BY 1)"""

STATION_VALIDITY_RANGES_SQL = f"""WITH {SILVER_STATIONS_CTE}
SELECT stations_id, code_commune, code_reseau, debut_alim AS valide_depuis,
       lead(debut_alim) OVER (PARTITION BY code_commune, code_reseau ORDER BY debut_alim NULLS FIRST) AS valide_jusqua
FROM silver_stations"""

UNMATCHED_STATION_SAMPLES_SQL = with_star("""
SELECT code_commune, code_reseau, count_if(stations_id IS NULL) AS nb_sans_station, COUNT(*) AS nb_total
FROM fact_analyses GROUP BY 1, 2 HAVING count_if(stations_id IS NULL) > 0""")

SAMPLE_QUARANTINE_SQL = f"""
SELECT referenceprel, cdreseau, inseecommuneprinc, dateprel, source_file, motif FROM (
  SELECT *, CASE WHEN {code('referenceprel')} IS NULL THEN 'id_manquant'
                 WHEN {code('cdreseau')} IS NULL THEN 'reseau_manquant'
                 WHEN {code('inseecommuneprinc')} IS NULL THEN 'commune_manquante'
                 WHEN {day_time(clean('dateprel'))} IS NULL THEN 'date_illisible' END AS motif
  FROM plv_samples) WHERE motif IS NOT NULL"""

RESULT_QUARANTINE_SQL = f"""
SELECT referenceprel, cdparametre, referenceanl, valtraduite, source_file, motif FROM (
  SELECT *, CASE WHEN {code('referenceprel')} IS NULL THEN 'id_manquant'
                 WHEN {code('cdparametre')} IS NULL THEN 'parametre_manquant'
                 WHEN {code('referenceanl')} IS NULL THEN 'analyse_manquante' END AS motif
  FROM plv_results) WHERE motif IS NOT NULL"""

FILE_YEAR_LINEAGE_SQL = f"""
SELECT 'samples' AS feed, source_file, {FILE_YEAR} AS annee_fichier, COUNT(*) AS nb_lignes FROM plv_samples GROUP BY source_file
UNION ALL SELECT 'results', source_file, {FILE_YEAR}, COUNT(*) FROM plv_results GROUP BY source_file
UNION ALL SELECT 'stations', source_file, {FILE_YEAR}, COUNT(*) FROM udi_links GROUP BY source_file"""

TITLECASE_NAMES_SQL = f"""
SELECT kind, raw_name, CASE WHEN {clean('raw_name')} IS NULL THEN NULL ELSE
  array_to_string(list_transform(regexp_extract_all({clean('raw_name')}, '(\\p{{L}}+|\\P{{L}}+)'),
    lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1:1]) || lower(r[2:]) ELSE r END), '') END AS name_clean
FROM (SELECT DISTINCT 'nomcommune' AS kind, nomcommune AS raw_name FROM udi_links WHERE nomcommune IS NOT NULL
      UNION SELECT DISTINCT 'nomreseau', nomreseau FROM udi_links WHERE nomreseau IS NOT NULL)"""

STATIONS_HISTORY_MERGE_SQL = f"""WITH cleaned AS (
  SELECT {code('inseecommune')} AS code_commune, {code('cdreseau')} AS code_reseau, {day(clean('debutalim'))} AS debut_alim,
         CAST({FILE_YEAR} AS INTEGER) AS annee
  FROM udi_links WHERE regexp_full_match({FILE_YEAR}, '[0-9]{{4}}'))
SELECT code_commune, code_reseau, debut_alim, MIN(annee) AS premiere_annee, MAX(annee) AS derniere_annee,
       COUNT(DISTINCT annee) AS nb_annees, MAX(annee) = (SELECT MAX(annee) FROM cleaned) AS actif
FROM cleaned WHERE code_commune IS NOT NULL AND code_reseau IS NOT NULL GROUP BY 1, 2, 3"""


def _count_true(sql: str) -> str:
    """Rewrite ``count_if(c)`` as a sum that is 0, not null, when every ``c`` is null."""
    out, i = [], 0
    while True:
        j = sql.find("count_if(", i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, k = 0, j + len("count_if")
        while True:
            if sql[k] == "(":
                depth += 1
            elif sql[k] == ")":
                depth -= 1
                if depth == 0:
                    break
            k += 1
        inner = _count_true(sql[j + len("count_if("):k])
        out.append(sql[i:j] + f"SUM(CASE WHEN {inner} THEN 1 ELSE 0 END)")
        i = k + 1


for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = _count_true(globals()[_name])

PARAMETER_LIMIT_CHANGES_SQL = _count_true(f"""WITH {SILVER_RESULTS_CTE},
usual AS (
  SELECT code_parametre, CAST(annee_fichier AS INTEGER) AS annee,
         arg_min(limite_qualite_parametre, (-n, limite_qualite_parametre)) AS limite_qualite_parametre
  FROM (SELECT code_parametre, annee_fichier, limite_qualite_parametre, COUNT(*) AS n FROM silver_results
        WHERE regexp_full_match(annee_fichier, '[0-9]{{4}}') AND limite_qualite_parametre IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT code_parametre, annee_precedente, limite_precedente, annee, limite_qualite_parametre FROM (
  SELECT *, lag(annee) OVER (PARTITION BY code_parametre ORDER BY annee) AS annee_precedente,
            lag(limite_qualite_parametre) OVER (PARTITION BY code_parametre ORDER BY annee) AS limite_precedente
  FROM usual)
WHERE limite_precedente IS NOT NULL AND limite_precedente <> limite_qualite_parametre""")

VALUE_OUTLIERS_SQL = f"""WITH {SILVER_RESULTS_CTE},
measured AS (SELECT *, {decimal('valeur_traduite')} AS valeur FROM silver_results),
ranked AS (SELECT code_parametre, code_unite_ref, valeur, row_number() OVER (PARTITION BY code_parametre, code_unite_ref ORDER BY valeur) AS k,
                  count(*) OVER (PARTITION BY code_parametre, code_unite_ref) AS n FROM measured WHERE valeur IS NOT NULL),
bounds AS (SELECT code_parametre, code_unite_ref, max(valeur) FILTER (k = (n + 3) // 4) AS q1, max(valeur) FILTER (k = (3 * n + 3) // 4) AS q3
           FROM ranked GROUP BY 1, 2)
SELECT id_prelevement, m.code_parametre, reference_analyse, m.code_unite_ref, valeur, q1 - 3 * (q3 - q1) AS borne_basse, q3 + 3 * (q3 - q1) AS borne_haute
FROM measured m JOIN bounds b ON m.code_parametre = b.code_parametre AND m.code_unite_ref IS NOT DISTINCT FROM b.code_unite_ref
WHERE valeur < q1 - 3 * (q3 - q1) OR valeur > q3 + 3 * (q3 - q1)"""

DESCRIBED_FACT_SQL = with_star("""
SELECT f.code_prelevement, r.code_parametre, r.reference_analyse, t.date, f.code_commune, f.code_reseau, f.resultat_numerique,
       f.statut_conformite, f.conformite_bacterio, f.stations_id IS NOT NULL AS station_trouvee, s.debut_alim
FROM fact_analyses f JOIN dim_temps t ON f.date_id = t.date_id
LEFT JOIN silver_results r ON f.parametres_id = r.parametres_id LEFT JOIN silver_stations s ON f.stations_id = s.stations_id""")

_EXCEEDANCES_CTE = f"""
bounds AS (
  SELECT parametres_id, code_parametre, regexp_extract(t, '^(<=|<)', 1) AS op,
         TRY_CAST(replace(regexp_extract(t, '^(?:<=|<)([+-]?[0-9]+(?:[.,][0-9]+)?)', 1), ',', '.') AS DOUBLE) AS bound
  FROM (SELECT *, regexp_replace(trim(limite_qualite_parametre, {WS}), '{WS_CLASS}', '', 'g') AS t FROM silver_results)),
over_limit AS (
  SELECT f.*, b.code_parametre, t.annee
  FROM fact_analyses f JOIN bounds b USING (parametres_id) JOIN dim_temps t USING (date_id)
  WHERE (b.op = '<=' AND f.resultat_numerique > b.bound) OR (b.op = '<' AND f.resultat_numerique >= b.bound))"""

NONCOMPLIANCE_CAUSES_SQL = f"""WITH {STAR_CTES},{_EXCEEDANCES_CTE},
refused AS (SELECT DISTINCT t.annee, f.code_prelevement, f.date_id FROM fact_analyses f JOIN dim_temps t USING (date_id)
            WHERE f.statut_conformite = 'non_conforme'),
causes AS (SELECT DISTINCT r.*, o.code_parametre FROM refused r LEFT JOIN over_limit o USING (code_prelevement, date_id)),
counted AS (SELECT *, count(code_parametre) OVER (PARTITION BY code_prelevement, date_id) AS n FROM causes)
SELECT c.annee, c.code_parametre, c.nb, c.seule, {pct('c.nb', 'a.total')} AS part
FROM (SELECT annee, code_parametre, count(*) AS nb, count_if(n = 1) AS seule FROM counted GROUP BY 1, 2) c
JOIN (SELECT annee, count(*) AS total FROM refused GROUP BY 1) a USING (annee)"""


def _sample_rate(flag: str) -> str:
    refused, accepted = f"count_if(list_contains({flag}, 'N'))", f"count_if(list_contains({flag}, 'C') AND NOT list_contains({flag}, 'N'))"
    return pct(accepted, f"{accepted} + {refused}")


COMMUNE_ANNUAL_BULLETIN_SQL = f"""WITH {STAR_CTES},{_EXCEEDANCES_CTE},
lines AS (SELECT *, CAST(year(date_prelevement) AS INTEGER) AS annee FROM silver_samples),
by_sample AS (SELECT annee, code_commune, id_prelevement, list(coalesce(conformite_bacterio, '')) AS b, list(coalesce(conformite_chimique, '')) AS c
              FROM lines GROUP BY ALL),
rates AS (SELECT annee, code_commune, count(*) AS n, {_sample_rate('b')} AS tb, {_sample_rate('c')} AS tc FROM by_sample GROUP BY ALL),
last_line AS (SELECT * FROM lines QUALIFY row_number() OVER (
                PARTITION BY annee, code_commune ORDER BY date_prelevement DESC, id_prelevement DESC, code_reseau DESC) = 1),
networks AS (SELECT annee, code_commune, list(DISTINCT code_reseau ORDER BY code_reseau) AS reseaux FROM lines GROUP BY ALL),
per_parameter AS (SELECT annee, code_commune, code_parametre, count(*) AS n, max(resultat_numerique) AS v FROM over_limit GROUP BY ALL),
per_commune AS (SELECT annee, code_commune, list(row(code_parametre, n, v) ORDER BY code_parametre) AS found FROM per_parameter GROUP BY ALL)
SELECT annee, code_commune, l.nom_commune, r.n, reseaux, tb, tc, l.date_prelevement, l.conclusion, coalesce(found, [])
FROM rates r JOIN last_line l USING (annee, code_commune) JOIN networks USING (annee, code_commune)
LEFT JOIN per_commune USING (annee, code_commune)"""
