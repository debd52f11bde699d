"""DuckDB statements stating what the API-chain queries return.

Written from the query definitions and run over the raw tables registered as
views under their own names (``landed_results``, ``landed_communes``,
``page_responses``, ``load_requests``, ``plv_samples``); the tests compare
them with the Spark plans. Queries whose output holds the load time have no
statement here.
"""

from __future__ import annotations

from aqualake.plans.star_sql import SILVER_SAMPLES_CTE, _count_true, clean, decimal, words

RESULT_FIELDS = (
    "code_departement", "nom_departement", "code_prelevement", "code_parametre", "code_parametre_se",
    "code_parametre_cas", "libelle_parametre", "libelle_parametre_maj", "libelle_parametre_web",
    "code_type_parametre", "code_lieu_analyse", "resultat_alphanumerique", "resultat_numerique",
    "libelle_unite", "code_unite", "limite_qualite_parametre", "reference_qualite_parametre",
    "code_commune", "nom_commune", "nom_uge", "nom_distributeur", "nom_moa", "reseaux",
    "date_prelevement", "conclusion_conformite_prelevement", "conformite_limites_bact_prelevement",
    "conformite_limites_pc_prelevement", "conformite_references_bact_prelevement",
    "conformite_references_pc_prelevement", "reference_analyse", "code_installation_amont",
    "nom_installation_amont",
)
PARAMETER_FIELDS = (
    "code_parametre", "code_parametre_se", "code_parametre_cas", "libelle_parametre",
    "libelle_parametre_maj", "libelle_parametre_web", "code_type_parametre",
    "limite_qualite_parametre", "reference_qualite_parametre",
)
FLAGS = (
    "conformite_limites_bact_prelevement", "conformite_limites_pc_prelevement",
    "conformite_references_bact_prelevement", "conformite_references_pc_prelevement",
)


def _day(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"


def _iso(expr: str) -> str:
    norm = f"replace(replace({expr}, 'T', ' '), 'Z', '')"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?Z?') "
        f"THEN coalesce(try_strptime({norm}, '%Y-%m-%d %H:%M:%S'), try_strptime({norm}, '%Y-%m-%d %H:%M:%S.%f')) END)"
    )


def _status(prefix: str = "") -> str:
    any_n = " OR ".join(f"{prefix}{f} = 'N'" for f in FLAGS)
    any_c = " OR ".join(f"{prefix}{f} = 'C'" for f in FLAGS)
    return f"CASE WHEN {any_n} THEN 'non_conforme' WHEN {any_c} THEN 'conforme' ELSE 'non_evalue' END"


WINDOWS_CTE = f"""
bounds AS (
  SELECT request_id, {_day('date_debut')} AS d0, {_day('date_fin')} AS d1 FROM load_requests
),
windows AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY m) AS INTEGER) AS window_no,
         CAST(greatest(CAST(m AS DATE), d0) AS TIMESTAMP) AS periode_debut,
         CAST(least(last_day(CAST(m AS DATE)), d1) AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 59 MINUTE + INTERVAL 59 SECOND AS periode_fin
  FROM (SELECT *, unnest(generate_series(date_trunc('month', d0), date_trunc('month', d1), INTERVAL 1 MONTH)) AS m
        FROM bounds WHERE d0 IS NOT NULL AND d1 IS NOT NULL AND d0 <= d1)
)"""

MONTHLY_REQUEST_WINDOWS_SQL = f"WITH {WINDOWS_CTE}\nSELECT request_id, window_no, periode_debut, periode_fin FROM windows"

API_REQUEST_PLAN_SQL = f"""WITH {WINDOWS_CTE},
depts AS (
  SELECT request_id, endpoint, page_size, unnest(list_distinct(list_filter(departements, lambda d: d IS NOT NULL AND d <> ''))) AS code_departement
  FROM load_requests
)
SELECT w.request_id, d.code_departement, w.window_no, d.endpoint, w.periode_debut, w.periode_fin, d.page_size
FROM windows w JOIN depts d ON d.request_id = w.request_id"""

API_FETCH_AUDIT_SQL = """WITH
rows AS (
  SELECT *, CASE WHEN http_status IN (200, 206) THEN 'ok'
                 WHEN endpoint = 'resultats_dis' AND (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504)) THEN 'retry'
                 ELSE 'fail' END AS kind,
         json_array_length(json_extract(body, '$.data')) AS n_records
  FROM page_responses
  WHERE (endpoint = 'resultats_dis' AND attempt <= 5) OR (endpoint <> 'resultats_dis' AND attempt = 1)
),
pages AS (
  SELECT request_id, page, any_value(endpoint) AS endpoint, any_value(code_departement) AS code_departement, any_value(size) AS size,
         arg_min(kind, (attempt, response_id)) FILTER (WHERE kind <> 'retry') AS dec_kind,
         arg_min(attempt, (attempt, response_id)) FILTER (WHERE kind <> 'retry') AS dec_attempt,
         arg_min(http_status, (attempt, response_id)) FILTER (WHERE kind <> 'retry') AS dec_status,
         arg_min(n_records, (attempt, response_id)) FILTER (WHERE kind <> 'retry') AS dec_records,
         arg_max(http_status, (attempt, response_id)) AS last_status,
         COUNT(DISTINCT attempt) AS tries
  FROM rows GROUP BY request_id, page
),
outcomes AS (
  SELECT request_id, page, endpoint, code_departement, size, coalesce(dec_kind, 'fail') AS kind,
         coalesce(dec_attempt, tries) AS attempts,
         CASE WHEN dec_kind IS NULL THEN last_status ELSE dec_status END AS status,
         CASE WHEN dec_kind = 'ok' THEN dec_records END AS n_records
  FROM pages
),
walked AS (
  SELECT *, coalesce(max(CASE WHEN kind <> 'ok' OR n_records IS NULL OR n_records < size THEN 1 ELSE 0 END)
                     OVER (PARTITION BY request_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0
            AND page = row_number() OVER (PARTITION BY request_id ORDER BY page) AS reached
  FROM outcomes
),
per_request AS (
  SELECT request_id, any_value(endpoint) AS endpoint, any_value(code_departement) AS code_departement,
         count_if(reached AND kind = 'ok') AS nb_pages,
         coalesce(sum(CASE WHEN reached THEN attempts END), 0) AS nb_tentatives,
         coalesce(sum(CASE WHEN reached AND kind = 'ok' THEN n_records END), 0) AS nb_enregistrements,
         max(page) FILTER (WHERE reached) AS last_page
  FROM walked GROUP BY request_id
)
SELECT p.request_id, p.endpoint, p.code_departement, p.nb_pages, p.nb_tentatives, p.nb_enregistrements,
       CASE WHEN w.kind = 'ok' AND w.n_records < w.size THEN 'ok' ELSE 'echec' END AS issue,
       CASE WHEN w.kind IS NOT NULL AND w.kind <> 'ok' THEN w.status END AS statut_echec,
       CASE WHEN w.kind = 'ok' AND w.n_records < w.size THEN NULL
            WHEN w.kind IS NULL THEN 1
            WHEN w.kind <> 'ok' THEN w.page
            ELSE w.page + 1 END AS page_echec
FROM per_request p LEFT JOIN walked w ON w.request_id = p.request_id AND w.page = p.last_page"""

_NINE = ", ".join(PARAMETER_FIELDS)

PARAMETERS_CTE = f"""
numbered AS (
  SELECT row_number() OVER (ORDER BY {", ".join(f + " NULLS FIRST" for f in PARAMETER_FIELDS)}) AS parametres_id, *
  FROM (SELECT DISTINCT {_NINE} FROM landed_results)
)"""

API_DIM_PARAMETERS_SQL = f"""WITH {PARAMETERS_CTE}
SELECT parametres_id, trim(code_parametre, ' ') AS code_parametre, trim(code_parametre_se, ' ') AS code_parametre_se,
       trim(code_parametre_cas, ' ') AS code_parametre_cas, {words("trim(libelle_parametre, ' ')")} AS libelle_parametre,
       upper(trim(libelle_parametre_maj, ' ')) AS libelle_parametre_maj, trim(libelle_parametre_web, ' ') AS libelle_parametre_web,
       trim(code_type_parametre, ' ') AS code_type_parametre, replace(limite_qualite_parametre, ',', '.') AS limite_qualite_parametre,
       replace(reference_qualite_parametre, ',', '.') AS reference_qualite_parametre
FROM numbered"""

ORPHAN_PARAMETER_KEYS_SQL = f"""WITH {PARAMETERS_CTE}
SELECT COUNT(*) AS nb_total,
       count_if(NOT EXISTS (SELECT 1 FROM numbered d WHERE {" AND ".join(f"d.{f} IS NOT DISTINCT FROM r.{f}" for f in PARAMETER_FIELDS)})) AS nb_orphelins
FROM landed_results r"""

_STATION_TEXT = ("code_commune", "nom_commune", "nom_quartier", "code_reseau", "nom_reseau")

API_SILVER_STATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY code_commune NULLS FIRST, code_reseau NULLS FIRST, annee NULLS FIRST) AS stations_id, * FROM (
  SELECT * FROM (
    SELECT {", ".join(f"{clean(c)} AS {c}" for c in _STATION_TEXT)},
           CASE WHEN regexp_full_match(trim(annee, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(annee, ' ') AS INTEGER) END AS annee,
           {_day('debut_alim')} AS debut_alim, source_api, page_api, ingestion_timestamp
    FROM landed_communes)
  WHERE code_commune IS NOT NULL AND code_reseau IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code_commune, code_reseau, annee
    ORDER BY nom_commune NULLS LAST, nom_quartier NULLS LAST, nom_reseau NULLS LAST, debut_alim NULLS LAST,
             source_api NULLS LAST, page_api NULLS LAST, ingestion_timestamp NULLS LAST) = 1)"""
API_DIM_STATIONS_SQL = (
    "SELECT stations_id, code_commune, nom_commune, nom_quartier, code_reseau, nom_reseau, annee, debut_alim FROM ("
    + API_SILVER_STATIONS_SQL
    + ")"
)

_TEXT_RESULT_FIELDS = [f for f in RESULT_FIELDS if f not in PARAMETER_FIELDS]
_FIRST_CODE = "NULLIF(regexp_extract(trim(r.reseaux), '^\\[\\s*\\{\\s*[''\"]code[''\"]\\s*:\\s*[''\"]([^''\"]*)[''\"]', 1), '')"

SILVER_API_RESULTS_CTE = f"""
{PARAMETERS_CTE},
looked AS (
  SELECT r.*, n.parametres_id, {_FIRST_CODE} AS first_code
  FROM landed_results r LEFT JOIN numbered n ON {" AND ".join(f"n.{f} IS NOT DISTINCT FROM r.{f}" for f in PARAMETER_FIELDS)}
),
api_silver AS (
  SELECT * FROM (
    SELECT {clean('code_departement')} AS code_departement, {clean('nom_departement')} AS nom_departement,
           {clean('code_prelevement')} AS code_prelevement, {clean('code_lieu_analyse')} AS code_lieu_analyse,
           replace({clean('resultat_alphanumerique')}, ',', '.') AS resultat_alphanumerique,
           {decimal(clean('resultat_numerique'))} AS resultat_numerique,
           {clean('libelle_unite')} AS libelle_unite, {clean('code_unite')} AS code_unite, {clean('code_commune')} AS code_commune,
           {clean('nom_commune')} AS nom_commune, {clean('nom_uge')} AS nom_uge, {clean('nom_distributeur')} AS nom_distributeur,
           {clean('nom_moa')} AS nom_moa, {clean('reseaux')} AS reseaux, {_iso(clean('date_prelevement'))} AS date_prelevement,
           {clean('conclusion_conformite_prelevement')} AS conclusion_conformite_prelevement,
           {", ".join(f"{clean(f)} AS {f}" for f in FLAGS)},
           {clean('reference_analyse')} AS reference_analyse, {clean('code_installation_amont')} AS code_installation_amont,
           {clean('nom_installation_amont')} AS nom_installation_amont, {clean('first_code')} AS code_reseau, parametres_id,
           {clean('source_api')} AS source_api, page_api, ingestion_timestamp,
           {_iso(clean('periode_debut'))} AS periode_debut, {_iso(clean('periode_fin'))} AS periode_fin
    FROM looked)
  WHERE code_prelevement IS NOT NULL AND reference_analyse IS NOT NULL AND date_prelevement IS NOT NULL AND parametres_id IS NOT NULL
),
api_dim_temps AS (
  SELECT row_number() OVER (ORDER BY d) AS date_id, d AS date, year(d) AS annee, month(d) AS mois, day(d) AS jour, quarter(d) AS trimestre
  FROM (SELECT DISTINCT CAST(date_prelevement AS DATE) AS d FROM api_silver)
),
api_fact AS (
  SELECT s.code_prelevement, s.code_commune, s.code_reseau, s.parametres_id, s.resultat_numerique,
         {_status('s.')} AS statut_conformite, t.date_id
  FROM api_silver s LEFT JOIN api_dim_temps t ON t.date = CAST(s.date_prelevement AS DATE)
)"""

API_SILVER_RESULTS_SQL = f"WITH {SILVER_API_RESULTS_CTE}\nSELECT * FROM api_silver"
API_DIM_TIME_SQL = f"WITH {SILVER_API_RESULTS_CTE}\nSELECT * FROM api_dim_temps"
API_FACT_ANALYSES_SQL = f"WITH {SILVER_API_RESULTS_CTE}\nSELECT * FROM api_fact"
API_COMPLIANCE_BY_MONTH_SQL = f"""WITH {SILVER_API_RESULTS_CTE}
SELECT annee, mois, nb_mesures, nb_conformes, nb_non_conformes, nb_non_evalues,
       CASE WHEN nb_mesures > 0 THEN ((20000 * nb_conformes + nb_mesures) // (2 * nb_mesures)) / 100.0 END AS taux_conformite
FROM (SELECT t.annee, t.mois, COUNT(*) AS nb_mesures, count_if(f.statut_conformite = 'conforme') AS nb_conformes,
             count_if(f.statut_conformite = 'non_conforme') AS nb_non_conformes, count_if(f.statut_conformite = 'non_evalue') AS nb_non_evalues
      FROM api_fact f JOIN api_dim_temps t ON f.date_id = t.date_id GROUP BY 1, 2)"""

_AUDIT = ("source_api", "page_api", "ingestion_timestamp", "periode_debut", "periode_fin")
_LEADING = ("code_prelevement", "code_parametre", "reference_analyse", "date_prelevement", "resultat_numerique",
            "code_commune", "reseaux", "conformite_limites_bact_prelevement")
API_RESULTS_DEDUP_SQL = f"""
SELECT {", ".join(_LEADING)},
       {", ".join(f"arg_min({a}, (ingestion_timestamp, page_api, periode_debut, source_api, periode_fin)) AS {a}" for a in _AUDIT)},
       COUNT(*) AS nb_chargements, {", ".join(f for f in RESULT_FIELDS if f not in _LEADING)}
FROM landed_results GROUP BY {", ".join(RESULT_FIELDS)}"""

FILE_API_SAMPLE_RECONCILIATION_SQL = f"""WITH {SILVER_SAMPLES_CTE}, {SILVER_API_RESULTS_CTE},
f AS (SELECT upper(trim(code_commune, ' ')) AS code_commune, month(date_prelevement) AS mois, COUNT(DISTINCT id_prelevement) AS n
      FROM silver_samples WHERE year(date_prelevement) = 2024 GROUP BY 1, 2),
a AS (SELECT upper(trim(code_commune, ' ')) AS code_commune, month(date_prelevement) AS mois, COUNT(DISTINCT code_prelevement) AS n
      FROM api_silver WHERE year(date_prelevement) = 2024 GROUP BY 1, 2)
SELECT coalesce(f.code_commune, a.code_commune) AS code_commune, coalesce(f.mois, a.mois) AS mois,
       coalesce(f.n, 0) AS nb_fichiers, coalesce(a.n, 0) AS nb_api, coalesce(a.n, 0) - coalesce(f.n, 0) AS ecart
FROM f FULL OUTER JOIN a ON f.code_commune = a.code_commune AND f.mois = a.mois"""

for _name in [n for n in list(globals()) if n.endswith("_SQL")]:
    globals()[_name] = _count_true(globals()[_name])

_STREAM_ROWS = f"""
rows AS (
  SELECT {clean('code_prelevement')} AS code_prelevement, {clean('code_commune')} AS code_commune,
         {_iso(clean('date_prelevement'))} AS date_prelevement, ingestion_timestamp,
         {" OR ".join(f"{clean(f)} = 'N'" for f in FLAGS)} AS any_n,
         {" OR ".join(f"{clean(f)} = 'C'" for f in FLAGS)} AS any_c
  FROM landed_results
)"""

STREAM_DAILY_API_STATUS_SQL = f"""WITH {_STREAM_ROWS},
flags AS (
  SELECT code_prelevement, CAST(date_prelevement AS DATE) AS jour,
         max(CASE WHEN any_n THEN 1 ELSE 0 END) AS has_n, max(CASE WHEN any_c THEN 1 ELSE 0 END) AS has_c
  FROM rows WHERE code_prelevement IS NOT NULL AND date_prelevement IS NOT NULL GROUP BY 1, 2
)
SELECT jour, CASE WHEN has_n = 1 THEN 'non_conforme' WHEN has_c = 1 THEN 'conforme' ELSE 'non_evalue' END AS statut_conformite,
       COUNT(*) AS nb_prelevements
FROM flags GROUP BY 1, 2"""

STREAM_NONCOMPLIANCE_ALERTS_SQL = f"""WITH {_STREAM_ROWS}
SELECT code_prelevement, MIN(code_commune) AS code_commune, MIN(date_prelevement) AS date_prelevement,
       MIN(ingestion_timestamp) AS premiere_detection, COUNT(*) AS nb_lignes_nc
FROM rows WHERE code_prelevement IS NOT NULL AND any_n GROUP BY 1"""
