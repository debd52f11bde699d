import pytest
from pyspark.sql import functions as F

from aqualake.jobs import analytics_jobs, file_jobs
from aqualake.jobs.common import file_star
from aqualake.operators.quality import QualityGateError
from aqualake.plans import file_star as fs
from aqualake.plans import kpis
from aqualake.plans.file_run import run_file_chain
from aqualake.sources.tables import LayerStore

from . import feeds


def build(spark, s_rows, r_rows, st_rows):
    return fs.build_file_star(feeds.samples(spark, s_rows), feeds.results(spark, r_rows), feeds.stations(spark, st_rows))


def test_bronze_year_and_values_unchanged(spark):
    raw = feeds.samples(spark, [
        {"referenceprel": " 02a00001234 ", "source_file": "DIS_PLV_2023.txt"},
        {"referenceprel": "x", "source_file": "DIS_PLV_2023_058.txt"},
    ])
    got = fs.bronze_samples(raw).select("referenceprel", "annee_fichier").collect()
    assert [tuple(r) for r in got] == [(" 02a00001234 ", "2023"), ("x", "")]


def test_silver_samples_cleaning_and_dedup(spark):
    rows = [
        {"referenceprel": " 05800000001 ", "cdreseau": "058000001", "inseecommuneprinc": "58271", "dateprel": "2024-03-01",
         "nomcommuneprinc": " SAINT-ÉLOI  ", "plvconformitebacterio": " c "},
        {"referenceprel": "05800000001\t", "cdreseau": "058000001", "inseecommuneprinc": "58271", "dateprel": "2024-03-01 00:00:00",
         "nomcommuneprinc": "saint-éloi", "plvconformitebacterio": "C"},
        {"referenceprel": None, "cdreseau": "058000001", "inseecommuneprinc": "58271", "dateprel": "2024-03-01"},
        {"referenceprel": "05800000002", "cdreseau": "058000001", "inseecommuneprinc": "58271", "dateprel": "2024-02-30"},
        {"referenceprel": "05800000003", "cdreseau": "nan", "inseecommuneprinc": "58271", "dateprel": "2024-02-01"},
    ]
    out = fs.silver_samples(fs.bronze_samples(feeds.samples(spark, rows))).collect()
    assert len(out) == 1
    row = out[0]
    assert row["id_prelevement"] == "05800000001"
    assert row["nom_commune"] == "Saint-éloi"
    assert row["conformite_bacterio"] == "C"


def test_silver_samples_requires_columns(spark):
    raw = feeds.samples(spark, [{"referenceprel": "1"}]).drop("cdreseau", "dateprel")
    with pytest.raises(ValueError, match="code_reseau, date_prelevement"):
        fs.silver_samples(fs.with_file_year(raw))


def test_silver_results_ids_follow_key_order_and_survive_shuffles(spark):
    rows = [{"referenceprel": f"P{i % 7}", "cdparametre": str(1300 + i % 5), "referenceanl": f"a{i % 3}"} for i in range(60)]
    rows.append({"referenceprel": "p0", "cdparametre": "1300", "referenceanl": None})
    raw = feeds.results(spark, rows)
    first = fs.silver_results(fs.bronze_results(raw)).orderBy("parametres_id").collect()
    again = fs.silver_results(fs.bronze_results(raw.orderBy(F.rand(3)).repartition(5))).orderBy("parametres_id").collect()
    assert [r["parametres_id"] for r in first] == list(range(1, len(first) + 1))
    keys = [(r["code_parametre"], r["id_prelevement"], r["reference_analyse"]) for r in first]
    assert keys == sorted(keys)
    assert first == again


def test_fact_station_versions_and_single_network(spark):
    star = build(
        spark,
        [
            {"referenceprel": "S1", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "1995-05-01"},
            {"referenceprel": "S2", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "1998-05-01"},
            {"referenceprel": "S3", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "1999-01-01"},
            {"referenceprel": "S4", "cdreseau": "R2", "inseecommuneprinc": "C1", "dateprel": "2024-01-01", "plvconformitebacterio": "N"},
            {"referenceprel": "S4", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-01", "plvconformitebacterio": "N"},
            {"referenceprel": "S5", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-02"},
        ],
        [
            {"referenceprel": "S4", "cdparametre": "1", "referenceanl": "A"},
            {"referenceprel": "S9", "cdparametre": "1", "referenceanl": "A"},
            {"referenceprel": "S1", "cdparametre": "1", "referenceanl": "A", "valtraduite": "<0,5"},
            {"referenceprel": "S2", "cdparametre": "1", "referenceanl": "A", "valtraduite": "1 000,5"},
            {"referenceprel": "S3", "cdparametre": "1", "referenceanl": "A"},
        ],
        [
            {"inseecommune": "C1", "cdreseau": "R1", "debutalim": "1996-01-01"},
            {"inseecommune": "C1", "cdreseau": "R1", "debutalim": "1999-01-01"},
            {"inseecommune": "c1 ", "cdreseau": "r1", "debutalim": "1999-01-01", "source_file": "DIS_COM_UDI_2023.txt"},
        ],
    )
    ids = {(r["code_commune"], r["code_reseau"], str(r["debut_alim"])): r["stations_id"] for r in star.silver_stations.collect()}
    assert ids == {("C1", "R1", "1996-01-01"): 1, ("C1", "R1", "1999-01-01"): 2}
    fact = {r["code_prelevement"]: r for r in star.fact.collect()}
    assert set(fact) == {"S1", "S2", "S3", "S4", "S5"}
    assert fact["S1"]["stations_id"] is None and fact["S1"]["resultat_numerique"] is None
    assert fact["S2"]["stations_id"] == 1 and fact["S2"]["resultat_numerique"] == 1000.5
    assert fact["S3"]["stations_id"] == 2
    assert fact["S4"]["code_reseau"] == "R1" and fact["S4"]["statut_conformite"] == "non_conforme"
    assert fact["S5"]["parametres_id"] is None
    assert star.fact.count() == 5


def test_top_communes_ties_broken_by_name(spark):
    fact = spark.createDataFrame(
        [(i, "N") for i in range(1, 13)] + [(13, None)], "stations_id long, conformite_bacterio string"
    )
    names = spark.createDataFrame([(i, f"V{i:02d}") for i in range(1, 13)] + [(13, None)], "stations_id long, nom_commune string")
    got = [r["nom_commune"] for r in kpis.top_noncompliant_communes(fact, names).collect()]
    assert got == [f"V{i:02d}" for i in range(1, 11)]


def test_file_run_stages_gate_and_restart(spark, scratch_dir):
    feeds_ok = {
        "samples": feeds.samples(spark, [{"referenceprel": "S1", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-01"}]),
        "results": feeds.results(spark, [{"referenceprel": "S1", "cdparametre": "1", "referenceanl": "A"}]),
        "stations": feeds.stations(spark, [{"inseecommune": "C1", "cdreseau": "R1", "debutalim": "2000-01-01"}]),
    }
    store = LayerStore(spark, scratch_dir)
    full = sorted(run_file_chain(spark, feeds_ok, store).collect())
    rerun = sorted(run_file_chain(spark, None, store, skip=["bronze_samples", "bronze_results", "bronze_stations", "silver_samples"]).collect())
    assert full == rerun and len(full) == 1
    bad = dict(feeds_ok, samples=feeds.samples(spark, [
        {"referenceprel": "S1", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-01", "plvconformitebacterio": "X"}]))
    other = LayerStore(spark, scratch_dir + "/second")
    with pytest.raises(QualityGateError):
        run_file_chain(spark, bad, other)
    assert not other.exists("gold", "fact_analyses")


def test_quality_gate_passes_on_the_feeds(spark, small_dir):
    report = file_jobs.silver_quality_gate(spark, small_dir).collect()
    assert len(report) == 18 and all(r["passed"] for r in report)


def test_star_invariants_on_tables(spark, small_dir):
    star = file_star(spark, small_dir)
    for df, col in ((star.silver_results, "parametres_id"), (star.silver_stations, "stations_id"), (star.dim_time, "date_id")):
        agg = df.agg(F.count(F.lit(1)).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"), F.count_distinct(col).alias("d")).first()
        assert (agg["lo"], agg["hi"], agg["d"]) == (1, agg["n"], agg["n"])
    fact = star.fact
    keys = fact.groupBy("code_prelevement", "parametres_id", "date_id").count().where("count > 1").count()
    assert keys == 0
    samples_per_day = star.silver_samples.select("id_prelevement", F.to_date("date_prelevement")).distinct().count()
    assert fact.select("code_prelevement", "date_id").distinct().count() == samples_per_day


@pytest.mark.parametrize("name", ["kpi_compliance_by_year", "kpi_analyses_by_year_commune", "status_by_year", "compliance_by_commune"])
def test_queries_on_odd_rows(spark, odd_dir, name):
    job = getattr(file_jobs, name, None) or getattr(analytics_jobs, name)
    assert job(spark, odd_dir).count() > 0


def test_chain_from_yearly_text_extracts(spark, small_dir, scratch_dir):
    import os

    from aqualake.plans.file_run import extract_feeds
    from aqualake.sources.files import write_delimited

    # Write each feed as yearly comma-separated files named after their source file.
    for table in ("plv_samples", "plv_results", "udi_links"):
        feed = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        for (name,) in feed.select("source_file").distinct().collect():
            part = feed.where(F.col("source_file") == name).drop("source_file").coalesce(1)
            write_delimited(part, os.path.join(scratch_dir, "parts", name), sep=",")
            (produced,) = [f for f in os.listdir(os.path.join(scratch_dir, "parts", name)) if f.endswith(".csv")]
            os.link(os.path.join(scratch_dir, "parts", name, produced), os.path.join(scratch_dir, name))
    feeds = extract_feeds(spark, scratch_dir)
    from_text = fs.build_file_star(feeds["samples"], feeds["results"], feeds["stations"])
    from_tables = file_star(spark, small_dir)
    a = sorted(map(tuple, kpis.compliance_by_year(from_text.fact, from_text.dim_time).collect()))
    b = sorted(map(tuple, kpis.compliance_by_year(from_tables.fact, from_tables.dim_time).collect()))
    assert a == b


def test_fact_with_a_hot_sample_keeps_every_result(spark):
    samples = [{"referenceprel": "HOT", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-01"},
               {"referenceprel": "LONE", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-02"}]
    results = [{"referenceprel": "HOT", "cdparametre": str(1000 + i % 50), "referenceanl": f"A{i}"} for i in range(600)]
    results += [{"referenceprel": "GONE", "cdparametre": "1", "referenceanl": "A"}]
    star = build(spark, samples, results, [{"inseecommune": "C1", "cdreseau": "R1", "debutalim": "2000-01-01"}])
    counts = {r[0]: r[1] for r in star.fact.groupBy("code_prelevement").count().collect()}
    assert counts == {"HOT": 600, "LONE": 1}
    assert star.fact.where("code_prelevement = 'LONE' and parametres_id is null").count() == 1


def test_parameter_limit_changes_between_years(spark):
    from aqualake.plans import analytics

    rows = [("1340", "2022", "<=50 mg/l")] * 3 + [("1340", "2022", "<=40 mg/l")] + [("1340", "2023", "<=50 mg/l")] + \
        [("1340", "2024", "<=40 mg/l"), ("1340", "2024", "<=40 mg/l"), ("1340", "", "<=10 mg/l"), ("1350", "2024", None)]
    df = spark.createDataFrame(rows, "code_parametre string, annee_fichier string, limite_qualite_parametre string")
    got = [tuple(r) for r in analytics.parameter_limit_changes(df).collect()]
    assert got == [("1340", 2023, "<=50 mg/l", 2024, "<=40 mg/l")]


def test_star_is_the_same_whatever_the_input_partitioning(spark, small_dir):
    import os

    def feeds(parts, seed):
        out = []
        for table in ("plv_samples", "plv_results", "udi_links"):
            df = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
            out.append(df.orderBy(F.rand(seed)).repartition(parts))
        return out

    a = fs.build_file_star(*feeds(3, 1))
    b = fs.build_file_star(*feeds(11, 2))
    for name in ("silver_results", "silver_stations", "dim_time", "fact"):
        left = sorted(map(repr, getattr(a, name).collect()))
        right = sorted(map(repr, getattr(b, name).collect()))
        assert left == right, name


def test_failing_gate_leaves_its_report(spark, scratch_dir):
    bad = {
        "samples": feeds.samples(spark, [
            {"referenceprel": "S1", "cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2024-01-01", "plvconformitebacterio": "X"}]),
        "results": feeds.results(spark, [{"referenceprel": "S1", "cdparametre": "1", "referenceanl": "A"}]),
        "stations": feeds.stations(spark, [{"inseecommune": "C1", "cdreseau": "R1", "debutalim": "2000-01-01"}]),
    }
    store = LayerStore(spark, scratch_dir)
    with pytest.raises(QualityGateError):
        run_file_chain(spark, bad, store)
    report = store.read("quality", "silver_report").collect()
    assert len(report) == 18 and [r["column_name"] for r in report if not r["passed"]] == ["conformite_bacterio"]
