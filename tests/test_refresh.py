"""Tables brought up to date with new extracts equal tables built from all extracts."""

import random

import pytest

from aqualake.jobs.common import file_feeds
from aqualake.operators.ids import lasting_ids
from aqualake.operators.quality import QualityGateError
from aqualake.plans import file_star as fs
from aqualake.plans import history, refresh, star_sql
from aqualake.plans.file_run import run_file_chain
from aqualake.plans.outliers import value_outliers
from aqualake.sources.tables import LayerStore

from . import feeds
from .oracle import assert_same


@pytest.mark.parametrize("newest", ["2024", "2021"])
def test_refreshed_star_equals_a_full_build(spark, small_dir, scratch_dir, newest):
    stores = [LayerStore(spark, f"{scratch_dir}/{name}") for name in ("old", "new", "again")]
    is_new = fs.file_year("source_file") == newest
    parts = [{name: df.where(keep) for name, df in file_feeds(spark, small_dir).items()} for keep in (~is_new, is_new)]
    run_file_chain(spark, parts[0], stores[0])
    once = refresh.refresh_file_star(parts[1], stores[0], stores[1])
    assert_same(refresh.described_fact(stores[1]), small_dir, star_sql.DESCRIBED_FACT_SQL)
    twice = refresh.refresh_file_star(parts[1], stores[1], stores[2])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Known measurements keep their ids.
    key = ["parametres_id", *history.RESULT_KEY]
    old, new = [s.read("silver", "results").select(*key) for s in stores[:2]]
    assert old.exceptAll(new).count() == 0


def test_new_lines_change_old_fact_rows(spark, scratch_dir):
    """Made up: a copy that sorts first, first results of an old sample, and a closer station version."""
    sample = {"cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2023-05-02", "source_file": "DIS_PLV_2023.txt"}
    result = {"cdparametre": "1", "referenceanl": "A", "valtraduite": "5", "source_file": "DIS_RESULT_2023.txt"}
    link = {"inseecommune": "C1", "cdreseau": "R1", "debutalim": "2000-01-01", "source_file": "DIS_COM_UDI_2023.txt"}
    old = {
        "samples": feeds.samples(spark, [sample | {"referenceprel": p} for p in ("P1", "P2", "P3")]),
        "results": feeds.results(spark, [result | {"referenceprel": p} for p in ("P1", "P3")]),
        "stations": feeds.stations(spark, [link]),
    }
    new = {
        "samples": feeds.samples(spark, [sample | {"referenceprel": "P3", "plvconformitebacterio": "N", "heureprel": "07h00", "source_file": "DIS_PLV_2024.txt"}]),
        "results": feeds.results(spark, [result | {"referenceprel": p, "valtraduite": "4", "source_file": "DIS_RESULT_2024.txt"} for p in ("P1", "P2")]),
        "stations": feeds.stations(spark, [link | {"debutalim": "2023-01-01", "source_file": "DIS_COM_UDI_2024.txt"}]),
    }
    star, renewed = LayerStore(spark, f"{scratch_dir}/star"), LayerStore(spark, f"{scratch_dir}/renewed")
    run_file_chain(spark, old, star)
    refresh.refresh_file_star(new, star, renewed)
    rows = {r.code_prelevement: r for r in refresh.described_fact(renewed).collect()}
    assert {p: (r.resultat_numerique, r.statut_conformite, str(r.debut_alim)) for p, r in rows.items()} == {
        "P1": (4.0, "conforme", "2023-01-01"), "P2": (4.0, "conforme", "2023-01-01"), "P3": (5.0, "non_conforme", "2023-01-01"),
    }


def test_quality_results_follow_replaced_rows(spark, scratch_dir):
    """Made up: a sample of 2023 with a wrong flag is replaced by a copy in the extract of 2024; one file has no year."""
    sample = {"cdreseau": "R1", "inseecommuneprinc": "C1", "dateprel": "2023-05-02", "plvconformitebacterio": "X"}
    old = [sample | {"referenceprel": "P1", "source_file": "DIS_PLV_2023.txt"}, sample | {"referenceprel": "P2", "source_file": "other.txt"}]
    new = [sample | {"referenceprel": p, "heureprel": "07h00", "plvconformitebacterio": "C", "source_file": "DIS_PLV_2024.txt"} for p in ("P1", "P2", "P3")]
    none = {"results": feeds.results(spark, []), "stations": feeds.stations(spark, [])}
    stores = [LayerStore(spark, f"{scratch_dir}/{name}") for name in ("old", "new", "again")]
    first = fs.build_file_star(feeds.samples(spark, old), none["results"], none["stations"])
    for name in ("samples", "results", "stations"):
        stores[0].write(getattr(first, f"silver_{name}"), "silver", name)

    def years(store, check):
        rows = store.read("quality", "silver_report").where(f"table_name = 'samples' AND {check}").collect()
        return [(r.observed, r.passed, [tuple(y) for y in r.par_annee]) for r in rows]

    flags, count = "column_name = 'conformite_bacterio'", "check_name = 'row_count'"
    for before, after in zip(stores, stores[1:]):  # the second time, nothing changes
        with pytest.raises(QualityGateError, match="2 quality"):  # no results and no stations
            refresh.refresh_quality_gate(none | {"samples": feeds.samples(spark, new)}, before, after)
        assert years(after, count) == [(3, True, [("2024", 3)])]
        assert years(after, flags) == [(0, True, [("2024", 0)])]
    assert sorted(stores[0].read("quality", "by_year").where(flags).select("annee_fichier", "observed").collect(), key=str) == [("2023", 1), (None, 1)]
    assert stores[2].read("quality", "silver_report").count() == 18


def test_ids_of_vanished_measurements_come_back(spark, scratch_dir):
    store = LayerStore(spark, scratch_dir)

    def build(*samples):
        rows = [{"referenceprel": p, "cdparametre": "1", "referenceanl": "A"} for p in samples]
        built = history.rebuild_results(store, fs.bronze_results(feeds.results(spark, rows)))
        return {r.id_prelevement: (r.parametres_id, r.deja_connu) for r in built.collect()}

    assert build("P2", "P5") == {"P2": (1, False), "P5": (2, False)}
    assert build("P1", "P5") == {"P1": (3, False), "P5": (2, True)}
    assert build("P1", "P2", "P0") == {"P1": (3, True), "P2": (1, True), "P0": (4, False)}


def test_lasting_ids_of_an_empty_table(spark):
    known = spark.createDataFrame([("a", 7)], "k string, id long")
    assert lasting_ids(spark.createDataFrame([], "k string"), known, "id", ["k"]).collect() == []
    assert list(map(tuple, lasting_ids(spark.createDataFrame([("b",)], "k string"), known, "id", ["k"]).collect())) == [("b", 8)]


def test_outliers_of_a_hot_parameter_against_sorting(spark):
    rng = random.Random(2)
    rows = [("hot", None, round(rng.gauss(50, 3), 1)) for _ in range(3000)] + [("hot", None, v) for v in (500.0, -200.0)]
    rows += [("rare", "u", 1.0), ("rare", None, 9.0), *[("same", "u", 2.0)] * 9, ("same", "u", 2.1)]
    table = [(f"P{k}", p, "A", u, str(v).replace(".", ",")) for k, (p, u, v) in enumerate(rows)] + [("P", "hot", "A", None, "traces")]
    names = "id_prelevement string, code_parametre string, reference_analyse string, code_unite_ref string, valeur_traduite string"
    want = []
    for group in {r[:2] for r in rows}:
        values = sorted(r[2] for r in rows if r[:2] == group)
        q1, q3 = values[-(-len(values) // 4) - 1], values[-(-3 * len(values) // 4) - 1]
        low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        want += [(*group, v, low, high) for v in values if v < low or v > high]
    got = value_outliers(spark.createDataFrame(table, names)).select("code_parametre", "code_unite_ref", "valeur", "borne_basse", "borne_haute")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str) and len(want) >= 3
