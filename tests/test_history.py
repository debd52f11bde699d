import os

from pyspark.sql import functions as F

from aqualake.plans import file_star as fs
from aqualake.plans import history
from aqualake.sources.tables import LayerStore

from . import feeds


def test_history_merge_order_independent(spark, scratch_dir):
    rows = [
        {"inseecommune": "C1", "cdreseau": "R1", "debutalim": "2000-01-01", "source_file": "DIS_COM_UDI_2022.txt"},
        {"inseecommune": "c1 ", "cdreseau": "R1", "debutalim": "2000-01-01", "source_file": "DIS_COM_UDI_2023.txt"},
        {"inseecommune": "C1", "cdreseau": "R1", "debutalim": "2010-01-01", "source_file": "DIS_COM_UDI_2024.txt"},
        {"inseecommune": "C2", "cdreseau": "R1", "debutalim": None, "source_file": "DIS_COM_UDI_2022.txt"},
        {"inseecommune": "C3", "cdreseau": "R1", "debutalim": None, "source_file": "DIS_COM_UDI_2022_058.txt"},
    ]
    bronze = fs.bronze_stations(feeds.stations(spark, rows))
    whole = sorted(map(tuple, history.merge_station_extracts(LayerStore(spark, f"{scratch_dir}/whole"), bronze).collect()))
    by_year = LayerStore(spark, f"{scratch_dir}/by_year")
    for y in ("2024", "2022", "2023", "2022"):
        merged = history.merge_station_extracts(by_year, bronze.where(F.col("annee_fichier") == y))
    assert sorted(map(tuple, merged.collect())) == whole
    by_key = {(r[0], str(r[2])): r for r in whole}
    assert by_key[("C1", "2000-01-01")][3:] == (2022, 2023, 2, False)
    assert by_key[("C1", "2010-01-01")][3:] == (2024, 2024, 1, True)
    assert ("C3", "None") not in by_key


def test_upsert_keeps_ids_and_is_idempotent(spark):
    old = [{"referenceprel": f"P{i}", "cdparametre": "1", "referenceanl": "A", "valtraduite": "1", "source_file": "DIS_RESULT_2023.txt"} for i in range(5)]
    new = [{"referenceprel": "P1", "cdparametre": "1", "referenceanl": "A", "valtraduite": "9", "source_file": "DIS_RESULT_2024.txt"},
           {"referenceprel": "P0", "cdparametre": "2", "referenceanl": "A", "source_file": "DIS_RESULT_2024.txt"},
           {"referenceprel": "P9", "cdparametre": "1", "referenceanl": "A", "source_file": "DIS_RESULT_2024.txt"}]
    existing = fs.silver_results(fs.bronze_results(feeds.results(spark, old)))
    batch = history.clean_result_batch(fs.bronze_results(feeds.results(spark, new)))
    once = history.upsert_results(existing, batch)
    rows = {(r["id_prelevement"], r["code_parametre"]): r for r in once.collect()}
    assert rows[("P1", "1")]["parametres_id"] == 2 and rows[("P1", "1")]["valeur_traduite"] == "9"
    assert rows[("P0", "2")]["parametres_id"] == 6 and rows[("P9", "1")]["parametres_id"] == 7
    twice = history.upsert_results(once, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_results_are_updated_in_place_and_a_cut_replacement_is_mended(spark, scratch_dir):
    line = lambda sample, value, year: {"referenceprel": sample, "cdparametre": "1", "referenceanl": "A", "valtraduite": value, "source_file": f"DIS_RESULT_{year}.txt"}
    store = LayerStore(spark, scratch_dir)
    store.write(fs.silver_results(fs.bronze_results(feeds.results(spark, [line("P1", "1", 2023), line("P2", "2", 2023)]))), "silver", "results")
    batch = fs.bronze_results(feeds.results(spark, [line("P2", "7", 2024), line("P3", "3", 2024)]))
    expected = [(1, "P1", "1"), (2, "P2", "7"), (3, "P3", "3")]
    seen = lambda df: sorted(map(tuple, df.select("parametres_id", "id_prelevement", "valeur_traduite").collect()))
    assert seen(history.update_results(store, batch)) == seen(store.read("silver", "results")) == expected
    # A write that stops half-way leaves an empty folder without its mark of success.
    os.rename(store.path("silver", "results"), f"{scratch_dir}/cut")
    os.makedirs(store.path("silver", "results"))
    assert seen(history.update_results(store, batch)) == expected
