import os

import pytest
from pyspark.sql import functions as F

from aqualake.jobs import io_jobs
from aqualake.sources.files import csv_glob_scan, read_delimited, write_delimited


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_scan_binds_by_name_and_keeps_codes(spark, scratch_dir):
    write_text(f"{scratch_dir}/DIS_X_2023.txt", "a,b\n09,x\n")
    write_text(f"{scratch_dir}/DIS_X_2024.txt", "b,a,c\ny,2A,z\n")
    rows = csv_glob_scan(spark, f"{scratch_dir}/DIS_X_*.txt").select("a", "b", "c", "source_file").orderBy("a").collect()
    assert [tuple(r) for r in rows] == [("09", "x", None, "DIS_X_2023.txt"), ("2A", "y", "z", "DIS_X_2024.txt")]


def test_csv_scan_without_match_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        csv_glob_scan(spark, f"{scratch_dir}/nothing_*.txt")


def test_multiline_fields_stay_one_record(spark, scratch_dir):
    write_text(f"{scratch_dir}/m.txt", 'id,txt\n1,"a, ""quoted""\nline"\n2,plain\n')
    rows = csv_glob_scan(spark, f"{scratch_dir}/m.txt", multiline=True).orderBy("id").collect()
    assert [r["txt"] for r in rows] == ['a, "quoted"\nline', "plain"]


def test_semicolon_round_trip_keeps_spaces(spark, scratch_dir):
    # Made-up values with separators, quotes, tabs and line breaks.
    values = [(" 09 ", 'a;b "c"\nd', "\tx"), ("", None, "y")]
    df = spark.createDataFrame(values, "a string, b string, c string")
    write_delimited(df, f"{scratch_dir}/out", sep=";")
    back = {tuple(r) for r in read_delimited(spark, f"{scratch_dir}/out", sep=";", schema=df.schema).collect()}
    assert back == {(" 09 ", 'a;b "c"\nd', "\tx"), (None, None, "y")}


def test_sequential_ids_follow_storage_order(spark, small_dir):
    import pyarrow.parquet as pq

    stored = pq.read_table(os.path.join(small_dir, "plv_samples.parquet")).column("referenceprel").to_pylist()
    got = io_jobs.sequential_ids_input_order(spark, small_dir).orderBy("line_id").collect()
    assert [r["line_id"] for r in got] == list(range(1, len(stored) + 1))
    assert [r["referenceprel"] for r in got] == stored


def test_sql_over_both_storage_forms(spark, small_dir):
    csv_form = sorted(tuple(r) for r in io_jobs.kpi_sql_over_star(spark, small_dir).collect())
    parquet_form = sorted(tuple(r) for r in io_jobs.kpi_sql_over_parquet(spark, small_dir).collect())
    from aqualake.jobs import file_jobs

    direct = sorted(tuple(r) for r in file_jobs.kpi_analyses_by_year_commune(spark, small_dir).collect())
    assert csv_form == parquet_form == direct


def test_semicolon_export_job_round_trips_feed(spark, small_dir):
    back = io_jobs.semicolon_csv_export(spark, small_dir)
    feed = spark.read.parquet(os.path.join(small_dir, "plv_samples.parquet"))
    empty_to_null = feed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in feed.columns])
    assert back.exceptAll(empty_to_null).count() == 0 and empty_to_null.exceptAll(back).count() == 0


def test_command_line_lists_and_runs_jobs(spark, small_dir, scratch_dir, capsys):
    from aqualake.__main__ import available_jobs, main

    assert {"kpi_compliance_by_year", "file_star_run", "api_fetch_audit"} <= set(available_jobs())
    main(["kpi_compliance_by_year", small_dir, "--out", f"{scratch_dir}/kpi"])
    assert spark.read.parquet(f"{scratch_dir}/kpi").count() > 0


def test_the_stored_star_numbers_its_measurements_once(spark, small_dir, monkeypatch):
    from aqualake.jobs import io_jobs
    from aqualake.plans import file_star

    numbered, number = [], file_star.surrogate_key
    monkeypatch.setattr(file_star, "surrogate_key", lambda df, name, *args: numbered.append(name) or number(df, name, *args))
    assert io_jobs.kpi_sql_over_star(spark, small_dir).count() > 0
    assert numbered == ["parametres_id"]
