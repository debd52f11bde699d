"""Jobs cover the whole input whatever its storage, and fail when a column is missing."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from aqualake.jobs import file_jobs, io_jobs, stream_jobs
from aqualake.plans.file_run import run_file_chain
from aqualake.sources.files import csv_glob_scan
from aqualake.sources.tables import LayerStore


@pytest.mark.parametrize("job", [stream_jobs.stream_daily_api_status, stream_jobs.stream_noncompliance_alerts])
def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch_dir, job):
    table = spark.read.parquet(f"{small_dir}/landed_results.parquet")
    table.repartition(3).write.parquet(f"{scratch_dir}/landed_results.parquet")
    one_file, folder = (sorted(map(str, job(spark, d).drop("premiere_detection").collect())) for d in (small_dir, scratch_dir))
    assert folder == one_file and folder


def test_sql_kpi_follows_its_input(spark, small_dir, scratch_dir):
    for name in ("plv_samples", "plv_results", "udi_links"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch_dir)
    before = io_jobs.kpi_sql_over_parquet(spark, scratch_dir).agg(F.sum("nb_analyses")).first()[0]
    kept = spark.read.parquet(f"{small_dir}/plv_samples.parquet").where("crc32(referenceprel) % 2 = 0")
    kept.write.mode("overwrite").parquet(f"{scratch_dir}/plv_samples.parquet")
    assert 0 < io_jobs.kpi_sql_over_parquet(spark, scratch_dir).agg(F.sum("nb_analyses")).first()[0] < before


def test_a_feed_without_a_required_column_is_an_error(spark, small_dir, scratch_dir):
    for name in ("plv_results", "udi_links"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch_dir)
    spark.read.parquet(f"{small_dir}/plv_samples.parquet").drop("dateprel").write.parquet(f"{scratch_dir}/plv_samples.parquet")
    for job in (file_jobs.silver_samples, file_jobs.gold_dim_time):
        with pytest.raises(ValueError, match="dateprel"):
            job(spark, scratch_dir)


def test_restart_after_bronze_keeps_types(spark, small_dir, scratch_dir):
    store = LayerStore(spark, scratch_dir)
    names = {"samples": "plv_samples", "results": "plv_results", "stations": "udi_links"}
    run_file_chain(spark, {k: spark.read.parquet(f"{small_dir}/{v}.parquet") for k, v in names.items()}, store)
    first = store.read("silver", "samples").dtypes
    run_file_chain(spark, None, store, skip=["bronze_samples", "bronze_results", "bronze_stations"])
    assert store.read("silver", "samples").dtypes == first


def test_quoted_fields_of_split_files(spark, scratch_dir):
    with open(f"{scratch_dir}/a.txt", "w", encoding="utf-8") as f:
        f.write('x,y\n"a ""b"", c",1\n')
    assert [tuple(r) for r in csv_glob_scan(spark, f"{scratch_dir}/*.txt", lineage=False).collect()] == [('a "b", c', "1")]


def test_kpis_number_no_measurements(spark, small_dir):
    plan = file_jobs.kpi_compliance_by_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" not in plan
