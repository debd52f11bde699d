import glob
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from aqualake.jobs import stream_jobs
from aqualake.session import dataset_root
from aqualake.sources.tables import LayerStore
from aqualake.streaming import status


def split_by_time(path, column, out_dir, parts):
    """Write a table as several files in ``column`` order, oldest first."""
    table = pq.read_table(path).sort_by(column)
    os.makedirs(out_dir, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), os.path.join(out_dir, f"part-{i // step:04d}.parquet"))
        os.utime(os.path.join(out_dir, f"part-{i // step:04d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_daily_status_and_alerts_match_batch(spark, small_dir, scratch_dir):
    src = f"{scratch_dir}/landed"
    split_by_time(os.path.join(small_dir, "landed_results.parquet"), "ingestion_timestamp", src, 3)
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    flags = status.sample_day_flags(stream)
    status.write_change_log(flags, f"{scratch_dir}/days/log", f"{scratch_dir}/ckpt")
    got = status.daily_status(status.latest_versions(LayerStore(spark, scratch_dir), "days", ["code_prelevement", "jour"], flags.schema))
    batch_flags = status.sample_day_flags(spark.read.parquet(src))
    expected = status.daily_status(batch_flags)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

    alerts = status.noncompliance_alerts(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src))
    status.write_alerts(alerts, f"{scratch_dir}/alerts/log", f"{scratch_dir}/raised", f"{scratch_dir}/ackpt")
    latest = status.latest_versions(LayerStore(spark, scratch_dir), "alerts", ["code_prelevement"], alerts.schema)
    expected_alerts = status.noncompliance_alerts(spark.read.parquet(src))
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, expected_alerts.collect()))


def test_daily_status_resumes_after_a_stop(spark, small_dir, scratch_dir):
    src = f"{scratch_dir}/landed"
    split_by_time(os.path.join(small_dir, "landed_results.parquet"), "ingestion_timestamp", src, 4)
    schema = spark.read.parquet(src).schema
    visible = f"{scratch_dir}/visible"
    os.makedirs(visible)
    files = sorted(os.listdir(src))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(visible)
        flags = status.sample_day_flags(stream)
        status.write_change_log(flags, f"{scratch_dir}/days/log", f"{scratch_dir}/ckpt")
        return status.daily_status(status.latest_versions(LayerStore(spark, scratch_dir), "days", ["code_prelevement", "jour"], flags.schema))

    for name in files[:1]:
        os.link(os.path.join(src, name), os.path.join(visible, name))
    run()
    for name in files[1:]:
        os.link(os.path.join(src, name), os.path.join(visible, name))
    resumed = sorted(map(tuple, run().collect()))
    expected = sorted(map(tuple, status.daily_status(status.sample_day_flags(spark.read.parquet(src))).collect()))
    assert resumed == expected


def test_each_alert_is_raised_once(spark, scratch_dir):
    # Made-up results: sample A fails in all three batches, B from the second on, C never.
    flags = list(status.STATUS_FLAGS)
    names = ["code_prelevement", "code_commune", "date_prelevement", *flags, "ingestion_timestamp"]
    schema = ", ".join(f"{n} string" for n in names[:-1]) + ", ingestion_timestamp timestamp"
    source = f"{scratch_dir}/landed"
    for day, failing in enumerate(["A", "AB", "AB"], start=1):
        rows = [(s, "58001", "2024-03-01 08:00:00", *["N" if s in failing else "C"] * len(flags), datetime(2024, 3, day)) for s in "ABC"]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        alerts = status.noncompliance_alerts(stream)
        status.write_alerts(alerts, f"{scratch_dir}/alerts/log", f"{scratch_dir}/raised", f"{scratch_dir}/checkpoint")
    raised = status.read_log(spark, f"{scratch_dir}/raised", alerts.schema)
    assert sorted((r.code_prelevement, r.premiere_detection.day) for r in raised.collect()) == [("A", 1), ("B", 2)]
    latest = status.latest_versions(LayerStore(spark, scratch_dir), "alerts", ["code_prelevement"], alerts.schema)
    assert sorted((r.code_prelevement, r.nb_lignes_nc) for r in latest.collect()) == [("A", 3), ("B", 2)]


@pytest.mark.parametrize("feed, job", [
    ("landed_results", stream_jobs.stream_noncompliance_alerts),
    ("landed_results", stream_jobs.stream_daily_api_status),
    ("page_responses", stream_jobs.stream_api_star),
    ("page_responses", stream_jobs.stream_api_results_ingest),
])
def test_small_files_share_a_micro_batch(spark, small_dir, scratch_dir, feed, job):
    """Each batch has its own jobs and commits, so their number must not follow that of the files."""
    time = {"landed_results": "ingestion_timestamp", "page_responses": "received_at"}[feed]
    split_by_time(os.path.join(small_dir, f"{feed}.parquet"), time, f"{scratch_dir}/{feed}.parquet", 4)
    assert job(spark, scratch_dir).count() > 0
    commits = glob.glob(f"{dataset_root(spark, scratch_dir)}/streams/**/commits/[0-9]*", recursive=True)
    assert [os.path.basename(c) for c in commits] == ["0"]
