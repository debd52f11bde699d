"""Streaming job entry points, each taking ``(spark, data_dir)``.

Each job runs its stream over everything the source holds now
(``availableNow``) and returns the resulting table. Checkpoints and sinks sit
under the lake folder of ``data_dir``, so running a job again resumes from
its checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from aqualake.session import dataset_root
from aqualake.sources.tables import LayerStore
from aqualake.streaming import pages, star, status

# Version of the streams' state layout: a change to a stateful operator's
# state gets new checkpoint folders instead of resuming an incompatible one.
STATE_LAYOUT = "v2"


def _stream_store(spark: SparkSession, data_dir: str, feed: str) -> LayerStore:
    """Holds one folder per stream of ``feed``, with its checkpoint and tables.

    A stream knows its input files by name. When the oldest one has been
    written anew, the feed is another one and its streams start from nothing;
    files that were added are read on from the last stop.
    """
    files = spark.read.format("binaryFile").load(_feed_pattern(data_dir, feed)).select("modificationTime", "path", "length")
    oldest = files.orderBy("modificationTime", "path").first()
    version = hashlib.sha1(repr(tuple(oldest or ())).encode("utf-8")).hexdigest()[:12]
    return LayerStore(spark, f"{dataset_root(spark, data_dir)}/streams/{STATE_LAYOUT}/{version}")


def _feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _feed_pattern(data_dir: str, name: str) -> str:
    """Matches a table stored as one file as well as one stored as a folder of part files."""
    return _feed_path(data_dir, name) + "*"


def stream_api_results_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest page responses continuously into the bronze result table."""
    store = _stream_store(spark, data_dir, "page_responses")
    sink, checkpoint = [store.path("results_ingest", part) for part in ("sink", "checkpoint")]
    return pages.ingest_responses(spark, _feed_pattern(data_dir, "page_responses"), sink, checkpoint, files_per_trigger=None)


def _landed_stream(spark: SparkSession, data_dir: str):
    schema = spark.read.parquet(_feed_path(data_dir, "landed_results")).schema
    return pages.file_stream(spark, schema).parquet(_feed_pattern(data_dir, "landed_results"))


def stream_daily_api_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day counts of API samples by final compliance status."""
    store = _stream_store(spark, data_dir, "landed_results")
    flags = status.sample_day_flags(_landed_stream(spark, data_dir))
    status.write_change_log(flags, store.path("daily_status", "log"), store.path("daily_status", "checkpoint"))
    return status.daily_status(status.latest_versions(store, "daily_status", ["code_prelevement", "jour"], flags.schema))


def stream_noncompliance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per API sample with a non-compliant result, with its details so far.

    The ``raised`` folder beside the log holds each alert once, for whoever sends them.
    """
    store = _stream_store(spark, data_dir, "landed_results")
    alerts = status.noncompliance_alerts(_landed_stream(spark, data_dir))
    status.write_alerts(alerts, *[store.path("alerts", part) for part in ("log", "raised", "checkpoint")])
    latest = status.latest_versions(store, "alerts", ["code_prelevement"], alerts.schema)
    return latest.select("code_prelevement", "code_commune", "date_prelevement", "premiere_detection", "nb_lignes_nc")


def stream_api_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the API fact current from the page responses; failed requests are reported beside it."""
    store = _stream_store(spark, data_dir, "page_responses")
    log = star.StarLog(store)
    star.run_star_stream(spark, _feed_pattern(data_dir, "page_responses"), log, files_per_trigger=None)
    store.write(star.failed_requests(log), "api_star", "failed_requests")
    return star.current_fact(log)
