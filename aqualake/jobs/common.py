"""Shared plumbing of the job entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aqualake.plans.api_star import ApiStar, build_api_star
from aqualake.plans.file_star import FileStar, build_file_star
from aqualake.session import dataset_root, read_feed
from aqualake.sources.tables import LayerStore


def store_for(spark: SparkSession, data_dir: str, job: str) -> LayerStore:
    """The layer store of the tables that ``job`` builds from ``data_dir``.

    Each job has its own, so jobs that run side by side never replace each
    other's tables.
    """
    return LayerStore(spark, f"{dataset_root(spark, data_dir)}/{job}")


def file_feeds(spark: SparkSession, data_dir: str) -> dict:
    return {
        "samples": read_feed(spark, data_dir, "plv_samples"),
        "results": read_feed(spark, data_dir, "plv_results"),
        "stations": read_feed(spark, data_dir, "udi_links"),
    }


def file_star(spark: SparkSession, data_dir: str) -> FileStar:
    """The file star over the raw feeds of ``data_dir``."""
    feeds = file_feeds(spark, data_dir)
    return build_file_star(feeds["samples"], feeds["results"], feeds["stations"])


def landed_star(spark: SparkSession, data_dir: str) -> ApiStar:
    """The API star over the landed records of ``data_dir``."""
    return build_api_star(read_feed(spark, data_dir, "landed_results"), read_feed(spark, data_dir, "landed_communes"))
