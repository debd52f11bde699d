"""Session helpers: building a session and locating the shared lake folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.aqualake.lake.dir"


def build_session(master: str | None = None, app_name: str = "aqualake", **conf: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Sample times are UTC, so the session zone is UTC. Adaptive execution is
    left on so joins and shuffles are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def lake_root(spark: SparkSession) -> str:
    """Folder under which layer tables are written.

    Taken from ``spark.aqualake.lake.dir`` when set, else a sub-folder of the
    session's table warehouse, which a cluster points at shared storage.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return warehouse.rstrip("/") + "/aqualake"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Lake folder reserved for the tables built from one input folder."""
    full = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(full.encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark)}/{tag}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names it; when it is unset (a local run) one is set under the
    lake folder so ``DataFrame.checkpoint`` can cut long lineages.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = lake_root(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def read_feed(spark: SparkSession, data_dir: str, name: str):
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ship_package_code() -> None:
    """Let Python workers run this package's functions without it being installed.

    Functions and classes of the package are then serialised by value with the
    task (cloudpickle's pickle-by-value registration), so executors need only
    PySpark and pandas. Installing the package on the cluster works as well.
    """
    from pyspark import cloudpickle

    import aqualake

    cloudpickle.register_pickle_by_value(aqualake)
