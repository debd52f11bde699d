"""Streaming aggregates over landed API results: daily status counts and alerts.

Each stream keeps a running aggregate per key in the state store (update
mode) and appends every micro-batch's updated keys to a change log, one folder
per batch id. Rewriting a batch's folder is idempotent, so a batch replayed
after a failure leaves no duplicate; the current table is the latest version
of each key in the log. Late rows simply update their key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aqualake.functions.dates import parse_iso_date_time, utc_day
from aqualake.functions.status import COMPLIANT, NON_COMPLIANT, NOT_EVALUATED, any_flag_equals
from aqualake.functions.text import clean_text
from aqualake.plans.api_star import STATUS_FLAGS
from aqualake.sources.tables import LayerStore


def _cleaned(stream: DataFrame) -> DataFrame:
    return stream.select(
        clean_text("code_prelevement").alias("code_prelevement"),
        clean_text("code_commune").alias("code_commune"),
        parse_iso_date_time(clean_text("date_prelevement")).alias("date_prelevement"),
        *[clean_text(f).alias(f) for f in STATUS_FLAGS],
        "ingestion_timestamp",
    ).where(F.col("code_prelevement").isNotNull())


def _run_batches(updates: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand each micro-batch of updated keys to ``write_batch``; stop once everything available is processed."""
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_change_log(updates: DataFrame, log: str, checkpoint: str) -> None:
    """Append each micro-batch of updated keys to ``log/batch_id=N`` (idempotent)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    _run_batches(updates, write_batch, checkpoint)


def write_alerts(alerts: DataFrame, log: str, raised: str, checkpoint: str) -> None:
    """Keep the change log of all alerts, and write each alert once to ``raised/batch_id=N``,
    in the batch that first brings its sample. A replayed batch rewrites its own folders."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        # Read back: a second use of the batch itself would run its stateful plan again.
        updated = spark.read.schema(batch.schema).parquet(f"{log}/batch_id={batch_id}")
        earlier = read_log(spark, raised, batch.schema).where(F.col("batch_id") < batch_id).select("code_prelevement")
        updated.join(earlier, "code_prelevement", "left_anti").write.mode("overwrite").parquet(f"{raised}/batch_id={batch_id}")

    _run_batches(alerts, write_batch, checkpoint)


def read_log(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All rows of a log with their ``batch_id``; no rows before the first batch."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(log)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], full)
        raise


def _newest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key with the highest ``batch_id``; the versions of a key are combined before the shuffle."""
    values = [c for c in versions.columns if c not in keys]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_newest")
    return versions.groupBy(*keys).agg(newest).select(*keys, "_newest.*").select(*versions.columns)


def latest_versions(store: LayerStore, stream: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The latest version of each key in the log ``<stream>/log`` of ``store``.

    They are kept in the table ``<stream>/current`` with the batch each comes
    from, so a later call reads that table and the batches after it, not the
    whole log.
    """
    logged = read_log(store.spark, store.path(stream, "log"), schema)

    def catch_up(current: DataFrame) -> DataFrame:
        done = current.agg(F.max("batch_id")).first()[0]
        later = logged if done is None else logged.where(F.col("batch_id") > done)
        return _newest(current.unionByName(later), keys)

    return store.update(stream, "current", catch_up, schema=logged.schema).select(*schema.names)


def sample_day_flags(stream: DataFrame) -> DataFrame:
    """Running flags per (sample, day): any N, any C among its rows so far."""
    rows = _cleaned(stream).where(F.col("date_prelevement").isNotNull())
    return rows.groupBy("code_prelevement", utc_day("date_prelevement").alias("jour")).agg(
        F.max(any_flag_equals(list(STATUS_FLAGS), "N").cast("int")).alias("has_n"),
        F.max(any_flag_equals(list(STATUS_FLAGS), "C").cast("int")).alias("has_c"),
    )


def daily_status(flags: DataFrame) -> DataFrame:
    """Distinct samples per (day, final status) from the per-sample flags."""
    status = (
        F.when(F.col("has_n") == 1, NON_COMPLIANT).when(F.col("has_c") == 1, COMPLIANT).otherwise(NOT_EVALUATED)
    )
    return flags.groupBy("jour", status.alias("statut_conformite")).agg(F.count(F.lit(1)).alias("nb_prelevements"))


def noncompliance_alerts(stream: DataFrame) -> DataFrame:
    """Running alert per sample over its rows carrying an ``N`` flag."""
    rows = _cleaned(stream).where(any_flag_equals(list(STATUS_FLAGS), "N"))
    return rows.groupBy("code_prelevement").agg(
        F.min("code_commune").alias("code_commune"),
        F.min("date_prelevement").alias("date_prelevement"),
        F.min("ingestion_timestamp").alias("premiere_detection"),
        F.count(F.lit(1)).alias("nb_lignes_nc"),
    )
