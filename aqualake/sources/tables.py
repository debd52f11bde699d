"""Layer tables: overwrite, read back, append with schema evolution, SQL views.

Tables are Parquet folders under one root (or catalog tables); every write of
a layer table replaces it whole, so a rerun after a failure gives the same
table as an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class LayerStore:
    """Parquet layer tables under ``root``: ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace the table with ``df`` and return it read back from storage."""
        path = self.path(layer, name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read(layer, name, schema=df.schema if partition_by else None)

    def read(self, layer: str, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            # Partition columns come back with the declared type (file years stay text).
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def write_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for and return the whole table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self.path(layer, name))
        return self.read(layer, name, schema=df.schema)

    def update(
        self, layer: str, name: str, change: Callable[[DataFrame], DataFrame], schema: StructType | None = None
    ) -> DataFrame:
        """Replace a table by ``change`` of itself and return it.

        The changed table is first written whole beside the old one
        (``<name>_next``), then takes its place. A replacement that was cut
        short leaves no ``_SUCCESS`` file; the next update then starts from the
        whole copy. With ``schema``, a table that does not exist yet counts as
        empty.
        """
        beside = f"{name}_next"
        if self.exists(layer, f"{name}/_SUCCESS"):
            current = self.read(layer, name)
        elif self.exists(layer, f"{beside}/_SUCCESS"):
            current = self.write(self.read(layer, beside), layer, name)
        elif schema is not None:
            current = self.spark.createDataFrame([], schema)
        else:
            raise FileNotFoundError(f"no table to update at {self.path(layer, name)}")
        return self.write(self.write(change(current), layer, beside), layer, name)

    def exists(self, layer: str, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a Parquet table folder; an existing folder is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def overwrite_catalog_table(df: DataFrame, database: str, table: str) -> DataFrame:
    """Create the database if missing, replace the table and its schema, read it back by name."""
    spark = df.sparkSession
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
    return spark.table(name)


def append_with_new_columns(df: DataFrame, database: str, table: str, first_batch: bool) -> DataFrame:
    """Append ``df`` to a catalog table, adding columns the table lacks.

    The first batch creates (or replaces) the table. Later batches first add
    their new columns with ``ALTER TABLE ... ADD COLUMNS``; the batch is then
    aligned by name, missing columns null-filled, and appended.
    """
    spark = df.sparkSession
    name = f"`{database}`.`{table}`"
    if first_batch or not spark.catalog.tableExists(f"{database}.{table}"):
        return overwrite_catalog_table(df, database, table)
    current = spark.table(name)
    existing = {f.name for f in current.schema.fields}
    new_fields = [f for f in df.schema.fields if f.name not in existing]
    if new_fields:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_fields)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(f"{database}.{table}")
        current = spark.table(name)
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in current.schema.fields
        ]
    )
    aligned.write.mode("append").insertInto(name)
    return spark.table(name)


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> None:
    """Expose frames as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, frames: Mapping[str, DataFrame], sql_text: str) -> DataFrame:
    """Register ``frames`` as views and run ``sql_text`` over them."""
    register_views(spark, frames)
    return spark.sql(sql_text)
