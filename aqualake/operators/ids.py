"""Gap-free identifiers computed in parallel.

A global ``row_number()`` window without partitioning runs in a single task,
which does not survive fact-sized input. Here the rows are range-partitioned
on the ordering key (the range boundaries are sampled, so even a key holding a
third of the rows is spread over several partitions), sorted inside each
partition, and tagged with their partition and position. That tagged data is
written once as a reliable checkpoint: the per-partition counts and the
numbering must see the very same partitioning, and a second evaluation could
sample other boundaries. A tiny table of per-partition counts then gives each
partition its offset; only that table - one row per partition - is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.session import checkpoint_dir


def _order_columns(order_by: Sequence[str | Column], nulls_first: bool) -> list[Column]:
    out = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
    return out


def surrogate_key(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    nulls_first: bool = True,
    num_partitions: int | None = None,
    first: bool = True,
) -> DataFrame:
    """Number rows 1..n without gaps in ascending ``order_by`` order.

    The order must be total (a unique key) for the ids to be reproducible;
    rerunning on shuffled or repartitioned input then gives the same ids.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_columns(order_by, nulls_first)
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    # monotonically_increasing_id() is (partition << 33) + position in partition.
    ranged = ranged.withColumn("_pos", F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33))
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    cols = [c for c in df.columns if c != id_col]
    ordered = [id_col] + cols if first else cols + [id_col]
    return numbered.select(*ordered)


def bounded_surrogate_key(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    nulls_first: bool = True,
    first: bool = True,
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order with one ordered window.

    Only for tables whose size is bounded by a domain rather than by the data
    (calendar days, commune-network links, the parameter catalogue): the
    window runs in a single task, which is cheaper than the distributed
    numbering for such tables and never grows with the measurements.
    """
    order = _order_columns(order_by, nulls_first)
    numbered = df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    cols = [c for c in df.columns if c != id_col]
    return numbered.select(*([id_col] + cols if first else cols + [id_col]))


def continue_ids(df: DataFrame, id_col: str, order_by: Sequence[str | Column], top: int | None = None) -> DataFrame:
    """Give rows without an id the next ones, without gaps, in ``order_by`` order; the others keep theirs.

    Numbers go on from ``top``, by default the greatest id of ``df``.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()  # rows with and without an id are read separately
    if top is None:
        top = df.agg(F.max(id_col)).first()[0] or 0
    new = surrogate_key(df.where(F.col(id_col).isNull()).drop(id_col), "_rank", order_by)
    numbered = new.withColumn(id_col, F.col("_rank") + F.lit(top)).select(*df.columns)
    return df.where(F.col(id_col).isNotNull()).unionByName(numbered)


def lasting_ids(df: DataFrame, known: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Number ``df`` so that each key has the id it has in ``known``, the map of all keys ever numbered.

    Keys that are not in the map get the ids after its greatest, in key order.
    ``keys`` must be unique in both and hold no nulls.
    """
    top = known.agg(F.max(id_col)).first()[0] or 0
    return continue_ids(df.join(known.select(*keys, id_col), list(keys), "left"), id_col, keys, top)


def sequential_id(df: DataFrame, id_col: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Number rows 1..n in stored input order captured by ``order_by`` columns."""
    return surrogate_key(df, id_col, order_by, nulls_first=True)
