"""Shards cut from a Hilbert-curve order over several metadata columns.

Each column is quantised by its own quantiles, the cells are numbered along a
Hilbert curve and the rows sorted by that number. Neighbours on the curve are
near in every column, so a shard covers a small box and readers can skip most
files by any of the columns, not just the first sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualake.operators.ids import surrogate_key


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (integers below 2**bits per column).

    Skilling's method: turn the cells' axes from the highest bit down, take the
    Gray code, and interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in x:
            flip = (axis & q) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for b in reversed(range(bits)):
        for axis in x:
            index = index * 2 + (axis >> b & 1)
    return index


def text_rank(column: Column) -> Column:
    """A number that orders texts as their first six bytes do."""
    head = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def curve_shards(df: DataFrame, dims: dict[str, Column], shards: int, ties: Sequence[str], bits: int = 5) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within it) to the rows of ``df``.

    ``dims`` gives a number for each dimension; null counts as below all. Rows
    of one cell are ordered by the ``ties`` columns. Shards hold equally many
    rows, at most one more or less. Columns named ``shard``, ``slot`` or
    ``curve`` are replaced.
    """
    rows = df.count()
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = df.agg(*[F.percentile_approx(c.cast("double"), steps, 10_000).alias(n) for n, c in dims.items()]).first()
    cuts = [np.array(found[n] or [], float) for n in dims]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(c, values.iloc[:, k].astype(float).fillna(-np.inf), side="left") for k, c in enumerate(cuts)]
        return pd.Series(curve_index(np.stack(cells, axis=1), bits))

    kept = [c for c in df.columns if c not in ("shard", "slot", "curve")]
    placed = df.select(*kept, place(F.struct(*[c.cast("double").alias(n) for n, c in dims.items()])).alias("curve"))
    at, n = F.col("_at") - 1, F.lit(max(rows, 1))
    numbered = surrogate_key(placed, "_at", ["curve", *ties])
    shard = F.floor(at * shards / n) if rows * shards < 1 << 50 else F.expr(f"(_at - 1) * {shards} div {rows}")
    return numbered.withColumn("shard", shard.cast("int")).select(
        *kept, "curve", "shard", (at - F.expr(f"(shard * {max(rows, 1)}L + {shards - 1}) div {shards}")).cast("long").alias("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column, one folder per shard, in slot order."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path, compression="zstd")
