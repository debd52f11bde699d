"""Blocks of vectors that a stream of queries passes through.

Vectors are dealt into blocks of bounded size, one row each. Every query group
is sent to every block; a task meets a block first and then its query groups
one after the other, so it prepares each block once and holds one block and one
group at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Arrays of one packed row: name to the numbers' type.
Kinds = dict[str, str]


def dealt(key: str, parts: int, salt: int) -> Column:
    """A part from 0 to ``parts - 1`` for each key."""
    return F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(parts)).cast("int")


def pack(df: DataFrame, part: Column, kinds: Kinds) -> DataFrame:
    """One row per ``part``: each column of ``kinds`` (numbers, or lists of equally many) as the bytes of one array."""

    def packed(rows: pa.Table) -> pa.Table:
        cells = {"part": rows.column("part")[:1]}
        for name, kind in kinds.items():
            column = rows.column(name).combine_chunks()
            while pa.types.is_list(column.type):
                column = column.flatten()
            cells[name] = pa.array([column.to_numpy(zero_copy_only=False).astype(kind).tobytes()], pa.binary())
        return pa.table(cells)

    schema = "part int, " + ", ".join(f"{name} binary" for name in kinds)
    return df.select(part.alias("part"), *kinds).groupBy("part").applyInArrow(packed, schema)


def sweep(
    members: DataFrame,
    queries: DataFrame,
    blocks: int,
    kinds: tuple[Kinds, Kinds],
    prepare: Callable[..., object],
    answer: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Send every packed row of ``queries`` through each of the ``blocks`` packed rows of ``members``.

    ``prepare`` gets the arrays of a block, once; ``answer`` gets what it
    returned and the arrays of one query group.
    """
    names = [{name: f"{side}_{name}" for name in kinds[k]} for k, side in enumerate("mq")]
    held = members.select(F.col("part").alias("to"), F.lit(-1).alias("group"), *[F.col(n).alias(m) for n, m in names[0].items()])
    to = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("to")
    asked = queries.select(to, F.col("part").alias("group"), *[F.col(n).alias(m) for n, m in names[1].items()])

    def arrays(row: pa.RecordBatch, side: int) -> list[np.ndarray]:
        return [np.frombuffer(row.column(names[side][name])[0].as_buffer(), kind) for name, kind in kinds[side].items()]

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, at = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                if row.column("group")[0].as_py() < 0:
                    block, at = prepare(*arrays(row, 0)), row.column("to")[0].as_py()
                elif at == row.column("to")[0].as_py():  # a block without members has no row
                    yield from answer(block, *arrays(row, 1))

    both = held.unionByName(asked, allowMissingColumns=True)
    return both.repartition(blocks, "to").sortWithinPartitions("to", "group").mapInArrow(met, schema)
