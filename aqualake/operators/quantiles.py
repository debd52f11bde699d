"""Exact quantiles of groups of any size.

All rows are numbered in one distributed sort by group and value, so a group
that holds a large share of the rows is spread over many tasks. A quantile is
then the row with a known number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.operators.ids import surrogate_key


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]]) -> DataFrame:
    """One row per group with the value at rank ceil(n * a / b) for each name of ``shares``, given as (a, b).

    Ranks start at 1 and repeated values count each time; nothing is
    interpolated. Null keys are equal to each other; rows without a value are
    left out.
    """
    ranked = surrogate_key(df.where(F.col(value).isNotNull()).select(*keys, value), "_at", [*keys, value])
    sizes = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    place = lambda a, b: F.expr(f"_first + (_n * {a} + {b - 1}) div {b} - 1")
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), place(a, b).alias("at")) for name, (a, b) in shares.items()]))
    named = sizes.select(*keys, wanted.alias("_q")).select(*keys, "_q.*")
    found = named.join(ranked.select("_at", F.col(value).alias("_value")), F.col("at") == F.col("_at"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == name, F.col("_value"))).alias(name) for name in shares])
