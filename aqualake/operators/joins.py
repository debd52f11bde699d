"""Join operators: key lookups, as-of station lookup and orphan counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_ranges(
    versions: DataFrame,
    keys: Sequence[str],
    start_col: str,
    id_col: str,
    from_col: str = "valide_depuis",
    until_col: str = "valide_jusqua",
) -> DataFrame:
    """Turn version start dates into half-open validity ranges per key.

    Each version is valid from its start (null meaning since always) until the
    next later start of the same key, exclusive; the latest has no end. The
    window is partitioned by the key, and versions per key are few.
    """
    by_start = Window.partitionBy(*keys).orderBy(F.col(start_col).asc_nulls_first())
    return versions.select(
        id_col,
        *keys,
        F.col(start_col).alias(from_col),
        F.lead(start_col).over(by_start).alias(until_col),
    )


def asof_lookup(
    df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    day_col: str,
    id_col: str,
    from_col: str = "valide_depuis",
    until_col: str = "valide_jusqua",
) -> DataFrame:
    """Attach the id of the version valid on ``day_col``: an equi-join plus a range test.

    The ranges of a key never overlap, so the left join keeps the row count;
    rows with no valid version get a null id. The engine picks the join
    strategy from measured sizes; adaptive execution splits a hot key.
    """
    r = ranges.select(
        F.col(id_col).alias("_id"),
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(from_col).alias("_from"),
        F.col(until_col).alias("_until"),
    )
    day = F.col(day_col)
    cond = reduce(
        lambda a, b: a & b,
        [F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)],
    )
    cond = cond & (F.col("_from").isNull() | (F.col("_from") <= day)) & (
        F.col("_until").isNull() | (day < F.col("_until"))
    )
    joined = df.join(r, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(keys))], "_from", "_until").withColumnRenamed("_id", id_col)


def null_safe_lookup(df: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str, drop_keys: bool = True) -> DataFrame:
    """Left-join ``dim`` on all ``keys`` with nulls matching nulls, fetching ``id_col``."""
    d = dim.select(F.col(id_col).alias("_id"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    joined = df.join(d, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    joined = joined.withColumnRenamed("_id", id_col)
    return joined.drop(*keys) if drop_keys else joined


def orphan_count(df: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``nb_total`` rows and ``nb_orphelins`` rows whose key (null-safe) is not in ``dim``."""
    d = dim.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct().withColumn("_hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    joined = df.select(*keys).join(d, cond, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("nb_total"),
        F.count_if(F.col("_hit").isNull()).cast("long").alias("nb_orphelins"),
    )
