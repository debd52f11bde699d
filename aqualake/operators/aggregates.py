"""Aggregation helpers: counts, rates and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualake.functions.numbers import percent_half_up


def count_if(predicate: Column) -> Column:
    """Rows where ``predicate`` is true (null counts as false), as BIGINT."""
    return F.count_if(F.coalesce(predicate, F.lit(False))).cast("long")


def conditional_rate(df: DataFrame, keys: Sequence[str], predicate: Column, total: str, matching: str, rate: str) -> DataFrame:
    """Per group: total rows, rows matching ``predicate`` and the half-up percentage."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total), count_if(predicate).alias(matching))
        .withColumn(rate, percent_half_up(matching, total))
    )


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[Column]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tiebreak``.

    Sort plus limit plans as a partial top-k per partition and a final merge of
    k rows per partition, never a full sort.
    """
    return df.orderBy(F.col(measure).desc(), *tiebreak).limit(k)
