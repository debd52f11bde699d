"""Deduplication with a total, deterministic choice of survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct over the whole row or a projection; nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` ascending, nulls last.

    ``order_by`` defaults to every other column in column order, which makes the
    survivor independent of input order and partitioning. Implemented as a
    grouped ``min`` over an ordering struct, so duplicates are combined
    map-side before the shuffle: a key repeated millions of times costs one row
    per map task, not one giant window partition.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    payload = [c for c in others if c not in order]
    fields = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    for j, c in enumerate(payload):
        fields.append(F.col(c).alias(f"_p{j}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    exprs = {}
    for i, c in enumerate(order):
        exprs[c] = F.col("_best").getField(f"_v{i}")
    for j, c in enumerate(payload):
        exprs[c] = F.col("_best").getField(f"_p{j}")
    return best.select(*[F.col(c) if c in keys else exprs[c].alias(c) for c in df.columns])


def merge_by_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str], id_col: str | None = None) -> DataFrame:
    """Add rows to a table that :func:`dedup_by_key` made; the survivors are those of all rows together.

    A key keeps its id (``id_col``); a new key has none yet. ``changed`` tells
    whether the survivor comes from ``batch``, so adding the same rows again
    changes nothing.
    """
    keys = list(keys)
    values = [c for c in stored.columns if c not in keys and c != id_col]
    rows = [df.select(*keys, *values, (F.col(id_col) if id_col in df.columns else F.lit(None).cast("long")).alias("_id"), F.lit(new).alias("_new"))
            for df, new in ((stored, False), (batch, True))]
    fields = [f for i, c in enumerate(values) for f in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}"))]
    best = rows[0].unionByName(rows[1]).groupBy(*keys).agg(F.min(F.struct(*fields, "_new")).alias("_best"), F.max("_id").alias("_id"))
    held = {c: F.col(f"_best._v{i}") for i, c in enumerate(values)} | {c: F.col(c) for c in keys} | {id_col: F.col("_id")}
    return best.select(*[held[c].alias(c) for c in stored.columns], F.col("_best._new").alias("changed"))


def surplus_row_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One-row frame with ``observed``: rows minus distinct rows over ``cols`` (or whole rows).

    Counts surplus copies, not groups: three equal rows give 2. Nulls compare
    equal. Grouping combines copies map-side, so a heavily repeated row stays
    cheap.
    """
    target = list(cols) if cols else df.columns
    groups = df.groupBy(*target).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("observed"))
