"""Column-level table operators: rename, project, drop, clean.

Every operator skips columns that are absent, so one table spec works on feeds
whose yearly files carry slightly different columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aqualake.functions.text import clean_text


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring names that are absent."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop technical or audit columns when present."""
    return df.drop(*[c for c in cols if c in df.columns])


def project_columns(df: DataFrame, cols: Iterable[str], first: str | None = None) -> DataFrame:
    """Select columns in order, optionally moving one to the front."""
    ordered = list(cols)
    if first is not None:
        ordered = [first] + [c for c in ordered if c != first]
    return df.select(*ordered)


def drop_missing_required(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows holding a null in any listed column that exists."""
    present = [c for c in cols if c in df.columns]
    return df.dropna(subset=present) if present else df


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def map_columns(df: DataFrame, cols: Iterable[str] | None, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a column expression to each listed column that exists, in one projection."""
    targets = string_columns(df) if cols is None else [c for c in cols if c in df.columns]
    if not targets:
        return df
    return df.withColumns({c: fn(F.col(c)) for c in targets})


def clean_text_columns(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip outer whitespace and null the placeholders on text columns (all by default)."""
    return map_columns(df, cols, clean_text)


def require_columns(df: DataFrame, cols: Iterable[str], table: str = "table") -> None:
    """Fail, listing every missing column, when required columns are absent. No scan."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required columns: {', '.join(missing)}")


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates and null-filling absent columns."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    out = frames[0]
    for nxt in frames[1:]:
        out = out.unionByName(nxt, allowMissingColumns=True)
    return out
