"""Reusable DataFrame operators."""

from aqualake.operators.aggregates import conditional_rate, count_if, top_k
from aqualake.operators.columns import (
    clean_text_columns,
    drop_columns,
    drop_missing_required,
    map_columns,
    project_columns,
    rename_columns,
    require_columns,
    union_by_name,
)
from aqualake.operators.dedup import dedup_by_key, distinct_rows, surplus_row_count
from aqualake.operators.ids import sequential_id, surrogate_key
from aqualake.operators.joins import asof_lookup, null_safe_lookup, orphan_count, validity_ranges

__all__ = [
    "asof_lookup",
    "clean_text_columns",
    "conditional_rate",
    "count_if",
    "dedup_by_key",
    "distinct_rows",
    "drop_columns",
    "drop_missing_required",
    "map_columns",
    "null_safe_lookup",
    "orphan_count",
    "project_columns",
    "rename_columns",
    "require_columns",
    "sequential_id",
    "surplus_row_count",
    "surrogate_key",
    "top_k",
    "union_by_name",
    "validity_ranges",
]
