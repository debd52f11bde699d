"""Declarative data-quality rules evaluated in one scan per table.

A suite of rules becomes a single aggregation; its one result row is unpivoted
into report rows (``table_name, check_name, column_name, observed, severity,
passed``). A gate raises once, naming every failed rule, after the report is
complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualake.operators.aggregates import count_if

REPORT_SCHEMA = "table_name string, check_name string, column_name string, observed bigint, severity string, passed boolean"
REPORT_COLUMNS = ("table_name", "check_name", "column_name", "observed", "severity", "passed")


@dataclass(frozen=True)
class Rule:
    """One check. ``kind`` is row_count, not_null, in_set, date or no_duplicates."""

    kind: str
    column: str | None = None
    allowed: tuple[str, ...] = field(default_factory=tuple)
    min_rows: int = 1
    severity: str = "error"
    subset: tuple[str, ...] = field(default_factory=tuple)


def row_count(min_rows: int = 1) -> Rule:
    return Rule("row_count", min_rows=min_rows)


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def in_set(column: str, allowed: Sequence[str | None]) -> Rule:
    # Nulls are never violations, so a null in the allowed list is dropped.
    return Rule("in_set", column, tuple(a for a in allowed if a is not None))


def date_values(column: str) -> Rule:
    """Non-null values that are not a ``yyyy-MM-dd[ HH:mm:ss]`` calendar day."""
    return Rule("date", column)


def no_duplicates(subset: Sequence[str] = ()) -> Rule:
    """Surplus repeated rows (over ``subset``, or whole rows); a warning only."""
    return Rule("no_duplicates", ",".join(subset) or None, severity="warning", subset=tuple(subset))


def _observed(rule: Rule, df: DataFrame) -> Column | None:
    if rule.kind == "row_count":
        return F.count(F.lit(1)).cast("long")
    if rule.kind == "no_duplicates":
        cols = list(rule.subset) or df.columns
        if any(c not in df.columns for c in cols):
            return None
        return (F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in cols]))).cast("long")
    if rule.column not in df.columns:
        return None
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return count_if(c.isNull())
    if rule.kind == "in_set":
        return count_if(c.isNotNull() & ~c.isin(*rule.allowed))
    if rule.kind == "date":
        from aqualake.functions.dates import parse_day_or_day_time
        from aqualake.functions.text import strip_whitespace

        return count_if(c.isNotNull() & parse_day_or_day_time(strip_whitespace(c)).isNull())
    raise ValueError(f"unknown rule kind {rule.kind}")


def _check_name(rule: Rule) -> str:
    return rule.kind


def evaluate_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule in one aggregation and return one report row per rule.

    A rule on an absent column reports a null observation, severity warning,
    and passes; it does not stop the suite.
    """
    aggs = []
    meta = []
    for i, rule in enumerate(rules):
        obs = _observed(rule, df)
        if obs is not None:
            aggs.append(obs.alias(f"_o{i}"))
        meta.append((i, rule, obs is not None))
    summary = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    rows = []
    for i, rule, present in meta:
        observed = F.col(f"_o{i}") if present else F.lit(None).cast("long")
        if not present:
            passed = F.lit(True)
            severity = F.lit("warning")
        elif rule.kind == "row_count":
            passed = observed >= F.lit(rule.min_rows)
            severity = F.lit(rule.severity)
        elif rule.kind == "no_duplicates" and not rule.subset:
            passed = observed == F.lit(0)
            severity = F.lit(rule.severity)
        else:
            passed = observed == F.lit(0)
            severity = F.lit(rule.severity)
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(_check_name(rule)).alias("check_name"),
                F.lit(rule.column).cast("string").alias("column_name"),
                observed.cast("long").alias("observed"),
                severity.alias("severity"),
                passed.alias("passed"),
            )
        )
    return summary.select(F.inline(F.array(*rows)))


def observe_by(df: DataFrame, table_name: str, rules: Sequence[Rule], by: str) -> DataFrame:
    """What each rule observes among the rows of each value of ``by``, nulls included.

    The results of separate sets of rows add up, so they can be stored and
    updated. Counts of duplicates do not and are refused.
    """
    if any(r.kind == "no_duplicates" for r in rules):
        raise ValueError("duplicates cannot be counted per part")
    groups = df.groupBy(by).agg(*[_observed(r, df).alias(f"_o{i}") for i, r in enumerate(rules)])
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(_check_name(r)).alias("check_name"),
            F.lit(r.column).cast("string").alias("column_name"),
            F.col(by),
            F.col(f"_o{i}").alias("observed"),
        )
        for i, r in enumerate(rules)
    ]
    return groups.select(F.inline(F.array(*rows)))


class QualityGateError(RuntimeError):
    """Raised when at least one blocking rule failed."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise once, naming every failed error-severity rule; return the report otherwise.

    The report has one row per rule, so collecting it is bounded by the suite.
    """
    rows = report.select(*REPORT_COLUMNS).collect()
    failed = [r for r in rows if r["severity"] == "error" and not r["passed"]]
    if failed:
        names = "; ".join(f"{r['table_name']}.{r['check_name']}({r['column_name'] or '*'})={r['observed']}" for r in failed)
        raise QualityGateError(f"{len(failed)} quality rule(s) failed: {names}")
    return report.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
