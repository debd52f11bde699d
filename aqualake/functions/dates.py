"""Date and timestamp parsing with explicit formats, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqualake.functions.text import _col

DAY = "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
DAY_OR_DAY_TIME = "^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
ISO_DATE_TIME = "^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\\.[0-9]{1,6})?)Z?$"


def _utc_timestamp(c: Column, pattern: str) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    year, month, day = part(1), part(2), part(3)
    hour = F.coalesce(F.nullif(part(4), F.lit("")), F.lit("0"))
    minute = F.coalesce(F.nullif(part(5), F.lit("")), F.lit("0"))
    second = F.coalesce(F.nullif(part(6), F.lit("")), F.lit("0"))
    stamp = F.try_make_timestamp(
        year.cast("int"),
        month.cast("int"),
        day.cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        second.cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(c.rlike(pattern), stamp)


def parse_day(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` calendar day; anything else, impossible days included, is null."""
    col = _col(c)
    return F.when(col.rlike(DAY), F.try_to_date(col, "yyyy-MM-dd"))


def parse_day_or_day_time(c: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` read as a UTC timestamp, else null."""
    return _utc_timestamp(_col(c), DAY_OR_DAY_TIME)


def parse_iso_date_time(c: Column | str) -> Column:
    """ISO date-time with ``T`` or a space, optional ``Z``, read as UTC, else null."""
    return _utc_timestamp(_col(c), ISO_DATE_TIME)


MICROS_PER_DAY = 86_400_000_000


def utc_day(c: Column | str) -> Column:
    """Calendar day (UTC) of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date."""
    col = _col(c)
    return {
        "annee": F.year(col),
        "mois": F.month(col),
        "jour": F.dayofmonth(col),
        "trimestre": F.quarter(col),
    }


def parse_timestamp(c: Column | str, formats: list[str] | None = None) -> Column:
    """Parse with the first of ``formats`` that fits (Spark datetime patterns), else null.

    Without formats, ISO date-times are read as UTC. Patterns are read in the
    session time zone, which :func:`aqualake.session.build_session` sets to UTC.
    """
    col = _col(c)
    if not formats:
        return parse_iso_date_time(col)
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(fmt)) for fmt in formats])
