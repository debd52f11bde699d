"""Number parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqualake.functions.text import WHITESPACE_CLASS, _col

# A plain signed decimal: digits, then optionally a point and more digits.
PLAIN_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]+)?$"


def normalize_decimal_text(c: Column | str) -> Column:
    """Remove all whitespace and turn commas into dots (French number format)."""
    return F.translate(F.regexp_replace(_col(c), WHITESPACE_CLASS, ""), ",", ".")


def is_plain_decimal(c: Column | str) -> Column:
    """True when the normalised text is a plain signed decimal, null for null input."""
    return normalize_decimal_text(c).rlike(PLAIN_DECIMAL)


def parse_decimal(c: Column | str) -> Column:
    """Parse French-format measured values: ``1 000,5`` -> 1000.5.

    ``<0,5``, ``nan``, ``1d``, ``traces`` and anything else that is not a plain
    signed decimal give null (an unguarded cast would accept ``nan`` and ``1d``).
    """
    text = normalize_decimal_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Integer when the trimmed text is one, else null."""
    text = F.trim(_col(c))
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def percent_half_up(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half up to two decimals, computed in integers.

    ``floor((20000 * part + total) / (2 * total)) / 100`` with exact integer
    division, so 23 of 4000 gives 0.58 and large counts lose no precision.
    Null when the total is 0 or null.
    """
    p = _col(part).cast("long")
    t = _col(total).cast("long")
    num = p * F.lit(20000) + t
    den = t * F.lit(2)
    hundredths = (num - F.pmod(num, den)) / den
    return F.when(t > 0, hundredths / F.lit(100.0))
