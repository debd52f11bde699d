"""Text cleaning expressions.

Raw feeds arrive as text with padding, odd case and placeholder values. These
expressions stay inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.split() treat as whitespace.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\x{0C}\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Placeholder values that mean "missing" once outer whitespace is gone.
NULL_TOKENS = ("", "nan", "None", "NaT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, no-break spaces...)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip outer whitespace, then turn empty, ``nan``, ``None`` and ``NaT`` into null.

    The placeholder test is exact and case-sensitive: ``none`` stays.
    """
    stripped = strip_whitespace(c)
    return F.when(~stripped.isin(*NULL_TOKENS), stripped)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs survive."""
    return F.btrim(_col(c), F.lit(" "))


def upper_code(c: Column | str) -> Column:
    """Upper-case a code (department, network, commune, flags)."""
    return F.upper(_col(c))


def capitalize_words(c: Column | str) -> Column:
    """Capitalise each space-separated word and lower-case the rest.

    ``SAINTE-ORMÉ l'aÿval`` gives ``Sainte-ormé L'aÿval``: only spaces start
    a new word.
    """
    return F.initcap(_col(c))


def titlecase_letter_runs(c: Column | str) -> Column:
    """Capitalise every maximal run of Unicode letters, lower-casing its rest.

    Any non-letter starts a new run, so ``SAINTE-ORMÉ l'aÿval 2e`` gives
    ``Sainte-Ormé L'Aÿval 2E``. Other characters are kept as they are.
    """
    runs = F.regexp_extract_all(_col(c), F.lit("(\\p{L}+|\\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike("^\\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))


def comma_to_dot(c: Column | str) -> Column:
    """Replace every comma by a dot; the value stays text."""
    return F.translate(_col(c), ",", ".")
