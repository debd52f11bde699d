"""Compliance status of a sample from its compliance flags."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aqualake.functions.text import _col

COMPLIANT = "conforme"
NON_COMPLIANT = "non_conforme"
NOT_EVALUATED = "non_evalue"


def any_flag_equals(flags: list[Column | str], value: str) -> Column:
    """True when any flag equals ``value``; null flags count as false."""
    tests = [F.coalesce(_col(f) == F.lit(value), F.lit(False)) for f in flags]
    return reduce(lambda a, b: a | b, tests)


def compliance_status(*flags: Column | str) -> Column:
    """``non_conforme`` if any flag is ``N``, else ``conforme`` if any is ``C``, else ``non_evalue``."""
    flag_list = list(flags)
    return (
        F.when(any_flag_equals(flag_list, "N"), F.lit(NON_COMPLIANT))
        .when(any_flag_equals(flag_list, "C"), F.lit(COMPLIANT))
        .otherwise(F.lit(NOT_EVALUATED))
    )
