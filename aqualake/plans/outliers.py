"""Measured values far outside the usual range of their parameter and unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.numbers import parse_decimal
from aqualake.operators.quantiles import group_quantiles

GROUP = ("code_parametre", "code_unite_ref")


def value_outliers(results: DataFrame, reach: int = 3) -> DataFrame:
    """Silver results whose value lies more than ``reach`` quartile ranges beyond the quartiles of its parameter and unit.

    Quartiles are exact. Unreadable values are left out. Where half of a
    group's values are the same, every other value is an outlier.
    """
    key = ("id_prelevement", "code_parametre", "reference_analyse", "code_unite_ref")
    measured = results.select(*key, parse_decimal("valeur_traduite").alias("valeur")).where("valeur is not null")
    usual = group_quantiles(measured, GROUP, "valeur", {"q1": (1, 4), "q3": (3, 4)})
    width = F.col("q3") - F.col("q1")
    bounds = usual.select(
        F.col("code_parametre").alias("_parameter"),
        F.col("code_unite_ref").alias("_unit"),
        (F.col("q1") - F.lit(reach) * width).alias("borne_basse"),
        (F.col("q3") + F.lit(reach) * width).alias("borne_haute"),
    )
    same = (F.col("code_parametre") == F.col("_parameter")) & F.col("code_unite_ref").eqNullSafe(F.col("_unit"))
    far = (F.col("valeur") < F.col("borne_basse")) | (F.col("valeur") > F.col("borne_haute"))
    return measured.join(bounds, same).where(far).select(*key, "valeur", "borne_basse", "borne_haute")
