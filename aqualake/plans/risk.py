"""Risk that a network's next sample is bacteriologically non-compliant.

Features describe each network's history strictly before the sample's month,
built at (network, month) grain: monthly counts, then running sums over a
network's months. A network that holds a large share of the samples still
becomes one small row per month, so no task ever sees all its samples. A
logistic regression (Spark ML, distributed) is trained on samples before the
scoring year and scores the samples of that year.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.functions.dates import utc_day

FEATURES = ("prior_rate", "prior_log_count", "recent_rate", "recency", "month_sin", "month_cos", "log_communes")


def network_month_history(samples: DataFrame) -> DataFrame:
    """Per (network, month): evaluated samples, non-compliant ones, and the running
    totals of all earlier months of that network."""
    evaluated = samples.select(
        "code_reseau",
        (F.year(utc_day("date_prelevement")) * 12 + F.month(utc_day("date_prelevement")) - 1).alias("month_index"),
        "conformite_bacterio",
    )
    monthly = evaluated.groupBy("code_reseau", "month_index").agg(
        F.count_if(F.col("conformite_bacterio").isin("C", "N")).alias("n"),
        F.count_if(F.col("conformite_bacterio") == "N").alias("k"),
    )
    earlier = Window.partitionBy("code_reseau").orderBy("month_index").rowsBetween(Window.unboundedPreceding, -1)
    recent = Window.partitionBy("code_reseau").orderBy("month_index").rangeBetween(-12, -1)
    return monthly.select(
        "code_reseau",
        "month_index",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("prior_n"),
        F.coalesce(F.sum("k").over(earlier), F.lit(0)).alias("prior_k"),
        F.coalesce(F.sum("n").over(recent), F.lit(0)).alias("recent_n"),
        F.coalesce(F.sum("k").over(recent), F.lit(0)).alias("recent_k"),
        (F.col("month_index") - F.max(F.when(F.col("n") > 0, F.col("month_index"))).over(earlier)).alias("gap"),
    )


def risk_features(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per sample with its network-history features; the label is null where no flag was given."""
    history = network_month_history(samples)
    served = stations.groupBy("code_reseau").agg(F.count_distinct("code_commune").alias("nb_communes"))
    base = samples.select(
        "id_prelevement",
        "date_prelevement",
        "code_reseau",
        "code_commune",
        "conformite_bacterio",
        (F.year(utc_day("date_prelevement")) * 12 + F.month(utc_day("date_prelevement")) - 1).alias("month_index"),
        F.when(F.col("conformite_bacterio").isin("C", "N"), (F.col("conformite_bacterio") == "N").cast("double")).alias("label"),
    )
    # Smoothed rates pull networks with little history toward a neutral prior.
    return (
        base.join(history, ["code_reseau", "month_index"], "left")
        .join(served, "code_reseau", "left")
        .fillna(0, ["prior_n", "prior_k", "recent_n", "recent_k"])
        .withColumns(
            {
                "prior_rate": (F.col("prior_k") + 0.5) / (F.col("prior_n") + 5.0),
                "prior_log_count": F.log1p("prior_n"),
                "recent_rate": (F.col("recent_k") + 0.5) / (F.col("recent_n") + 5.0),
                "recency": F.coalesce(1 / F.col("gap"), F.lit(0.0)),
                "month_sin": F.sin(F.col("month_index") % 12 * (2 * 3.141592653589793 / 12)),
                "month_cos": F.cos(F.col("month_index") % 12 * (2 * 3.141592653589793 / 12)),
                "log_communes": F.log1p(F.coalesce("nb_communes", F.lit(0))),
                "annee": F.year(utc_day("date_prelevement")),
            }
        )
    )


def train_and_score(features: DataFrame, score_year: int = 2024) -> DataFrame:
    """Fit on samples before ``score_year``; return the scored samples of that year.

    ``risque`` is the predicted probability that the sample is
    bacteriologically non-compliant; the observed flag is kept next to it.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(features.where((F.col("annee") < score_year) & F.col("label").isNotNull()))
    scored = fitted.transform(features.where(F.col("annee") == score_year))
    return scored.select(
        "id_prelevement",
        "date_prelevement",
        "code_reseau",
        "code_commune",
        F.round("prior_rate", 6).alias("taux_historique"),
        vector_to_array("probability")[1].alias("risque"),
        "conformite_bacterio",
    )
