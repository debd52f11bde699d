import random
from datetime import datetime, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aqualake.plans import risk


def test_model_ranks_risky_networks_on_held_out_year(spark):
    # Made-up samples: some networks fail often, others rarely.
    random.seed(3)
    rows = []
    for net in range(40):
        p = 0.6 if net % 4 == 0 else 0.03
        for k in range(60):
            day = datetime(2019, 1, 1) + timedelta(days=(k * 37 + net) % 2190)
            flag = "N" if random.random() < p else "C"
            rows.append((f"S{net}-{k}", day, f"R{net}", f"C{net}", flag))
    samples = spark.createDataFrame(rows, "id_prelevement string, date_prelevement timestamp, code_reseau string, code_commune string, conformite_bacterio string")
    stations = spark.createDataFrame([(f"C{n}", f"R{n}") for n in range(40)], "code_commune string, code_reseau string")
    scored = risk.train_and_score(risk.risk_features(samples, stations), 2024)
    assert scored.where((F.col("risque") < 0) | (F.col("risque") > 1)).count() == 0
    labelled = scored.withColumn("label", (F.col("conformite_bacterio") == "N").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risque", labelCol="label").evaluate(labelled)
    assert auc > 0.75
