import random

from pyspark.sql import functions as F

from aqualake.operators.graph import bipartite_components
from aqualake.plans import estimates


def test_distinct_estimates_within_error(spark):
    # Made-up result lines: one department holds a third of the rows.
    rows = [(f"{d:02d}", f" p{d}-{i % (50 + 40 * d)} ") for d in range(1, 20) for i in range(600)]
    rows += [("58", f"hot{i}") for i in range(6000)] + [(None, "x"), ("nan", "y"), ("09", None)]
    df = spark.createDataFrame(rows, "cddept string, referenceprel string")
    got = {r[0]: r[1] for r in estimates.approx_distinct_samples_by_department(df).collect()}
    exact = {r[0]: r[1] for r in df.select(
        F.upper(F.trim("cddept")).alias("d"), F.upper(F.trim("referenceprel")).alias("p")
    ).where("p is not null").withColumn("d", F.when(~F.col("d").isin("", "NAN"), F.col("d"))).groupBy("d").agg(
        F.count_distinct("p")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03


def test_quantile_ranks_within_tolerance(spark):
    random.seed(5)
    rows = [("A", f"{random.random() * 100:.3f}".replace(".", ",")) for _ in range(3000)] + [("B", "1"), ("B", "<0,5")]
    df = spark.createDataFrame(rows, "code_parametre string, valeur_traduite string")
    out = {r["code_parametre"]: r for r in estimates.approx_value_quantiles_by_parameter(df).collect()}
    values = sorted(float(v.replace(",", ".")) for k, v in rows if k == "A")
    n = len(values)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        rank = values.index(out["A"][col]) + 1
        assert abs(rank - q * n) <= 0.01 * n + 1
    assert out["B"]["nb_valeurs"] == 1 and out["B"]["p50"] == 1.0


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, r in edges:
        a, b = find(("c", c)), find(("r", r))
        if a != b:
            parent[a] = b
    groups = {}
    for c, _ in edges:
        groups.setdefault(find(("c", c)), set()).add(c)
    return {c: min(g) for g in groups.values() for c in g}


def test_components_match_union_find(spark):
    random.seed(11)
    # A long chain (worst case for propagation) plus random links.
    edges = [(f"c{i:03d}", f"r{i}") for i in range(200)] + [(f"c{i + 1:03d}", f"r{i}") for i in range(199)]
    edges += [(f"c{random.randint(100, 160)}", f"r{random.randint(100, 130)}") for _ in range(60)]
    df = spark.createDataFrame(edges, "code_commune string, code_reseau string")
    got = {r[0]: r[1] for r in bipartite_components(df, "code_commune", "code_reseau").collect()}
    assert got == brute_components(edges)


def test_estimates_on_tables_against_exact(spark, small_dir):
    import os

    from aqualake.jobs import analytics_jobs
    from aqualake.jobs.common import file_star
    from aqualake.functions.numbers import parse_decimal

    got = {r[0]: r[1] for r in analytics_jobs.approx_distinct_samples_by_department(spark, small_dir).collect()}
    raw = spark.read.parquet(os.path.join(small_dir, "plv_results.parquet"))
    from aqualake.functions.text import clean_text

    exact = {r[0]: r[1] for r in raw.select(
        F.upper(clean_text("cddept")).alias("d"), F.upper(clean_text("referenceprel")).alias("p")
    ).where("p is not null").groupBy("d").agg(F.count_distinct("p")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03

    quantiles = {r["code_parametre"]: r for r in analytics_jobs.approx_value_quantiles_by_parameter(spark, small_dir).collect()}
    values = {}
    for r in file_star(spark, small_dir).silver_results.select("code_parametre", parse_decimal("valeur_traduite").alias("v")).collect():
        if r["v"] is not None:
            values.setdefault(r["code_parametre"], []).append(r["v"])
    assert set(quantiles) == set(values)
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        assert quantiles[code]["nb_valeurs"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = quantiles[code][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (code, q)
