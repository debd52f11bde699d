import random
from datetime import datetime, timedelta

from aqualake.plans.streaks import network_compliance_streaks


def brute_force(rows):
    by_net = {}
    for sid, day, net, flag in rows:
        if flag not in ("C", "N"):
            continue
        key = (day, sid)
        by_net.setdefault(net, {})
        by_net[net][key] = max(by_net[net].get(key, 0), 1 if flag == "N" else 0)
    out = {}
    for net, samples in by_net.items():
        ordered = sorted(samples.items())
        best, best_start, best_end, cur, cur_start = 0, None, None, 0, None
        for (day, _), nc in ordered:
            if nc:
                if cur == 0:
                    cur_start = day
                cur += 1
                if cur > best:
                    best, best_start, best_end = cur, cur_start, day
            else:
                cur = 0
        out[net] = (len(ordered), best, best_start, best_end, cur)
    return out


def test_streaks_match_brute_force_across_partitions(spark):
    # Made-up samples: one network holds a third of them, runs cross partitions.
    random.seed(7)
    rows = []
    start = datetime(2020, 1, 1)
    for i in range(3000):
        net = "HOT" if i % 3 == 0 else f"R{i % 17}"
        p = 0.8 if net == "HOT" else 0.3
        flag = random.choices(["N", "C", "S", None], [p, 1 - p, 0.05, 0.05])[0]
        rows.append((f"S{i}", start + timedelta(days=i // 2), net, flag))
    rows.append(("S1", start, "R1", "N"))
    df = spark.createDataFrame(rows, "id_prelevement string, date_prelevement timestamp, code_reseau string, conformite_bacterio string")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {r["code_reseau"]: (r["nb_prelevements"], r["plus_longue_serie"], r["debut_serie"], r["fin_serie"], r["serie_en_cours"])
               for r in network_compliance_streaks(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == brute_force(rows)


def test_streaks_on_tables_run(spark, small_dir):
    from aqualake.jobs import analytics_jobs

    out = analytics_jobs.network_compliance_streaks(spark, small_dir).collect()
    assert out and all(r["plus_longue_serie"] >= r["serie_en_cours"] for r in out)
