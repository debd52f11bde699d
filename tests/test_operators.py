import pytest
from pyspark.sql import functions as F

from aqualake.operators import (
    asof_lookup,
    dedup_by_key,
    null_safe_lookup,
    orphan_count,
    surplus_row_count,
    surrogate_key,
    validity_ranges,
)
from aqualake.operators.quality import QualityGateError, enforce, evaluate_rules, in_set, not_null, row_count


def test_dedup_keeps_first_by_other_columns_nulls_last(spark):
    rows = [("k", None, "b"), ("k", "a", "z"), ("k", "a", "c"), ("j", None, None), ("j", None, "x")]
    df = spark.createDataFrame(rows, "key string, x string, y string")
    for shuffled in (df, df.repartition(3, "y"), df.orderBy(F.rand(7))):
        got = sorted(dedup_by_key(shuffled, ["key"]).collect())
        assert [tuple(r) for r in got] == [("j", None, "x"), ("k", "a", "c")]


def test_dedup_null_keys_are_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "key string, v int")
    assert [tuple(r) for r in dedup_by_key(df, ["key"]).collect()] == [(None, 1)]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_surrogate_key_gap_free_and_stable(spark, parts):
    # A hot leading key holding a third of the rows, plus nulls.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 37}", i) for i in range(600)] + [(None, i) for i in range(5)]
    df = spark.createDataFrame(rows, "a string, b int")
    expected = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1]))
    got = surrogate_key(df.repartition(parts), "id", ["a", "b"], num_partitions=parts + 2).orderBy("id").collect()
    assert [r["id"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["a"], r["b"]) for r in got] == expected


def test_validity_ranges_and_asof_lookup(spark):
    versions = spark.createDataFrame(
        [(1, "c", "r", "1996-01-01"), (2, "c", "r", "1999-01-01"), (3, "d", "r", None), (4, "d", "r", "2000-01-01")],
        "id long, code_commune string, code_reseau string, start string",
    ).withColumn("start", F.to_date("start"))
    ranges = validity_ranges(versions, ["code_commune", "code_reseau"], "start", "id")
    samples = spark.createDataFrame(
        [("s1", "c", "r", "1995-06-01"), ("s2", "c", "r", "1998-06-01"), ("s3", "c", "r", "1999-01-01"),
         ("s4", "d", "r", "1950-01-01"), ("s5", "d", "r", "2001-01-01"), ("s6", "x", "r", "2001-01-01")],
        "s string, code_commune string, code_reseau string, day string",
    ).withColumn("day", F.to_date("day"))
    got = dict(asof_lookup(samples, ranges, ["code_commune", "code_reseau"], "day", "id").select("s", "id").collect())
    assert got == {"s1": None, "s2": 1, "s3": 2, "s4": 3, "s5": 4, "s6": None}


def test_null_safe_lookup_matches_nulls(spark):
    dim = spark.createDataFrame([(1, "a", None), (2, "a", "b")], "pid long, k1 string, k2 string")
    facts = spark.createDataFrame([("a", None), ("a", "b"), ("z", None)], "k1 string, k2 string")
    got = sorted((r["pid"] or 0) for r in null_safe_lookup(facts, dim, ["k1", "k2"], "pid").collect())
    assert got == [0, 1, 2]
    counts = orphan_count(facts, dim, ["k1", "k2"]).first()
    assert (counts["nb_total"], counts["nb_orphelins"]) == (3, 1)


def test_surplus_counts_copies_not_groups(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", "x"), ("b", "y")], "k string, v string")
    assert surplus_row_count(df).first()["observed"] == 2
    assert surplus_row_count(df, ["k"]).first()["observed"] == 3


def test_quality_rules_report_every_rule_and_gate_raises(spark):
    df = spark.createDataFrame([("C", None), ("X", "1"), (None, "2")], "flag string, id string")
    report = evaluate_rules(df, "t", [row_count(1), not_null("id"), in_set("flag", ["C", "N", None]), not_null("absent")])
    rows = {(r["check_name"], r["column_name"]): r for r in report.collect()}
    assert rows[("row_count", None)]["observed"] == 3 and rows[("row_count", None)]["passed"]
    assert rows[("not_null", "id")]["observed"] == 1 and not rows[("not_null", "id")]["passed"]
    assert rows[("in_set", "flag")]["observed"] == 1
    assert rows[("not_null", "absent")]["severity"] == "warning" and rows[("not_null", "absent")]["passed"]
    with pytest.raises(QualityGateError, match="not_null\\(id\\).*in_set\\(flag\\)"):
        enforce(report)


def test_quality_rules_on_empty_table(spark):
    df = spark.createDataFrame([], "flag string")
    report = evaluate_rules(df, "t", [row_count(1), in_set("flag", ["C"])]).collect()
    assert [(r["observed"], r["passed"]) for r in report] == [(0, False), (0, True)]


def test_duplicate_and_date_rules_in_one_scan(spark):
    from aqualake.operators.quality import date_values, no_duplicates

    df = spark.createDataFrame(
        [("a", "2024-02-30"), ("a", "2024-02-29"), ("a", "2024-02-29"), ("b", None), ("c", " 2024-01-01 ")], "k string, d string"
    )
    rows = {r["check_name"]: r for r in evaluate_rules(df, "t", [no_duplicates(), no_duplicates(["k"]), date_values("d")]).collect()}
    assert rows["date"]["observed"] == 1 and rows["date"]["severity"] == "error"
    report = evaluate_rules(df, "t", [no_duplicates(["k"])]).first()
    assert (report["observed"], report["severity"], report["column_name"]) == (2, "warning", "k")
    whole = evaluate_rules(df, "t", [no_duplicates()]).first()
    assert whole["observed"] == 1 and not whole["passed"]
