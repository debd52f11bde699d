from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from aqualake.functions import (
    capitalize_words,
    clean_text,
    compliance_status,
    parse_day,
    parse_day_or_day_time,
    parse_decimal,
    parse_iso_date_time,
    percent_half_up,
    titlecase_letter_runs,
    trim_spaces,
    utc_day,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_nulls_placeholders_and_keeps_lowercase_none(spark):
    values = ["", " nan ", "None", "NaT", "none", "\tx\t", " y ", None, "a b"]
    assert one_col(spark, values, clean_text) == [None, None, None, None, "none", "x", "y", None, "a b"]


def test_trim_spaces_keeps_tabs(spark):
    assert one_col(spark, ["  a\t ", " b "], trim_spaces) == ["a\t", "b"]


def test_capitalize_words_only_after_spaces(spark):
    assert one_col(spark, ["SAINT-ÉTIENNE l'haÿ 2e"], capitalize_words) == ["Saint-étienne L'haÿ 2e"]


def test_titlecase_after_any_non_letter_and_idempotent(spark):
    out = one_col(spark, ["SAINTE-ORMÉ l'aÿval 2e", "SAINT-ÉTIENNE l'haÿ 2e"], titlecase_letter_runs)
    assert out == ["Sainte-Ormé L'Aÿval 2E", "Saint-Étienne L'Haÿ 2E"]
    assert one_col(spark, out, titlecase_letter_runs) == out


@pytest.mark.parametrize(
    "text,expected",
    [("1,5", 1.5), ("1 000,5", 1000.5), ("1 000,5", 1000.5), ("<0,5", None), ("nan", None), ("1d", None),
     ("traces", None), ("N.M.", None), ("-2", -2.0), ("+3,25", 3.25), (".5", None), ("5.", None), ("", None), (None, None)],
)
def test_parse_decimal(spark, text, expected):
    assert one_col(spark, [text], parse_decimal) == [expected]


def test_parse_dates(spark):
    values = ["2024-03-01", "2024-03-01 10:15:00", "2024-02-30", "01/03/2024", "inconnue", "", "2024-3-1", None]
    got = one_col(spark, values, lambda c: F.date_format(parse_day_or_day_time(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2024-03-01 00:00:00", "2024-03-01 10:15:00", None, None, None, None, None, None]
    assert one_col(spark, ["2024-02-29", "2023-02-29", "2024-02-29 00:00:00"], lambda c: parse_day(c).cast("string")) == [
        "2024-02-29", None, None]


def test_parse_iso_date_time_is_utc(spark):
    values = ["2024-03-01T10:00:00Z", "2024-03-01 23:30:00", "2024-02-30T10:00:00Z", "01/02/2024"]
    got = one_col(spark, values, lambda c: F.unix_seconds(parse_iso_date_time(c)))
    assert got == [1709287200, 1709335800, None, None]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1709335800,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_day("t").cast("string")).first()[0] == "2024-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_percent_half_up_matches_exact_fractions(spark):
    pairs = [(23, 4000), (1, 3), (2, 3), (0, 5), (5, 5), (1, 8), (3, 8), (5, 0)] + [
        (p, t) for t in range(1, 60, 7) for p in range(0, t + 1, 3)
    ]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(percent_half_up("p", "t")).collect()]
    for (p, t), value in zip(pairs, got):
        if t == 0:
            assert value is None
            continue
        exact = Fraction(100 * p, t)
        hundredths = int(exact * 100 + Fraction(1, 2))
        assert value == hundredths / 100.0, (p, t, value)
    assert got[0] == 0.58


def test_compliance_status(spark):
    df = spark.createDataFrame([("N", "C"), ("C", None), ("S", "D"), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(compliance_status("a", "b")).collect()]
    assert got == ["non_conforme", "conforme", "non_evalue", "non_evalue"]


def test_parse_timestamp_with_formats(spark):
    from aqualake.functions import parse_timestamp

    values = ["01/03/2024 10:00", "2024-03-01T10:00:00Z", "junk"]
    got = one_col(spark, values, lambda c: F.unix_seconds(parse_timestamp(c, ["dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss'Z'"])))
    assert got == [1709287200, 1709287200, None]
    assert one_col(spark, ["2024-03-01 10:00:00"], lambda c: F.unix_seconds(parse_timestamp(c))) == [1709287200]
