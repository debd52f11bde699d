"""Property checks of the column functions against plain-Python references."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aqualake.functions import capitalize_words, clean_text, parse_decimal, titlecase_letter_runs

# Letters with and without accents, digits, punctuation and many kinds of whitespace.
ALPHABET = st.sampled_from(list("aAbBzZéÉèÿŸçÇ09'-,. ;<>") + [" ", "\t", "\n", "\xa0", " ", " ", "\x1c"])
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=50, max_size=120)
NULL_TOKENS = {"", "nan", "None", "NaT"}


def reference_clean(s):
    if s is None:
        return None
    t = s.strip()
    return None if t in NULL_TOKENS else t


def reference_words(s):
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.split(" "))


def reference_decimal(s):
    t = re.sub(r"\s", "", s).replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_clean_text_matches_python_strip_and_is_idempotent(spark, values):
    values = values + ["nan", " None ", "NaT\t", "none"]
    once = apply(spark, values, clean_text)
    assert once == [reference_clean(v) for v in values]
    assert apply(spark, once, clean_text) == once


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_word_capitalisation_matches_reference_and_is_idempotent(spark, values):
    once = apply(spark, values, capitalize_words)
    assert once == [reference_words(v) for v in values]
    assert apply(spark, once, capitalize_words) == once
    titled = apply(spark, values, titlecase_letter_runs)
    assert apply(spark, titled, titlecase_letter_runs) == titled


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(st.sampled_from(list("0123456789,.-+ <d") + ["\xa0", " "]), max_size=9), min_size=50, max_size=120))
def test_decimal_parsing_matches_reference(spark, values):
    assert apply(spark, values, parse_decimal) == [reference_decimal(v) for v in values]
