"""Quality rules run as a short-circuit cascade.

A document is kept when it breaks no rule, whatever the order of the rules.
The order decides the time only: each rule's cost and rejections are measured
on a bounded sample, and rules then run by rejections per second, so most bad
documents leave after a cheap test. Facts about a text (its words, its repeated
windows) are worked out when a rule first asks for them.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Letters of scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


class TextFacts:
    """What the rules ask about one text; a null text has no words."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        times = Counter(windows)
        if len(times) == len(windows):
            return 0
        again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(self.n_words, bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        return int(covered.sum())

    @cached_property
    def n_upper(self) -> int:
        """Characters that lower-casing changes."""
        if self.text.islower():
            return 0
        text = self.text.replace("\u0130", "I")  # the only character whose lower case is two characters
        return sum(a != b for a, b in zip(text, text.lower()))

    @cached_property
    def n_unspaced(self) -> int:
        """Letters of scripts written without spaces."""
        return 0 if self.text.isascii() else len(UNSPACED.findall(self.text))


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a text that breaks the rule."""

    name: str
    rejects: Callable[[TextFacts], bool]


def too_few_words(t: TextFacts) -> bool:
    return t.n_words < 50


def repeated_windows(t: TextFacts) -> bool:
    return 100 * t.n_repeat_words > 50 * t.n_words


def many_symbols(t: TextFacts) -> bool:
    return 10 * t.n_symbols > 3 * t.n_words


def repeated_lines(t: TextFacts) -> bool:
    return 2 * t.n_dup_lines > t.text.count("\n") + 1


def odd_word_length(t: TextFacts) -> bool:
    """A letter of a script written without spaces may be a word of its own or stand in a line of many words."""
    return not 2 * (t.n_words - t.n_unspaced) <= t.word_chars <= 20 * (t.n_words + t.n_unspaced)


def shouting(t: TextFacts) -> bool:
    return 2 * t.n_upper > t.word_chars


BASE_RULES = (Rule("too_few_words", too_few_words), Rule("repeated_windows", repeated_windows))
RULES = (
    *BASE_RULES,
    Rule("many_symbols", many_symbols),
    Rule("repeated_lines", repeated_lines),
    Rule("odd_word_length", odd_word_length),
    Rule("shouting", shouting),
)
#: For a corpus that short texts belong to: only those without a word are too short.
RULES_FOR_ANY_LENGTH = (Rule("no_words", lambda t: t.n_words == 0), *RULES[1:])


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_docs: int = 2000) -> list[Rule]:
    """Rules by rejections per second of work on about ``sample_docs`` documents, best first."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += rule.rejects(TextFacts(text))
                    spent[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(spent), pa.array(rejected)], ["rule", "s", "n"])

    share = min(1.0, sample_docs / max(1, docs.count()))
    found = docs.select("text").sample(share, seed=7).mapInArrow(measure, "rule int, s double, n long")
    totals = found.groupBy("rule").agg(F.sum("n"), F.sum("s")).collect()  # one row per rule
    rate = {k: n / max(s, 1e-9) for k, n, s in totals}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -rate.get(k, 0.0))]


def keeps(facts: TextFacts, rules: Sequence[Rule]) -> bool:
    """Run the rules in order and stop at the first that rejects the text."""
    return not any(rule.rejects(facts) for rule in rules)


def filter_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows of ``docs`` whose ``text`` passes the cascade, with all their columns unchanged."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([keeps(TextFacts(t), rules) for t in texts], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the measures, ``base_failed`` and ``kept``.

    ``base_failed`` tells that a base rule rejects the text; ``kept`` is the
    verdict of the whole cascade. A null or empty text has no words and fails.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                facts = TextFacts(text)
                kept = keeps(facts, rules)
                failed = not kept and not keeps(facts, BASE_RULES)
                rows.append((*(getattr(facts, m) for m in MEASURES), failed, kept and not failed))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:5]] if rows else [pa.array([], pa.int64())] * 5
            flags = [pa.array([r[k] for r in rows], pa.bool_()) for k in (5, 6)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *flags], ["doc_id", *MEASURES, "base_failed", "kept"])

    schema = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, schema)
