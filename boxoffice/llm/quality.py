"""Quality rules as a short-circuit cascade.

Every rule rejects a document or lets it pass. On a sample the cascade measures what a rule
costs and how often it rejects; the rules then run in the order of rejections per second, and a
document meets no further rule once one has rejected it. The order changes the cost, never
which documents stay.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.labelled import stem_score

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_SPACES = b" \t\n\v\f\r"


class Text:
    """A document's text with the measures that rules share, each computed when first asked."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def decoded(self) -> str:
        return self.data.decode("utf-8", "replace")

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.decoded) - sum(self.data.count(c) for c in _SPACES)

    @cached_property
    def n_symbols(self) -> int:
        return len(_SYMBOLS.findall(self.data))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return sum(1 for line in self.data.split(b"\n") if line.strip())

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of three words that the text has at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


# What every text must pass, whatever other rules are chosen.
BASE_RULES = (
    Rule("too_few_words", lambda t: len(t.words) < MIN_WORDS),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > MAX_REPEATED_PERCENT * len(t.words)),
)

RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > len(t.words)),
    Rule("duplicate_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
    Rule("shouting", lambda t: 2 * t.data.count(b"!") > len(t.words)),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
)


def stem_rule(name: str, weights: dict[str, float]) -> Rule:
    """A rule that rejects texts whose words' stems weigh 1 or more together."""
    return Rule(name, lambda t: stem_score(t.decoded, weights) >= 1)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text",
                sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by falling rejections per second, as measured on about ``sample_rows`` rows
    drawn from all over ``docs``, where they lie. On an empty sample the order stays."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spent, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for data in batch["text"]:
                for i, rule in enumerate(rules):
                    text = Text(data)
                    start = time.perf_counter()
                    rejected[i] += rule.rejects(text)
                    spent[i] += time.perf_counter() - start
        yield pd.DataFrame({"rule": range(len(rules)), "spent": spent, "rejected": rejected})

    sample = (docs.select(F.col(text_col).cast("binary").alias("text"))
              .sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=1))
    measured = (sample.mapInPandas(measure, "rule int, spent double, rejected long")
                .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("spent").alias("spent")).collect())
    gain = {r["rule"]: r["rejected"] / max(r["spent"], 1e-9) for r in measured}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def first_rejection(text: Text, rules: list[Rule]) -> str | None:
    """Name of the first of ``rules`` that rejects the text; later ones are not tried."""
    return next((rule.name for rule in rules if rule.rejects(text)), None)


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Base measures and verdict of every row of ``docs``, repeated rows included.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many in repeated windows),
    ``kept`` and ``rejected_by``, the rule that decided (null if kept). A null text counts as
    empty and fails. Only rows that pass the base rules meet the cascade.
    """
    ordered = order_rules(docs, rules, text_col)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for data in texts:
            text = Text(data)
            base = first_rejection(text, list(BASE_RULES))
            reason = base or first_rejection(text, ordered)
            rows.append((len(text.words), text.word_chars, text.n_symbols, text.n_dup_lines,
                         text.n_repeat_words, base is not None, reason is None, reason))
        return pd.DataFrame(rows, columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "kept", "rejected_by"])

    return docs.select(F.col(id_col), judge(F.col(text_col).cast("binary")).alias("verdict")).select(
        id_col, "verdict.*")


def filter_quality(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES,
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged. A null text counts as empty."""
    ordered = order_rules(docs, rules, text_col)

    @F.pandas_udf("boolean")
    def passes(texts: pd.Series) -> pd.Series:
        return pd.Series([first_rejection(Text(x), ordered) is None for x in texts], dtype=bool)

    return docs.filter(passes(F.col(text_col).cast("binary")))
