"""Quality rules as a short-circuit cascade.

A document is rejected as soon as one rule rejects it, so rules run in the
order of how much they reject per second, both measured on a small sample.
The order changes the time a run takes, never its result.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, sampled, slices, utf8

SAMPLE_ROWS = 400
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"


class TextFacts:
    """What the rules look at, counted when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points outside white space."""
        return len(self.text.decode()) - sum(self.text.count(c) for c in WHITE_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any window of five words that occurs twice or more."""
        windows = list(zip(*(self.words[i:] for i in range(WINDOW)), strict=False))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, end = Counter(windows), 0, 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                covered += at + WINDOW - max(at, end)
                end = at + WINDOW
        return covered


# Each rule says whether it rejects a text.
RULES = {
    "too few words": lambda t: t.n_words < 10,
    "repeated passages": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
    "symbols": lambda t: 5 * t.n_symbols > t.n_words,
    "word length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
    "repeated lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
}
BASE_RULES = ("too few words", "repeated passages")


def rule_order(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rules by share of texts rejected per second, from about ``sample_rows`` texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch)
            for name, rejects in RULES.items():
                start = time.perf_counter()
                n = sum(rejects(TextFacts(text)) for text in texts)
                yield pa.RecordBatch.from_pydict(
                    {"rule": [name], "rejected": [n], "seconds": [time.perf_counter() - start]})

    sample = sampled(docs, sample_rows).select("text")
    cost = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in
            sample.mapInArrow(measure, "rule string, rejected long, seconds double")
            .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
            .collect()}
    return sorted(RULES, key=lambda name: -cost.get(name, 0))


def passes(facts: TextFacts, order: Sequence[str]) -> bool:
    return not any(RULES[name](facts) for name in order)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    Needs ``doc_id`` and ``text``; a null text has no words and is rejected.
    An empty table gives an empty result.
    """
    order = rule_order(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([passes(TextFacts(t), order) for t in utf8(batch)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def judged_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts the rules use and the verdict, for every row of ``docs``.

    Null texts count as empty; other columns are ignored; an empty table
    gives an empty result.
    """
    order = rule_order(docs)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            facts = [TextFacts(text) for text in utf8(batch)]
            kept = [passes(f, order) for f in facts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *(pa.array([getattr(f, name) for f in facts], pa.int64()) for name in counts),
                 pa.array([any(RULES[r](f) for r in BASE_RULES) for f in facts], pa.bool_()),
                 pa.array(kept, pa.bool_())],
                ["doc_id", *counts, "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, kept boolean")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged_documents(documents(spark, root))
