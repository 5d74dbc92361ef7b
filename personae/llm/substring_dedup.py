"""Repeated word passages found by relative Lempel-Ziv parsing.

Reference blocks hold the passages of all documents that share anchors, one
symbol per passage.  Each document's part is parsed greedily against the index
of its block: the longest run that also stands somewhere else is a factor.
One symbol already spans a whole passage, so every factor is long enough to be
a duplicate span, and the passages that cross from one factor into the next are
symbols that are looked up themselves.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents
from personae.llm.repeats import (
    BYTE_HASHES,
    HOT_ANCHOR,
    Found,
    Units,
    covered,
    repeated_spans,
    rolling,
    spans_hash,
    totals,
    without_spans,
)


def word_units(length: int):
    """Words as units; passages of ``length`` words travel as hashes."""

    def units(text: bytes) -> Units:
        words = text.split()
        joined = BYTE_HASHES[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        hashes = spans_hash(totals(joined), starts, ends) if words else np.zeros(0, np.uint64)
        passages = cache(lambda: rolling(hashes, length))
        return Units(hashes, lambda start, n: passages()[start:start + n].tobytes())

    return units


def parse_block(_routes: np.ndarray, _anchors: np.ndarray, contents: list[bytes]) -> Found:
    """Factors of every row of a block relative to the whole block."""
    symbols = np.frombuffer(b"".join(contents), np.int64).tolist()
    ends = np.cumsum([len(c) // 8 for c in contents]).tolist()
    last = dict(zip(symbols, range(len(symbols)), strict=True))
    first = dict(zip(reversed(symbols), range(len(symbols) - 1, -1, -1), strict=True))
    factors, begin = [], 0
    for row, end in enumerate(ends):
        at = begin
        while at < end:
            source = first[symbols[at]]
            if source == at:
                source = last[symbols[at]]
            if source == at:
                at += 1
                continue
            size, limit = 1, min(end - at, len(symbols) - source)
            while size < limit and symbols[source + size] == symbols[at + size]:
                size += 1
            factors.append((row, at - begin, at - begin + size))
            at += size
        begin = end
    found = np.array(factors, np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def _cut_words(text: bytes, spans: list[dict] | None) -> tuple:
    words = text.split()
    gone = covered(spans, len(words))
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if runs else b" ".join(words)
    return len(words), int(gone.sum()), runs, kept


def remove_repeated_passages(docs: DataFrame, length: int, hot: int = HOT_ANCHOR) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words of passages found elsewhere too.

    A passage is ``length`` words; all its copies go, also those within one
    document.  Returns ``doc_id``, ``size`` and ``removed`` in words, ``runs``
    (stretches removed) and ``kept``, the remaining words joined by spaces, as
    UTF-8.  A null text is empty.  Ids must be integers and may be null or
    repeated; other columns are ignored; an empty table gives an empty result.
    """
    return without_spans(docs, repeated_spans(docs, word_units(length), length, parse_block, hot), _cut_words)


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 35 words that occur more than once."""
    return remove_repeated_passages(documents(spark, root), 35).select(
        "doc_id", F.col("size").alias("n_words"), F.col("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))
