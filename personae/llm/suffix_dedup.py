"""Repeated byte strings found in a sorted collection built column by column.

The parts of documents that share an anchor are lined up at it.  Each round
adds one byte to every part and updates the order of all parts by what they end
in: the column of bytes in that order is the round's Burrows-Wheeler transform,
and beside it stands how much each part has in common with the one before it.
Parts with the longest common ending are neighbours, so a part repeats a string
when it has that much in common with either neighbour.
"""

from __future__ import annotations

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
    without_spans,
)

NOTHING = 256


def byte_units(length: int):
    """Bytes as units; passages of ``length`` bytes travel as they are."""

    def units(text: bytes) -> Units:
        return Units(BYTE_HASHES[np.frombuffer(text, np.uint8)],
                     lambda start, n: text[start:start + n + length - 1])

    return units


def insert_columns(length: int):
    """Comparison of a block of parts for strings of ``length`` bytes."""

    def compare(routes: np.ndarray, anchors: np.ndarray, contents: list[bytes]) -> Found:
        group = np.cumsum(np.diff(routes, prepend=routes[0]) != 0).astype(np.uint16)
        shift = int(anchors.max()) - anchors
        sizes = np.fromiter(map(len, contents), np.int64, len(contents))
        table = np.full((len(contents), int((shift + sizes).max())), NOTHING, np.uint16)
        for row, (left, text) in enumerate(zip(shift.tolist(), contents, strict=True)):
            table[row, left:left + len(text)] = np.frombuffer(text, np.uint8)
        order = np.arange(len(contents))
        common = np.zeros(len(contents) + 1, np.int32)
        rows, ends = [], []
        for column, symbols in enumerate(np.ascontiguousarray(table.T)):
            transform = symbols[order]
            step = np.argsort(transform, kind="stable")
            step = step[np.argsort(group[order[step]], kind="stable")]
            # What two parts share is the least of what stands between them.
            between = np.minimum.reduceat(common, step + 1)
            order, transform = order[step], transform[step]
            same = ((transform[1:] == transform[:-1]) & (transform[1:] != NOTHING)
                    & (group[order[1:]] == group[order[:-1]]))
            common[1:-1] = np.where(same, between[:-1] + 1, 0)
            common[0] = common[-1] = 0
            long = common >= length
            hit = order[long[:-1] | long[1:]]
            rows.append(hit)
            ends.append(np.full(len(hit), column + 1))
        row, end = np.concatenate(rows), np.concatenate(ends)
        by_row = np.lexsort((end, row))
        row, first = row[by_row], end[by_row] - length
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(first, prepend=-2) != 1))
        last = np.append(new[1:], len(row)) - 1 if len(row) else new
        return row[new], first[new] - shift[row[new]], first[last] + 1 - shift[row[new]]

    return compare


def _cut_bytes(text: bytes, spans: list[dict] | None) -> tuple:
    gone = covered(spans, len(text))
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if runs else text
    return len(text), int(gone.sum()), runs, kept


def remove_repeated_strings(docs: DataFrame, length: int, hot: int = HOT_ANCHOR) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes of strings found elsewhere too.

    A string is ``length`` bytes of UTF-8 within one document; all its copies
    go, and they may overlap.  Returns ``doc_id``, ``size`` and ``removed`` in
    bytes, ``runs`` (stretches removed) and ``kept``, the remaining bytes, which
    may end within a character.  A null text is empty.  Ids must be integers and
    may be null or repeated; other columns are ignored; an empty table gives an
    empty result.
    """
    spans = repeated_spans(docs, byte_units(length), length, insert_columns(length), hot)
    return without_spans(docs, spans, _cut_bytes)


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without strings of 200 bytes that occur more than once."""
    return remove_repeated_strings(documents(spark, root), 200).select(
        "doc_id", F.col("size").alias("n_bytes"), F.col("removed").alias("n_removed"),
        F.col("runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
