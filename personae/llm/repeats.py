"""Where repeated passages can be: the search both substring operators start with.

A document is a sequence of units (words or bytes), and a passage is ``length``
of them.  Every passage has an anchor: of all its parts of half that length, the
one with the least hash, the first if several tie.  Equal passages have equal
anchors at the same place, so they meet wherever rows are grouped by anchor, and
only about one anchor per ``length / 4`` units has to be grouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.llm.common import slices, staged, text_key, utf8

FILTER_BITS = 27
HOT_ANCHOR = 100_000
BLOCK_ROWS = 20_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
HIGH_HALF = np.uint64(0xFFFFFFFF00000000)
SEGMENT = ("route long, doc_id long, text_key long, start int, n int, anchor_at int, "
           "repeated boolean, payload binary")
SPAN = "doc_id long, text_key long, start int, stop int"


class Units(NamedTuple):
    """Units of one document, and what stands for ``n`` passages from ``start`` in a comparison."""

    hashes: np.ndarray
    payload: Callable[[int, int], bytes]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))
_powers = {base: np.ones(1, np.uint64) for base in (BASE, INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(2 * n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def totals(units: np.ndarray) -> np.ndarray:
    """Sums of unit * BASE ** position before each position, modulo 2 ** 64."""
    out = np.zeros(len(units) + 1, np.uint64)
    np.cumsum(units * powers(BASE, len(units)), out=out[1:])
    return out


def spans_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the units from ``start`` to ``stop``, wherever they stand."""
    return mixed((sums[stop] - sums[start]) * powers(INVERSE, len(sums))[start])


def rolling(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` units."""
    sums = totals(units)
    return mixed((sums[length:] - sums[:-length]) * powers(INVERSE, len(sums) - length))


def anchors(units: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the anchor of every passage, and hashes of all possible anchors."""
    part = length // 2
    if len(units) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = rolling(units, part)
    low, width, window = (hashes & HIGH_HALF) | np.arange(len(hashes), dtype=np.uint64), 1, length - part + 1
    while 2 * width <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < window:
        low = np.minimum(low[:width - window], low[window - width:])
    return (low & ~HIGH_HALF).astype(np.int64), hashes


def anchor_filter(docs: DataFrame, units: Callable[[bytes], Units], length: int,
                  hot: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit tables of fixed size: anchors found twice or more, and more than ``hot`` times.

    They only save work: another anchor may share a bit, which sends a
    passage to a comparison that finds nothing.  With a corpus so large that
    most bits are set, every passage is compared.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.zeros(0, np.uint64)]
            for text in utf8(batch):
                at, hashes = anchors(units(text).hashes, length)
                found.append(hashes[np.unique(at)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    slot = f"(anchor & {(1 << FILTER_BITS) - 1})"
    bit = f"shiftleft(1L, cast({slot} & 63 as int))"
    words = (docs.select("text").mapInArrow(find, "anchor long").groupBy("anchor").count().where("count > 1")
             .groupBy(F.expr(f"shiftright({slot}, 6)").alias("word"))
             .agg(F.expr(f"bit_or({bit})").alias("twice"),
                  F.expr(f"bit_or(if(count > {hot}, {bit}, 0L))").alias("often"))).toArrow()
    tables = []
    for name in ("twice", "often"):
        table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        table[words["word"].to_numpy()] = words[name].to_numpy()
        tables.append(table.view(np.uint64))
    return tables[0], tables[1]


def _has(table: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    slot = anchor & np.uint64((1 << FILTER_BITS) - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def segments(docs: DataFrame, units: Callable[[bytes], Units], length: int,
             hot: int = HOT_ANCHOR) -> DataFrame:
    """Runs of passages that share an anchor with another run, to be compared by ``route``.

    Equal runs within a batch are combined before the shuffle: one of them
    goes on, marked ``repeated``, and the others, whose verdict is known, travel
    without content.  The passages of an anchor found more than ``hot`` times
    are routed one by one by their own hash, so that no task gets them all.
    """
    twice, often = (docs.sparkSession.sparkContext.broadcast(t)
                    for t in anchor_filter(docs, units, length, hot))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            rows, first = [], {}
            for doc_id, key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(),
                                         utf8(batch), strict=True):
                doc = units(text)
                at, hashes = anchors(doc.hashes, length)
                if not len(at):
                    continue
                starts = np.flatnonzero(np.diff(at, prepend=-1))
                stops = np.append(starts[1:], len(at))
                anchor = hashes[at[starts]]
                shared = _has(twice.value, anchor)
                if not shared.any():
                    continue
                starts, stops, anchor = starts[shared], stops[shared], anchor[shared]
                runs = [(r, s, e - s, p - s) for r, s, e, p in zip(
                    anchor.view(np.int64).tolist(), starts.tolist(), stops.tolist(), at[starts].tolist(),
                    strict=True)]
                crowded = _has(often.value, anchor)
                if crowded.any():
                    own = rolling(doc.hashes, length).view(np.int64)
                    runs = [run for run, split in zip(runs, crowded.tolist(), strict=True) for run in (
                        [(int(own[s]), s, 1, 0) for s in range(run[1], run[1] + run[2])] if split else [run])]
                for route, start, n, anchor_at in runs:
                    payload = doc.payload(start, n)
                    seen = first.setdefault((route, payload), len(rows))
                    if seen == len(rows):
                        rows.append([route, doc_id, key, start, n, anchor_at, False, payload])
                    else:
                        rows[seen][6] = True
                        rows.append([key ^ start, doc_id, key, start, n, 0, True, None])
            columns = list(zip(*rows, strict=True)) if rows else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(),
                    pa.binary()), strict=True)],
                ["route", "doc_id", "text_key", "start", "n", "anchor_at", "repeated", "payload"])

    return (docs.select(F.col("doc_id").cast("long"), text_key(), "text").mapInArrow(cut, SEGMENT)
            .repartition("route").sortWithinPartitions("route"))


Found = tuple[np.ndarray, np.ndarray, np.ndarray]


def repeated_spans(docs: DataFrame, units: Callable[[bytes], Units], length: int,
                   compare: Callable[[np.ndarray, np.ndarray, list[bytes]], Found],
                   hot: int = HOT_ANCHOR) -> DataFrame:
    """``doc_id``, ``text_key`` and the ``spans`` (start, stop) of units in repeated passages.

    ``compare`` gets blocks of segments (routes in order, places of the anchor,
    contents), no route in two blocks, and returns row, first passage and end
    of each run of passages that another place in the block repeats.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            route = table["route"].to_numpy()
            end = int(np.searchsorted(route, route[-1]))
            if end:
                yield table.slice(0, end)
                held = table.slice(end).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            doc_id, key = table["doc_id"].combine_chunks(), table["text_key"].combine_chunks()
            start, n, known = (table[c].to_numpy() for c in ("start", "n", "repeated"))
            route, sent = table["route"].to_numpy(), table["payload"].is_valid().to_numpy()
            several = np.zeros(len(route), bool)
            rows = np.flatnonzero(sent)
            near = route[rows]
            same = near[1:] == near[:-1]
            several[rows[1:][same]] = several[rows[:-1][same]] = True
            rows = np.flatnonzero(several)
            whole = np.flatnonzero(known)
            row, first, end = compare(route[rows], table["anchor_at"].to_numpy()[rows],
                                      table["payload"].take(pa.array(rows)).to_pylist()) if len(rows) else (
                np.zeros(0, np.int64),) * 3
            row = np.concatenate([whole, rows[row]])
            first = np.concatenate([np.zeros(len(whole), np.int64), first])
            end = np.concatenate([n[whole], end])
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [doc_id.take(take), key.take(take), pa.array((start[row] + first).astype(np.int32)),
                 pa.array((start[row] + end + length - 1).astype(np.int32))],
                ["doc_id", "text_key", "start", "stop"])

    found = segments(docs, units, length, hot).mapInArrow(judge, SPAN)
    return staged(found.groupBy("doc_id", "text_key")
                  .agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "repeated-spans")


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` units lie in any of the spans."""
    steps = np.zeros(size + 1, np.int32)
    for span in spans or ():
        steps[span["start"]] += 1
        steps[span["stop"]] -= 1
    return np.cumsum(steps[:-1]) > 0


def without_spans(docs: DataFrame, spans: DataFrame,
                  cut: Callable[[bytes, list[dict] | None], tuple]) -> DataFrame:
    """``doc_id``, ``size``, ``removed``, ``runs`` and the ``kept`` bytes of every row of ``docs``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = [cut(t, s) for t, s in zip(utf8(batch), batch.column("spans").to_pylist(), strict=True)]
            columns = list(zip(*done, strict=True)) if done else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.binary())], ["doc_id", "size", "removed", "runs", "kept"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key(), "text")
    same = (rows["text_key"] == spans["text_key"]) & rows["doc_id"].eqNullSafe(spans["doc_id"])
    return (rows.join(spans, same, "left")
            .select(rows["doc_id"], "text", "spans")
            .mapInArrow(apply, "doc_id long, size long, removed long, runs long, kept binary"))
