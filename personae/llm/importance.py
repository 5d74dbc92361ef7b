"""Draw documents that look like a target text, by hashed importance resampling.

Every run of one or two words is a feature, hashed into a bucket by the CRC-32
of its bytes.  A bucket's gain says how much more often the target uses it
than the corpus does.  A document weighs the mean gain of its features, and
noise fixed by its id turns the highest scores into a draw without replacement
in proportion to weight.

No feature is ever spelled out.  A text is scanned once, keeping the running
checksum after every word; CRC-32 is linear over GF(2), so shifting the
checksum of what comes before a run and cancelling it from the checksum up to
its end leaves the checksum of the run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, ranked, slices, staged, utf8
from personae.sources.tables import read_table

# Letters A-Z become small, bytes that are neither a-z, 0-9 nor part of a
# character beyond ASCII become spaces.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
               for b in range(256))
SPACE_BYTE = 0x20


@cache
def zero_bytes(power: int) -> np.ndarray:
    """Tables that shift a checksum by ``2**power`` bytes, one for each of its own bytes."""
    if power:
        half = zero_bytes(power - 1)
        return shifted_once(half, half)
    byte = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
    value = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])
    return byte[value & 255] ^ (value >> np.uint32(8))


def shifted_once(sums: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return (tables[0][sums & 255] ^ tables[1][sums >> np.uint32(8) & 255]
            ^ tables[2][sums >> np.uint32(16) & 255] ^ tables[3][sums >> np.uint32(24)])


def shifted(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum as the text before ``lengths`` more bytes adds it to theirs."""
    sums = sums.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        sums[at] = shifted_once(sums[at], zero_bytes(power))
    return sums


def run_checksums(words: list[bytes], longest: int) -> list[np.ndarray]:
    """CRC-32 of every run of 1, 2, ... ``longest`` words joined by one space."""
    if not words:
        return []
    # Checksum after each word, of the text in which a space stands before every word.
    space = crc32(b" ")
    ends = np.fromiter(accumulate(words, lambda done, word: crc32(word, crc32(b" ", done)), initial=0),
                       np.uint32, len(words) + 1)
    starts = shifted(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(space)
    sizes = np.cumsum([0, *(len(w) + 1 for w in words)])
    return [ends[n:] ^ shifted(starts[:len(words) - n + 1], sizes[n:] - sizes[:-n] - 1)
            for n in range(1, min(longest, len(words)) + 1)]


def feature_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text and the bucket of each of its features."""
    words = text.translate(NORMAL).split()
    runs = run_checksums(words, longest)
    return len(words), np.concatenate(runs) % np.uint32(buckets) if runs else np.zeros(0, np.uint32)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features in each bucket over all texts: each task sends one number a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in utf8(batch):
                total += np.bincount(feature_buckets(text, longest, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares, rounded down."""
    n, t, s = len(target), float(target.sum()), float(corpus.sum())
    return np.array([math.floor(1000 * math.log((x + 1.0) * (s + n) / ((y + 1.0) * (t + n))))
                     for x, y in zip(target.tolist(), corpus.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that seed and id fix, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             longest: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its score and its ``rank`` in the draw.

    ``target`` holds the ``text`` to resemble.  Documents of ``least_words``
    words or more take part, and ``percent`` of them are drawn, by falling
    score, ties by id; ``rank`` is null for all others.  Returns ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Null texts have no words; without features the weight is 0.  Null ids
    share one noise value and come last in ties.  Repeated rows take part one
    by one.  An empty table gives an empty result, an empty target leaves
    weights that favour rare features.  Other columns are ignored.

    Two scans of the texts, with one number a bucket between them; only ids
    and scores are sorted.
    """
    gain = gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(words, len(at), int(gain[at].sum()) // max(len(at), 1))
                     for words, at in (feature_buckets(t, longest, buckets) for t in utf8(batch))]
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    # Written first, as finding the ranges of the sort reads the rows once more.
    rows = (staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"), "resample-weights")
            .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
            .withColumns({"_out": F.col("n_words") < least_words, "_low": -F.col("score"),
                          "_no_id": F.col("doc_id").isNull()}))
    placed = ranked(rows, ["_out", "_low", "_no_id", "doc_id"], "resample")
    drawn = placed.where("not _out").count() * percent // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))


def importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resample(documents(spark, root), read_table(spark, root, "benchmark")).drop("n_words")
