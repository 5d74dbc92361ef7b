"""Log-likelihood of whole documents under a language model trained on the corpus.

Word counts come from all training documents, and every word in them is in the
model: frequent words with weights of their own, the others at the leaves of a
tree that has about one leaf a word.  Words of one leaf share it by their
counts.  The recurrent model is trained
on all of them too: after a short start on a few texts, every task goes on over
its own part of the corpus, and the models are averaged by words seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, slices, staged, utf8
from personae.llm.recurrent import LEVELS, Shape, classes_of, new_model, run_texts, tree_of

KNOWN_WORDS = 200_000
LEAST_OWN = 1024
START_DOCS = 2000
LONGEST_KNOWN = 64
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words and one end."""
    return [*text.lower().split(), END]


def split_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The ``tokens`` of all texts of a batch in a row, and where each text starts."""
    # White space after the last word leaves an empty word there, which is the end.
    ended = [text + b" " if text else END for text in (text.lower().strip() for text in utf8(batch))]
    words = pc.ascii_split_whitespace(pa.array(ended, pa.large_binary()).view(pa.large_string()))
    return words.flatten().view(pa.large_binary()), words.offsets.to_numpy()[:-1]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all rows of ``texts``, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()),
                                               pa.array(seen.values(), pa.int64())], ["word", "n"])
        for batch in slices(batches):
            for text in utf8(batch):
                seen.update(tokens(text))
            if len(seen) > 300_000:
                yield out()
                seen.clear()
        yield out()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("count"))


def leaf_of(word: bytes, branches: int) -> int:
    """Leaf of a word in the model's tree: by its beginning, its ending and then all of it."""
    upper = crc32(word[:3]) % branches * branches + crc32(word[-3:]) % branches
    return upper * branches ** 2 + crc32(word) % branches ** 2


def leaf_totals(counts: DataFrame, own: set[bytes], branches: int) -> np.ndarray:
    """Sum of (count + 1) over the words of each leaf, one of them never seen."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(leaf_of(w, branches), n + 1) for w, n in zip(
                batch["word"].to_pylist(), batch["count"].to_pylist(), strict=True) if w not in own]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.int64())], ["leaf", "n"])

    rows = counts.select("word", "count").mapInArrow(add, "leaf long, n long").groupBy("leaf").agg(
        F.sum("n").alias("n")).toArrow()
    totals = np.ones(branches ** LEVELS)
    totals[rows["leaf"].to_numpy()] += rows["n"].to_numpy()
    return totals


class Vocabulary:
    """The most frequent words with their counts, those with weights of their own first, and the tree of the others."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        self.tokens, self.distinct = int(total[0]), int(total[1])
        own = max(LEAST_OWN, isqrt(self.distinct))
        top = (counts.where(F.octet_length("word") <= LONGEST_KNOWN)
               .orderBy(F.desc(F.col("word") == F.lit(bytearray(END))), F.desc("count"), "word")
               .limit(max(KNOWN_WORDS, own)).toArrow())
        words, found = top["word"].to_pylist(), top["count"].to_numpy().astype(np.int64)
        order = np.argsort(-found[:own], kind="stable")
        words[:own] = [words[i] for i in order]
        found[:own] = found[:own][order]
        self.known = pa.array(words, pa.large_binary())
        self.log_count = np.append(np.log10(found + 1), 0.0)
        self.own_counts = found[:own] if len(found) else np.ones(1, np.int64)
        self.others = self.tokens - int(found[:own].sum())
        self.branches = int(np.ceil(max(1, self.distinct - own) ** (1 / LEVELS)))
        totals = leaf_totals(counts, set(words[:own]), self.branches)
        self.tree = tree_of(totals, self.branches)
        self.log_total = np.log10(totals).astype(np.float32)
        # What the model calls each known word: its number, or its leaf after all own words.
        size = len(self.own_counts)
        self.model_id = np.array([*range(len(words[:own])), *(
            size + leaf_of(w, self.branches) for w in words[own:]), -1], np.int64)
        self.log_all = float(np.log10(self.tokens + self.distinct + 1))

    def numbers(self, words: pa.Array | list[bytes]) -> np.ndarray:
        """Number of each word, -1 if it is not among the known ones."""
        return pc.index_in(pa.lib.asarray(words, pa.large_binary()), self.known).fill_null(-1).to_numpy()

    def model_ids(self, words: pa.Array | list[bytes], numbers: np.ndarray) -> np.ndarray:
        """What the model calls each of ``words``, whose ``numbers`` are given."""
        ids, others = self.model_id[numbers], np.flatnonzero(numbers < 0)
        rare = pa.lib.asarray(words, pa.large_binary()).take(pa.array(others)).to_pylist()
        ids[others] = [len(self.own_counts) + leaf_of(w, self.branches) for w in rare]
        return ids


def _averaged(parts: DataFrame) -> DataFrame:
    """One row per task: the mean of its models by words seen, one in memory at a time."""

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = None, 0
        for batch in slices(batches, 1):
            n, flat = batch.column("seen")[0].as_py(), np.frombuffer(batch.column("model")[0].as_py(), np.float32)
            total = flat * float(n) if total is None else total + flat * float(n)
            seen += n
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "model": [(total / seen).astype(np.float32).tobytes()]})

    return parts.mapInArrow(average, "seen long, model binary")


def train_model(texts: DataFrame, vocabulary: Vocabulary, shape: Shape, known) -> np.ndarray:
    """Model trained on every row of ``texts``; ``known`` is the broadcast vocabulary."""

    def learn(start: np.ndarray):
        def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            flat, squares, seen = start.copy(), np.full(len(start), 1e-6, np.float32), 0
            v = known.value
            for batch in slices(batches, 2000):
                words, starts = split_words(batch)
                ids = v.model_ids(words, v.numbers(words))
                run_texts(shape, v.tree, flat, np.split(ids, starts[1:]), squares)
                seen += len(ids)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "model": [flat.tobytes()]})
        return over

    kind = "seen long, model binary"
    flat = new_model(shape, vocabulary.own_counts, vocabulary.others)
    first = texts.orderBy(F.xxhash64("doc_id")).limit(START_DOCS).select("text")
    for rows in (first, texts.select("text")):
        parts = staged(rows.mapInArrow(learn(flat), kind), "models")
        tasks = max(1, int(parts.count() ** 0.5))
        best = _averaged(_averaged(parts.repartition(tasks)).coalesce(1)).collect()
        flat = np.frombuffer(bytes(best[0].model), np.float32) if best else flat
    return flat


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) scored by what the rows not ``held_out`` teach.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word counts alone, add-one
    smoothed) and ``score`` (the model), both log10 probabilities of the whole
    text.  A null text is empty and has only its end.  Words beyond the
    broadcast vocabulary are looked up by a join.  Without training rows every
    word is unseen; other columns are ignored.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = staged(word_counts(training), "word-counts")
    vocabulary = Vocabulary(counts)
    shape = classes_of(vocabulary.own_counts, isqrt(len(vocabulary.own_counts)), vocabulary.branches)
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    model = docs.sparkSession.sparkContext.broadcast(train_model(training, vocabulary, shape, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = known.value
        for batch in slices(batches, 2000):
            words, starts = split_words(batch)
            n = v.numbers(words)
            logs, named = v.log_count[n], v.model_ids(words, n)
            shares = np.where(named >= shape.words, logs - v.log_total[np.maximum(named - shape.words, 0)], 0)
            unknown = np.flatnonzero(n < 0)
            rare = [Counter() for _ in starts]
            for text, word in zip((np.searchsorted(starts, unknown, side="right") - 1).tolist(),
                                  words.take(pa.array(unknown)).to_pylist(), strict=True):
                rare[text][word] += 1
            found = run_texts(shape, v.tree, model.value, np.split(named, starts[1:])) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.float64()),
                 pa.array(np.diff(starts, append=len(words)), pa.int64()),
                 pa.array(np.add.reduceat(n >= 0, starts, dtype=np.int64)),
                 pa.array(np.add.reduceat(logs, starts)), pa.array(np.add.reduceat(shares, starts)),
                 pa.array([list(r.items()) for r in rare], pa.map_(pa.binary(), pa.int64()))],
                ["doc_id", "held_out", "model", "n_tokens", "n_known", "logs", "leaf_logs", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = staged(rows.mapInArrow(
        score, f"doc_id {kind}, held_out boolean, model double, n_tokens long, n_known long, logs double, "
        "leaf_logs double, rare map<binary,bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word", "n")).join(counts, "word").groupBy("row")
            .agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("rare_logs")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + logs - F.col("n_tokens") * vocabulary.log_all).alias("base_score"),
        (F.col("model") + F.col("leaf_logs") + logs).alias("score"))


def lm_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; one in seven is held out from training."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_documents(documents(spark, root), part == 2)
