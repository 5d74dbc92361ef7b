"""Encode documents with a SentencePiece model and decode them again.

Every distinct stretch of text is encoded once, as a relational lattice: its
substrings are exploded and joined to the piece table, the edges found are
grouped by stretch, and a fold over them picks the path.  The model's pieces
come from byte-pair merges, so the fold takes edges in the order of their
scores and merges two neighbours into one where an edge spans just them.  That
gives the ids the model itself defines, which the path of the best total score
does not.  Stretches too long for the fold's bit mask are merged in the same
order with a heap, which takes little more time for each character of a long one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, slices, staged, text_key, utf8

WORD = re.compile(" ( *[^ ]*)")
# Characters of a stretch whose token starts fit a bit mask.
MASKED = 48
BROADCAST_STRETCHES = 4_000_000
CACHED_WORDS = 50_000


class Pieces:
    """The pieces of a model file, with plain spaces."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.text = {i: model.id_to_piece(i).replace("▁", " ") for i in ids
                     if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.score = {i: model.get_score(i) for i in self.text}
        self.longest = max(map(len, self.text.values()))
        self.single = {ord(t): i for i, t in self.text.items() if len(t) == 1}
        inside = {(ord(a), ord(b)) for piece in self.text.values() for a, b in pairwise(piece)}
        # Number of each character that stands beside another in a piece, 0 for others.
        found = sorted(set(chain.from_iterable(inside)))
        self.number = np.zeros(found[-1] + 2, np.int32)
        self.number[found] = np.arange(1, len(found) + 1)
        self.beside = np.zeros((len(found) + 1, len(found) + 1), bool)
        self.beside[tuple(self.number[list(side)] for side in zip(*inside, strict=True))] = True
        spelling = {i: t.encode() for i, t in self.text.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.spelling = pa.array([spelling.get(i) for i in ids], pa.large_binary())

    def stretches(self, words: list[str]) -> tuple[list[str], list[int]]:
        """All ``words``, each after a space, cut where no piece can reach across, and the first cut of each word."""
        text = " ".join(["", *words])
        if not words:
            return [], []
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        numbers = self.number[np.minimum(codes, len(self.number) - 1)]
        starts = np.ones(len(codes) + 1, bool)
        np.logical_not(self.beside[numbers[:-1], numbers[1:]], out=starts[1:-1])
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        firsts = np.cumsum(sizes) - sizes
        starts[firsts] = True
        cuts = np.flatnonzero(starts)
        return [text[i:j] for i, j in pairwise(cuts.tolist())], np.searchsorted(cuts, firsts).tolist()

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space that encoding adds in front."""
        spelled = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.spelling.take(ids.values))
        texts = pc.binary_join(spelled, pa.scalar(b"", pa.large_binary()))
        return pc.binary_replace_slice(texts, 0, 1, b"").cast(pa.large_string())


def words(text: bytes) -> list[str]:
    """Words with the spaces before them, less one space each; a text starts with one more space."""
    if not text:
        return []
    spaced = " " + text.decode()
    return WORD.findall(spaced) if "  " in spaced else spaced[1:].split(" ")


def distinct_stretches(texts: DataFrame, pieces: Pieces) -> DataFrame:
    """``stretch`` and in how many batches it was ``seen``, over all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(set(pieces.stretches(list(seen))[0]), pa.string())], ["stretch"])
        for batch in slices(batches):
            for text in utf8(batch):
                seen.update(words(text))
            if len(seen) > 100_000:
                yield out()
                seen.clear()
        yield out()

    # A stretch grows into many edges where it then lies, so small parts aren't combined.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.select("text").mapInArrow(find, "stretch string").groupBy("stretch")
            .agg(F.count("*").alias("seen")).repartition(parts, "stretch"))


def merge(text: str, ids: dict[str, int], score: dict[int, float]) -> list[int]:
    """Ids of a text of any length; a single character is its negative code less one.

    The best-scored pair of neighbours that is a piece is merged first, the
    left one of equals.
    """
    # Where the token that starts at a character ends (0: none starts there), and where the one before it starts.
    ends, before, pairs = list(range(1, len(text) + 1)), list(range(-1, len(text))), []

    def offer(i: int) -> None:
        j = ends[i]
        if j < len(text) and (piece := ids.get(text[i:ends[j]])) is not None:
            heappush(pairs, (-score[piece], i, j, ends[j]))

    for i in range(len(text)):
        offer(i)
    while pairs:
        _, i, j, end = heappop(pairs)
        if ends[i] == j and ends[j] == end:
            ends[i], ends[j], before[end] = end, 0, i
            offer(i)
            if i:
                offer(before[i])
    return [ids[text[i:j]] if j > i + 1 else -1 - ord(text[i]) for i, j in enumerate(ends) if j]


def encode_stretches(stretches: DataFrame, pieces: Pieces) -> DataFrame:
    """``stretch``, ``seen`` and its ``ids``; a single character is its negative code less one."""

    def merge_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = {text: i for i, text in pieces.text.items()}
        for batch in slices(batches):
            found = [merge(text, ids, pieces.score) for text in batch["stretch"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["stretch"], batch["seen"], pa.array(found, pa.list_(pa.int32()))],
                                             ["stretch", "seen", "ids"])

    folded = staged(fold_stretches(stretches, pieces), "stretches")
    long = staged(folded.where("ids is null").select("stretch", "seen").mapInArrow(
        merge_long, "stretch string, seen long, ids array<int>"), "long-stretches")
    return folded.where("ids is not null").unionByName(long)


def fold_stretches(stretches: DataFrame, pieces: Pieces) -> DataFrame:
    """``encode_stretches`` for those of at most ``MASKED`` characters; longer ones get no ids."""
    table = stretches.sparkSession.createDataFrame(
        [(text, i, -pieces.score[i]) for i, text in pieces.text.items() if len(text) > 1],
        "piece string, id int, rank double")
    short = F.length("stretch") <= MASKED
    n = F.when(short, F.length("stretch")).otherwise(1)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))).alias("start")
    sizes = F.explode(F.sequence(F.lit(2), F.greatest(
        F.least(F.lit(pieces.longest), n - F.col("start") + 1), F.lit(2)))).alias("size")
    # Single characters are the path's start and need no edge; a stretch without
    # edges keeps its first row.  Sorted rows are cheap to group.
    lattice = (stretches.sortWithinPartitions("stretch").select("stretch", "seen", starts).select("*", sizes)
               .withColumn("piece", F.expr("substring(stretch, start, size)"))
               .join(F.broadcast(table), "piece", "left").where("id is not null or (start = 1 and size = 2)")
               .groupBy("stretch").agg(F.first("seen").alias("seen"), F.sort_array(F.collect_list(F.when(
                   F.col("id").isNotNull(), F.struct(
                       "rank", (F.col("start") - 1).alias("i"), (F.col("start") + F.col("size") - 1).alias("j"),
                       "id")))).alias("edges")))
    # Bit k of the mask says that a token starts at character k; an edge applies
    # if it starts and ends at tokens and has one token start inside.
    inside = "(shiftleft(1L, e.j) - shiftleft(2L, e.i))"
    merged = F.expr(
        f"""aggregate(edges, shiftleft(2L, length(stretch)) - 1, (mask, e) ->
            if((shiftright(mask, e.i) & shiftright(mask, e.j) & 1) = 1 and bit_count(mask & {inside}) = 1,
               mask & ~{inside}, mask))""")
    return lattice.withColumn("mask", merged).select("stretch", "seen", F.when(short, F.expr(
        f"""transform(array_sort(concat(
              transform(filter(edges, e ->
                (shiftright(mask, e.i) & shiftright(mask, e.j) & 1) = 1 and (mask & {inside}) = 0),
                e -> struct(e.i as i, e.id as id)),
              transform(filter(sequence(0, length(stretch) - 1), i -> (shiftright(mask, i) & 3) = 3),
                i -> struct(i as i, -1 - ascii(substring(stretch, i + 1, 1)) as id)))), e -> e.id)""")).alias("ids"))


class Codes:
    """Ids of many stretches in three flat arrays, found by hash."""

    def __init__(self, rows: pa.Table, pieces: Pieces):
        keys = rows["key"].to_numpy()
        order = np.argsort(keys)
        ids = rows["ids"].combine_chunks().take(pa.array(order))
        self.keys, self.ends = keys[order], 4 * np.asarray(ids.offsets)
        numbers = np.array(ids.flatten(), np.int32)
        single = np.flatnonzero(numbers < 0)
        codes, place = np.unique(numbers[single], return_inverse=True)
        numbers[single] = np.array([pieces.single.get(-1 - c, c) for c in codes.tolist()], np.int32)[place]
        self.ids = numbers.tobytes()
        self.spelled = np.minimum.reduceat(numbers, np.asarray(ids.offsets)[:-1]) < 0 if len(keys) else keys
        self.pieces = pieces
        # Words looked up lately, and those of the time before.
        self.recent: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        """Ids as 32-bit numbers; characters without a piece are spelled in bytes."""
        return np.array([j for i in ids for j in (
            [i] if i >= 0 else [self.pieces.single[-1 - i]] if -1 - i in self.pieces.single
            else [self.pieces.bytes[b] for b in chr(-1 - i).encode()])], np.int32).tobytes()

    def look_up(self, words: set[str], more: dict[str, list[int]]) -> tuple[dict[str, bytes], list[str]]:
        """Packed ids of ``words``, and the stretches that are neither here nor in ``more``."""
        out = {w: ids for w in words if (ids := self.recent.get(w) or self.before.get(w))}
        new = [w for w in words if w not in out]
        cuts, firsts = self.pieces.stretches(new)
        texts = list(dict.fromkeys(cuts))
        keys = np.fromiter((xxhash.xxh64_intdigest(s.encode(), 42) for s in texts), np.uint64,
                           len(texts)).view(np.int64)
        found = {}
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            here = self.keys[at] == keys
            rows = at[here]
            found = {text: self.ids[start:end] for text, start, end in zip(
                compress(texts, here.tolist()), self.ends[rows].tolist(), self.ends[rows + 1].tolist(), strict=True)}
            for text in compress(list(found), self.spelled[rows].tolist()):
                found[text] = self._packed(np.frombuffer(found[text], np.int32).tolist())
        missing = [text for text in texts if text not in found]
        others = {text: self._packed(more[text]) for text in missing if text in more}
        parts = list(map(found.get, cuts))
        for word, (i, j) in zip(new, pairwise([*firsts, len(cuts)]), strict=True):
            # Only what these arrays hold is remembered, whatever ``more`` says.
            if j == i + 1 and parts[i]:
                out[word] = self.recent[word] = parts[i]
            elif None not in parts[i:j]:
                out[word] = self.recent[word] = b"".join(parts[i:j])
            elif all(s in found or s in others for s in cuts[i:j]):
                out[word] = b"".join(found.get(s) or others[s] for s in cuts[i:j])
        if len(self.recent) > CACHED_WORDS:
            self.before, self.recent = self.recent, {}
        return out, [text for text in missing if text not in others]


def encode_documents(docs: DataFrame, model_file: str, broadcast_stretches: int = BROADCAST_STRETCHES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its ``ids`` and the text ``decoded`` from them.

    Ids are those of the model, but for one exception that keeps decoding
    exact: the character U+2581 is encoded as bytes.  A null text has no ids.
    The most widespread stretches are broadcast, up to a fixed number; texts
    with others get theirs by a join.  An empty table gives an empty result.
    """
    pieces = Pieces(model_file)
    spark = docs.sparkSession
    table = encode_stretches(distinct_stretches(docs, pieces), pieces)
    complete = table.count() <= broadcast_stretches
    top = table if complete else table.orderBy(F.desc("seen"), "stretch").limit(broadcast_stretches)
    codes = spark.sparkContext.broadcast(Codes(top.select(F.xxhash64("stretch").alias("key"), "ids").toArrow(), pieces))
    rows = docs.select("doc_id", text_key(), "text")

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(key, stretch) for key, text in zip(batch.column("text_key").to_pylist(), utf8(batch), strict=True)
                     for stretch in codes.value.look_up(set(words(text)), {})[1]]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()),
                                              pa.array([x[1] for x in found], pa.string())], ["text_key", "stretch"])

    if complete:
        rows = rows.withColumn("more", F.lit(None).cast("map<string,array<int>>"))
    else:
        more = (rows.select("text_key", "text").mapInArrow(missing, "text_key long, stretch string").distinct()
                .join(table, "stretch").groupBy("text_key")
                .agg(F.map_from_entries(F.collect_list(F.struct("stretch", "ids"))).alias("more")))
        rows = rows.join(more, "text_key", "left")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [words(text) for text in utf8(batch)]
            more = dict(chain.from_iterable(m or () for m in batch.column("more").to_pylist()))
            packed = codes.value.look_up(set(chain.from_iterable(found)), more)[0]
            ids = [b"".join(map(packed.__getitem__, text)) for text in found]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, codes.value.pieces.decode(lists).cast(pa.string())], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "more").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and the digest of the decoded text."""
    return encode_documents(docs, default_model()).select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and the digest of what they decode to."""
    return encoded(documents(spark, root))
