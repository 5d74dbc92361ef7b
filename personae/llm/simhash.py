"""Near duplicates by SimHash fingerprints and BK-trees.

Fingerprints within the radius agree in at least two of radius + 2 blocks of
bits, so they meet in the shard of those two blocks.  Each shard is a BK-tree,
whose children are keyed by their Hamming distance to the parent; a search
follows only edges within the radius of the distance it has measured.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, slices, staged, text_key, utf8
from personae.llm.components import components

HASH_SEED = 42
SHARD_ROWS = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts, ends[min(shingle_words, len(words)) - 1:], strict=False)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


class BKTree:
    """A BK-tree over fingerprints under the Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of all fingerprints that differ in at most ``radius`` bits."""
        found, todo = [], [0] if self.values else []
        while todo:
            node = todo.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= radius:
                    todo.append(child)
        return found

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        while new:
            edge = (self.values[node] ^ value).bit_count()
            if edge not in self.children[node]:
                self.children[node][edge] = new
                break
            node = self.children[node][edge]
        self.values.append(value)
        self.children.append({})


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within the radius of each other, one less than each group has."""
    tree, parent, links = BKTree(), [], []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for new, value in enumerate(values):
        parent.append(new)
        for other in tree.within(value, radius):
            a, b = root(other), root(new)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((value, values[other]))
        tree.add(value)
    return links


def _pair_masks(bits: list[int], radius: int) -> list[int]:
    """Masks of every two of radius + 2 equal blocks of ``bits``."""
    blocks = [sum(1 << b for b in part) for part in np.array_split(bits, radius + 2) if len(part)]
    return [a | b for a, b in combinations(blocks, 2)] or [sum(blocks)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _keys(value: Column, masks: list[int]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(_signed(m)).alias("mask"),
                                        value.bitwiseAND(F.lit(_signed(m))).alias("key")) for m in masks]))


def fingerprint_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints ``value`` within ``radius`` bits.

    A shard above ``SHARD_ROWS`` is divided again by the bits its members may
    still differ in.  What is then left free bounds every tree, for radius 2
    to 2**16 fingerprints.
    """
    pairs = _pair_masks(list(range(64)), radius)
    shard = ["mask", "key"]
    rows = values.select("value", _keys(F.col("value"), pairs).alias("s")).select("value", "s.*")
    sizes = staged(rows.groupBy(*shard).count().where("count > 1"), "shard-sizes")
    usual = rows.join(sizes.where(F.col("count") <= SHARD_ROWS).drop("count"), shard, "left_semi")
    large = rows.join(sizes.where(F.col("count") > SHARD_ROWS).drop("count"), shard, "left_semi")
    divided = [large.where(F.col("mask") == _signed(m)).select(
        "value", _keys(F.col("value"), [m | more for more in _pair_masks(
            [b for b in range(64) if not m >> b & 1], radius)]).alias("s")).select("value", "s.*")
        for m in pairs]
    trees = usual
    for part in divided:
        trees = trees.unionByName(part)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            links = [link for members in batch.column("members").to_pylist()
                     for link in shard_links([m % (1 << 64) for m in members], radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_signed(x[i]) for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    return (trees.groupBy(*shard).agg(F.collect_set("value").alias("members"))
            .where(F.size("members") > 1).select("members").mapInArrow(search, "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its fingerprint and group.

    Returns ``doc_id``, ``text_key``, ``value`` (the fingerprint as a long),
    ``component_id`` (smallest id that links lead to; null only if the whole
    group has none) and ``first``, true for the row that stands for its group.
    Texts without words share the fingerprint zero.  Rows equal in id and text
    are one document.  Ids must be integers; other columns are ignored.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [_signed(fingerprint(t, shingle_words)) for t in utf8(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values, pa.int64())],
                ["doc_id", "text_key", "value"])

    rows = staged(docs.select(F.col("doc_id").cast("long"), text_key(), "text")
                  .mapInArrow(hash_texts, "doc_id long, text_key long, value long"), "fingerprints")
    values = staged(rows.groupBy("value").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")), "distinct-fingerprints")
    groups = components(fingerprint_links(values, radius))
    grouped = staged(values.join(groups, values["value"] == groups["node"], "left").select(
        "value", "first", F.coalesce("component", "value").alias("component")), "fingerprint-groups")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.drop("first").join(firsts, "component").select("value", "first")
    return rows.join(named, "value").select(
        "doc_id", "text_key", "value", F.col("first.doc_id").alias("component_id"),
        (F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
         & F.col("first.text_key").eqNullSafe(F.col("text_key"))).alias("first"))


def simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, 2 bits."""
    return near_duplicates(documents(spark, root), 3, 2).select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
