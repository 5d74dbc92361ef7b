"""Shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, ranked

VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes clockwise, and the shard of each."""
    nodes = sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(),
                        "big", signed=True), s)
        for s in range(shards) for v in range(virtual_nodes))
    return np.array([p for p, _ in nodes]), np.array([s for _, s in nodes])


def place(counts: np.ndarray, owner: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """Runs (first rank, shard, first slot) that put every key on the ring into a shard.

    ``counts`` are the keys that fall to each virtual node, whose keys have
    consecutive ranks.  A shard holds its share of the rows and no more: it
    takes keys of its own nodes first, and what overflows continues
    clockwise to the next node whose shard has room.
    """
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    used = np.zeros(shards, dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(counts)])
    runs, overflow = [], [[] for _ in counts]

    def take(node: int, first: int, n: int) -> int:
        shard = owner[node]
        taken = int(min(n, room[shard] - used[shard]))
        if taken:
            runs.append((first, int(shard), int(used[shard])))
            used[shard] += taken
        return taken

    for node, n in enumerate(counts):
        taken = take(node, int(starts[node]), int(n))
        if taken < n:
            overflow[node].append((int(starts[node]) + taken, int(n) - taken))
    waiting: list[tuple[int, int]] = []
    for lap in range(2):
        for node in range(len(counts)):
            if lap == 0:
                waiting += overflow[node]
            while waiting:
                first, n = waiting[0]
                taken = take(node, first, n)
                if taken < n:
                    waiting[0] = (first + taken, n - taken)
                    break
                waiting.pop(0)
    return sorted(runs)


def bounded_ring_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its ``shard`` and ``slot`` in it.

    Row counts of shards differ by one at most, and slots have no gaps.  The
    id alone decides a row's place on the ring, so a change in the number of
    shards moves few rows.  Null and repeated ids are one place on the ring;
    their rows still spread over as many shards as they fill.  An empty table
    gives an empty result.  Only the number of rows at each virtual node
    reaches the driver.
    """
    text = F.coalesce("text", F.lit(""))
    positions, owner = ring(shards)

    @F.pandas_udf("int")
    def node_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, at.to_numpy()) % len(positions)).astype("int32")

    rows = ranked(
        docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.xxhash64("doc_id").alias("at"))
        .withColumn("node", node_of("at")),
        ["node", "at"], "ring")
    counts = np.zeros(len(positions), dtype=np.int64)
    for node, n in rows.groupBy("node").count().collect():
        counts[node] = n
    runs = place(counts, owner, shards) or [(0, 0, 0)]
    first, shard, slot = (np.array(x) for x in zip(*runs, strict=True))

    @F.pandas_udf("shard int, slot long")
    def placed(ranks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rank in ranks:
            run = np.searchsorted(first, rank.to_numpy(), side="right") - 1
            yield pd.DataFrame({"shard": shard[run].astype("int32"),
                                "slot": slot[run] + rank.to_numpy() - first[run]})

    return (rows.withColumn("_to", placed("rank"))
            .select("doc_id", "size", "text_crc32", "_to.shard", "_to.slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    return bounded_ring_shards(documents(spark, root), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
