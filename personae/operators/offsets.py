"""Read positions of a message topic: ledger, saved offsets and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Records per topic partition in one micro-batch: 100 per second for 10 seconds.
RECORDS_PER_PARTITION_BATCH = 1000

TOPIC_PARTITION = ("topic", "partition")


def offset_ledger(messages: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: greatest offset seen plus one."""
    return messages.groupBy(*TOPIC_PARTITION).agg(
        (F.max("offset") + 1).alias("untiloffset"))


def saved_positions(saved: DataFrame) -> DataFrame:
    """Saved text positions as (topic, partition int, untiloffset bigint), one per partition."""
    return saved.select(
        "topic", F.col("partitionnum").try_cast("int").alias("partition"),
        F.col("untiloffset").try_cast("bigint").alias("saved_offset")).distinct()


def merge_saved_offsets(saved: DataFrame, ledger: DataFrame) -> DataFrame:
    """Upsert new positions into the saved table, keyed by topic and partition."""
    new = ledger.select("topic", F.col("partition").cast("string").alias("partitionnum"),
                        F.col("untiloffset").cast("string").alias("untiloffset"),
                        F.col("partition").alias("_p"))
    keyed = saved.withColumn("_p", F.col("partitionnum").try_cast("int"))
    kept = keyed.join(new.select("topic", "_p"), ["topic", "_p"], "left_anti")
    return kept.select("topic", "partitionnum", "untiloffset").unionByName(
        new.select("topic", "partitionnum", "untiloffset"))


def unconsumed_messages(messages: DataFrame, saved: DataFrame) -> DataFrame:
    """Messages at or after the saved position of their topic partition, or all
    of a partition without a saved position.  The saved table holds one row
    per partition, so adaptive execution broadcasts it.
    """
    joined = messages.join(saved_positions(saved), list(TOPIC_PARTITION), "left")
    keep = F.col("saved_offset").isNull() | (F.col("offset") >= F.col("saved_offset"))
    return joined.where(keep).select(*messages.columns)


def rate_capped_batches(messages: DataFrame, saved: DataFrame,
                        cap: int = RECORDS_PER_PARTITION_BATCH) -> DataFrame:
    """Split the unread records of an archive into bounded batches for a backfill.

    A backfill that runs one job per ``batch`` reads at most ``cap`` records of
    each topic partition at a time and can stop and resume between jobs.

    The start is the saved position, or the partition's smallest offset
    when none is saved; offsets are contiguous, so record k after the start
    falls in batch floor(k / cap).

    A partition without a saved position is unread as a whole, so its
    smallest unread offset is its smallest offset: the start comes from the
    unread rows, and each input is scanned once.  The per-partition starts
    are one row per topic partition.
    """
    joined = messages.join(saved_positions(saved), list(TOPIC_PARTITION), "left")
    keep = F.col("saved_offset").isNull() | (F.col("offset") >= F.col("saved_offset"))
    unread = joined.where(keep).select(*TOPIC_PARTITION, "offset", "saved_offset").distinct()
    starts = unread.groupBy(*TOPIC_PARTITION).agg(
        F.coalesce(F.max("saved_offset"), F.min("offset")).alias("start"))
    with_start = unread.join(F.broadcast(starts), list(TOPIC_PARTITION))
    return with_start.select(*TOPIC_PARTITION, "offset",
                             F.floor((F.col("offset") - F.col("start")) / cap).cast("bigint")
                             .alias("batch"))
