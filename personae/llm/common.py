"""Helpers shared by the text operators: staging, gapless ranks and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personae.session import run_folder
from personae.sinks.tables import materialize
from personae.sources.tables import read_table

# White space between words; what it leaves is what ``bytes.split()`` yields
# for UTF-8 text.
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage and fixes the rows, so that a lost executor repeats
    only the stage it was running.
    """
    return materialize(df, run_folder(df.sparkSession, name))


def text_key() -> Column:
    """Hash of the text; with the id it names a document.

    Rows equal in both are copies of one document, and every operator treats
    them alike, so the pair serves as a row key even where ids repeat.
    """
    return F.xxhash64("text").alias("text_key")


def sampled(docs: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows of ``docs`` picked by a hash of ``doc_id``, or all if there are no more.

    The share to take follows from the number of rows, so each task picks on
    its own and nothing but the picked rows moves.
    """
    return docs.where(draw(F.col("doc_id")) * F.lit(float(max(docs.count(), 1))) < float(size))


def draw(key: Column) -> Column:
    """A number in [0, 1) fixed by ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 52)) / float(1 << 52)


def ranked(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Rows with their gapless position ``rank`` (from 0) in the order of ``order``.

    Rows are range-partitioned and sorted, and each partition starts at the
    total of those before it, so no task holds more than its range.  A last
    sort key of row numbers splits runs of equal rows over several ranges.
    """
    rows = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, "_tie"]
    parts = staged(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
        .withColumns({"_part": F.spark_partition_id(),
                      "_at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), name)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.groupBy("_part").count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    # One row per partition.
    return (parts.join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_start") + F.col("_at"))
            .drop("_part", "_at", "_start"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that Python copies of few texts are alive at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; null is empty."""
    return [x or b"" for x in batch.column(column).cast(pa.large_binary()).to_pylist()]
