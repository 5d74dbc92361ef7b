"""Real-time identity labels: daily counts of orders, devices and merchants.

Builds on the order changes of ``personae.streaming.orders`` with two more
queries:

1. **count**: Spark's keyed state holds how many orders of an identity and day
   use each device and merchant, many of these to a state entry.  Only the
   first use and the end of the last one are handed on, as signed rows;
2. **publish**: their sums are the distinct counts, and each batch publishes
   the label cells that it changed.

No batch reads or writes whole days, and an identity with very many devices is
spread over all state entries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from personae.operators import orders as od
from personae.streaming.orders import (
    CHANGES,
    LIVE,
    SHARED,
    OrderPaths,
    accept_each,
    begin,
    by_share,
    held_rows,
    hold_rows,
    read_folder,
    run,
    track,
)

USE = ("identity", "day", "metric", "value")
STEPS = "identity string, day string, metric string, value string, step int"
PUBLISHED = f"identity string, day string, {', '.join(f'{m} bigint' for m in od.METRICS)}, batch bigint"


def _first_and_last_use(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """1 for every value that comes into use, -1 for every one whose last use ends."""
    uses = Counter({tuple(use): n for *use, n in held_rows(state)})
    before = {}
    for frame in frames:
        for *use, sign in frame[[*USE, "sign"]].astype(object).to_numpy().tolist():
            use = tuple(use)
            before.setdefault(use, uses[use])
            uses[use] += sign
    hold_rows(state, [[*use, n] for use, n in uses.items() if n])
    steps = [(*use, 1 if uses[use] > 0 else -1) for use, n in before.items() if (uses[use] > 0) != (n > 0)]
    if steps:
        yield pd.DataFrame(steps, columns=[*USE, "step"])


def count(spark: SparkSession, paths: OrderPaths, trigger: dict, files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn order changes into changes of the distinct orders, devices and merchants in use."""
    changes = read_folder(spark, paths.changes, CHANGES, files_per_trigger)
    values = F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(c).alias("value")) for metric, c in zip(
        od.METRICS, ("order_id", "device", "merchant"), strict=True)])
    uses = changes.select("identity", "day", "sign", F.inline(values)).where("value is not null")
    steps = by_share(uses, *USE).applyInPandasWithState(
        _first_and_last_use, STEPS, SHARED, "append", GroupStateTimeout.NoTimeout)
    return (steps.writeStream.format("parquet").option("path", paths.at("count_changes"))
            .option("checkpointLocation", paths.checkpoint("count")).trigger(**trigger).start())


def publish(spark: SparkSession, paths: OrderPaths, trigger: dict,
            files_per_trigger: int | None = None) -> StreamingQuery:
    """Sum the changes, and publish the counts that each batch changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.batch("labels", batch_id))

    steps = read_folder(spark, paths.at("count_changes"), STEPS, files_per_trigger)
    counts = steps.groupBy("identity", "day").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("step")).otherwise(0)).alias(m) for m in od.METRICS])
    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", paths.checkpoint("labels")).trigger(**trigger).start())


def run_label_stream(messages: DataFrame | Sequence[DataFrame], merchant_cells_path: str,
                     stored: DataFrame | None, out_root: str, trigger: dict = LIVE,
                     files_per_trigger: int | None = None) -> OrderPaths:
    """Run the label job on one message stream or several; outputs go below ``out_root``.

    ``stored`` is an order table to begin from.  The job runs until it is
    stopped, or with ``{"availableNow": True}`` until all messages are
    processed; both ways continue from the same checkpoints.
    """
    spark, paths = SparkSession.active(), OrderPaths(out_root)
    begin(spark, paths, stored)
    run([partial(accept_each, messages, merchant_cells_path, paths),
         *(partial(query, spark, paths, files_per_trigger=files_per_trigger) for query in (track, count, publish))],
        trigger)
    return paths


def published_cells(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """The label cells as last published, of every identity and day that has orders."""
    counts = spark.read.schema(PUBLISHED).parquet(paths.at("labels"))
    last = counts.groupBy("identity", "day").agg(F.max_by(F.struct(*od.METRICS), "batch").alias("c"))
    rows = last.where(F.col(f"c.{od.METRIC_ORDERS}") > 0).select(
        "identity", F.try_to_date("day", "yyyy-MM-dd").alias("day"), "c.*")
    return od.metrics_to_cells(rows)
