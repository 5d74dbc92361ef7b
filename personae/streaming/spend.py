"""Each identity's spend of the day, kept up to date from the message stream.

Builds on the order changes of ``personae.streaming.orders``: an order that is
sent again with another amount, identity or day leaves its old sum and enters
the new one.  Spark's state holds the sums, and every batch publishes those
that it changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from personae.operators.spend import AMOUNT_TYPE
from personae.streaming.orders import CHANGES, LIVE, OrderPaths, accept_each, begin, read_folder, run, track

TOTALS = f"identity string, day date, spend {AMOUNT_TYPE}, unpriced bigint, orders bigint, batch bigint"


def total(spark: SparkSession, paths: OrderPaths, trigger: dict,
          files_per_trigger: int | None = None) -> StreamingQuery:
    """Sum the order changes per identity and day, and publish the sums that each batch changed."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(paths.batch("spend", batch_id))

    changes = read_folder(spark, paths.changes, CHANGES, files_per_trigger)
    amount = F.coalesce(F.col("amount").cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))
    sums = changes.groupBy("identity", F.col("day").cast("date").alias("day")).agg(
        F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount)).cast(AMOUNT_TYPE).alias("spend"),
        F.sum(F.when(F.col("amount").isNull(), F.col("sign")).otherwise(0)).alias("unpriced"),
        F.sum("sign").alias("orders"))
    return (sums.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", paths.checkpoint("spend")).trigger(**trigger).start())


def run_spend_stream(messages: DataFrame | Sequence[DataFrame], merchant_cells_path: str, out_root: str,
                     trigger: dict = LIVE, files_per_trigger: int | None = None) -> OrderPaths:
    """Run the spend job on one message stream or several; see ``run`` for the triggers."""
    spark, paths = SparkSession.active(), OrderPaths(out_root)
    begin(spark, paths)
    run([partial(accept_each, messages, merchant_cells_path, paths),
         *(partial(query, spark, paths, files_per_trigger=files_per_trigger) for query in (track, total))], trigger)
    return paths


def identity_spend(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """The last published sum of every identity and day that still has orders."""
    published = spark.read.schema(TOTALS).parquet(paths.at("spend"))
    last = published.groupBy("identity", "day").agg(
        F.max_by(F.struct("spend", "unpriced", "orders"), "batch").alias("s"))
    return last.where("s.orders > 0").select("identity", "day", "s.spend", "s.unpriced")
