"""The latest version of every order, kept by Spark while messages stream in.

Two streaming queries, the second fed by the first through a folder:

1. **accept**: every micro-batch is screened against the merchant table as it
   is at that moment.  All records are kept with their verdict, the positions
   read so far are noted, and the accepted orders are handed on;
2. **track**: Spark's keyed state holds the latest version of each order.  A
   newer version takes the old one back and adds itself, as two signed rows;
   an older or repeated one does nothing.  Orders share state entries by the
   hash of their id, since a call per order costs far more than its work.

Whatever is counted per identity, day or merchant follows by summing the
signed rows.  State lives in the checkpoints, and a batch writes only what
it changed.  Records delivered or written twice change nothing in the second
query, and its files are exactly-once, so batch boundaries, arrival order and
restarts leave the result the same.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from personae.operators.messages import RECORD_COLUMNS, allowlist_for, confident, screen_messages
from personae.operators.offsets import offset_ledger
from personae.operators.orders import NO_DEVICE
from personae.operators.spend import decode_priced, plain_amount

LIVE = {"processingTime": "10 seconds"}
ACCEPT, REJECT = "accepted", "rejected"

# The version comes first, so that rows compare by it.
VERSION = ("at", "topic", "partition", "offset")
ACCEPTED = ("order_id string, at long, topic string, partition int, offset long, identity string, device string, "
            "merchant string, day string, amount string")
CHANGES = f"{ACCEPTED}, sign int"
COLUMNS = [c.split()[0] for c in CHANGES.split(", ")]
SCREENED = ("topic string, partition int, offset long, timestamp timestamp_ntz, order_id string, identity string, "
            "merchant string, device string, amount string, verdict string")
# State entries that keys are spread over.  Checkpoints depend on it.
SHARES = 1 << 15
SHARED = "held string"
# Batch numbers of one message stream; those of the next one follow.
STREAM_BATCHES = 1 << 32
# The time of rows that were stored before the first message.
STORED = -(1 << 62)


@dataclass(frozen=True)
class OrderPaths:
    """Where one deployment keeps the outputs and checkpoints of its queries."""

    root: str

    def at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def batch(self, name: str, batch_id: int) -> str:
        return f"{self.at(name)}/batch={batch_id}"

    def checkpoint(self, query: str) -> str:
        return self.at(f"checkpoints/{query}")

    @property
    def accepted(self) -> str:
        return self.at("accepted")

    @property
    def changes(self) -> str:
        return self.at("order_changes")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether parquet files were ever written to ``path``."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def begin(spark: SparkSession, paths: OrderPaths, stored: DataFrame | None = None) -> None:
    """Give the queries their folder to watch, with the rows of a stored order table if there is one.

    Stored rows are older than any message.  A restart changes nothing.
    """
    if _exists(spark, paths.accepted):
        return
    rows = spark.createDataFrame([], ACCEPTED)
    if stored is not None:
        rows = stored.select(
            F.col("OID_AUTHORDER").alias("order_id"), F.lit(STORED).alias("at"), F.lit("").alias("topic"),
            F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.col("NO_IDCARD").alias("identity"),
            F.when(F.col("DEVICE_ID") != NO_DEVICE, F.col("DEVICE_ID")).alias("device"),
            F.col("OID_TRADERNO").alias("merchant"), F.col("DATADATE").alias("day"),
            F.lit(None).cast("string").alias("amount"))
    rows.write.mode("append").parquet(paths.accepted)


def accept_batch(batch: DataFrame, batch_id: int, merchant_cells_path: str, paths: OrderPaths) -> None:
    """Screen one micro-batch of messages and hand on its accepted orders."""
    _accept_decoded(decode_priced(batch), batch_id, merchant_cells_path, paths)


def _accept_decoded(decoded: DataFrame, batch_id: int, merchant_cells_path: str, paths: OrderPaths,
                    cells: StructType | None = None, stream: int = 0) -> None:
    """Screen one decoded micro-batch; ``cells`` is the merchant table's schema, if known.

    Streams write at the same time, so each has batch numbers and a folder of its own.

    Once the read positions are noted the verdicts are final: a batch that is
    repeated after a failure takes them over, whatever became of the merchant
    table since, and hands its orders on again.
    """
    spark, number = decoded.sparkSession, stream * STREAM_BATCHES + batch_id
    screened, ledger = paths.batch("screened", number), paths.batch("offset_ledger", number)
    # With the schema given, a batch without rows is no error.
    written = spark.read.schema(SCREENED).parquet
    if not _exists(spark, ledger):
        reader = spark.read.schema(cells) if cells else spark.read
        decoded = decoded.persist()
        allowed = allowlist_for(confident(decoded).select("merchant"), reader.parquet(merchant_cells_path))
        rows = screen_messages(decoded, allowed, keep=["amount"])
        verdict = F.when(F.col("reason").isNull(), ACCEPT).otherwise(REJECT)
        rows.withColumn("verdict", verdict).hint("rebalance", "verdict").write.mode("overwrite").partitionBy(
            "verdict").parquet(screened)
        decoded.unpersist()
        offset_ledger(written(screened)).write.mode("overwrite").parquet(ledger)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    written(screened).where(F.col("verdict") == ACCEPT).select(
        "order_id", F.timestamp_diff("MICROSECOND", epoch, "timestamp").alias("at"), "topic", "partition", "offset",
        "identity", "device", "merchant", F.to_date("timestamp").cast("string").alias("day"),
        plain_amount(F.col("amount")).cast("string").alias("amount")
    ).write.mode("append").parquet(f"{paths.accepted}/stream={stream}")


def accept(messages: DataFrame, merchant_cells_path: str, paths: OrderPaths, trigger: dict,
           stream: int = 0) -> StreamingQuery:
    """Screen a message stream batch by batch; ``stream`` is its number if there are several.

    A batch often comes as one small file, so its records are dealt to all
    cores for decoding.
    """
    spark = messages.sparkSession
    cells = spark.read.parquet(merchant_cells_path).schema
    decoded = decode_priced(messages.repartition(spark.sparkContext.defaultParallelism))
    return (decoded.writeStream
            .foreachBatch(lambda batch, batch_id: _accept_decoded(
                batch, batch_id, merchant_cells_path, paths, cells, stream))
            .option("checkpointLocation", paths.checkpoint(f"accept-{stream}" if stream else "accept"))
            .trigger(**trigger).start())


def accept_each(messages: DataFrame | Sequence[DataFrame], merchant_cells_path: str, paths: OrderPaths,
                trigger: dict) -> list[StreamingQuery]:
    """``accept`` for one message stream or several that share the topic's records.

    Small batches leave most cores idle, so a long backlog is read sooner as
    several streams.  A stream continues from its checkpoint by its place in
    the list.
    """
    streams = [messages] if isinstance(messages, DataFrame) else messages
    return [accept(one, merchant_cells_path, paths, trigger, i) for i, one in enumerate(streams)]


def by_share(rows: DataFrame, *keys: str) -> GroupedData:
    """Rows grouped by the state entry that holds their key."""
    return rows.withColumn("share", F.pmod(F.xxhash64(*keys), F.lit(SHARES))).groupBy("share")


def held_rows(state: GroupState) -> list[list]:
    """The rows of one state entry."""
    return json.loads(state.get[0]) if state.exists else []


def hold_rows(state: GroupState, rows: Sequence[Sequence]) -> None:
    """Replace the rows of one state entry."""
    if rows:
        state.update((json.dumps(rows, ensure_ascii=False, separators=(",", ":")),))
    elif state.exists:
        state.remove()


def _changed(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The signed rows by which the orders of one state entry move to their newest versions."""
    version = lambda row: tuple(row[1:1 + len(VERSION)])
    latest = {row[0]: row for row in held_rows(state)}
    before = {}
    for frame in frames:
        for row in frame[COLUMNS[:-1]].astype(object).to_numpy().tolist():
            old = latest.get(row[0])
            if old is None or version(row) > version(old):
                before.setdefault(row[0], old)
                latest[row[0]] = row
    if before:
        hold_rows(state, list(latest.values()))
        moves = [[*old, -1] for old in before.values() if old] + [[*latest[order], 1] for order in before]
        yield pd.DataFrame(moves, columns=COLUMNS)


def read_folder(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    """A stream of the rows that other queries write to ``path`` or folders in it."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def track(spark: SparkSession, paths: OrderPaths, trigger: dict,
          files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn accepted orders into signed changes, with the latest version of each order as state."""
    accepted = read_folder(spark, paths.accepted, ACCEPTED, files_per_trigger)
    changes = by_share(accepted, "order_id").applyInPandasWithState(
        _changed, CHANGES, SHARED, "append", GroupStateTimeout.NoTimeout)
    return (changes.writeStream.format("parquet").option("path", paths.changes)
            .option("checkpointLocation", paths.checkpoint("track")).trigger(**trigger).start())


def run(steps: Sequence[Callable[[dict], StreamingQuery | list[StreamingQuery]]], trigger: dict) -> None:
    """Run steps that feed one another, each a function of the trigger that starts one query or several.

    With ``availableNow`` the steps run in turn, each over all that the last
    one wrote, and stop.  Otherwise all run side by side until a query ends.
    """
    if "availableNow" in trigger:
        for start in steps:
            started = start(trigger)
            finish(started if isinstance(started, list) else [started])
    else:
        for start in steps:
            start(trigger)
        SparkSession.active().streams.awaitAnyTermination()


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries that end by themselves; if one fails, the others stop too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def tracked_orders(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """The latest version of every order, stored ones included: the last one added."""
    added = spark.read.schema(CHANGES).parquet(paths.changes).where("sign > 0")
    fields = ("identity", "device", "merchant", "day", "amount", "at")
    last = added.groupBy("order_id").agg(F.max_by(F.struct(*fields), F.struct(*VERSION)).alias("o"))
    return last.select("order_id", "o.*")


def latest_orders(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """The latest version of every order that the stream accepted."""
    return tracked_orders(spark, paths).where(F.col("at") > STORED).select(
        "order_id", "identity", "device", "merchant", F.col("day").cast("date").alias("day"))


def order_table(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """All orders in the layout of the stored order table."""
    return tracked_orders(spark, paths).select(
        F.col("order_id").alias("OID_AUTHORDER"), F.col("identity").alias("NO_IDCARD"),
        F.coalesce("device", F.lit(NO_DEVICE)).alias("DEVICE_ID"), F.col("merchant").alias("OID_TRADERNO"),
        F.col("day").alias("DATADATE"))


def screened_records(spark: SparkSession, paths: OrderPaths, verdict: str) -> DataFrame:
    """Records of every batch with one verdict (accepted or rejected) and their reason."""
    return spark.read.parquet(paths.at("screened")).where(F.col("verdict") == verdict)


def allowed_merchant_records(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """Every record the merchant filter let through: accepted ones and those that only lack an order id."""
    passed = (F.col("verdict") == ACCEPT) | (F.col("reason") == "no_order_id")
    return spark.read.parquet(paths.at("screened")).where(passed).select(*RECORD_COLUMNS)


def read_positions(spark: SparkSession, paths: OrderPaths) -> DataFrame:
    """Next offset to read of every topic partition."""
    noted = spark.read.schema("topic string, partition int, untiloffset long").parquet(paths.at("offset_ledger"))
    return noted.groupBy("topic", "partition").agg(F.max("untiloffset").alias("untiloffset"))
