"""Message streams with the columns a Kafka source delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.operators.offsets import RECORDS_PER_PARTITION_BATCH

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
                  "key string, value string")


def read_message_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                        options: dict[str, str] | None = None,
                        records_per_partition: int = RECORDS_PER_PARTITION_BATCH,
                        topic_partitions: int | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(topic, partition, offset, timestamp, key, value)`` rows.

    For Kafka the stream starts from the earliest offsets and each trigger
    reads at most ``records_per_partition * topic_partitions`` records.  For
    a folder of archived messages (parquet or json with the same columns)
    ``files_per_trigger`` bounds each micro-batch instead: an archive staged
    as one file per capped batch replays with the same batch sizes.
    """
    reader = spark.readStream.format(fmt)
    opts = stream_options(fmt, options, records_per_partition, topic_partitions,
                          files_per_trigger)
    if fmt == "kafka":
        raw = reader.options(**opts).load()
        return raw.select(
            "topic", "partition", "offset",
            F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"))
    return reader.schema(MESSAGE_SCHEMA).options(**opts).load(path)


def stream_options(fmt: str, options: dict[str, str] | None = None,
                   records_per_partition: int = RECORDS_PER_PARTITION_BATCH,
                   topic_partitions: int | None = None,
                   files_per_trigger: int | None = None) -> dict[str, str]:
    """Source options: earliest start and the per-trigger limit for Kafka,
    the files-per-trigger limit for a folder source.  Given options win."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        if topic_partitions:
            opts.setdefault("maxOffsetsPerTrigger", str(records_per_partition * topic_partitions))
    elif files_per_trigger:
        opts.setdefault("maxFilesPerTrigger", str(files_per_trigger))
    return opts
