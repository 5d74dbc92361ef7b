"""The raw click log: comma-separated text lines without quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of a click line.
CLICK_FIELDS = ("cookie", "event", "ispaid", "data_date", "time")

CLICK_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in CLICK_FIELDS])


def split_fields(text, sep: str = ","):
    """All fields of a delimited line, trailing empty fields included."""
    return F.split(text, sep, -1)


def parse_delimited(lines: DataFrame, columns: Sequence[str], text_col: str = "line",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Headerless delimited text to string columns by position.

    A missing field is NULL and fields beyond ``columns`` are ignored, so a
    ragged line never fails the job.  Nothing is trimmed or case-folded.
    """
    parts = split_fields(F.col(text_col))
    return lines.select(*keep, *[F.get(parts, i).alias(name) for i, name in enumerate(columns)])


def parse_click_lines(click_lines: DataFrame) -> DataFrame:
    """``(line_id, line)`` rows to the five click fields, ``seq`` = ``line_id``."""
    parsed = parse_delimited(click_lines.withColumnRenamed("line_id", "seq"), CLICK_FIELDS,
                             keep=["seq"])
    return parsed.select([F.col(f.name).cast(f.dataType) for f in CLICK_SCHEMA.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line with its position in the log as ``line_id``, from 0.

    Files follow one another in the order of their paths.  Lines are counted
    per block of a file first; a block's lines then continue the count of
    those before it, so no task holds more than its blocks.
    """
    text = spark.read.schema("value string").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    blocks = text.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per block of the files.
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file", "block", (
        F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return text.join(shifts, ["file", "block"]).select((F.col("at") + F.col("shift")).alias("line_id"), "line")


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """A click log stored as text files, parsed with the explicit click schema."""
    return parse_click_lines(read_lines(spark, path))
