"""Stage tables, dated folders and day partitions as parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Reading the written table cuts the lineage, so later stages restart from
    the stored files rather than recomputing, and a lost executor only
    costs the stage it was running.  With the schema given, a table without
    rows can be read back too.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def _version(spark: SparkSession, location: str) -> int:
    """Number of the current version of the table at ``location``, 0 before the first."""
    try:
        versions = spark.read.schema("version long").parquet(f"{location}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return versions.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def read_in_place(start: DataFrame, location: str) -> DataFrame:
    """The lasting table at ``location`` as its last merge left it, or ``start`` before the first."""
    location = location.rstrip("/")
    version = _version(start.sparkSession, location)
    return start.sparkSession.read.parquet(f"{location}/data{version % 2}") if version else start


def merge_in_place(start: DataFrame, location: str,
                   merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``merge`` to the lasting table at ``location`` and return it read back.

    The first run begins from ``start``, later ones from what the last run
    left.  Versions alternate between two folders, and a new one counts only
    once its number is recorded, so a run that fails leaves the table as it
    was and storage stays bounded.  One run at a time may write; a reader of
    an old version has until the second run after it.
    """
    spark, location = start.sparkSession, location.rstrip("/")
    version = _version(spark, location)
    merged = materialize(merge(read_in_place(start, location)), f"{location}/data{(version + 1) % 2}")
    spark.range(version + 1, version + 2, 1, 1).select(F.col("id").alias("version")).write.mode(
        "append").parquet(f"{location}/versions")
    return merged


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a database table, one connection per partition."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
