"""Database tables read in parallel over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_view(spark: SparkSession, url: str, table: str, view: str | None = None,
                   column: str | None = None, lower_bound: int | None = None,
                   upper_bound: int | None = None, num_partitions: int | None = None,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Load a database table, split by ``column`` into ``num_partitions`` range
    queries when given, and optionally register it as a temporary view."""
    props = properties or {}
    if column is not None:
        df = spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if view:
        df.createOrReplaceTempView(view)
    return df
