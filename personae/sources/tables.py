"""Warehouse tables stored as one parquet folder or file per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Whole table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """Warehouse scan with an optional filter and column list.

    The filter is applied before the projection so that it reaches the
    parquet reader as a pushed filter.
    """
    df = read_table(spark, root, name)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def query_view(df: DataFrame, name: str, sql: str | None = None) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view and optionally query it."""
    df.createOrReplaceTempView(name)
    if sql is None:
        return df.sparkSession.table(name)
    return df.sparkSession.sql(sql)
