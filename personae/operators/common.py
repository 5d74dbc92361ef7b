"""Small table operators shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is present."""
    return df.where(F.col(key).isNotNull())


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, so a preview is repeatable.

    Spark plans ``orderBy`` + ``limit`` as a top-k per partition, merged in
    one small final step.
    """
    return df.orderBy(*order_by).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """Table size as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("n"))
