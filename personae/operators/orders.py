"""Order state and the per-identity daily label counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.operators.cells import to_cells

ORDER_KEY = "OID_AUTHORDER"
STATE_COLUMNS = ("OID_AUTHORDER", "NO_IDCARD", "DEVICE_ID", "OID_TRADERNO", "DATADATE")
# The state table spells a missing device as this text.
NO_DEVICE = "null"

METRIC_ORDERS = "SUM_ID_EYE_CPS_CNT_NOW"
METRIC_DEVICES = "SUM_ID_EYE_CPS_DEV_CNT_NOW"
METRIC_MERCHANTS = "SUM_ID_EYE_CPS_TRD_CNT_NOW"
METRICS = (METRIC_ORDERS, METRIC_DEVICES, METRIC_MERCHANTS)
LABEL_FAMILY = "cf"


def order_updates(latest: DataFrame) -> DataFrame:
    """Latest orders in the state table's layout (all text, device NULL as text)."""
    return latest.select(
        F.col("order_id").alias("OID_AUTHORDER"),
        F.col("identity").alias("NO_IDCARD"),
        F.coalesce(F.col("device"), F.lit(NO_DEVICE)).alias("DEVICE_ID"),
        F.col("merchant").alias("OID_TRADERNO"),
        F.date_format("day", "yyyy-MM-dd").alias("DATADATE"))


def upsert_rows(current: DataFrame, updates: DataFrame, key: str = ORDER_KEY) -> DataFrame:
    """Whole rows replaced by key; rows without an update kept unchanged.

    One union and one aggregation by key, where an update outranks the
    stored row: each input is read and shuffled once, whatever the sizes
    (an anti join would evaluate the updates twice).  Applying the same
    updates twice gives the same table.
    """
    cols = current.columns
    others = [c for c in cols if c != key]
    both = current.select(*cols, F.lit(0).alias("_rank")).unionByName(
        updates.select(*cols, F.lit(1).alias("_rank")))
    merged = both.groupBy(key).agg(F.max_by(F.struct(*others), F.col("_rank")).alias("_row"))
    return merged.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def _metric_inputs(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("NO_IDCARD").alias("identity"),
        F.try_to_date("DATADATE", "yyyy-MM-dd").alias("day"),
        "OID_AUTHORDER",
        F.when(F.col("DEVICE_ID") != NO_DEVICE, F.col("DEVICE_ID")).alias("device"),
        "OID_TRADERNO")


def daily_identity_metrics(state: DataFrame) -> DataFrame:
    """Exact distinct orders, known devices and merchants per identity and day.

    Spark plans the three distinct counts as one Expand followed by two
    partial aggregations, so a busy identity is spread over the map side.
    """
    rows = _metric_inputs(state)
    return rows.groupBy("identity", "day").agg(
        F.count_distinct("OID_AUTHORDER").alias(METRIC_ORDERS),
        F.count_distinct("device").alias(METRIC_DEVICES),
        F.count_distinct("OID_TRADERNO").alias(METRIC_MERCHANTS))


def approx_daily_identity_metrics(state: DataFrame, lg_size: int = 12) -> DataFrame:
    """Estimates of the three daily counts, in one pass without Expand.

    The sketches grow with what they hold, so the many small groups stay
    cheap; 2**12 buckets keep the error near 1.6 percent.
    """
    estimate = lambda column: F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(lg_size))), F.lit(0))
    return _metric_inputs(state).groupBy("identity", "day").agg(
        estimate("OID_AUTHORDER").alias(METRIC_ORDERS),
        estimate("device").alias(METRIC_DEVICES),
        estimate("OID_TRADERNO").alias(METRIC_MERCHANTS))


def metrics_to_cells(metrics: DataFrame, family: str = LABEL_FAMILY) -> DataFrame:
    """Three cells per (identity, day): the counts as decimal text."""
    return to_cells(metrics, "identity", METRICS, family, keep=["day"])


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per (identity, day), the three counts before and after, where any differs.

    Both inputs are daily metrics with one row per key, so the full outer
    join cannot multiply rows; a side without the key gives NULL counts.
    """
    def side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select("identity", "day", *[F.col(m).alias(f"{m}_{suffix}") for m in METRICS])

    joined = side(before, "before").join(side(after, "after"), ["identity", "day"], "full")
    differs = F.lit(False)
    for m in METRICS:
        differs = differs | ~F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    return joined.where(differs)
