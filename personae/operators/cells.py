"""Wide-column cells ``(rowkey, family, qualifier, value)`` and their order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personae.functions.tagmaps import fill_blank, render_map
from personae.operators.common import drop_null_keys

CELL_KEY = ("rowkey", "family", "qualifier")
PROFILE_FAMILY = "cf"
PROFILE_QUALIFIERS = ("data_date", "reserve", "tagsmap")


def to_cells(rows: DataFrame, key: str, columns: Sequence[str], family: str,
             keep: Sequence[str] = ()) -> DataFrame:
    """One cell per row and column: ``unpivot`` runs as an Expand, without a shuffle."""
    values = rows.select(F.col(key).alias("rowkey"), *keep,
                         *[F.col(c).cast("string").alias(c) for c in columns])
    cells = values.unpivot(["rowkey", *keep], list(columns), "qualifier", "value")
    return cells.select("rowkey", F.lit(family).alias("family"), "qualifier", "value", *keep)


def profiles_to_cells(profiles: DataFrame, family: str = PROFILE_FAMILY,
                      day_column: str | None = None) -> DataFrame:
    """Three cells per profile with a row key: data_date, reserve and rendered tagsmap.

    With ``day_column`` each cell also carries the profile's raw day under
    that name, for writing several days at once.
    """
    keep = [F.col("data_date").alias(day_column)] if day_column else []
    rows = drop_null_keys(profiles, "cookieid").select(
        "cookieid", *keep,
        fill_blank(F.col("data_date")).alias("data_date"),
        fill_blank(F.col("reserve")).alias("reserve"),
        render_map(F.col("tagsmap")).alias("tagsmap"))
    return to_cells(rows, "cookieid", PROFILE_QUALIFIERS, family,
                    keep=[day_column] if day_column else [])


def sort_cells(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Total key order for a bulk loader: range partitions, each sorted.

    Equal keys always land in one range partition, so the key ranges of the
    partitions (and of the files written from them) never overlap.
    """
    keys = list(CELL_KEY)
    ranged = (cells.repartitionByRange(partitions, *keys) if partitions
              else cells.repartitionByRange(*keys))
    return ranged.sortWithinPartitions(*keys)


def number_sorted(cells: DataFrame, staging_path: str) -> DataFrame:
    """Each cell with ``pos``, its 0-based position in key order.

    A global ``row_number`` would run in one task.  Instead the cells are
    range-partitioned and sorted with an arrival id as the last sort key (it
    lets a run of equal keys spread over several partitions), tagged with
    ``monotonically_increasing_id`` and written once.  Per-partition counts,
    one row per partition, give each partition its starting offset.
    """
    keys = list(CELL_KEY)
    salted = cells.withColumn("_arrival", F.monotonically_increasing_id())
    ordered = salted.repartitionByRange(*keys, "_arrival").sortWithinPartitions(*keys, "_arrival")
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id())
    tagged.write.mode("overwrite").parquet(staging_path)
    stored = cells.sparkSession.read.parquet(staging_path).withColumns({
        "_part": F.shiftright("_id", 33), "_local": F.col("_id").bitwiseAND((1 << 33) - 1)})
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_start"))
    numbered = stored.join(F.broadcast(offsets), "_part")
    return numbered.select(*cells.columns, (F.col("_start") + F.col("_local")).alias("pos"))


def upsert_cells(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Addressed cells replaced by the updates; all other cells kept."""
    keys = list(CELL_KEY)
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def latest_cells(cells: DataFrame, version: str) -> DataFrame:
    """Last-known value of every cell address across versions (days)."""
    keys = list(CELL_KEY)
    latest = cells.groupBy(*keys).agg(
        F.max_by(F.struct("value", version), F.col(version)).alias("v"))
    return latest.select(*keys, F.col("v.value").alias("value"), F.col(f"v.{version}").alias(version))


def cells_to_rows(cells: DataFrame, family: str, qualifiers: Sequence[str],
                  version: str = "version_ts") -> DataFrame:
    """One row per row key with the latest value of each named qualifier.

    A conditional ``max_by`` per qualifier reads all qualifiers in one
    aggregation; an absent cell gives NULL.  Each qualifier's version time
    is kept as ``<qualifier>_version``.
    """
    fam = cells.where(F.col("family") == family)
    aggs = []
    for q in qualifiers:
        hit = F.col("qualifier") == q
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col(version))).alias(q))
        aggs.append(F.max(F.when(hit, F.col(version))).alias(f"{q}_version"))
    return fam.groupBy("rowkey").agg(*aggs)
