"""Profile jobs: tag-map clean-up and the export of one day as sorted cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.operators import cells as cl
from personae.operators import profiles as pf
from personae.operators.common import row_count
from personae.session import run_folder
from personae.sources.tables import read_table, scan_table

# Day exported when no other is given.
DEFAULT_DAY = "2019-01-20"

# Every input table of the data set, for the size report.
INPUT_TABLES = ("act_weights", "tag_behavior", "portrait_weights", "click_lines",
                "visit_outcomes", "page_visits", "profile_tags", "tag_pairs", "auth_messages",
                "merchant_cells", "order_snapshot", "saved_offsets")


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_tags")


def _day(spark: SparkSession, root: str, data_date: str) -> DataFrame:
    return scan_table(spark, root, "profile_tags",
                      ["cookieid", "data_date", "reserve", "tagsmap"],
                      F.col("data_date") == data_date)


def profiles_for_day(spark: SparkSession, root: str) -> DataFrame:
    """The profiles of the default day with the export's columns."""
    return pf.profiles_for_day(_profiles(spark, root), DEFAULT_DAY)


def fill_blank_fields(spark: SparkSession, root: str) -> DataFrame:
    """Profile fields with null or empty values replaced by NULL."""
    return pf.fill_blank_fields(_profiles(spark, root))


def render_tag_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every profile's tag map in the serving store's text form."""
    return pf.render_tag_maps(_profiles(spark, root))


def fill_missing_weights(spark: SparkSession, root: str) -> DataFrame:
    """Profile maps with missing weights replaced by -999999."""
    return pf.fill_missing_weights(_profiles(spark, root))


def cap_oversized_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with missing weights filled and oversized ones capped."""
    return pf.clean_profiles(_profiles(spark, root), pf.MAX_TAGS)


def split_tag_columns(spark: SparkSession, root: str) -> DataFrame:
    """Tag ids and weights of every profile as two aligned columns."""
    return pf.split_tag_columns(_profiles(spark, root))


def invert_tag_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every profile map inverted from tag -> weight to weight -> tag."""
    return pf.invert_tag_maps(_profiles(spark, root))


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every (cookie, cleaned map)."""
    return pf.profile_duplicates(_profiles(spark, root))


def build_tag_maps(spark: SparkSession, root: str) -> DataFrame:
    """Long-form tag updates folded into one map per id."""
    return pf.build_tag_maps(read_table(spark, root, "tag_pairs"))


def profile_cells(spark: SparkSession, root: str) -> DataFrame:
    """The default day's profiles as three cells each."""
    return cl.profiles_to_cells(_day(spark, root, DEFAULT_DAY))


def sort_profile_cells(spark: SparkSession, root: str) -> DataFrame:
    """The default day's cells with their position in key order."""
    cells = cl.profiles_to_cells(_day(spark, root, DEFAULT_DAY))
    return cl.number_sorted(cells, f"{run_folder(spark, 'profile-cells')}/numbered")


def export_profiles(profiles: DataFrame, data_date: str, out_root: str,
                    partitions: int | None = None) -> DataFrame:
    """Write one day's profile cells, key-ordered, to ``out_root/<data_date>``.

    Rows without a row key are dropped; repeated row keys are not merged.
    The folder is replaced on rerun.  Every file holds one range partition
    sorted by row key, family and qualifier, so files are sorted and their
    key ranges do not overlap.  Returns the written cells read back.
    """
    day = pf.profiles_for_day(profiles, data_date)
    cells = cl.sort_cells(cl.profiles_to_cells(day), partitions)
    path = f"{out_root.rstrip('/')}/{data_date}"
    cells.write.mode("overwrite").parquet(path)
    return profiles.sparkSession.read.parquet(path)


def export_all_days(profiles: DataFrame, out_root: str, partitions: int | None = None) -> DataFrame:
    """Write the cells of every day, each day to ``out_root/day=<data_date>``.

    One range partitioning over (day, rowkey, family, qualifier) serves all
    days, so the job needs no loop over days: every file is sorted, and
    within a day the files' key ranges do not overlap.  Returns the cells
    read back with their day.
    """
    keys = ["day", *cl.CELL_KEY]
    cells = cl.profiles_to_cells(profiles, day_column="day")
    ranged = (cells.repartitionByRange(partitions, *keys) if partitions
              else cells.repartitionByRange(*keys))
    ranged.sortWithinPartitions(*keys).write.mode("overwrite").partitionBy("day").parquet(out_root)
    schema = "rowkey string, family string, qualifier string, value string, day string"
    return profiles.sparkSession.read.schema(schema).parquet(out_root)


def profile_export_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Export of every day of the profile table in one job."""
    return export_all_days(_profiles(spark, root), run_folder(spark, "profile-export-all"))


def profile_export(spark: SparkSession, root: str) -> DataFrame:
    """Whole export job for the default day into a folder below the work root."""
    return export_profiles(_profiles(spark, root), DEFAULT_DAY, run_folder(spark, "profile-export"))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every input table, repeats included."""
    counts = [row_count(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "n")
              for t in INPUT_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Portable SQL of the same results.

RENDER_SQL = """CASE WHEN {m} IS NULL THEN 'NULL' ELSE '{{' || array_to_string(list_transform(
  list_sort(map_entries({m})), lambda e: '''' || e.key || ''':''' || coalesce(e.value, 'null')
  || ''''), ',') || '}}' END"""

FILLED_SQL = """map_from_entries(list_transform(map_entries({m}), lambda e: {{'key': e.key,
  'value': CASE WHEN e.value IS NULL OR e.value = '' THEN '-999999' ELSE e.value END}}))"""

BLANK_SQL = "CASE WHEN {c} IS NULL OR length({c}) = 0 THEN 'NULL' ELSE {c} END"

PROFILES_FOR_DAY_SQL = """
SELECT cookieid, data_date, reserve, tagsmap FROM profile_tags WHERE data_date = '2019-01-20'
"""

FILL_BLANK_FIELDS_SQL = f"""
SELECT cookieid, {BLANK_SQL.format(c="data_date")} AS data_date,
       {BLANK_SQL.format(c="reserve")} AS reserve FROM profile_tags
"""

RENDER_TAG_MAPS_SQL = f"""
SELECT cookieid, data_date, {RENDER_SQL.format(m="tagsmap")} AS tags_text FROM profile_tags
"""

FILL_MISSING_WEIGHTS_SQL = f"""
SELECT cookieid, data_date, {FILLED_SQL.format(m="tagsmap")} AS tagsmap FROM profile_tags
"""

CAP_OVERSIZED_PROFILES_SQL = f"""
SELECT CASE WHEN cardinality(m) > 100 THEN '-1' ELSE cookieid END AS cookieid, data_date,
       CASE WHEN cardinality(m) > 100 THEN MAP {{'-1': '-1'}} ELSE m END AS tagsmap
FROM (SELECT cookieid, data_date, {FILLED_SQL.format(m="tagsmap")} AS m FROM profile_tags) f
"""

SPLIT_TAG_COLUMNS_SQL = """
SELECT cookieid, data_date,
  array_to_string(list_transform(list_sort(map_entries(tagsmap)), lambda e: e.key), ':')
    AS tag_ids,
  array_to_string(list_transform(list_sort(map_entries(tagsmap)), lambda e:
    CASE WHEN e.value IS NULL OR e.value = '' THEN '-999999' ELSE e.value END), ':')
    AS tag_weights
FROM profile_tags
"""

INVERT_TAG_MAPS_SQL = """
SELECT cookieid, data_date,
  CASE WHEN tagsmap IS NULL THEN NULL ELSE map_from_entries(list_transform(
    list_distinct(list_filter(map_values(tagsmap), lambda x: x IS NOT NULL)),
    lambda v: {'key': v, 'value': list_max(list_transform(
      list_filter(map_entries(tagsmap), lambda e: e.value = v), lambda e: e.key))})) END
    AS inverted
FROM profile_tags
"""

PROFILE_DUPLICATES_SQL = f"""
SELECT cookieid, {RENDER_SQL.format(m="m")} AS tags_text, count(*) AS n
FROM ({CAP_OVERSIZED_PROFILES_SQL.replace("AS tagsmap", "AS m")}) c
GROUP BY cookieid, m
"""

BUILD_TAG_MAPS_SQL = """
WITH l AS (
  SELECT id, tag, (list(weight ORDER BY seq DESC))[1] AS weight FROM tag_pairs GROUP BY id, tag)
SELECT id, coalesce(map_from_entries(list({'key': tag, 'value': weight})
                    FILTER (WHERE tag IS NOT NULL)), MAP {}) AS tagsmap
FROM l GROUP BY id
"""

PROFILE_CELLS_SQL = f"""
WITH d AS (SELECT * FROM profile_tags WHERE data_date = '2019-01-20' AND cookieid IS NOT NULL)
SELECT cookieid AS rowkey, 'cf' AS family, 'data_date' AS qualifier,
       {BLANK_SQL.format(c="data_date")} AS value FROM d
UNION ALL
SELECT cookieid, 'cf', 'reserve', {BLANK_SQL.format(c="reserve")} FROM d
UNION ALL
SELECT cookieid, 'cf', 'tagsmap', {RENDER_SQL.format(m="tagsmap")} FROM d
"""

SORT_PROFILE_CELLS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY rowkey, family, qualifier, value) - 1 AS pos
FROM ({PROFILE_CELLS_SQL}) c
"""

PROFILE_EXPORT_SQL = PROFILE_CELLS_SQL

PROFILE_EXPORT_ALL_DAYS_SQL = f"""
WITH d AS (SELECT * FROM profile_tags WHERE cookieid IS NOT NULL)
SELECT cookieid AS rowkey, 'cf' AS family, 'data_date' AS qualifier,
       {BLANK_SQL.format(c="data_date")} AS value, data_date AS day FROM d
UNION ALL
SELECT cookieid, 'cf', 'reserve', {BLANK_SQL.format(c="reserve")}, data_date FROM d
UNION ALL
SELECT cookieid, 'cf', 'tagsmap', {RENDER_SQL.format(m="tagsmap")}, data_date FROM d
"""

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in INPUT_TABLES)
