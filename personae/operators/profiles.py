"""Profile tag maps: clean-up, text forms and long-form folding.

Every operator here is a per-row expression over the map column, evaluated
inside the JVM with Spark's higher-order functions; only the fold of
long-form updates and the duplicate count shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.functions.tagmaps import (fill_blank, fill_missing_values, missing_weight,
                                        render_map, sorted_entries)

# A profile with more tags than this is replaced by the placeholder profile.
MAX_TAGS = 100
PLACEHOLDER_ID = "-1"


def profiles_for_day(profiles: DataFrame, data_date: str) -> DataFrame:
    """One day's profiles with the export's column list; the filter reaches the scan."""
    return profiles.where(F.col("data_date") == data_date).select(
        "cookieid", "data_date", "reserve", "tagsmap")


def fill_blank_fields(profiles: DataFrame, columns=("data_date", "reserve")) -> DataFrame:
    """Null or empty fields become the store's NULL sentinel; white space stays."""
    return profiles.select("cookieid", *[fill_blank(F.col(c)).alias(c) for c in columns])


def render_tag_maps(profiles: DataFrame) -> DataFrame:
    """The serving store's text form of each tag map."""
    return profiles.select("cookieid", "data_date", render_map(F.col("tagsmap")).alias("tags_text"))


def fill_missing_weights(profiles: DataFrame) -> DataFrame:
    """Null or empty weights become -999999; null and empty maps stay as they are."""
    return profiles.select("cookieid", "data_date",
                           fill_missing_values(F.col("tagsmap")).alias("tagsmap"))


def cap_oversized_profiles(profiles: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """Profiles with more than ``max_tags`` tags become the placeholder ``-1: -1``."""
    big = F.coalesce(F.size("tagsmap") > max_tags, F.lit(False))
    placeholder = F.create_map(F.lit(PLACEHOLDER_ID), F.lit(PLACEHOLDER_ID))
    return profiles.select(
        F.when(big, F.lit(PLACEHOLDER_ID)).otherwise(F.col("cookieid")).alias("cookieid"),
        "data_date",
        F.when(big, placeholder).otherwise(F.col("tagsmap")).alias("tagsmap"))


def clean_profiles(profiles: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """Missing weights filled, then oversized profiles capped."""
    return cap_oversized_profiles(fill_missing_weights(profiles), max_tags)


def split_tag_columns(profiles: DataFrame) -> DataFrame:
    """Two aligned colon-joined columns: sorted tag ids and their weights."""
    entries = sorted_entries(F.col("tagsmap"))
    return profiles.select(
        "cookieid", "data_date",
        F.array_join(F.transform(entries, lambda e: e["key"]), ":").alias("tag_ids"),
        F.array_join(F.transform(entries, lambda e: missing_weight(e["value"])), ":")
        .alias("tag_weights"))


def invert_tag_maps(profiles: DataFrame) -> DataFrame:
    """Weight -> tag maps; when weights collide the greatest tag wins.

    Entries with a value are sorted by (value, key); the last entry of each
    run of equal values holds the greatest key and is the one kept.
    """
    pairs = F.sort_array(F.transform(
        F.filter(F.map_entries("tagsmap"), lambda e: e["value"].isNotNull()),
        lambda e: F.struct(e["value"].alias("k"), e["key"].alias("v"))))
    staged = profiles.select("cookieid", "data_date", pairs.alias("pairs"))
    last_of_run = F.filter(
        "pairs",
        lambda x, i: (i == F.size("pairs") - 1) | (F.get(F.col("pairs"), i + 1)["k"] != x["k"]))
    return staged.select("cookieid", "data_date",
                         F.map_from_entries(last_of_run).alias("inverted"))


def profile_duplicates(profiles: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """Occurrences of each (cookie, cleaned map); maps compare as entry sets."""
    cleaned = clean_profiles(profiles, max_tags)
    counted = cleaned.groupBy("cookieid", sorted_entries(F.col("tagsmap")).alias("entries")).agg(
        F.count(F.lit(1)).alias("n"))
    as_map = F.when(F.col("entries").isNotNull(), F.map_from_entries("entries"))
    return counted.select("cookieid", render_map(as_map).alias("tags_text"), "n")


def build_tag_maps(pairs: DataFrame) -> DataFrame:
    """Long-form (id, tag, weight, seq) updates to one map per id; latest update wins.

    The latest weight per (id, tag) is a partial ``max_by``; the per-id list
    then holds one entry per distinct tag, bounded by the tag vocabulary.
    """
    latest = pairs.groupBy("id", "tag").agg(F.max_by("weight", "seq").alias("weight"))
    entry = F.when(F.col("tag").isNotNull(), F.struct("tag", "weight"))
    return latest.groupBy("id").agg(F.map_from_entries(F.collect_list(entry)).alias("tagsmap"))
