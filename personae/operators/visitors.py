"""One profile per visitor, put together from every table that knows visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.functions.moments import strict_moment_of
from personae.operators.outcomes import conversion_flag


def current_tags(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """``cookie_id`` and the ``tagsmap`` that holds now, for every visitor with tags.

    The stored tags are those of the visitor's latest day; where rows of that
    day differ in a weight, the greatest text wins.  The latest update of a
    tag replaces its stored weight, even by a missing one.
    """
    latest = profiles.groupBy("cookieid").agg(F.max("data_date").alias("data_date"))
    stored = profiles.join(latest, ["cookieid", "data_date"], "left_semi").select(
        F.col("cookieid").alias("cookie_id"), F.explode("tagsmap").alias("tag", "weight"), F.lit(None).cast("long").alias("seq"))
    newer = updates.where("tag is not null").select(F.col("id").alias("cookie_id"), "tag", "weight", "seq")
    # A missing value orders before all others: stored tags before updates, no weight before any.
    weights = stored.unionByName(newer).groupBy("cookie_id", "tag").agg(
        F.max_by("weight", F.struct("seq", "weight")).alias("weight"))
    return weights.groupBy("cookie_id").agg(F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tagsmap"))


def visitor_profiles(clicks: DataFrame, visits: DataFrame, outcomes: DataFrame, profiles: DataFrame,
                     updates: DataFrame) -> DataFrame:
    """One row per visitor id that any of the tables holds, but for null and empty ones.

    Returns ``cookie_id``, the number of ``clicks``, the ``last_click`` with a
    valid time, the number of ``visits``, whether the visitor ``converted``,
    and the current ``tagsmap``, which is empty for a visitor without tags.
    Rows are counted before they are shuffled, so that a crawler's clicks do
    not meet in one task.
    """
    def facts(df: DataFrame, key: str, **known) -> DataFrame:
        values = {"clicks": F.lit(0), "last_click": F.lit(None).cast("timestamp_ntz"), "visits": F.lit(0),
                  "converted": F.lit(False)} | known
        return df.select(F.col(key).alias("cookie_id"), *(value.alias(name) for name, value in values.items()))

    rows = (facts(clicks, "cookie", clicks=F.lit(1), last_click=strict_moment_of(F.col("data_date"), F.col("time")))
            .unionByName(facts(visits, "cookie", visits=F.lit(1)))
            .unionByName(facts(conversion_flag(outcomes), "id", converted=F.col("converted")))
            .unionByName(facts(profiles, "cookieid")).unionByName(facts(updates, "id")))
    known = rows.where("cookie_id <> ''").groupBy("cookie_id").agg(
        F.sum("clicks").alias("clicks"), F.max("last_click").alias("last_click"), F.sum("visits").alias("visits"),
        F.bool_or("converted").alias("converted"))
    return known.join(current_tags(profiles, updates), "cookie_id", "left").withColumn(
        "tagsmap", F.coalesce("tagsmap", F.create_map().cast("map<string,string>")))
