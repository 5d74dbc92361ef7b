"""How users and tags change from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personae.session import run_folder
from personae.sinks.tables import materialize


def monthly_retention(behavior: DataFrame) -> DataFrame:
    """How many users of each first month are active again in every later month.

    Returns ``cohort`` (first day of the month), ``month_no`` (months since),
    ``users``, ``active`` and ``retention``, up to the last month in which
    anyone is active.  A user is one row with a set of months, however many
    rows of behaviour they have.
    """
    users = behavior.where("user_id is not null").groupBy("user_id").agg(
        F.collect_set(F.trunc("date_id", "month")).alias("months"))
    counts = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", "month").agg(F.count("*").alias("active"))
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active"), F.max("month").alias("last"))
    # One row per cohort, so a window over all of them is small.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    months = F.sequence("cohort", "last", F.expr("interval 1 month"))
    return (cohorts.select("cohort", F.col("active")[F.col("cohort")].alias("users"), "active",
                           F.posexplode(months).alias("month_no", "month"))
            .withColumn("active", F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0)))
            .select("cohort", "month_no", "users", "active", (F.col("active") / F.col("users")).alias("retention")))


def tag_coverage_changes(profiles: DataFrame) -> DataFrame:
    """Share of each day's profiles that carry a tag, beside the share of the day before.

    A tag has a row on every day on which, or on whose previous day with
    profiles, anyone carries it, so a vanished tag shows up with no
    ``carriers``.  ``previous_coverage`` is NULL on the first day.  A cookie
    counts once a day; rows without one are left out.
    """
    # The tag NULL stands for the profile itself.
    tags = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.map_keys("tagsmap"), F.array().cast("array<string>")))
    counts = materialize(
        profiles.where("cookieid is not null").select("data_date", "cookieid", F.explode(tags).alias("tag")).distinct()
        .groupBy("data_date", "tag").agg(F.count("*").alias("carriers")), run_folder(profiles.sparkSession, "tag-carriers"))
    # One row per day.
    order = Window.orderBy("data_date")
    days = counts.where("tag is null").select(
        "data_date", F.col("carriers").alias("profiles"), F.lead("data_date").over(order).alias("next"),
        F.when(F.row_number().over(order) > 1, 0.0).alias("unseen"))
    shares = counts.where("tag is not null").join(days, "data_date").withColumn(
        "coverage", F.col("carriers") / F.col("profiles"))
    today = shares.select("data_date", "tag", "carriers", "coverage", F.col("unseen").alias("previous_coverage"))
    after = shares.where("next is not null").select(
        F.col("next").alias("data_date"), "tag", F.lit(0).alias("carriers"), F.lit(0.0).alias("coverage"),
        F.col("coverage").alias("previous_coverage"))
    return today.unionByName(after).groupBy("data_date", "tag").agg(
        *(F.sum(name).alias(name) for name in ("carriers", "coverage", "previous_coverage")))
