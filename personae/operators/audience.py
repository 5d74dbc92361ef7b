"""What sets an audience apart from all profiled visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.session import run_folder
from personae.sinks.tables import materialize


def audience_tag_index(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """How much more often an audience carries each profile tag than everyone does.

    ``profiles`` has ``cookieid`` and ``tagsmap``, ``members`` the ``id`` of
    each visitor in the audience.  Visitors count once, whatever their number
    of profiles.  ``tag_index`` is 100 where the audience carries a tag as
    often as all profiled visitors, and NULL if none of them is in the audience.
    """
    marked = profiles.where("cookieid is not null").join(
        members.select(F.col("id").alias("cookieid"), F.lit(1).alias("member")).distinct(), "cookieid", "left")
    # Explode keeps visitors without tags under the tag NULL only.
    carried = materialize(
        marked.select("cookieid", "member", F.explode(F.concat(
            F.array(F.lit(None).cast("string")), F.coalesce(F.map_keys("tagsmap"), F.array().cast("array<string>"))
        )).alias("tag")).distinct(), run_folder(profiles.sparkSession, "carried-tags"))
    everyone, audience = carried.where("tag is null").agg(F.count("*"), F.count("member")).first()
    index = F.try_divide(100.0 * F.col("audience_carriers") * everyone, F.col("carriers") * float(audience))
    return carried.where("tag is not null").groupBy("tag").agg(
        F.count("*").alias("carriers"), F.count("member").alias("audience_carriers")).withColumn("tag_index", index)
