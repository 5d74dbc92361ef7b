"""Exact duplicates by progressive refinement.

Documents are grouped by length, groups of one are set aside, the rest is
grouped by a hash of the first characters, and only what still has company
is compared by the hash of the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import SPACE, documents, staged

PREFIX_CHARS = 128


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the row that stands for its text.

    Texts are equal when identical after each run of white space becomes one
    space; a null text counts as empty.  Returns ``doc_id``, ``keep_id``
    (smallest id among equal texts, null only if all are), ``group_size``,
    ``kept``, ``text_sha256`` and ``text_key``.  Of rows that repeat the
    smallest id, exactly one is kept.  Other columns are ignored; an empty
    table gives an empty result.

    Digests are taken while the text is scanned and only they are shuffled.
    Each refinement joins on aggregated keys that were written first, so that
    Spark can split the join where a third of the rows share a key.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " ")
    keys = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
        .select("doc_id", "text_key", F.length("text").alias("length"),
                F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"),
                F.sha2("text", 256).alias("text_sha256"),
                F.monotonically_increasing_id().alias("row")), "exact-keys")
    left = keys
    for level in (["length"], ["length", "prefix"]):
        shared = staged(left.groupBy(*level).count().where("count > 1").drop("count"), "exact-shared")
        left = left.join(shared, level, "left_semi")
    groups = staged(left.groupBy("text_sha256")
                    .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
                         F.count("*").alias("size"))
                    .where("size > 1"), "exact-groups")
    return (keys.join(groups, "text_sha256", "left")
            .select("doc_id",
                    F.when(F.col("size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("first.doc_id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
                    "text_sha256", "text_key"))


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, over all documents."""
    return exact_duplicates(documents(spark, root)).drop("text_key")
