"""Tags that describe the same users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from personae.session import run_folder
from personae.sinks.tables import materialize

# Users with more tags than this are counted by matrix products.
WIDE = 64
# Cells of the user-by-tag matrix held at a time, and tags multiplied at a time.
CELLS, TILE = 1 << 24, 2048


def _narrow_pairs(users: DataFrame) -> DataFrame:
    """Pairs of tags of users with few tags, combined by Spark before the shuffle."""
    rest = lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    return users.where(F.size("tags") <= WIDE).select(
        F.inline(F.flatten(F.transform("tags", rest)))).groupBy("a", "b").agg(F.count("*").alias("n"))


def _wide_pairs(users: DataFrame) -> DataFrame:
    """Pairs of tags of users with many tags.

    A user is a row of zeros and ones, and the product of the matrix with
    itself counts all pairs at once: a batch sends each pair one time,
    however many of its users have it.
    """
    def products(tags: list[list[str]]) -> Iterator[pa.RecordBatch]:
        names, column = np.unique(np.array([t for own in tags for t in own], object), return_inverse=True)
        matrix = np.zeros((len(tags), len(names)), np.float32)
        matrix[np.repeat(np.arange(len(tags)), [len(own) for own in tags]), column] = 1
        for i in range(0, len(names), TILE):
            for j in range(i, len(names), TILE):
                counts = matrix[:, i:i + TILE].T @ matrix[:, j:j + TILE]
                a, b = np.nonzero(np.triu(counts, 1) if i == j else counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[a + i], pa.string()), pa.array(names[b + j], pa.string()),
                     pa.array(counts[a, b].astype(np.int64))], ["a", "b", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, different = [], set()
            for own in batch.column("tags").to_pylist():
                if held and (len(held) + 1) * len(different | set(own)) > CELLS:
                    yield from products(held)
                    held, different = [], set()
                held.append(own)
                different.update(own)
            if held:
                yield from products(held)

    return users.where(F.size("tags") > WIDE).select("tags").mapInArrow(count, "a string, b string, n long")


def related_tags(behavior: DataFrame, k: int = 10) -> DataFrame:
    """For every tag, the ``k`` tags with the most similar sets of users.

    Similarity is the number of users that have both tags over the number
    that have either.  Returns ``org_id``, ``related_id``, ``users_both``,
    ``similarity`` and ``rank``; ties go by id.  Rows without user or tag are
    left out, and repeated rows count once.
    """
    spark = behavior.sparkSession
    users = materialize(
        behavior.where("user_id is not null and org_id is not null").groupBy("user_id")
        .agg(F.array_sort(F.collect_set("org_id")).alias("tags")), run_folder(spark, "user-tags"))
    sizes = users.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("users"))
    sizes = materialize(sizes, run_folder(spark, "tag-users"))
    pairs = _narrow_pairs(users).unionAll(_wide_pairs(users)).groupBy("a", "b").agg(F.sum("n").alias("users_both"))
    side = lambda name: sizes.select(F.col("tag").alias(name), F.col("users").alias(f"users_{name}"))
    scored = pairs.join(side("a"), "a").join(side("b"), "b").withColumn(
        "similarity", F.col("users_both") / (F.col("users_a") + F.col("users_b") - F.col("users_both")))
    scored = materialize(scored.select("a", "b", "users_both", "similarity"), run_folder(spark, "tag-pairs"))
    both = scored.unionAll(scored.select("b", "a", "users_both", "similarity")).toDF(
        "org_id", "related_id", "users_both", "similarity")
    best = Window.partitionBy("org_id").orderBy(F.desc("similarity"), "related_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
