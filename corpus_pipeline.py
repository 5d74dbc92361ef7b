"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; ``run``
writes it as Parquet and gives it to the next.  All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, staged, text_key
from personae.llm.exact_dedup import exact_duplicates
from personae.llm.mixing import mix_sources
from personae.llm.pieces import encoded
from personae.llm.quality import good_documents
from personae.llm.simhash import near_duplicates


def drop_bad(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return good_documents(docs)


def _joined(docs: DataFrame, found: DataFrame, how: str, *more: str) -> DataFrame:
    """``docs`` joined to rows named by id, text and ``more`` columns, any of which may be null."""
    rows = docs.withColumn("_text_key", text_key())
    names = found.withColumnsRenamed({c: f"_found_{c}" for c in ("doc_id", "text_key", *more)})
    same = rows["_text_key"] == names["_found_text_key"]
    for column in ("doc_id", *more):
        same = same & rows[column].eqNullSafe(names[f"_found_{column}"])
    return rows.join(names, same, how)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    found = exact_duplicates(docs)
    if not found.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return _joined(docs, found.where("kept").select("doc_id", "text_key"), "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose fingerprints link at two or fewer bits."""
    kept = near_duplicates(docs, 3, 2).where("first").select("doc_id", "text_key")
    return _joined(docs, kept, "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    copies = (mix_sources(docs).where("copies > 0")
              .select("doc_id", "text_key", "source", F.col("copies").alias("_copies")).distinct())
    return (_joined(docs, copies, "inner", "source")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return encoded(docs)


STAGES = [
    ("quality rules", drop_bad),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
