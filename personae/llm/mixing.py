"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear the same fractional number of times.
Rounding each on its own would miss the target by chance.  Instead two
documents trade words until one of them has a whole number of copies, and the
other goes on to the next trade: the source's total never changes.  Trades run
inside small groups, the one fractional document left in each group enters the
next level, and so on up a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personae.llm.common import SPACE, documents, staged

FAN_IN = 64


def word_count(text: Column) -> Column:
    """Words in ``text``, none if it is null: one more than the single spaces between them."""
    joined = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "))
    gaps = F.length(joined) - F.length(F.replace(joined, F.lit(" "), F.lit("")))
    return F.when(joined == "", 0).otherwise(gaps + 1).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Words to take from each source, from ``source`` and ``source_size``.

    Sources in code point order, null last, get the weights in turn.  They
    share ``share`` times all words by weight; a target stops at ``most``
    times its source's size and the excess is shared again.  A source with
    cap / weight below the common level is capped, so one sorted pass finds
    the level that uses up the total.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    w = F.array(*[F.lit(float(x)) for x in weights])
    cap = F.col("source_size") * most
    return (
        sizes
        .withColumn("weight", F.get(w, (F.row_number().over(turn) - 1) % len(weights)))
        .withColumn("cap_level", cap / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * share
                              - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("common", F.min(F.when(F.col("level") < F.col("cap_level"),
                                           F.struct("cap_level", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.coalesce(F.least(cap, F.col("common") * F.col("weight")), cap).alias("target")))


def _draw(key: Column, salt: Column) -> Column:
    """A number in [0, 1) fixed by ``key`` and ``salt``."""
    return F.pmod(F.xxhash64(key, salt), F.lit(1 << 52)) / float(1 << 52)


def _trade(state: Column, doc: Column) -> Column:
    """One trade of words between the open document and the next one."""
    held = state["open"]
    up = F.least((1 - held["part"]) * held["words"], doc["part"] * doc["words"])
    down = F.least(held["part"] * held["words"], (1 - doc["part"]) * doc["words"])
    gains = doc["draw"] * (up + down) < down
    held_ends = F.when(gains, (1 - held["part"]) * held["words"] <= doc["part"] * doc["words"]
                       ).otherwise(held["part"] * held["words"] <= (1 - doc["part"]) * doc["words"])
    moved = F.when(gains, up).otherwise(-down)
    clip = lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))
    still = lambda x, by: x.withField("part", clip(x["part"] + by / x["words"]))
    settled = lambda x, extra: F.struct(x["doc"].alias("doc"), extra.cast("int").alias("extra"))
    return F.struct(
        F.when(held_ends, still(doc, -moved)).otherwise(still(held, moved)).alias("open"),
        F.concat(state["done"], F.array(
            F.when(held_ends, settled(held, gains)).otherwise(settled(doc, ~gains)))).alias("done"))


def pivotal_rounding(parts: DataFrame) -> DataFrame:
    """``source``, ``doc`` and ``extra`` (0 or 1) for ``source``, ``doc``, ``words``, ``part``.

    ``doc`` is unique in its source, ``words`` positive and ``part`` in [0, 1).  For each
    source the sum of words * extra misses the sum of words * part by less
    than one document.
    """
    rows = parts.withColumn("hash", F.xxhash64("doc"))
    per_source = parts.groupBy("source").agg(F.ceil(F.count("*") / (FAN_IN / 2)).alias("groups"))
    rows = (rows.join(per_source, rows["source"].eqNullSafe(per_source["source"]))
            .select(rows["source"], F.pmod("hash", "groups").alias("slot"), "doc", "words", "part"))
    groups = per_source.agg(F.max("groups")).first()[0] or 1
    settled, level = [], 0
    while True:
        doc = F.struct(_draw(F.col("doc"), F.lit(level)).alias("draw"), "doc", "words", "part")
        folded = staged(
            rows.groupBy("source", "slot").agg(F.sort_array(F.collect_list(doc)).alias("docs"))
            .select("source", "slot", F.aggregate(
                F.slice("docs", 2, F.size("docs")),
                F.struct(F.col("docs")[0].alias("open"),
                         F.expr("cast(array() as array<struct<doc:struct<doc_id:bigint,text_key:bigint>,"
                                "extra:int>>)").alias("done")),
                _trade).alias("to")), f"mix-{level}")
        settled.append(folded.select("source", F.explode("to.done").alias("d")).select("source", "d.doc", "d.extra"))
        rows = folded.select("source", F.expr(f"slot div {FAN_IN}").alias("slot"), "to.open.doc",
                             "to.open.words", "to.open.part")
        if groups <= 1:
            break
        groups, level = -(-groups // FAN_IN), level + 1
    # The one document left over per source goes to the nearer whole number.
    last = rows.select("source", "doc", (F.col("part") >= 0.5).cast("int").alias("extra"))
    return reduce(DataFrame.unionAll, settled, last)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """Copies of every document that bring each source to its target.

    Takes ``doc_id``, ``text`` and ``source``; the size of a document is its
    number of words, none for a null text.  Returns ``doc_id``, ``text_key``,
    ``source``, ``size``, ``source_size``, ``target`` and ``copies``.  A null
    source is a source of its own.  Rows equal in id, text and source count
    as one document and get the same copies; documents without words get
    none.  The result depends on the rows alone, not on their order.
    """
    rows = staged(docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                 F.xxhash64("text").alias("text_key")).alias("doc"), "source",
        word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = staged(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
        "mix-targets").withColumn("rate", F.coalesce(
            F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)))
    same_source = lambda left: left["source"].eqNullSafe(sources["source"])
    parts = rows.where("size > 0").groupBy("source", "doc").agg(F.sum("size").cast("double").alias("words"))
    parts = (parts.join(sources, same_source(parts))
             .select(parts["source"], "doc", "words", (F.col("rate") % 1).alias("part")))
    extra = pivotal_rounding(parts)
    same_doc = rows["doc"].eqNullSafe(extra["doc"]) & rows["source"].eqNullSafe(extra["source"])
    found = rows.join(extra, same_doc, "left").select(
        rows["doc"], rows["source"], "size", F.coalesce("extra", F.lit(0)).alias("extra"))
    return found.join(sources, same_source(found)).select(
        "doc.doc_id", "doc.text_key", found["source"], "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor("rate") + F.col("extra")).otherwise(0).cast("int").alias("copies"))


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
