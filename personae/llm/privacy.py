"""Find personal data, and the words around it that give it away.

E-mail addresses, network addresses, card and phone numbers are found by
pattern and check.  Masking them is not enough where the words beside them
still tell whose they are.  So the corpus is asked how much each nearby word
says about the address or number it stands beside: with p(x) the share of
documents that hold x, the word tells log2(p(both) / (p(word) p(entity)))
of the entity's log2(1 / p(entity)) bits.  A word that tells more than the
allowed share is replaced by its first letter, and one that never occurs
without the entity is removed.

Everything is SQL functions and joins; no text is shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personae.llm.common import documents, staged, text_key

# Patterns of each kind, in order of output.  Possessive repeats and the
# conditions on where a match may start keep each scan linear in the text; they
# find what the plain patterns in the comments find.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+
    "card": r"[0-9](?:[ -]?[0-9])++",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OVER_255 = r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
# A word to remove, and one to shorten to its first letter.
TERM, HINT = "term", "hint"
KINDS = (*PATTERNS, TERM, HINT)

# Characters on each side of an entity whose words count as standing beside it.
REACH = 100
EDGES = ".,;:!?()[]{}<>\"'=|*#$"


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the pattern is personal data."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True), "ip": ~match.rlike(OVER_255),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def _match(kind: str, match: Column, i: Column) -> Column:
    """Match ``i`` of a kind, with the characters since the last one and its surroundings."""
    before, after = F.get(F.col("gaps"), i), F.get(F.col("gaps"), i + 1)
    valid = _valid(kind, match)

    def side(gap: Column, cut: Column) -> Column:
        return F.when(valid, F.struct(cut.alias("text"), (F.length(gap) > REACH).alias("cut")))

    return F.struct(F.lit(kind).alias("kind"), i.alias("at"), (F.length(before) + F.length(match)).alias("step"),
                    F.length(match).alias("size"), F.when(valid, match).alias("entity"),
                    side(before, F.right(before, F.lit(REACH))).alias("before"),
                    side(after, F.left(after, F.lit(REACH))).alias("after"))


def _scanned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, a number ``row`` and the matches of every document."""
    rows = docs.select("doc_id", text_key(), F.monotonically_increasing_id().alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        # Places matter only where a match is valid.
        some = F.exists("found", partial(_valid, kind))
        rows = rows.withColumn("gaps", F.when(some, F.split("text", pattern, -1)))
        rows = rows.withColumn(kind, F.when(F.col("gaps").isNotNull(), F.transform("found", partial(_match, kind))))
    none = F.array().cast(rows.schema["email"].dataType)
    return staged(rows.select("doc_id", "text_key", "row", F.concat(
        *[F.coalesce(kind, none) for kind in PATTERNS]).alias("matches")), "private-matches")


def _entities(scanned: DataFrame) -> DataFrame:
    """One row per entity mentioned, with its place in the text."""
    so_far = Window.partitionBy("row", "m.kind").orderBy("m.at").rowsBetween(Window.unboundedPreceding, 0)
    rows = scanned.select("row", F.explode("matches").alias("m")).withColumn("end", F.sum("m.step").over(so_far))
    return staged(rows.where(F.col("m.entity").isNotNull()).select(
        "row", "m.kind", "m.entity", (F.col("end") - F.col("m.size")).alias("start"), "end",
        F.xxhash64("m.before.text", "m.after.text").alias("context"), "m.before", "m.after"), "private-entities")


def _term(word: Column) -> Column:
    return F.btrim(F.lower(word), F.lit(EDGES))


def _words_beside(entities: DataFrame) -> DataFrame:
    """Each word near an entity, with its place in the text."""
    def words(side: str, start: Column, cut_at: Column) -> Column:
        pieces = F.split(F.col(f"{side}.text"), r"[\x20\x09-\x0D]")

        def placed(word: Column, i: Column) -> Column:
            # Pieces are parted by one character each.
            earlier = F.when(i == 0, 0).otherwise(F.length(F.array_join(F.slice(pieces, 1, i), " ")) + 1)
            inner = F.ltrim(word, F.lit(EDGES))
            first = start + earlier + F.length(word) - F.length(inner)
            return F.struct(_term(word).alias("term"), first.alias("start"),
                            (first + F.length(F.rtrim(inner, F.lit(EDGES)))).alias("end"),
                            (F.col(f"{side}.cut") & (i == cut_at(pieces))).alias("cut"))

        return F.transform(pieces, placed)

    before = words("before", F.col("start") - F.length("before.text"), lambda p: F.lit(0))
    after = words("after", F.col("end"), lambda p: F.size(p) - 1)
    rows = entities.select("row", "kind", "entity", "context", F.explode(F.concat(before, after)).alias("w"))
    # Words with digits or an at sign belong to other entities.
    return rows.where(~F.col("w.cut") & (F.length("w.term") > 1) & ~F.col("w.term").rlike("[0-9@]")).select(
        "row", "kind", "entity", "context", "w.term", "w.start", "w.end")


def _revealing(docs: DataFrame, entities: DataFrame, beside: DataFrame, disclosure: float, least_bits: float,
               support: int) -> DataFrame:
    """Terms that tell too much about an entity: ``kind``, ``entity``, ``term`` and ``alone``.

    Equal surroundings of an entity count once, so copies of a document are no evidence.
    """
    key = ["kind", "entity"]
    known = (entities.groupBy(*key, "context").count().groupBy(*key).agg(F.count("*").alias("n_entity"))
             .where(F.col("n_entity") >= support))
    both = (beside.groupBy(*key, "term", "context").count().groupBy(*key, "term").agg(F.count("*").alias("n_both"))
            .where(F.col("n_both") >= support))
    pairs = staged(both.join(known, key), "private-pairs")
    words = F.array_distinct(F.transform(F.split("text", r"[\x20\x09-\x0D]+"), _term))
    everywhere = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    terms = staged(everywhere.join(pairs.select("term").distinct(), "term"), "private-terms")
    n_docs = float(docs.count())
    bits = F.log2(n_docs / F.col("n_entity"))
    told = F.log2(n_docs * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    return staged(pairs.join(terms, "term").where((bits >= least_bits) & (told >= disclosure * bits)).select(
        *key, "term", (F.col("n_term") <= F.col("n_both")).alias("alone")), "private-revealing")


def private_spans(docs: DataFrame, disclosure: float = 0.9, least_bits: float = 5.0, support: int = 2) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the ``spans`` that should not be published.

    Returns ``doc_id``, ``text_key`` and ``spans``, an array of (kind's place
    in ``KINDS``, start, end) in this order; positions count characters, the
    end is exclusive.  Kinds may overlap.  Words beside an entity are added
    if they tell at least ``disclosure`` of its bits, were seen with it in
    ``support`` different surroundings, and the entity has ``least_bits`` at
    all: an address in every thirtieth document identifies nobody.

    Null and empty texts have no spans, repeated rows are returned as often
    as given, an empty table gives an empty result, and other columns are
    ignored.
    """
    scanned = _scanned(docs)
    entities = _entities(scanned)
    beside = staged(_words_beside(entities), "private-beside")
    revealing = _revealing(docs, entities, beside, disclosure, least_bits, support)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = (beside.join(revealing, ["kind", "entity", "term"])
             .groupBy("row", "start", "end").agg(F.max("alone").alias("alone"))
             .select("row", F.when(F.col("alone"), TERM).otherwise(HINT).alias("kind"), "start", "end"))
    spans = (entities.select("row", "kind", "start", "end").unionAll(added)
             .select("row", F.struct(order.alias("kind"), F.col("start").cast("int").alias("start"),
                                     F.col("end").cast("int").alias("end")).alias("span"))
             .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return scanned.select("row", "doc_id", "text_key").join(spans, "row", "left").select(
        "doc_id", "text_key", F.coalesce("spans", none).alias("spans"))


def sanitised(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` with personal data replaced by its kind and telling words shortened or removed.

    Takes the limits of ``private_spans``; all columns and rows are kept.
    """
    found = private_spans(docs, **limits).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans").distinct()
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], -s["end"], s["kind"])))
    between = lambda done, to: F.substring(F.col("text"), done["at"] + 1, to - done["at"])

    def step(done: Column, span: Column) -> Column:
        start, end, kind = span["start"], -span["col2"], span["kind"]
        mark = F.when(kind == KINDS.index(HINT), F.concat(F.substring(F.col("text"), start + 1, F.lit(1)), F.lit("."))
                      ).otherwise(F.concat(F.lit("<"), F.get(F.array(*map(F.lit, KINDS)), kind), F.lit(">")))
        return F.when(start < done["at"], done.withField("at", F.greatest(done["at"], end))).otherwise(F.struct(
            end.alias("at"), F.concat(done["text"], between(done, start), mark).alias("text")))

    clean = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], between(done, F.length("text"))))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(found, same, "left").withColumn(
        "text", F.when(F.col("spans").isNotNull(), clean).otherwise(F.col("text"))).select(*docs.columns)


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and telling words in every document."""
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return private_spans(documents(spark, root)).select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
