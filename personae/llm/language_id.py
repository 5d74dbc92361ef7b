"""Language of a text: first its family, then the language within the family.

Languages of one family share much of their spelling, so one flat classifier
confuses them.  Here linear support vector machines first tell families apart,
and others, trained on two languages of one family each, decide between those.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import documents, draw, slices, utf8

# Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "uralic": "et fi hu",
    "baltic": "lt lv",
    "turkic": "az kk tr uz",
    "semitic": "am ar he",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 4096
DOCS_PER_LANGUAGE = 400
# Bytes that are no letters count as one space; the rest of ASCII is lower-cased.
FOLD = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in
                 (b if b >= 128 else ord(chr(b).lower()) for b in range(256))], np.uint32)


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences; the length is 1."""
    b = FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    grams = ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(grams, minlength=BUCKETS)
    return np.sqrt(counts / max(1, len(grams))).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine, bias last, by dual coordinate descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    w, alpha, norm = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(axis=1)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (w @ x[i]) - 1) / norm[i], 0.0), cost)
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


def duels(languages: list[str]) -> list[tuple[str, str, str]]:
    """(level, one side, other side): all pairs of families, then of languages in each."""
    family = {x: FAMILY_OF.get(x, x) for x in languages}
    return [("family", a, b) for a, b in combinations(sorted(set(family.values())), 2)] + [
        ("language", a, b) for a, b in combinations(sorted(languages), 2) if family[a] == family[b]]


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], dict]:
    """Languages and machines from ``doc_id``, ``text`` and ``lang``.

    Takes about ``docs_per_language`` whole texts of each language, picked by
    a hash of the id: the number of its documents gives the share to take.
    Each machine is fitted in a task of its own.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r["lang"]: docs_per_language / r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(shares)
    fights = duels(languages)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([features(t).tobytes() for t in utf8(batch)], pa.binary())],
                ["lang", "x"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.frombuffer(b, np.float32) for b in rows["x"]])
        w = fit_machine(x, rows["side"].to_numpy())
        return pd.DataFrame({"duel": rows["duel"].iloc[:1], "w": [w.tobytes()]})

    sides = [(i, x, side) for i, (level, a, b) in enumerate(fights) for x in languages
             for name in (FAMILY_OF.get(x, x) if level == "family" else x,)
             for side in ([1] if name == a else [-1] if name == b else [])]
    if not sides:
        return languages, {}
    roles = docs.sparkSession.createDataFrame(sides, "duel int, lang string, side int")
    # One row per language.
    taken = F.broadcast(docs.sparkSession.createDataFrame(list(shares.items()), "lang string, share double"))
    found = (known.join(taken, "lang").where(draw(F.col("doc_id")) < F.col("share"))
             .select("lang", "text").mapInArrow(describe, "lang string, x binary")
             .join(F.broadcast(roles), "lang").groupBy("duel").applyInPandas(fit, "duel int, w binary").collect())
    return languages, {fights[r.duel]: np.frombuffer(bytes(r.w)) for r in found}


def _winner(level: str, names: list[str], margins: dict) -> tuple[str, float]:
    """Who wins most duels, then by most margin; and the weakest of those wins as a share."""
    if len(names) == 1:
        return names[0], 1.0
    own = {n: [m if n == a else -m for (lv, a, b), m in margins.items()
               if lv == level and n in (a, b) and {a, b} <= set(names)] for n in names}
    best = max(names, key=lambda n: (sum(m > 0 for m in own[n]), sum(own[n])))
    return best, float(1 / (1 + np.exp(-3 * np.clip(min(own[best]), -20, 20))))


def predict_language(docs: DataFrame, languages: list[str], machines: dict) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs`` (doc_id, text).

    ``und`` with score 0 where the text is null or has no letter, and
    everywhere if nothing was learned.  An empty table gives an empty result.
    """
    pairs, families = list(machines), {}
    for x in languages:
        families.setdefault(FAMILY_OF.get(x, x), []).append(x)
    weights = np.stack([machines[p] for p in pairs], axis=1) if pairs else np.zeros((BUCKETS + 1, 0))
    names = sorted(families)

    def name(text: bytes) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text.decode())):
            return "und", 0.0
        margins = dict(zip(pairs, features(text) @ weights[:-1] + weights[-1], strict=True))
        family, sure = _winner("family", names, margins)
        language, surer = _winner("language", families[family], margins)
        return language, min(sure, surer)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [name(text) for text in utf8(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double")


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = documents(spark, root)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = predict_language(docs, *train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
