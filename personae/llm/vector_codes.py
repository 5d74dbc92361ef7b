"""Compress vectors to a few bytes by product quantisation.

A vector is cut into parts, and each part position has a codebook of typical
parts, learned by Lloyd's algorithm: assign every part to the nearest entry,
move every entry to the mean of its parts, repeat.

Parts are kept by the owner of their entry: rows are dealt by (position,
entry, salt).  In each round an owner compares its resident parts with the
new codebook.  Parts that stay are summed where they lie; only those that
change their entry go through the next shuffle.  The parts of many vectors
travel as one row, packed as 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personae.llm.common import staged
from personae.sources.tables import read_table

SCALE = 256
# Distances are exact in doubles up to this component.
LARGEST = 1 << 22
# Scan tasks whose parts of one entry meet in one owner.
TASKS_PER_OWNER = 8
# Components of the vectors that a task takes up at a time.
AT_ONCE = 1 << 20

OWNER = ("position", "entry", "salt")
BLOCKS = "position int, entry int, salt int, members binary, n long, total array<long>, moved boolean"

Codebooks = list[np.ndarray]


def whole_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """Rows whose ``embedding`` holds finite numbers only, as integers in ``scaled``."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    if width is not None:
        rows = rows.where(F.size("embedding") == width)
    clipped = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE)))
    return rows.withColumn("scaled", F.transform("embedding", lambda x: clipped(x).cast("int")))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest ids; ties go by content."""
    usable = whole_vectors(vectors).where((F.size("scaled") > 0) & (F.size("scaled") % parts == 0))
    order = [F.col("vec_id").isNull(), "vec_id", "scaled"]
    first = usable.orderBy(*order).select(F.size("scaled")).first()
    if first is None:
        return []
    rows = usable.where(F.size("scaled") == first[0]).orderBy(*order).limit(entries).select("scaled").collect()
    return np.split(np.array([r[0] for r in rows], np.int64), parts, axis=1)


def nearest(members: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each member, ties to the lower index."""
    x, c = members.astype(np.float64), book.astype(np.float64)
    beyond = (c * c).sum(1) - 2 * (x @ c.T)
    at = beyond.argmin(1)
    return at, (beyond[np.arange(len(x)), at] + (x * x).sum(1)).astype(np.int64)


def blocks(position: int, entry: np.ndarray, salt: int, members: np.ndarray, old: int | None = None) -> Iterator[dict]:
    """One row for each entry's members, with their number and sum."""
    order = np.argsort(entry, kind="stable")
    found, starts = np.unique(entry[order], return_index=True)
    for e, own in zip(found.tolist(), np.split(members[order], starts[1:]), strict=True) if len(found) else ():
        yield {"position": position, "entry": e, "salt": salt, "members": own.astype("<i4").tobytes(),
               "n": len(own), "total": own.sum(0, dtype=np.int64).tolist(), "moved": old is not None and e != old}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("members", pa.binary()),
                        ("n", pa.int64()), ("total", pa.list_(pa.int64())), ("moved", pa.bool_())])
    return pa.RecordBatch.from_pylist(rows, schema)


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as one matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, max(AT_ONCE // width, 1)):
            some = batch.slice(at, max(AT_ONCE // width, 1))
            yield some, some.column("scaled").flatten().to_numpy().reshape(-1, width)


def dealt(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The parts of all vectors at the owners of their nearest entries."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, sum(b.shape[1] for b in books)):
            salt = batch.column("salt")[0].as_py()
            yield _batch([row for p, members in enumerate(np.split(matrix, len(books), axis=1))
                          for row in blocks(p, nearest(members, books[p])[0], salt, members)])

    salted = vectors.select("scaled", F.floor(F.spark_partition_id() / TASKS_PER_OWNER).cast("int").alias("salt"))
    return staged(salted.mapInArrow(assign, BLOCKS).repartition(*OWNER), "codes-dealt")


def migrated(residents: DataFrame, books: Codebooks) -> DataFrame:
    """The parts at the owners of their entries in the new codebooks.

    Parts that keep their entry stay in the files of their owner; the others
    are dealt to their new owners.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                book = books[row["position"]]
                members = np.frombuffer(row["members"], "<i4").reshape(-1, book.shape[1])
                yield _batch(list(blocks(row["position"], nearest(members, book)[0], row["salt"], members,
                                         row["entry"])))

    compared = staged(residents.mapInArrow(compare, BLOCKS), "codes-compared")
    return compared.where("not moved").unionAll(
        staged(compared.where("moved").repartition(*OWNER), "codes-moved"))


def means(residents: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean of its parts, rounded down; unused entries stay."""
    width = books[0].shape[1]
    sums = residents.groupBy("position", "entry").agg(
        F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)]).collect()
    moved = [b.copy() for b in books]
    for position, entry, n, *total in sums:
        moved[position][entry] = [x // n for x in total]
    return moved


def train(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """One codebook (entries x width integers) for each part position.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null or
    hold nulls or non-finite numbers are left out, as are those not as long
    as the first; the books are empty where none is left.  Fewer vectors than
    ``entries`` give as many entries.  Only entries and their sums reach the
    Spark driver: parts * entries rows, however many vectors there are.
    """
    books = first_codebooks(vectors, parts, entries)
    if not books or not rounds:
        return books
    residents = dealt(whole_vectors(vectors, sum(b.shape[1] for b in books)), books)
    books = means(residents, books)
    for _ in range(rounds - 1):
        residents = migrated(residents, books)
        books = means(residents, books)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``code`` (the entry of each part) and ``error`` (squared distance to them) of every usable vector.

    Vectors are taken and left out as in ``train``; all other columns are kept.
    """
    width = sum(b.shape[1] for b in books)
    rows = whole_vectors(vectors, width)
    kept = [c for c in vectors.columns if c not in ("scaled", "code", "error", "embedding")]
    rows = rows.select(*kept, "scaled")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, width):
            found = [nearest(part, book) for part, book in zip(np.split(matrix, len(books), axis=1), books, strict=True)]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(list(codes), pa.list_(pa.int32())),
                 pa.array(sum(e for _, e in found))], [*kept, "code", "error"])

    schema = rows.drop("scaled").withColumns({"code": F.lit(None).cast("array<int>"),
                                              "error": F.lit(None).cast("long")}).schema
    if not books:
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(code, schema)


def digest(books: Sequence[np.ndarray]) -> str:
    """SHA-256 of all entries' components as decimal text, by part, entry and place."""
    return sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with the error of each vector and label.

    Rows equal in label are summed once and joined back, null labels as one.
    """
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    books = train(vectors)
    coded = staged(encode(vectors, books), "codes")
    labels = staged(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "code-labels")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
