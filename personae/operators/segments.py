"""Customer segments by how recently, how often and for how much they ordered."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from personae.operators.spend import AMOUNT_TYPE
from personae.session import run_folder
from personae.sinks.tables import materialize

SEGMENTS = 5
FEATURES = ("f0", "f1", "f2")
# Distinct points on which the starting centres are sought, and attempts at it.
SAMPLE, STARTS = 20_000, 20
MOST_ROUNDS = 100


def customer_values(orders: DataFrame) -> DataFrame:
    """``recency_days``, ``orders`` and ``spend`` of every identity, and the scaled features ``f0`` to ``f2``.

    ``orders`` has one row per order: ``identity``, ``day`` and ``amount``.
    Each feature has mean 0 and standard deviation 1; a constant one is 0.
    """
    per_identity = materialize(orders.groupBy("identity").agg(
        F.max("day").alias("last"), F.count("*").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("spend")),
        run_folder(orders.sparkSession, "customer-orders"))
    last = per_identity.agg(F.max("last")).first()[0]
    rows = per_identity.withColumn("recency_days", F.date_diff(F.lit(last), "last"))
    raw = (F.col("recency_days").cast("double"), F.log1p("orders"),
           F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))))
    spread = rows.agg(*[x for r in raw for x in (F.min(r), F.max(r), F.avg(r), F.stddev_pop(r))]).first()
    scaled = {}
    for i, name in enumerate(FEATURES):
        low, high, mean, deviation = spread[4 * i:4 * i + 4]
        scaled[name] = (raw[i] - mean) / deviation if low != high else F.lit(0.0)
    return rows.withColumns(scaled).drop("last")


def _moved(points: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray | None, float]:
    """The mean of the points nearest to each centre (None if one has none) and the squared error."""
    far = ((points[:, None] - centres) ** 2).sum(2)
    own = far.argmin(1)
    total = np.bincount(own, weights, len(centres))
    error = float((far.min(1) * weights).sum())
    if not total.all():
        return None, error
    return np.stack([np.bincount(own, weights * x, len(centres)) for x in points.T], 1) / total[:, None], error


def starting_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The best of several runs of k-means, each started from points far apart."""
    rng, found = np.random.default_rng(0), []
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(2).min(1) * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(MOST_ROUNDS):
            moved, error = _moved(points, weights, centres)
            if moved is None or np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        found.append((error, centres.tolist()))
    return np.array(min(found)[1])


def _nearest(centres: Sequence[Sequence[float]]) -> Column:
    """Index of the centre nearest to a row's features."""
    far = [sum(((F.col(f) - float(x)) ** 2 for f, x in zip(FEATURES, c, strict=True)), F.lit(0.0)) for c in centres]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(far)]))["i"]


def customer_value_segments(orders: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Every identity in one of ``k`` segments of similar customers, numbered by falling mean spend.

    K-means over the scaled features: a bounded sample of distinct points
    gives the starting centres, which then move over all customers until they
    rest.  Only centres and sums reach the Spark driver.  With no more than
    ``k`` distinct points each is a segment.  An empty table gives no rows.
    """
    values = customer_values(orders)
    points = values.groupBy(*FEATURES).agg(F.count("*").cast("double").alias("weight"))
    points = materialize(points, run_folder(orders.sparkSession, "customer-points"))
    sample = np.array([tuple(r) for r in points.orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(SAMPLE).collect()])
    if not len(sample):
        return values.select("identity", "recency_days", "orders", "spend", F.lit(1).alias("segment"))
    centres = sample[:, :-1]
    if len(sample) > k:
        centres = starting_centres(centres, sample[:, -1], k)
        for _ in range(MOST_ROUNDS):
            sums = points.groupBy(_nearest(centres.tolist()).alias("i")).agg(
                F.sum("weight"), *[F.sum(F.col(f) * F.col("weight")) for f in FEATURES]).orderBy("i").collect()
            moved = np.array([[x / r[1] for x in r[2:]] for r in sums])
            if len(moved) < k or np.abs(moved - centres).max() < 1e-6:
                break
            centres = moved
    placed = values.withColumn("_centre", _nearest(centres.tolist()))
    means = placed.groupBy("_centre").agg(F.avg(F.col("spend").cast("double")).alias("mean")).collect()
    number = {r._centre: i for i, r in enumerate(sorted(means, key=lambda r: (-r.mean, r._centre)), 1)}
    numbers = F.array(*[F.lit(number[i]) for i in range(len(number))])
    return placed.select("identity", "recency_days", "orders", "spend", F.get(numbers, F.col("_centre")).alias("segment"))
