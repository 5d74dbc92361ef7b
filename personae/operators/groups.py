"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.operators.orders import NO_DEVICE
from personae.session import run_folder
from personae.sinks.tables import materialize


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back: lineage ends here, and joins on it can split hot keys."""
    return materialize(df, run_folder(df.sparkSession, name))


def _least_known(links: DataFrame) -> DataFrame:
    """Every node of ``links`` with the least of itself and its neighbours."""
    return _stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "group-least")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group_id`` for every node of ``links`` (a, b); the id is the group's least member.

    Two steps alternate until the links no longer change: each node hands its
    greater neighbours to the least node it knows, then its lesser ones.
    Long chains halve in every round, and a node that a third of all others
    link to is an ordinary row: minima are taken before the shuffle, and the
    joins run on stored tables, so that Spark can split the hot key.
    """
    links = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "group-links")
    seen = None
    while True:
        both = _both_ways(links)
        greater = _stored(both.join(_least_known(both), "a").where("b > a")
                          .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "group-greater")
        known = _least_known(greater)
        lesser = greater.join(known, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _stored(lesser.unionAll(known.select("a", F.col("least").alias("b"))).distinct(), "group-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen:
            return links.select(F.col("a").alias("member"), F.col("b").alias("group_id")).unionAll(
                links.select("b", "b").distinct())
        seen = state


def linked_identities(orders: DataFrame) -> DataFrame:
    """Every identity of the order table with the group it shares payment devices with.

    Each device links its identities to the least of them, never pair by
    pair.  Empty values and the text null are no identities and no devices.
    Returns ``identity``, ``group_id`` (the group's least identity),
    ``identities`` and ``devices`` (distinct ones in the group).
    """
    given = lambda c: F.when((F.col(c) != "") & (F.col(c) != NO_DEVICE), F.col(c))
    uses = _stored(orders.select(given("NO_IDCARD").alias("identity"), given("DEVICE_ID").alias("device"))
                   .where("identity is not null").distinct(), "group-uses")
    first = _stored(uses.where("device is not null").groupBy("device").agg(F.min("identity").alias("first")),
                    "group-first")
    links = uses.join(first, "device").select(F.col("identity").alias("a"), F.col("first").alias("b"))
    groups = _stored(connected_groups(links), "groups")
    members = _stored(uses.join(groups, F.col("identity") == F.col("member"), "left").select(
        "identity", "device", F.coalesce("group_id", "identity").alias("group_id")), "group-members")
    sizes = _stored(members.groupBy("group_id").agg(
        F.count_distinct("identity").alias("identities"), F.count_distinct("device").alias("devices")), "group-sizes")
    return members.select("identity", "group_id").distinct().join(sizes, "group_id").select(
        "identity", "group_id", "identities", "devices")
