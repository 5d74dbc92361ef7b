"""How far browsing sessions get through a chain of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personae.functions.moments import strict_moment_of
from personae.operators.visits import with_cookie

STEPS = ("view", "cart", "pay")
GAP_SECONDS = 1800


def _advance(reached: Column, events: Column, steps: int) -> Column:
    """Steps reached after one second of clicks: at most one more than before."""
    return F.when((reached < steps) & (F.getbit(events, F.least(reached, F.lit(steps - 1))) == 1),
                  reached + 1).otherwise(reached)


def funnel_sessions(clicks: DataFrame, steps: Sequence[str] = STEPS, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per session: ``cookie``, its first ``day`` and the number of steps ``reached``.

    A session ends where the cookie's next click is more than ``gap`` seconds
    later.  It reaches a step if it holds the events of all steps up to it
    in order, each at a later second than the one before.

    Clicks are first combined per second, then per stretch of ``gap``
    seconds, which no session boundary can cut.  A stretch keeps only where
    it leads from each number of steps reached before it.  So a crawler costs
    one row per stretch, however many clicks it makes.
    """
    n = len(steps)
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                              strict_moment_of(F.col("data_date"), F.col("time")))
    bits = F.coalesce(sum((F.when(F.col("event") == s, 1 << i).otherwise(0) for i, s in enumerate(steps)), F.lit(0)),
                      F.lit(0))
    seconds = (with_cookie(clicks).select("cookie", second.alias("second"), bits.cast("int").alias("events"))
               .where("second is not null").groupBy("cookie", "second").agg(F.bit_or("events").alias("events")))
    stretches = (seconds.groupBy("cookie", F.floor(F.col("second") / gap).alias("stretch"))
                 .agg(F.min("second").alias("start"), F.max("second").alias("end"),
                      F.array_sort(F.collect_list(F.when(F.col("events") > 0, F.struct("second", "events")))).alias("at"))
                 .withColumn("leads", F.array(*[F.aggregate("at", F.lit(i), lambda r, x: _advance(r, x["events"], n))
                                                for i in range(n + 1)])))
    in_order = Window.partitionBy("cookie").orderBy("stretch")
    starts = F.coalesce((F.col("start") - F.lag("end").over(in_order) > gap).cast("int"), F.lit(1))
    sessions = (stretches.select("cookie", "stretch", "start", "leads", starts.alias("new"))
                .withColumn("session", F.sum("new").over(in_order))
                .groupBy("cookie", "session").agg(
                    F.min("start").alias("start"), F.array_sort(F.collect_list(F.struct("stretch", "leads"))).alias("all")))
    return sessions.select(
        "cookie", F.date_from_unix_date(F.floor(F.col("start") / 86400).cast("int")).alias("day"),
        F.aggregate("all", F.lit(0), lambda r, x: F.get(x["leads"], r)).alias("reached"))


def purchase_funnel(clicks: DataFrame, steps: Sequence[str] = STEPS, gap: int = GAP_SECONDS) -> DataFrame:
    """Per day and step, the sessions that start on that day and reach it, and their visitors."""
    reaches = lambda i: F.count_if(F.col("reached") >= i)
    per_visitor = funnel_sessions(clicks, steps, gap).groupBy("day", "cookie").agg(
        *[reaches(i).alias(f"s{i}") for i in range(1, len(steps) + 1)])
    per_day = per_visitor.groupBy("day").agg(*[F.struct(
        F.lit(i).alias("step"), F.lit(name).alias("event"), F.sum(f"s{i}").alias("sessions"),
        F.count_if(F.col(f"s{i}") > 0).alias("visitors")).alias(f"step{i}") for i, name in enumerate(steps, 1)])
    return per_day.select("day", F.inline(F.array(*[f"step{i}" for i in range(1, len(steps) + 1)])))
