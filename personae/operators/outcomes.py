"""Visit outcomes and page-visit rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from personae.functions.moments import seconds_between, strict_moment

# Arrival positions per ordered chunk of a cookie's page visits.
SEQ_CHUNK = 4096


def conversion_flag(outcomes: DataFrame, event: str = "checkout",
                    result: str = "success") -> DataFrame:
    """Per non-null id, whether one row had exactly ``event`` with exactly ``result``."""
    hit = F.coalesce((F.col("event") == event) & (F.col("result") == result), F.lit(False))
    return outcomes.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.bool_or(hit).alias("converted"))


def outcome_groups(outcomes: DataFrame) -> DataFrame:
    """Sorted member ids (repeats kept) and row count of every (event, result).

    Rows are first counted per (event, result, id), partially on the map
    side, so only distinct ids with their counts reach a group's task; the
    repeats are expanded after sorting.
    """
    per_id = outcomes.groupBy("event", "result", "id").agg(F.count(F.lit(1)).alias("c"))
    member = F.when(F.col("id").isNotNull(), F.struct("id", "c"))
    groups = per_id.groupBy("event", "result").agg(
        F.sort_array(F.collect_list(member)).alias("members"), F.sum("c").alias("n"))
    ids = F.flatten(F.transform("members", lambda m: F.array_repeat(m["id"], m["c"].cast("int"))))
    return groups.select("event", "result", ids.alias("ids"), "n")


def outcome_members(outcomes: DataFrame) -> DataFrame:
    """How often each id occurs with each (event, result), one row per id.

    The long form of the outcome groups: no list holds a whole group.
    """
    return outcomes.groupBy("event", "result", "id").agg(F.count(F.lit(1)).alias("occurrences"))


def conversion_by_entry_event(entry: DataFrame, flags: DataFrame) -> DataFrame:
    """Visitors and converted visitors per entry event.

    ``entry`` holds one row per cookie with ``start_event``; ``flags`` one row
    per id.  Both sides have unique keys, so the join cannot multiply rows.
    """
    joined = entry.join(flags, entry["cookie_id"] == flags["id"], "left")
    return joined.groupBy("start_event").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum(F.coalesce(F.col("converted"), F.lit(False)).cast("bigint")).alias("converted"))


def visit_rollup(visits: DataFrame) -> DataFrame:
    """Per cookie: names, starts and ends concatenated in arrival order, and duration.

    Concatenation runs in two levels (per block of arrival positions, then
    per cookie), so a busy cookie is never sorted in one list.  Duration is
    from the earliest valid start to the latest valid end; 0 without either.
    """
    start = strict_moment(F.col("start_time"))
    end = strict_moment(F.col("end_time"))
    item = F.struct("seq", "event", "start_time", "end_time")
    blocks = visits.withColumn("block", F.floor(F.col("seq") / SEQ_CHUNK)).groupBy(
        "cookie", "block").agg(
        F.sort_array(F.collect_list(item)).alias("items"),
        F.min(start).alias("lo"), F.max(end).alias("hi"))

    def joined(field: str):
        return F.array_join(F.transform("items", lambda x: x[field]), "")

    blocks = blocks.select("cookie", "lo", "hi", F.struct(
        "block", joined("event").alias("e"), joined("start_time").alias("s"),
        joined("end_time").alias("t")).alias("part"))
    agg = blocks.groupBy("cookie").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    def concat(field: str):
        return F.array_join(F.transform("parts", lambda x: x[field]), "")

    return agg.select(
        "cookie", concat("e").alias("events"), concat("s").alias("starts"),
        concat("t").alias("ends"),
        F.coalesce(seconds_between(F.col("lo"), F.col("hi")), F.lit(0)).cast("bigint")
        .alias("duration_s"))


def page_visit_steps(visits: DataFrame) -> DataFrame:
    """Every page visit with its arrival position in ``seq``, one row each.

    The long form of the rollup's texts: no value holds a whole cookie.
    """
    return visits.select("cookie", "seq", "event", "start_time", "end_time")


def page_visit_durations(visits: DataFrame) -> DataFrame:
    """Seconds from the earliest valid start to the latest valid end of each cookie; 0 without either."""
    times = visits.groupBy("cookie").agg(F.min(strict_moment(F.col("start_time"))).alias("lo"),
                                         F.max(strict_moment(F.col("end_time"))).alias("hi"))
    return times.select("cookie", F.coalesce(seconds_between(F.col("lo"), F.col("hi")), F.lit(0))
                        .cast("bigint").alias("duration_s"))
