"""Visit summaries from parsed click lines.

All lines of a cookie form one visit (or one per day for the daily
summary).  A cookie's clicks are ordered by date text, time text and line
position, missing fields first.  Entry and exit use ``min``/``max`` over
structs that lead with that order, which Spark aggregates partially on the
map side, so a crawler cookie holding a tenth of the log costs no more than
any other key.

The ordered click path is the one result that must see every click of a
cookie in order.  It is built in two levels: first per cookie, date and
second of the time text (a prefix of the sort key, so chunks are already in
order relative to each other), then the sorted chunks of a cookie are
joined.  No task ever sorts a whole hot cookie; only the final path text of
such a cookie is large, because the result itself is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from personae.functions.moments import seconds_between, strict_moment_of

# Length of the time-text prefix that splits a cookie's clicks into ordered
# chunks: the whole HH:mm:ss, so a chunk holds the clicks of one second and
# even a crawler cookie's chunks stay small.
CHUNK_PREFIX = 8


def with_cookie(clicks: DataFrame) -> DataFrame:
    """Lines with a non-empty cookie; the others form no visit."""
    return clicks.where(F.col("cookie").isNotNull() & (F.col("cookie") != ""))


def _first() -> Column:
    return F.min(F.struct("data_date", "time", "seq", "event", "ispaid")).alias("first")


def _last() -> Column:
    return F.max(F.struct("data_date", "time", "seq", "event")).alias("last")


def _moment() -> Column:
    return strict_moment_of(F.col("data_date"), F.col("time"))


def _ordered_flag(first: Column) -> Column:
    """0 when the first click's ispaid is missing or exactly NULL, else 1."""
    return F.when(first["ispaid"].isNull() | (first["ispaid"] == "NULL"), 0).otherwise(1)


def _duration(lo: Column, hi: Column) -> Column:
    return F.coalesce(seconds_between(lo, hi), F.lit(0)).cast("bigint")


def _mark() -> Column:
    return F.when(F.col("ispaid").isNotNull() & (F.col("ispaid") != "NULL"), 1).otherwise(0)


def session_entry_exit(clicks: DataFrame) -> DataFrame:
    """Entry date, first and last time, first and last event per cookie."""
    agg = with_cookie(clicks).groupBy("cookie").agg(_first(), _last())
    return agg.select(
        F.col("cookie").alias("cookie_id"),
        F.col("first.data_date").alias("entry_date"),
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        F.col("first.event").alias("start_event"),
        F.col("last.event").alias("end_event"))


def session_order_flag(clicks: DataFrame) -> DataFrame:
    """Ordered flag looking only at the first click."""
    agg = with_cookie(clicks).groupBy("cookie").agg(_first())
    return agg.select(F.col("cookie").alias("cookie_id"),
                      _ordered_flag(F.col("first")).alias("ordered"))


def session_order_flag_any(clicks: DataFrame) -> DataFrame:
    """1 when any click carries an order mark (present and not exactly NULL)."""
    return with_cookie(clicks).groupBy("cookie").agg(F.max(_mark()).alias("ordered")).select(
        F.col("cookie").alias("cookie_id"), "ordered")


def session_depth(clicks: DataFrame) -> DataFrame:
    """Clicks per cookie, repeated lines included."""
    return with_cookie(clicks).groupBy("cookie").agg(F.count(F.lit(1)).alias("visit_num")).select(
        F.col("cookie").alias("cookie_id"), "visit_num")


def session_duration(clicks: DataFrame) -> DataFrame:
    """Seconds from the earliest to the latest strictly valid moment, across midnight."""
    agg = with_cookie(clicks).groupBy("cookie").agg(
        F.min(_moment()).alias("lo"), F.max(_moment()).alias("hi"))
    return agg.select(F.col("cookie").alias("cookie_id"),
                      _duration(F.col("lo"), F.col("hi")).alias("duration_s"))


def click_piece(clicks: DataFrame) -> Column:
    """``(event,ispaid,data_date,time)`` with a missing field printed as null."""
    fields = [F.coalesce(F.col(c), F.lit("null")) for c in ("event", "ispaid", "data_date", "time")]
    return F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")"))


def _chunks(clicks: DataFrame, extra: list[Column]) -> DataFrame:
    """Level one: per cookie, date and time prefix, the ordered path chunk.

    Row-level values (chunk key, path piece, parsed moment) are computed in
    a projection first, which runs in generated code; the aggregation then
    only moves ready values.
    """
    keyed = with_cookie(clicks).select(
        "cookie", "data_date", "time", "seq", "event", "ispaid",
        F.substring("time", 1, CHUNK_PREFIX).alias("tkey"),
        F.struct("time", "seq", click_piece(clicks).alias("piece")).alias("piece"),
        _moment().alias("m"))
    return keyed.groupBy("cookie", "data_date", "tkey").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("piece")), lambda x: x["piece"]), "")
        .alias("chunk"), *extra)


def _join_chunks() -> Column:
    chunk = F.struct("data_date", "tkey", "chunk")
    return F.array_join(F.transform(F.sort_array(F.collect_list(chunk)), lambda x: x["chunk"]),
                        "").alias("path")


def session_path(clicks: DataFrame) -> DataFrame:
    """The full ordered click path of each cookie as one text."""
    return _chunks(clicks, []).groupBy("cookie").agg(_join_chunks()).select(
        F.col("cookie").alias("cookie_id"), "path")


def session_steps(clicks: DataFrame) -> DataFrame:
    """The click path of each cookie with one row per click.

    Sorted by ``data_date``, ``time`` and ``seq``, nulls first, the pieces of
    a cookie are its path.  No value grows with the log and nothing is
    shuffled, so a crawler's path costs no more than its lines.
    """
    return with_cookie(clicks).select(F.col("cookie").alias("cookie_id"), "data_date", "time", "seq",
                                      click_piece(clicks).alias("piece"))


def first_events(clicks: DataFrame, n: int = 3) -> DataFrame:
    """The event fields of the first ``n`` clicks of each cookie (NULL past the end).

    The limit on the row number lets Spark drop all but ``n`` clicks of a
    cookie before the shuffle.
    """
    order = Window.partitionBy("cookie").orderBy("data_date", "time", "seq")
    heads = with_cookie(clicks).withColumn("at", F.row_number().over(order)).where(F.col("at") <= n)
    return heads.groupBy(F.col("cookie").alias("cookie_id")).agg(
        *[F.max(F.when(F.col("at") == i, F.col("event"))).alias(f"event_{i}") for i in range(1, n + 1)])


def first_visit_summary(clicks: DataFrame) -> DataFrame:
    """One row per cookie: path, entry and exit, order flag, depth and duration.

    Both levels carry the algebraic parts (count, first, last, earliest and
    latest moment), so the summary needs the same two shuffles as the path.
    """
    chunks = _chunks(clicks, [
        F.count(F.lit(1)).alias("n"), _first(), _last(),
        F.min("m").alias("lo"), F.max("m").alias("hi")])
    agg = chunks.groupBy("cookie").agg(
        _join_chunks(), F.sum("n").alias("n"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return agg.select(
        F.col("cookie").alias("cookie_id"), "path",
        F.col("first.data_date").alias("entry_date"),
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        F.col("first.event").alias("start_event"),
        F.col("last.event").alias("end_event"),
        _ordered_flag(F.col("first")).alias("ordered"),
        F.col("n").alias("visit_num"),
        _duration(F.col("lo"), F.col("hi")).alias("duration_s"))


def visit_overview(clicks: DataFrame) -> DataFrame:
    """The first-visit summary without the path: one bounded row per cookie."""
    agg = with_cookie(clicks).groupBy("cookie").agg(
        _first(), _last(), F.count(F.lit(1)).alias("visit_num"),
        F.min(_moment()).alias("lo"), F.max(_moment()).alias("hi"))
    return agg.select(
        F.col("cookie").alias("cookie_id"),
        F.col("first.data_date").alias("entry_date"),
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        F.col("first.event").alias("start_event"),
        F.col("last.event").alias("end_event"),
        _ordered_flag(F.col("first")).alias("ordered"),
        "visit_num",
        _duration(F.col("lo"), F.col("hi")).alias("duration_s"))


def visit_stats(clicks: DataFrame) -> DataFrame:
    """Depth, duration and entry event per cookie, without the path."""
    agg = with_cookie(clicks).groupBy("cookie").agg(
        F.count(F.lit(1)).alias("visit_num"), _first(),
        F.min(_moment()).alias("lo"), F.max(_moment()).alias("hi"))
    return agg.select(F.col("cookie").alias("cookie_id"),
                      F.col("first.event").alias("start_event"), "visit_num",
                      _duration(F.col("lo"), F.col("hi")).alias("duration_s"))


def daily_visit_summary(clicks: DataFrame) -> DataFrame:
    """Visit summary per cookie and day; the day is part of the grouping key."""
    agg = with_cookie(clicks).groupBy("cookie", "data_date").agg(
        _first(), _last(), F.count(F.lit(1)).alias("visit_num"),
        F.min(_moment()).alias("lo"), F.max(_moment()).alias("hi"))
    return agg.select(
        F.col("cookie").alias("cookie_id"), "data_date",
        F.col("first.time").alias("start_time"),
        F.col("last.time").alias("end_time"),
        F.col("first.event").alias("start_event"),
        F.col("last.event").alias("end_event"),
        _ordered_flag(F.col("first")).alias("ordered"),
        "visit_num",
        _duration(F.col("lo"), F.col("hi")).alias("duration_s"))


def daily_event_visitors(clicks: DataFrame) -> DataFrame:
    """Exact distinct cookies per (date, event)."""
    return with_cookie(clicks).groupBy("data_date", "event").agg(
        F.count_distinct("cookie").alias("visitors"))


def approx_daily_event_visitors(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per (date, event).

    With ``rsd`` 0.01 the 10% tolerance is ten standard errors.
    """
    return with_cookie(clicks).groupBy("data_date", "event").agg(
        F.approx_count_distinct("cookie", rsd).alias("visitors"))


def approx_visit_quantiles(stats: DataFrame, quantiles=(0.5, 0.9, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of visit depth and duration over all visitors.

    ``percentile_approx`` merges bounded digests, so the global aggregate
    stays small whatever the number of visitors; rank error is 1/accuracy.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = stats.agg(
        F.percentile_approx("visit_num", qs, accuracy).alias("v"),
        F.percentile_approx("duration_s", qs, accuracy).alias("d"))
    rows = agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v"), F.col("d"))).alias("r"))
    return rows.select(F.col("r.q").alias("quantile"),
                       F.col("r.v").cast("bigint").alias("visit_num"),
                       F.col("r.d").cast("bigint").alias("duration_s"))


def click_token_counts(click_lines: DataFrame) -> DataFrame:
    """Occurrences of every comma-separated token of the raw log.

    Trailing commas are stripped and lines left empty are skipped; inner
    empty fields are tokens.  Counting is partial on the map side.
    """
    trimmed = click_lines.select(F.rtrim("line", F.lit(",")).alias("t")).where(
        F.col("t") != "")
    tokens = trimmed.select(F.explode(F.split("t", ",", -1)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))


def malformed_click_lines(click_lines: DataFrame) -> DataFrame:
    """Lines whose shape or time cannot be trusted, with the first failing check."""
    parts = F.split("line", ",", -1)
    moment = strict_moment_of(F.get(parts, 3), F.get(parts, 4))
    reason = (F.when(F.rtrim("line", F.lit(",")) == "", "empty")
              .when(F.size(parts) < 5, "short")
              .when(F.size(parts) > 5, "long")
              .when(moment.isNull(), "bad_time"))
    return click_lines.select("line_id", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def duplicate_click_lines(click_lines: DataFrame) -> DataFrame:
    """Text lines that occur more than once in the log, with their count and
    the first and last position; counting is partial on the map side."""
    counts = click_lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"))
    return counts.where(F.col("n") > 1)
