"""First-visit jobs over the raw click log and the outcome tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from personae.operators import outcomes as oc
from personae.operators.common import preview
from personae.operators import visits as vs
from personae.sinks.tables import materialize
from personae.sources import clicklog
from personae.sources.tables import query_view, read_table

PREVIEW_ROWS = 20


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return clicklog.parse_click_lines(read_table(spark, root, "click_lines"))


def parse_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """Click lines split into the five string fields by position."""
    return _clicks(spark, root)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The leading parsed click lines by position, a repeatable preview."""
    return preview(_clicks(spark, root), ["seq"], PREVIEW_ROWS)


def first_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole first-visit job; the summary is also exposed as view ``first_visit_summary``."""
    return query_view(vs.first_visit_summary(_clicks(spark, root)), "first_visit_summary")


def session_entry_exit(spark: SparkSession, root: str) -> DataFrame:
    """Entry date, first and last time and event of every visitor."""
    return vs.session_entry_exit(_clicks(spark, root))


def session_order_flag(spark: SparkSession, root: str) -> DataFrame:
    """Ordered flag of every visitor, judged on the first click."""
    return vs.session_order_flag(_clicks(spark, root))


def session_order_flag_any(spark: SparkSession, root: str) -> DataFrame:
    """Ordered flag of every visitor, judged on any click."""
    return vs.session_order_flag_any(_clicks(spark, root))


def session_depth(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per visitor, repeated lines included."""
    return vs.session_depth(_clicks(spark, root))


def session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from the first to the last valid click time per visitor."""
    return vs.session_duration(_clicks(spark, root))


def session_path(spark: SparkSession, root: str) -> DataFrame:
    """The ordered click path of every visitor as one text."""
    return vs.session_path(_clicks(spark, root))


def session_steps(spark: SparkSession, root: str) -> DataFrame:
    """The click path of every visitor with one row per click."""
    return vs.session_steps(_clicks(spark, root))


def visit_overview(spark: SparkSession, root: str) -> DataFrame:
    """Entry, exit, order flag, depth and duration of every visitor, without the path."""
    return vs.visit_overview(_clicks(spark, root))


def summarise_click_log(spark: SparkSession, log: str, out: str) -> DataFrame:
    """First-visit job from text files: the visit overview of ``log`` stored as table ``out``."""
    return materialize(vs.visit_overview(clicklog.read_click_log(spark, log)), out)


def first_events(spark: SparkSession, root: str) -> DataFrame:
    """The first three events of every visitor's ordered path."""
    return vs.first_events(_clicks(spark, root), 3)


def daily_visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Visit summary per visitor and day."""
    return vs.daily_visit_summary(_clicks(spark, root))


def daily_event_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day and event."""
    return vs.daily_event_visitors(_clicks(spark, root))


def approx_daily_event_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per day and event."""
    return vs.approx_daily_event_visitors(_clicks(spark, root))


def approx_visit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of visit depth and duration."""
    return vs.approx_visit_quantiles(vs.visit_stats(_clicks(spark, root)))


def click_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every comma-separated token of the raw log."""
    return vs.click_token_counts(read_table(spark, root, "click_lines"))


def malformed_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw log lines that fail a shape or time check, with the reason."""
    return vs.malformed_click_lines(read_table(spark, root, "click_lines"))


def duplicate_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the raw log that occur more than once, with count and positions."""
    return vs.duplicate_click_lines(read_table(spark, root, "click_lines"))


def conversion_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether each visitor id ever had a successful checkout."""
    return oc.conversion_flag(read_table(spark, root, "visit_outcomes"))


def outcome_groups(spark: SparkSession, root: str) -> DataFrame:
    """Members and size of every (event, result) pair of the outcomes."""
    return oc.outcome_groups(read_table(spark, root, "visit_outcomes"))


def outcome_members(spark: SparkSession, root: str) -> DataFrame:
    """How often each id occurs with each (event, result) pair of the outcomes."""
    return oc.outcome_members(read_table(spark, root, "visit_outcomes"))


def conversion_by_entry_event(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and converted visitors per entry event."""
    entry = vs.visit_stats(_clicks(spark, root)).select("cookie_id", "start_event")
    return oc.conversion_by_entry_event(
        entry, oc.conversion_flag(read_table(spark, root, "visit_outcomes")))


def visit_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per cookie, page visits concatenated in arrival order, with duration."""
    return oc.visit_rollup(read_table(spark, root, "page_visits"))


def page_visit_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every page visit of every cookie, one row each."""
    return oc.page_visit_steps(read_table(spark, root, "page_visits"))


def page_visit_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration of each cookie's page visits."""
    return oc.page_visit_durations(read_table(spark, root, "page_visits"))


# Portable SQL of the same results.

CLICKS_SQL = """
SELECT line_id AS seq, p[1] AS cookie, p[2] AS event, p[3] AS ispaid, p[4] AS data_date,
       p[5] AS time
FROM (SELECT line_id, string_split(line, ',') AS p FROM click_lines) s
"""

MOMENT_SQL = """CASE WHEN regexp_full_match({t},
  '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END"""

CLICK_MOMENT = MOMENT_SQL.format(t="(data_date || ' ' || time)")

ORDERED_CLICKS_SQL = f"""
SELECT *, {CLICK_MOMENT} AS m,
  row_number() OVER (PARTITION BY cookie
    ORDER BY data_date ASC NULLS FIRST, time ASC NULLS FIRST, seq ASC) AS rn_first,
  row_number() OVER (PARTITION BY cookie
    ORDER BY data_date DESC NULLS LAST, time DESC NULLS LAST, seq DESC) AS rn_last
FROM ({CLICKS_SQL}) c WHERE cookie <> ''
"""

VISITS_SQL = f"""
WITH o AS ({ORDERED_CLICKS_SQL})
SELECT cookie AS cookie_id,
  string_agg('(' || coalesce(event, 'null') || ',' || coalesce(ispaid, 'null') || ','
             || coalesce(data_date, 'null') || ',' || coalesce(time, 'null') || ')', ''
             ORDER BY rn_first) AS path,
  max(CASE WHEN rn_first = 1 THEN data_date END) AS entry_date,
  max(CASE WHEN rn_first = 1 THEN time END) AS start_time,
  max(CASE WHEN rn_last = 1 THEN time END) AS end_time,
  max(CASE WHEN rn_first = 1 THEN event END) AS start_event,
  max(CASE WHEN rn_last = 1 THEN event END) AS end_event,
  max(CASE WHEN rn_first = 1 THEN
        CASE WHEN ispaid IS NULL OR ispaid = 'NULL' THEN 0 ELSE 1 END END) AS ordered,
  max(CASE WHEN ispaid IS NOT NULL AND ispaid <> 'NULL' THEN 1 ELSE 0 END) AS ordered_any,
  count(*) AS visit_num,
  CAST(coalesce(epoch(max(m)) - epoch(min(m)), 0) AS BIGINT) AS duration_s,
  list(event ORDER BY rn_first) AS events
FROM o GROUP BY cookie
"""

PARSE_CLICK_LINES_SQL = CLICKS_SQL

PREVIEW_ROWS_SQL = f"SELECT * FROM ({CLICKS_SQL}) c ORDER BY seq LIMIT 20"

FIRST_VISIT_SUMMARY_SQL = f"""
SELECT cookie_id, path, entry_date, start_time, end_time, start_event, end_event, ordered,
       visit_num, duration_s FROM ({VISITS_SQL}) v
"""

SESSION_ENTRY_EXIT_SQL = f"""
SELECT cookie_id, entry_date, start_time, end_time, start_event, end_event FROM ({VISITS_SQL}) v
"""

SESSION_ORDER_FLAG_SQL = f"SELECT cookie_id, ordered FROM ({VISITS_SQL}) v"

SESSION_ORDER_FLAG_ANY_SQL = f"SELECT cookie_id, ordered_any FROM ({VISITS_SQL}) v"

SESSION_DEPTH_SQL = f"SELECT cookie_id, visit_num FROM ({VISITS_SQL}) v"

SESSION_DURATION_SQL = f"SELECT cookie_id, duration_s FROM ({VISITS_SQL}) v"

SESSION_PATH_SQL = f"SELECT cookie_id, path FROM ({VISITS_SQL}) v"

SESSION_STEPS_SQL = f"""
SELECT cookie AS cookie_id, data_date, time, seq,
  '(' || coalesce(event, 'null') || ',' || coalesce(ispaid, 'null') || ','
  || coalesce(data_date, 'null') || ',' || coalesce(time, 'null') || ')' AS piece
FROM ({CLICKS_SQL}) c WHERE cookie <> ''
"""

VISIT_OVERVIEW_SQL = f"""
SELECT cookie_id, entry_date, start_time, end_time, start_event, end_event, ordered,
       visit_num, duration_s FROM ({VISITS_SQL}) v
"""

FIRST_EVENTS_SQL = f"""
SELECT cookie_id, events[1] AS event_1, events[2] AS event_2, events[3] AS event_3
FROM ({VISITS_SQL}) v
"""

DAILY_VISIT_SUMMARY_SQL = f"""
WITH o AS (
  SELECT *, {CLICK_MOMENT} AS m,
    row_number() OVER (PARTITION BY cookie, data_date
      ORDER BY time ASC NULLS FIRST, seq ASC) AS rn_first,
    row_number() OVER (PARTITION BY cookie, data_date
      ORDER BY time DESC NULLS LAST, seq DESC) AS rn_last
  FROM ({CLICKS_SQL}) c WHERE cookie <> '')
SELECT cookie AS cookie_id, data_date,
  max(CASE WHEN rn_first = 1 THEN time END) AS start_time,
  max(CASE WHEN rn_last = 1 THEN time END) AS end_time,
  max(CASE WHEN rn_first = 1 THEN event END) AS start_event,
  max(CASE WHEN rn_last = 1 THEN event END) AS end_event,
  max(CASE WHEN rn_first = 1 THEN
        CASE WHEN ispaid IS NULL OR ispaid = 'NULL' THEN 0 ELSE 1 END END) AS ordered,
  count(*) AS visit_num,
  CAST(coalesce(epoch(max(m)) - epoch(min(m)), 0) AS BIGINT) AS duration_s
FROM o GROUP BY cookie, data_date
"""

DAILY_EVENT_VISITORS_SQL = f"""
SELECT data_date, event, count(DISTINCT cookie) AS visitors
FROM ({CLICKS_SQL}) c WHERE cookie <> '' GROUP BY data_date, event
"""

CLICK_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS cnt FROM (
  SELECT unnest(string_split(t, ',')) AS token
  FROM (SELECT regexp_replace(line, ',+$', '') AS t FROM click_lines) s WHERE t <> '') u
GROUP BY token
"""

MALFORMED_CLICK_LINES_SQL = f"""
SELECT line_id, line, reason FROM (
  SELECT line_id, line,
    CASE WHEN regexp_full_match(line, ',*') THEN 'empty'
         WHEN len(p) < 5 THEN 'short'
         WHEN len(p) > 5 THEN 'long'
         WHEN ({MOMENT_SQL.format(t="(p[4] || ' ' || p[5])")}) IS NULL THEN 'bad_time'
    END AS reason
  FROM (SELECT line_id, line, string_split(line, ',') AS p FROM click_lines) s) r
WHERE reason IS NOT NULL
"""

DUPLICATE_CLICK_LINES_SQL = """
SELECT line, count(*) AS n, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM click_lines GROUP BY line HAVING count(*) > 1
"""

CONVERSION_FLAG_SQL = """
SELECT id, coalesce(bool_or(coalesce(event = 'checkout' AND result = 'success', false)), false)
       AS converted
FROM visit_outcomes WHERE id IS NOT NULL GROUP BY id
"""

OUTCOME_GROUPS_SQL = """
SELECT event, result, coalesce(list(id ORDER BY id) FILTER (WHERE id IS NOT NULL), [])
       AS ids, count(*) AS n
FROM visit_outcomes GROUP BY event, result
"""

OUTCOME_MEMBERS_SQL = """
SELECT event, result, id, count(*) AS occurrences FROM visit_outcomes GROUP BY event, result, id
"""

CONVERSION_BY_ENTRY_EVENT_SQL = f"""
SELECT v.start_event, count(*) AS visitors,
       CAST(sum(CASE WHEN f.converted THEN 1 ELSE 0 END) AS BIGINT) AS converted
FROM ({VISITS_SQL}) v LEFT JOIN ({CONVERSION_FLAG_SQL}) f ON v.cookie_id = f.id
GROUP BY v.start_event
"""

PAGE_VISIT_STEPS_SQL = "SELECT cookie, seq, event, start_time, end_time FROM page_visits"

PAGE_VISIT_DURATIONS_SQL = f"""
SELECT cookie,
  CAST(coalesce(epoch(max({MOMENT_SQL.format(t="end_time")}))
                - epoch(min({MOMENT_SQL.format(t="start_time")})), 0) AS BIGINT) AS duration_s
FROM page_visits GROUP BY cookie
"""

VISIT_ROLLUP_SQL = f"""
SELECT cookie,
  coalesce(string_agg(event, '' ORDER BY seq), '') AS events,
  coalesce(string_agg(start_time, '' ORDER BY seq), '') AS starts,
  coalesce(string_agg(end_time, '' ORDER BY seq), '') AS ends,
  CAST(coalesce(epoch(max({MOMENT_SQL.format(t="end_time")}))
                - epoch(min({MOMENT_SQL.format(t="start_time")})), 0) AS BIGINT) AS duration_s
FROM page_visits GROUP BY cookie
"""
