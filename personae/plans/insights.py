"""Jobs that answer questions about customers: who belongs together, who buys, what sets them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from personae.operators import audience, funnel, groups, outcomes, related, segments, trends, visitors
from personae.operators.messages import merchant_allowlist
from personae.operators.spend import priced_orders
from personae.plans.first_visit import CONVERSION_FLAG_SQL
from personae.plans.identity_labels import ORDER_STATE_MERGE_SQL, order_state_merge
from personae.session import run_folder
from personae.sinks.tables import materialize
from personae.sources.clicklog import parse_click_lines
from personae.sources.tables import read_table


def linked_identities(spark: SparkSession, root: str) -> DataFrame:
    """Identities grouped by the payment devices they share, to find one person or ring behind several."""
    return groups.linked_identities(order_state_merge(spark, root))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and visitors per day that get from viewing to the cart and on to payment."""
    return funnel.purchase_funnel(parse_click_lines(read_table(spark, root, "click_lines")))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags that most often describe the same users as each tag."""
    return related.related_tags(read_table(spark, root, "tag_behavior"))


def audience_tag_index(spark: SparkSession, root: str) -> DataFrame:
    """Profile tags over- or under-represented among visitors who checked out."""
    converted = outcomes.conversion_flag(read_table(spark, root, "visit_outcomes")).where("converted")
    return audience.audience_tag_index(read_table(spark, root, "profile_tags"), converted)


def customer_value_segments(spark: SparkSession, root: str) -> DataFrame:
    """Paying identities in five segments by recency, frequency and amount of their orders."""
    allowed = merchant_allowlist(read_table(spark, root, "merchant_cells"))
    return segments.customer_value_segments(priced_orders(read_table(spark, root, "auth_messages"), allowed))


def visitor_profile(spark: SparkSession, root: str) -> DataFrame:
    """One full profile per visitor, stored as a table for serving; each run writes a folder of its own."""
    profiles = visitors.visitor_profiles(
        parse_click_lines(read_table(spark, root, "click_lines")),
        *(read_table(spark, root, name) for name in ("page_visits", "visit_outcomes", "profile_tags", "tag_pairs")))
    return materialize(profiles, run_folder(spark, "visitor-profiles"))


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users are active again in each month after their first."""
    return trends.monthly_retention(read_table(spark, root, "tag_behavior"))


def tag_coverage_changes(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every profile tag per day against the day before, to catch tags that broke."""
    return trends.tag_coverage_changes(read_table(spark, root, "profile_tags"))


# Portable SQL of the same results.

LINKED_IDENTITIES_SQL = f"""
WITH RECURSIVE o AS MATERIALIZED (
  SELECT DISTINCT NO_IDCARD AS i, CASE WHEN DEVICE_ID NOT IN ('', 'null') THEN DEVICE_ID END AS d
  FROM ({ORDER_STATE_MERGE_SQL}) s WHERE NO_IDCARD NOT IN ('', 'null')),
reach AS (SELECT DISTINCT i, i AS j FROM o
          UNION SELECT r.i, b.i FROM reach r JOIN o a ON a.i = r.j JOIN o b ON a.d = b.d),
g AS (SELECT i, min(j) AS group_id FROM reach GROUP BY i)
SELECT g.i AS identity, g.group_id, n.identities, n.devices FROM g JOIN (
  SELECT group_id, count(DISTINCT i) AS identities, count(DISTINCT d) AS devices
  FROM g JOIN o USING (i) GROUP BY group_id) n USING (group_id)
"""

PURCHASE_FUNNEL_SQL = r"""
WITH c AS (SELECT DISTINCT p[1] AS cookie, p[2] AS event, CASE
    WHEN regexp_full_match(p[4] || ' ' || p[5],
      '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN epoch(TRY_CAST(p[4] || ' ' || p[5] AS TIMESTAMP)) END AS t
  FROM (SELECT string_split(line, ',') AS p FROM click_lines) l WHERE p[1] <> ''),
n AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY cookie ORDER BY t) > 1800, true) AS new FROM c WHERE t IS NOT NULL),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY cookie ORDER BY t) AS session FROM n),
v AS (SELECT cookie, session, min(t) AS start, min(t) FILTER (WHERE event = 'view') AS v FROM s GROUP BY ALL),
k AS (SELECT v.*, min(t) FILTER (WHERE event = 'cart' AND t > v) AS k FROM v JOIN s USING (cookie, session) GROUP BY ALL),
p AS (SELECT k.*, min(t) FILTER (WHERE event = 'pay' AND t > k) AS p FROM k JOIN s USING (cookie, session) GROUP BY ALL),
r AS (SELECT cookie, CAST(to_timestamp(start) AS DATE) AS day, unnest([1, 2, 3]) AS step,
      unnest(['view', 'cart', 'pay']) AS event, unnest([v, k, p]) AS reached FROM p)
SELECT day, step, event, count(reached) AS sessions, count(DISTINCT cookie) FILTER (WHERE reached IS NOT NULL) AS visitors
FROM r GROUP BY day, step, event
"""

RELATED_TAGS_SQL = """
WITH u AS MATERIALIZED (SELECT DISTINCT user_id, org_id FROM tag_behavior WHERE user_id IS NOT NULL AND org_id IS NOT NULL),
n AS (SELECT org_id, count(*) AS n FROM u GROUP BY 1),
p AS (SELECT a.org_id, b.org_id AS related_id, count(*) AS users_both
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.org_id <> b.org_id GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY similarity DESC, related_id) AS rank FROM (
    SELECT p.org_id, related_id, users_both, users_both / (a.n + b.n - users_both) AS similarity
    FROM p JOIN n a ON a.org_id = p.org_id JOIN n b ON b.org_id = related_id) x) y
WHERE rank <= 10
"""

AUDIENCE_TAG_INDEX_SQL = """
WITH m AS (SELECT DISTINCT id FROM visit_outcomes WHERE event = 'checkout' AND result = 'success'),
v AS (SELECT DISTINCT cookieid, cookieid IN (SELECT id FROM m WHERE id IS NOT NULL) AS member
      FROM profile_tags WHERE cookieid IS NOT NULL),
t AS (SELECT DISTINCT cookieid, unnest(map_keys(tagsmap)) AS tag FROM profile_tags WHERE cookieid IS NOT NULL),
c AS (SELECT tag, count(*) AS carriers, count(*) FILTER (WHERE member) AS audience_carriers
      FROM t JOIN v USING (cookieid) GROUP BY tag)
SELECT tag, carriers, audience_carriers,
  100.0 * (audience_carriers / nullif((SELECT count(*) FROM v WHERE member), 0))
    / (carriers / (SELECT count(*) FROM v)) AS tag_index FROM c
"""

VISITOR_PROFILE_SQL = rf"""
WITH k AS (SELECT p[1] AS id, p[4] || ' ' || p[5] AS t FROM (SELECT string_split(line, ',') AS p FROM click_lines) l),
c AS (SELECT id, count(*) AS clicks, max(CASE WHEN regexp_full_match(t,
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(t AS TIMESTAMP) END)
    AS last_click FROM k GROUP BY id),
v AS (SELECT cookie AS id, count(*) AS visits FROM page_visits GROUP BY cookie),
f AS ({CONVERSION_FLAG_SQL}),
s AS (SELECT cookieid AS id, unnest(map_entries(tagsmap)) AS e FROM profile_tags
      JOIN (SELECT cookieid, max(data_date) AS data_date FROM profile_tags GROUP BY cookieid) d USING (cookieid, data_date)),
u AS (SELECT id, tag, (list(weight ORDER BY seq DESC))[1] AS weight FROM tag_pairs WHERE tag IS NOT NULL GROUP BY id, tag),
w AS (SELECT id, e.key AS tag, max(e.value) AS weight FROM s GROUP BY 1, 2),
m AS (SELECT id, map_from_entries(list({{'key': tag, 'value': weight}})) AS tagsmap
      FROM (SELECT * FROM u UNION ALL SELECT * FROM w ANTI JOIN u USING (id, tag)) t GROUP BY id),
i AS (SELECT id FROM c UNION SELECT id FROM v UNION SELECT id FROM f UNION SELECT cookieid FROM profile_tags
      UNION SELECT id FROM tag_pairs)
SELECT id AS cookie_id, coalesce(clicks, 0) AS clicks, last_click, coalesce(visits, 0) AS visits,
  coalesce(converted, false) AS converted, coalesce(tagsmap, MAP {{}}) AS tagsmap
FROM i LEFT JOIN c USING (id) LEFT JOIN v USING (id) LEFT JOIN f USING (id) LEFT JOIN m USING (id) WHERE id <> ''
"""

MONTHLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', date_id) AS DATE) AS m FROM tag_behavior WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(m) AS cohort FROM a GROUP BY user_id),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort),
g AS (SELECT cohort, users, CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP), (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS DATE) AS m
      FROM n)
SELECT g.cohort, date_diff('month', g.cohort, g.m) AS month_no, users, count(a.user_id) AS active,
  count(a.user_id) / users AS retention
FROM g JOIN c ON c.cohort = g.cohort LEFT JOIN a ON a.user_id = c.user_id AND a.m = g.m GROUP BY g.cohort, g.m, users
"""

TAG_COVERAGE_CHANGES_SQL = """
WITH d AS (SELECT data_date, count(DISTINCT cookieid) AS profiles, lag(data_date) OVER (ORDER BY data_date) AS before
           FROM profile_tags WHERE cookieid IS NOT NULL GROUP BY data_date),
t AS (SELECT DISTINCT data_date, cookieid, unnest(map_keys(tagsmap)) AS tag FROM profile_tags WHERE cookieid IS NOT NULL),
c AS (SELECT data_date, tag, count(*) AS carriers, count(*) / profiles AS coverage
      FROM t JOIN d USING (data_date) GROUP BY data_date, tag, profiles),
k AS (SELECT data_date, tag FROM c UNION SELECT d.data_date, tag FROM d JOIN c ON c.data_date = d.before)
SELECT k.data_date, k.tag, coalesce(c.carriers, 0) AS carriers, coalesce(c.coverage, 0) AS coverage,
  CASE WHEN d.before IS NOT NULL THEN coalesce(b.coverage, 0) END AS previous_coverage
FROM k JOIN d ON d.data_date = k.data_date LEFT JOIN c ON c.data_date = k.data_date AND c.tag = k.tag
LEFT JOIN c b ON b.data_date = d.before AND b.tag = k.tag
"""
